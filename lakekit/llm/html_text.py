"""The main text of web pages: the article without the page around it.

A page is cut into blocks of text at its block-level tags, and each block is
judged twice.  First on its own: by where it stands (menus, footers, adverts,
forms, reader comments), its share of link text, its length and, on pages in a
language whose stop words are known, its share of them.  Short or unclear blocks
stay undecided at first and then take the label of the nearest decided blocks in
the same part of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.words import slices
from lakekit.sources.tables import read_table

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a about all an and are as at be been but by can do for from had has have he her his i if in is it its no not of on
    one or she so that the their there they this to was we were what when which who will with you
    aber als am an auch auf aus bei das dem den der des die durch ein eine einen einer er es für hat ich im in ist mit
    nach nicht noch nur oder sich sie sind so über um und von vor war was wie wird zu zum zur
    au aux avec ce ces comme dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
    qu que qui sa se ses son sont sur un une vous
    al como con cuando de del el ella en era es esta este ha la las lo los más muy no nos o para pero por que se si sin
    sobre son su sus también un una y ya
    """.split()
)

#: Tags that start and end a block of text.
BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul
    """.split()
)
#: Elements whose content is never markup.
RAW_TAGS = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that are never part of an article.
OUTSIDE_TAGS = frozenset("aside button dialog footer form head menu nav noscript object select svg template".split())
#: Words in a class, id or role that name a part of the page around the article.
OUTSIDE_NAMES = frozenset(
    """
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice notices pager pagination popup promo promotion related reply respond search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget
    """.split()
)
#: Those that are clear wherever they stand in a name, as in ``ad-slot``, but not after a negation or ``has``, and not before ``layout``.
CLEAR_NAMES = frozenset(
    """
    ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead
    menu nav navbar navigation newsletter promo share sharing sidebar sponsor sponsored subscribe
    """.split()
)
SAYS_WHETHER = frozenset("has no with without".split())
#: Words that may stand before and after the others: ``main-nav``, ``sidebar-wrapper``, but not ``has-sidebar``.
NAME_STARTS = frozenset("blog bottom div entry global left main mobile page post primary right secondary site top".split())
NAME_ENDS = frozenset("area articles bar block body box buttons container inner items links list posts section wrap wrapper".split())
COMMENT_NAMES = frozenset("comment comments disqus reply respond".split())
#: Tables, lists and code: their blocks need no sentences.
LISTING_TAGS = frozenset("dl ol pre table ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the next one of their kind or its container begins or ends.
IMPLIED_END = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
          |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
          |[!?/][^>]*+>?)""",
    re.VERBOSE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.IGNORECASE) for tag in RAW_TAGS}

#: Chinese, Japanese and Korean characters, which stand for about three letters each.
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
#: Letters of scripts other than Latin.
OTHER_SCRIPT = re.compile(r"[^\W\d_\x00-\u024f]")

LONG_CHARS, MANY_STOP_WORDS, FEW_STOP_WORDS, MANY_LINKS = 70, 0.3, 0.1, 0.5
#: Share of stop words from which a page's language counts as one of theirs.
KNOWN_LANGUAGE = 0.25
#: How content is outside the article: by the name of a container, which says nothing about an article in it, or for sure.
BY_NAME, FOR_SURE = 1, 2


@dataclass
class Block:
    """A block's text, its characters inside links, the article it stands in (0: none), whether it is part of a table, list or code, and its label."""

    text: str
    link_chars: int
    article: int
    listing: bool
    heading: bool
    good: bool | None


@lru_cache(maxsize=10_000)
def outside_by_name(name: str) -> int:
    """Whether a whole class name, id or role names a part of the page around the article."""
    words = [word for word in re.split(r"[^a-z]+", name.lower()) if word]
    clear = {word for before, word, after in zip(["", *words], words, [*words[1:], ""]) if word in CLEAR_NAMES and before not in SAYS_WHETHER and after != "layout"}
    if clear:
        return BY_NAME if COMMENT_NAMES.isdisjoint(clear) else FOR_SURE
    while words and words[0] in NAME_STARTS:
        words.pop(0)
    while words and words[-1] in NAME_ENDS:
        words.pop()
    if not words or not OUTSIDE_NAMES.issuperset(words):
        return 0
    return BY_NAME if COMMENT_NAMES.isdisjoint(words) else FOR_SURE


def page_blocks(html: str) -> list[Block]:
    """Blocks of a page in page order, white space joined, character references decoded."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int, int, bool]] = []  # tag, how its content is outside the article, number of its article, whether it is a listing
    counts: Counter = Counter()
    pieces: list[str] = []
    links, in_link, articles, heading, at = 0, False, 0, False, 0

    def finish() -> None:
        nonlocal links
        if text := " ".join("".join(pieces).split()):
            outside, article, listing = open_tags[-1][1:] if open_tags else (0, 0, False)
            blocks.append(Block(text, links, article, listing, heading, False if outside else None))
        pieces.clear()
        links = 0

    def close(tag: str) -> None:
        while counts[tag]:
            last = open_tags.pop()[0]
            counts[last] -= 1
            if last == tag:
                return

    while m := MARKUP.search(html, at):
        if m.start() > at:
            text = unescape(html[at : m.start()])
            pieces.append(text)
            if in_link:
                links += len(text.strip())
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = not m["end"]
        if tag in BLOCK_TAGS:
            finish()
            heading = not m["end"] and tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            in_link = False
        if m["end"]:
            if counts[tag]:
                finish()
                close(tag)
            continue
        if tag in RAW_TAGS:
            end = RAW_END[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in VOID_TAGS:
            continue
        if open_tags and tag in IMPLIED_END.get(open_tags[-1][0], ()):
            counts[open_tags.pop()[0]] -= 1
        outside, article, listing = open_tags[-1][1:] if open_tags else (0, 0, False)
        listing = listing or tag in LISTING_TAGS
        named = max((outside_by_name(name) for found in NAMES.findall(m["attributes"]) for name in "".join(found).split()), default=0) if "=" in m["attributes"] else 0
        if tag in ("article", "main"):
            if any(t == "form" for t, *_ in open_tags) or (outside == BY_NAME and not article):
                outside = 0
            if named == FOR_SURE:
                outside = FOR_SURE
            articles += not article
            article = article or articles
        elif tag not in ("html", "body"):
            if tag in OUTSIDE_TAGS or (tag == "header" and not article) or HIDDEN.search(m["attributes"]):
                outside = FOR_SURE
            outside = max(outside, named)
        if outside != (open_tags[-1][1] if open_tags else 0) or tag in LISTING_TAGS or tag in ("article", "main", "div", "section", "form"):
            if tag not in BLOCK_TAGS:
                finish()
            open_tags.append((tag, outside, article, listing))
            counts[tag] += 1
    pieces.append(unescape(html[at:]))
    finish()
    return blocks


def decide(blocks: list[Block]) -> None:
    """First pass: label the blocks that are clear by themselves.

    Few stop words speak against a long block only where the page as a whole has
    many, and not in tables, lists and code, in another script, or between two
    blocks of text.
    """
    linked = [b.link_chars > MANY_LINKS * len(b.text) for b in blocks]
    shares: dict[int, float] = {}  # stop words of the long blocks
    for i, block in enumerate(blocks):
        if block.good is not None or (linked[i] and block.article):
            continue
        if linked[i]:
            block.good = False
        elif len(block.text) + (0 if block.text.isascii() else 2 * len(WIDE.findall(block.text))) >= LONG_CHARS:
            words = block.text.lower().split()
            shares[i] = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)

    prose = [i for i in shares if not blocks[i].listing] or list(shares)
    known_language = sum(shares[i] * len(blocks[i].text) for i in prose) >= KNOWN_LANGUAGE * sum(len(blocks[i].text) for i in prose)
    doubtful = set()
    for i, share in shares.items():
        block = blocks[i]
        if share >= MANY_STOP_WORDS or not (known_language or block.article):
            block.good = True
        elif share < FEW_STOP_WORDS and not block.article and not block.listing:
            if 3 * len(OTHER_SCRIPT.findall(block.text)) > len(block.text):
                block.good = True
            else:
                doubtful.add(i)

    before, waiting = False, []
    for i, block in enumerate(blocks):
        if i in doubtful:
            block.good = False
            waiting.append(block)
        elif block.good is not None and not block.article:
            for other in waiting:
                other.good = before and block.good
            before, waiting = block.good, []


def inherit(blocks: list[Block]) -> None:
    """Second pass: undecided blocks take the label of the nearest decided ones in their article.

    At equal distance a heading follows what comes after it, and other blocks
    count as text.  Tables, lists and code are text, however long, if the nearest
    decided block on either side is.  With no decided block around, an article's
    blocks are text, and so are all undecided blocks of a page without text.
    """
    decided = [b.good for b in blocks]
    no_text = not any(b.good or (b.article and b.good is None) for b in blocks)

    def nearest(order: range) -> list[tuple[int, bool] | None]:
        found: list = [None] * len(blocks)
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            article = blocks[i].article
            if decided[i] is None:
                found[i] = (abs(i - last[article][0]), last[article][1]) if article in last else None
            elif decided[i] or not article:
                last[article] = (i, decided[i])
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    for i, block in enumerate(blocks):
        if block.good is None:
            a, b = before[i], after[i]
            if no_text:
                block.good = True
            elif a is None or b is None:
                block.good = (a or b or (0, bool(block.article)))[1]
            elif block.listing:
                block.good = a[1] or b[1]
            elif a[0] == b[0]:
                block.good = b[1] if block.heading else a[1] or b[1]
            else:
                block.good = min(a, b)[1]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there are none."""
    blocks = page_blocks(html or "")
    decide(blocks)
    inherit(blocks)
    return "\n\n".join(b.text for b in blocks if b.good)


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(page_id, url, text)`` of every page, in one pass and without a shuffle.

    A NULL page has an empty text, repeated ids give a row each, and no other
    column is read.  Pages of any length are read whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array(map(main_text, part.column(2).to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["page_id", "url", "text"])

    chosen = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    return chosen.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length in characters."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
