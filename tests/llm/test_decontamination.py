"""Benchmark decontamination against a plain search of the same words."""

import hashlib
import re

from lakekit.llm.decontamination import contamination_report, document_contamination, remove_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if items := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items
        yield doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), len(hit) > 0 and 20 * len(hit) >= len(w)


def test_whole_table(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet").select(k, "text").collect() for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = sorted(plain(docs, items))
    assert sorted(map(tuple, document_contamination(spark, small_dir).collect())) == want
    assert 0 < sum(w[-1] for w in want) < len(want)


DOCS = [
    (1, "x y z Tiny ITEM! x"),
    (2, None),
    (2, ""),
    (3, " ".join(f"W{i}" for i in range(13))),
    (3, " ".join(f"w{i}" for i in range(12))),
    (4, "before " * 400 + " ".join(f"w{i}," for i in range(20)) + " after" * 400),
    (None, "größe ñandú 12 a-b " * 9),
    (5, "tiny"),
]
ITEMS = [("a", "tiny item"), ("b", " ".join(f"w{i}" for i in range(14))), ("b", None), (None, "GRößE"), ("c", "..."), ("a", "tiny item")]


def test_odd_rows_in_one_or_several_parts(spark):
    docs = spark.createDataFrame([(d, t, "x") for d, t in DOCS], "doc_id long, text string, n_words string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    want = sorted((str(w[0]), *w[1:4], w[5]) for w in plain(DOCS, [(i or "", t) for i, t in ITEMS]))
    for most in (1000, 2):
        got = contamination_report(docs, items, max_windows=most).collect()
        assert sorted((str(r.row.doc_id), r.n_words, r.n_hit, len(r["items"]), r.contaminated) for r in got) == want
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 2, 3, 4, 5]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert remove_contaminated(docs.limit(0), items).collect() == []
    assert remove_contaminated(docs, items.limit(0)).count() == len(DOCS)
