"""Host-level quality rules against a plain count of the same texts."""

import re
from collections import Counter

from lakekit.llm import host_rules

WORD = re.compile("[^\x20\x09-\x0d]+")

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e f g h i j k",
    "a b c d e a b c d e",
    "x x x x x x x x x x x x",
    "line one here\nline one here\n\n\nline one here\n",
    "# $ % * & | < > #hash a|b plain",
    "größe   \x1c ñandú 漢字 😀 " * 3,
    "w" * 5000 + " " + "long tail " * 400,
]


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def test_counts_of_odd_texts(spark):
    rows = [(i, t, "web", 0) for i, t in enumerate(ODD_TEXTS)] + [(0, "again", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    got = host_rules.text_counts(docs).drop("host").collect()
    assert sorted(map(tuple, got)) == sorted((i, *plain_counts(t)) for i, t, _, _ in rows)


def test_counts_of_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = host_rules.document_quality(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)


def test_bad_host_takes_its_good_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(200)]
    rows += [(1000 + i, good if i % 50 else "short", f"good{i % 5}") for i in range(500)]
    rows += [(5000, good, "tiny"), (5001, "short", "tiny"), (5002, good, None)]
    got = {r.doc_id: r for r in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i].kept for i in range(200))
    assert all(got[1000 + i].kept == bool(i % 50) for i in range(500))
    assert got[5000].kept and got[5002].kept and not got[5001].kept


def test_hosts_of_symbols_and_of_repeated_lines(spark):
    good = " ".join(f"word{i}" for i in range(30))
    symbols = " ".join(f"word{i} #|" for i in range(30))
    lines = "\n".join(f"read more\nline {i} has words{i} of its{i} own{i}" for i in range(10))
    rows = [(1000 * k + i, good if i % 10 == 0 else text, host) for k, (host, text) in enumerate([("symbols", symbols), ("lines", lines)]) for i in range(200)]
    rows += [(5000 + i, (good, symbols, lines, good, good)[i % 5], f"good{i % 7}") for i in range(700)]
    got = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows) and not any(r.base_failed for r in got)
    assert all(r.kept == r.host.startswith("good") for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert host_rules.judge_documents(docs).collect() == []


def test_no_python_in_plan(spark, tiny_dir):
    plan = host_rules.text_counts(spark.read.parquet(f"{tiny_dir}/documents.parquet"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
