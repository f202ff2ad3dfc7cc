"""Removal of repeated passages against a plain count of all windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from lakekit.llm.substring_dedup import document_repeats, recompress, remove_repeated_passages


def plain(docs, window=35):
    words = [re.findall("[^\x20\x09-\x0d]+", t or "") for _, t in docs]
    windows = [[tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in words]
    seen = Counter(x for w in windows for x in w)
    for (doc, _), w, own in zip(docs, words, windows):
        gone = {i + k for i, x in enumerate(own) if seen[x] > 1 for k in range(window)}
        yield doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


def test_equal_words_have_equal_symbols_inside():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 5, 200).astype(np.uint64)
    texts = [np.concatenate([rng.integers(0, 5, n).astype(np.uint64), shared, rng.integers(0, 5, n).astype(np.uint64)]) for n in (0, 7, 40)]
    found = []
    for text, n in zip(texts, (0, 7, 40)):
        marks = recompress(text, np.array([0, len(text)]))
        found.append({(s - n, e - n, x) for s, e, x in zip(marks.starts, marks.ends, marks.names) if s >= n and e <= n + 200})
    assert len(found[1]) > 20 and found[1] == found[2] and found[0] <= found[1]


def test_whole_table(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    want = sorted((d, n, r, hashlib.sha256(k.encode()).hexdigest()) for d, n, r, k in plain(docs))
    assert sorted(map(tuple, document_repeats(spark, small_dir).collect())) == want
    assert sum(w[2] for w in want) > 0


def test_made_up_texts_with_many_partial_repeats(spark):
    rng = random.Random(5)
    source = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(600)]
    docs = [(None, None), (0, ""), (0, " \n"), (1, "x " * 90), (2, "x " * 36), (2, "x " * 35), (3, "a b " * 30), (3, "a b " * 30)]
    for i in range(60):
        a = rng.randint(0, 500)
        docs.append((i, " ".join(rng.choices("uvw", k=rng.randint(0, 20)) + source[a : a + rng.randint(20, 90)] + rng.choices("uvw", k=rng.randint(0, 20)))))
    docs.append((99, "ä" * 300_000 + " ü" * 3))
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, key string").repartition(7)
    got = sorted(map(str, map(tuple, remove_repeated_passages(frame).collect())))
    assert got == sorted(map(str, plain(docs)))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
