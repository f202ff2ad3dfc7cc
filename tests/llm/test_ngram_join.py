"""The near-duplicate join against a comparison of all pairs."""

import random
import re

from lakekit.llm import ngram_join
from lakekit.llm.ngram_join import document_components, near_copies


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain(docs):
    sets = [shingles(t) for _, t in docs]
    parent = list(range(len(docs)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where = {}
    for i, s in enumerate(sets):
        for g in s:
            where.setdefault(g, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for g in s for j in where[g] if j < i}:
            shared = len(s & sets[j])
            if 100 * shared >= 85 * (len(s) + len(sets[j]) - shared):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    lowest = {}
    for i, (d, _) in enumerate(docs):
        if d is not None:
            lowest[find(i)] = min(lowest.get(find(i), d), d)
    return [(d, len(s), lowest.get(find(i))) for i, ((d, _), s) in enumerate(zip(docs, sets))]


def test_whole_table(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = sorted(map(tuple, document_components(spark, small_dir).collect()))
    assert got == sorted(plain(docs)) and any(c < d for d, _, c in got)


def test_chains_of_edits_and_frequent_passages(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 2)
    rng = random.Random(1)
    docs = [(None, None), (0, ""), (1, "one Two"), (2, "ONE two"), (3, "one two three"), (3, " "), (None, "lonely words")]
    for group in range(4):
        words = [f"g{group}w{rng.randint(0, 300)}" for _ in range(120)]
        for i in range(25):
            words = list(words)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            docs.append((10 + len(docs), " ".join(words)))
    common = " ".join(f"c{i}" for i in range(40))
    docs += [(1000 + i, common + "".join(f" t{i * (k % (i % 4 + 1))}" for k in range(i % 7))) for i in range(60)]
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, digest int").repartition(5)
    assert sorted(map(str, map(tuple, near_copies(frame).collect()))) == sorted(map(str, plain(docs)))


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_large_group_of_near_copies(spark, monkeypatch):
    """Copies of one text with one to twelve edits each: some are linked, many differ from all others by a little too much."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    docs = []
    for i in range(700):
        words = list(base)
        for _ in range(rng.randint(1, 12)):
            words[rng.randrange(len(words))] = rng.choice(["same", f"new{rng.random()}", f"x{rng.randint(0, 9)}"])
        docs.append((i, " ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    expected = sorted(plain(docs))
    for frequent in (1, 8):
        monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
        assert sorted(map(tuple, near_copies(frame).collect())) == expected


def test_low_similarity_keeps_links(spark):
    docs = [(i, "a b c d" + (f" t{i}" if i else "")) for i in range(30)]
    got = near_copies(spark.createDataFrame(docs, "doc_id long, text string"), percent=50).collect()
    assert {r.component_id for r in got} == {0}


def test_index_entries_grow_with_the_text():
    import numpy as np
    import pyarrow as pa

    def entries(n):
        texts, grams = ngram_join.gram_sets(pa.array([" ".join(f"w{i}" for i in range(n))]))
        counts = np.zeros(ngram_join.CLASSES, dtype=np.int64)
        counts[(grams & np.uint64(ngram_join.CLASSES - 1)).astype(int)] = 10**9
        return len(ngram_join._entries(texts, grams, counts, 85)[0])

    assert entries(8000) < 4.1 * entries(2000) < 8200
