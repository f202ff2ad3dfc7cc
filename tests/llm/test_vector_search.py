import math

import numpy as np
from pyspark.sql import functions as F

from lakekit.llm import vector_search
from lakekit.llm.vector_search import build_tree, greatest_products, nearest_embeddings, tree_ranges


def brute(rows, asks, nearest=10):
    """Every product of every query, in whole numbers of any size."""
    usable = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    answers = []
    for query in sorted({i for i, _ in usable if asks(i)}):
        own = min(v for i, v in usable if i == query)
        scores = sorted((-max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(own, v)))), i) for i, v in usable if i != query)
        answers += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:nearest])]
    return answers


def test_whole_table(spark, small_dir):
    df = nearest_embeddings(spark, small_dir)
    assert df.columns == ["query_id", "rank", "vec_id", "score"]
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert sorted(map(tuple, df.collect())) == brute([tuple(r) for r in rows], lambda i: i % 100 == 0)


def test_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF", 8)
    monkeypatch.setattr(vector_search, "WAVE_BYTES", 256)
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-2, 3, size=4).astype(float).tolist()) for i in range(120)]
    rows += [(i, [1.0, 1.0, 1.0, 1.0]) for i in range(200, 260)]
    rows += [(3, [9.0, 0.0, 0.0, 0.0]), (300, None), (310, [1.0, None]), (320, [float("nan")] * 4), (330, [float("inf")] * 4), (None, [1.0] * 4), (340, [5.0]), (350, []), (-10, [0.0009, -0.0001, 2.0, 1.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = greatest_products(df, F.col("vec_id") % 10 == 0, 7)
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 10 == 0, 7)


def test_large_entries(spark):
    rows = [(1, [1e9, 1.0]), (2, [1e9, 2.0]), (3, [-1e20, 0.5]), (4, [3.0, 4.0]), (5, [1e9, 1.0009765625])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, greatest_products(df, F.lit(True), 3).collect())) == brute(rows, lambda i: True, 3)


def test_empty_and_single(spark):
    schema = "vec_id long, embedding array<float>"
    assert greatest_products(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    assert greatest_products(spark.createDataFrame([(0, [1.0])], schema), F.lit(True)).collect() == []


def test_boxes_hold_their_rows():
    rng = np.random.default_rng(4)
    ids, vectors, low, high = build_tree(np.arange(3000), rng.normal(size=(3000, 5)))
    assert sorted(ids) == list(range(3000)) and len(low) == len(tree_ranges(3000))
    for (start, end), least, most in zip(tree_ranges(3000), low, high):
        assert (vectors[start:end].min(axis=0) == least).all() and (vectors[start:end].max(axis=0) == most).all()
