import numpy as np
import pytest

from lakekit.llm.whitening import OFFSET, embedding_components, principal_directions, whitened_rows

COLUMNS = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def brute(rows, components):
    """The same figures from the whole covariance matrix at once."""
    x = np.floor(np.array([v for _, v in rows], dtype=float) * 64).astype(np.int64) + OFFSET
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:components]
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    return exact, centred @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def compare(df, rows, components):
    exact, white, explained = brute(rows, components)
    got = df.orderBy("vec_id", "component").collect()
    assert len(got) == len(rows) * components
    first = [r for r in got if r.component == 1]
    assert [r.deviation for r in first] == exact
    table = np.array([[r.whitened for r in got if r.component == c + 1] for c in range(components)]).T
    assert np.allclose(table * np.sign((table * white).sum(axis=0)), white, atol=1e-6)
    assert np.allclose([r.explained for r in got if r.vec_id == rows[0][0]], explained, rtol=1e-9)
    assert {r.n for r in got} == {len(rows)} and all(r.identity_error < 1e-9 for r in got)


def test_whole_table(spark, small_dir):
    df = embedding_components(spark, small_dir)
    assert df.columns == COLUMNS
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").orderBy("vec_id").select("vec_id", "embedding").collect()
    compare(df, [tuple(r) for r in rows], 32)


def test_odd_rows(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.normal(size=3).tolist()) for i in range(40)] + [(40, [1.0, 2.0, 3.0]), (40, [1.0, 2.0, 3.0])]
    odd = [(50, None), (51, [1.0, None, 2.0]), (52, [1.0, float("nan"), 2.0]), (53, [float("inf"), 0.0, 0.0]), (54, []), (55, [1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in good + odd], "vec_id long, embedding array<double>, component string")
    compare(whitened_rows(df), good, 3)


def test_no_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened_rows(spark.createDataFrame([], schema)).collect() == []
    assert whitened_rows(spark.createDataFrame([(1, None)], schema)).collect() == []
    single = whitened_rows(spark.createDataFrame([(1, [0.5, 1.0])], schema)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in single] == [(1, 1, 0, None, None, None), (2, 1, 0, None, None, None)]
    flat = whitened_rows(spark.createDataFrame([(i, [float(i), 7.0]) for i in range(4)], schema)).orderBy("vec_id", "component").collect()
    assert [r.whitened is None for r in flat] == [False, True] * 4
    assert whitened_rows(spark.createDataFrame([(1, [3e38, 1.0]), (2, [0.0, 1.0])], schema)).count() == 4


@pytest.mark.parametrize("name", ["random", "graded", "equal", "few rows", "repeated columns"])
def test_directions(name):
    rng = np.random.default_rng(5)
    rows = {
        "random": rng.normal(size=(300, 40)),
        "graded": rng.normal(size=(300, 40)) * 10.0 ** -np.arange(40) ** 0.5,
        "equal": np.linalg.qr(rng.normal(size=(300, 40)))[0],
        "few rows": rng.normal(size=(12, 40)),
        "repeated columns": np.repeat(rng.normal(size=(300, 20)), 2, axis=1),
    }[name]
    factor = np.linalg.qr(rows, mode="r")
    values, vectors = principal_directions(np.vstack([factor, np.zeros((40 - len(factor), 40))]), 30)
    expected = np.append(np.linalg.svd(rows, compute_uv=False) ** 2, np.zeros(40))[:30]
    some = values > 0
    assert np.allclose(values, expected, rtol=1e-10, atol=1e-20)
    assert np.allclose(vectors[:, some].T @ vectors[:, some], np.eye(some.sum()), atol=1e-8)
