"""Property tests against brute-force Python versions, on small generated rows."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakekit.operators.aggregates import histogram
from lakekit.operators.cdc import live_rows, merge_changes, upsert_snapshot
from lakekit.operators.latest import latest_per_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 3),  # key
        st.one_of(st.none(), st.integers(0, 4)),  # ordering value, NULL allowed
        st.integers(0, 2),  # tie-breaker
        st.sampled_from(["I", "U", "D"]),
    ),
    min_size=0,
    max_size=25,
)


def _brute_latest(rows):
    best = {}
    for k, t, b, op in rows:
        cand = ((t is not None, t if t is not None else 0), b, op)
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: (v[0][1] if v[0][0] else None, v[1], v[2]) for k, v in best.items()}


@SETTINGS
@given(rows=rows_strategy)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, b int, op string")
    got = {r.k: (r.t, r.b, r.op) for r in latest_per_key(df, ["k"], ["t", "b", "op"]).collect()}
    assert got == _brute_latest(rows)


@SETTINGS
@given(rows=rows_strategy, cuts=st.lists(st.integers(0, 25), max_size=3), replay=st.booleans())
def test_merge_independent_of_grouping_and_replays(spark, rows, cuts, replay):
    ordered = [(i, k, t, b, op) for i, (k, t, b, op) in enumerate(rows)]
    schema = "change_id int, k int, t int, b int, op string"
    bounds = sorted(set([0, len(ordered), *[min(c, len(ordered)) for c in cuts]]))
    drops = [ordered[a:b] for a, b in zip(bounds, bounds[1:])]
    if replay and drops:
        drops.append(drops[0])
    snap = None
    for drop in reversed(drops):  # apply newest drops first: order must not matter
        ch = spark.createDataFrame(drop, schema)
        snap = upsert_snapshot(snap, ch, ["k"], ["t", "b", "change_id"])
    at_once = merge_changes(None, spark.createDataFrame(ordered, schema), ["k"], ["t", "b", "change_id"])
    if snap is None:
        assert at_once.count() == 0
        return
    got = sorted(tuple(r) for r in live_rows(snap).select("k", "t", "b", "change_id").collect())
    want = sorted(tuple(r) for r in live_rows(at_once).select("k", "t", "b", "change_id").collect())
    assert got == want


@SETTINGS
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.n for r in histogram(df, "x", 10).orderBy("bin").collect()]
    lo, hi = min(values), max(values)
    rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    want, _ = np.histogram(values, bins=10, range=rng)
    assert got == [int(w) for w in want]


@SETTINGS
@given(values=st.lists(st.floats(-1e3, 1e3, allow_nan=False, allow_infinity=False), min_size=1, max_size=30))
def test_histogram_values_inside_reported_bounds(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    bins = histogram(df, "x", 10).orderBy("bin").collect()
    for v in values:
        inside = [b.bin for b in bins if b.lower <= v < b.upper or (b.bin == 10 and v == b.upper)]
        assert len(inside) >= 1
