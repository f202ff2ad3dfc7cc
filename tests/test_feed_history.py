"""Versions of records, effects of drops, recent activity and agreement: against SQL and by hand."""

import pytest
from pyspark.sql import functions as F

from lakekit.operators.agreement import pair_agreement
from lakekit.operators.history import drop_effects, record_versions
from lakekit.operators.velocity import recent_activity
from lakekit.plans import cdc, fraud, graph, partners, votes
from tests.conftest import assert_matches_sql

CASES = [
    (cdc.cdc_change_history, cdc.CDC_CHANGE_HISTORY_SQL),
    (cdc.cdc_drop_effects, cdc.CDC_DROP_EFFECTS_SQL),
    (fraud.card_velocity_features, fraud.CARD_VELOCITY_FEATURES_SQL),
    (graph.graph_load_audit, graph.GRAPH_LOAD_AUDIT_SQL),
    (votes.vote_agreement, votes.VOTE_AGREEMENT_SQL),
    (partners.partner_table_load, partners.PARTNER_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _feed(spark):
    rows = [
        (1, None, 0, 10, "I"),  # without a time: before all others
        (1, "2024-01-01 09:00:00", 0, 11, "U"),
        (1, "2024-01-01 09:00:00", 1, 11, "U"),  # delivered again in a later drop
        (1, "2024-01-03 00:00:00", 1, 12, "D"),
        (1, "2024-01-02 12:00:00", 2, 13, "U"),  # arrives after the newer delete
        (1, "2024-01-05 00:00:00", 3, 14, "I"),
        (2, None, 0, 20, "I"),
        (2, None, 0, 21, "U"),
    ]
    return spark.createDataFrame(rows, "pk long, at string, drop long, id long, op string").withColumn("at", F.col("at").cast("timestamp")).withColumn("t", F.lit("t"))


def test_versions_over_days_without_times_and_deletes(spark):
    feed = _feed(spark).filter("NOT (id = 11 AND drop = 1)")
    got = record_versions(feed, ["pk"], ["at", "drop", "id"], F.col("op") == "D").orderBy("pk", "version_no").collect()
    day = lambda t: None if t is None else t.isoformat(" ")
    assert [(r.pk, r.version_no, r.id, day(r.valid_from), day(r.valid_to), r.is_current) for r in got] == [
        (1, 1, 10, None, "2024-01-01 09:00:00", False),
        (1, 2, 11, "2024-01-01 09:00:00", "2024-01-02 12:00:00", False),
        (1, 3, 13, "2024-01-02 12:00:00", "2024-01-03 00:00:00", False),
        (1, 4, 14, "2024-01-05 00:00:00", None, True),
        (2, 1, 20, None, None, False),
        (2, 2, 21, None, None, True),
    ]


def test_effects_of_drops(spark):
    feed = _feed(spark).filter("NOT (id = 11 AND drop = 1)")
    got = drop_effects(feed, "t", "pk", "drop", ["at", "drop", "id"], F.col("op") == "D").orderBy("drop").collect()
    assert [tuple(r)[1:] for r in got] == [(0, 4, 2, 0, 0, 0, 2), (1, 1, 0, 0, 1, 0, 1), (2, 1, 0, 0, 0, 1, 1), (3, 1, 1, 0, 0, 0, 2)]


def test_current_versions_are_the_live_records(spark, odd_dir):
    history = cdc.cdc_change_history(spark, odd_dir).filter("is_current")
    live = cdc.cdc_upsert(spark, odd_dir)
    assert sorted(r.change_id for r in history.collect()) == sorted(r.change_id for r in live.collect())


def test_activity_does_not_depend_on_periods(spark):
    events = spark.range(400).select(F.col("id"), (F.col("id") % 3).alias("card"), (F.pmod(F.xxhash64("id"), F.lit(900))).alias("at"), (F.col("id") / 1000).alias("amount"))
    rows = [tuple(r) for r in events.collect()]
    expected = {}
    for i, card, at, _ in rows:
        earlier = [(t, a) for _, c, t, a in rows if c == card and t < at]
        recent = [a for t, a in earlier if t >= at - 60]
        expected[i] = (len(recent), round(sum(recent), 9), at - max(t for t, _ in earlier) if earlier else None)
    for period in (50, 10_000):
        got = recent_activity(events, "id", "card", "at", "amount", 60, period).collect()
        assert {r.id: (r.n, round(r.total, 9), r.since_last) for r in got} == expected


def test_agreement_over_several_groups_of_ballots(spark, monkeypatch):
    monkeypatch.setattr("lakekit.operators.agreement.BALLOTS", 2)
    rows = [(b, v, str((b * v) % 2)) for b in range(30) for v in (1, 2, 3)] + [(99, 4, "1")]
    got = pair_agreement(spark.createDataFrame(rows, "b int, v int, vote string"), "b", "v", "vote").collect()
    assert sorted(map(tuple, got)) == [("1", "2", 30, 15), ("1", "3", 30, 30), ("2", "3", 30, 15)]
