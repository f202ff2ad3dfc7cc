import csv
import os

import pytest

from lakekit.plans import fares, queues
from lakekit.sinks.copies import publish_snapshot, read_published
from lakekit.sinks.reports import export_report
from tests.conftest import assert_matches_sql, duck_rows

CASES = [
    ("fare_ranked_totals", fares.fare_ranked_totals, fares.FARE_RANKED_TOTALS_SQL, True),
    ("fare_describe", fares.fare_describe, fares.FARE_DESCRIBE_SQL, False),
    ("fare_daily_totals", fares.fare_daily_totals, fares.FARE_DAILY_TOTALS_SQL, False),
    ("replicate_dataset", fares.replicate_dataset, fares.REPLICATE_DATASET_SQL, False),
    ("snapshot_publish", fares.snapshot_publish, fares.SNAPSHOT_PUBLISH_SQL, False),
    ("report_export", fares.report_export, fares.REPORT_EXPORT_SQL, False),
    ("queue_hourly_stats", queues.queue_hourly_stats, queues.QUEUE_HOURLY_STATS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_fare_and_queue_jobs_match_sql(spark, small_dir, odd_dir, name, job, sql, ordered, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_percentiles_within_rank_error(spark, small_dir):
    got = {r.queue_name: r for r in queues.queue_depth_percentiles_approx(spark, small_dir).collect()}
    rows = duck_rows(
        small_dir,
        "SELECT queue_name, list_sort(list(value)) FROM queue_metrics WHERE metric_name = 'ApproximateNumberOfMessagesVisible' AND value IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {q for q, _ in rows}
    for q, values in rows:
        n = len(values)
        assert got[q].n_values == n
        for p, v in ((0.5, got[q].p50), (0.95, got[q].p95), (0.99, got[q].p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - p * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_publish_hides_older_rows_and_only_removes_when_verified(spark, tmp_path):
    target = str(tmp_path / "t")
    old = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    new = spark.createDataFrame([(3, "c")], "id int, v string")
    calls = []
    publish_snapshot(old, target)
    r = publish_snapshot(new, target, remove_source=lambda: calls.append(1)).collect()[0]
    assert (r.source_rows, r.target_rows, r.verified) == (1, 1, True) and calls == [1]
    assert [tuple(x) for x in read_published(spark, target).collect()] == [(3, "c")]


def test_report_file_has_headers_and_rfc4180_quoting(spark, tmp_path):
    # Made-up values for the test, with a comma, a quote and blanks.
    df = spark.createDataFrame([('a, "b"', 1, 2.5), ("  c  ", 2, None)], "p string, t bigint, f double")
    path, note = export_report(df, ["Payment", "Trips", "Total fare"], "r-1", str(tmp_path), "Report {report_id} at {location}")
    assert os.path.isfile(path) and path.endswith("r-1.csv")
    assert note == f"Report r-1 at {path}"
    with open(path, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["Payment", "Trips", "Total fare"]
    assert rows[1] == ['a, "b"', "1", "2.5"] and rows[2][0] == "  c  "
