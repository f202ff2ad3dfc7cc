import pytest

from lakekit.functions.text import EMAIL_PATTERN, find_all, ipv4_addresses, tokens
from lakekit.plans import messages
from tests.conftest import assert_matches_sql

CASES = [
    ("message_parse", messages.message_parse, messages.MESSAGE_PARSE_SQL),
    ("message_sentiment", messages.message_sentiment, messages.MESSAGE_SENTIMENT_SQL),
    ("message_entities", messages.message_entities, messages.MESSAGE_ENTITIES_SQL),
    ("retweet_histogram", messages.retweet_histogram, messages.RETWEET_HISTOGRAM_SQL),
    ("message_user_count", messages.message_user_count, messages.MESSAGE_USER_COUNT_SQL),
    ("sentiment_by_location", messages.sentiment_by_location, messages.SENTIMENT_BY_LOCATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_message_jobs_match_sql(spark, small_dir, odd_dir, name, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_approx_counts_within_two_percent(spark, small_dir):
    import os

    for d in (small_dir, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")):
        exact = messages.message_user_count(spark, d).collect()[0]
        approx = messages.message_user_count_approx(spark, d).collect()[0]
        for e, a in ((exact.n_messages, approx.n_messages_approx), (exact.n_users, approx.n_users_approx)):
            assert abs(a - e) <= 0.02 * e
            if e < 1000:
                assert a == e


def test_text_patterns(spark):
    # Made-up text for the test: fake addresses and numbers.
    text = "Écrivez à ana.maría@correo.es ou x@y; 10.0.0.255, 999.1.1.1 1.2.3.4. 010.1.1.1 #DataLake_2 Straße"
    df = spark.createDataFrame([(text,), (None,)], "t string")
    row = df.select(
        find_all("t", EMAIL_PATTERN).alias("e"), ipv4_addresses("t").alias("ip"), tokens("t").alias("tok")
    ).collect()
    assert row[0].e == ["ana.maría@correo.es"]
    assert row[0].ip == ["10.0.0.255", "010.1.1.1"]
    assert "datalake_2" in row[0].tok and "straße" in row[0].tok and "écrivez" in row[0].tok
    assert row[1].e == [] and row[1].ip == [] and row[1].tok == []


def test_sentiment_labels(spark):
    df = spark.createDataFrame(
        [(1, "great love hate"), (2, "awful malo"), (3, "nothing here"), (4, "love hate"), (5, "")], "id int, text string"
    )
    got = {r.id: (r.sentiment, r.score_positive, r.score_negative) for r in messages.sentiment(df).collect()}
    assert got[1] == ("POSITIVE", 2 / 3, 1 / 3)
    assert got[2][0] == "NEGATIVE"
    assert got[3] == ("NEUTRAL", 0.0, 0.0)
    assert got[4] == ("MIXED", 0.5, 0.5)
    assert got[5] == ("NEUTRAL", 0.0, 0.0)


def test_enrich_batches_one_result_per_row_and_errors(spark):
    from lakekit.operators.enrich import enrich_batches

    df = spark.createDataFrame([(i, None if i % 5 == 0 else "x" * i) for i in range(23)], "id int, text string").repartition(3)
    out = enrich_batches(df, messages.message_length_model, "text", "result double", batch_size=4)
    rows = {r.id: (r.result, r.error) for r in out.collect()}
    assert len(rows) == 23
    for i, (res, err) in rows.items():
        if i % 5 == 0:
            assert res is None and "missing text" in err
        else:
            assert res == float(i) and err is None


def test_validity_is_object_with_numeric_id(spark):
    from pyspark.sql import functions as F

    # Made-up message lines for the test.
    lines = [
        '{"id": 1, "text": "ok", "retweet_count": "three"}',  # other field of another type: still valid
        '{"id": "2", "text": "string id"}',
        '{"id": 3, "text": "trunc',
        '[{"id": 4}]',
        '{"text": "no id"}',
    ]
    df = spark.createDataFrame([(ln,) for ln in lines], "line string").withColumn("received_at", F.current_timestamp())
    got = [r.valid for r in messages.parse_lines(df).collect()]
    assert got == [True, False, False, False, False]
