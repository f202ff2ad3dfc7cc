import pytest

from lakekit.plans import votes
from tests.conftest import assert_matches_sql

CASES = [
    ("vote_topic_totals", votes.vote_topic_totals, votes.VOTE_TOPIC_TOTALS_SQL),
    ("resolution_typed_load", votes.resolution_typed_load, votes.RESOLUTION_TYPED_LOAD_SQL),
    ("state_vote_tally", votes.state_vote_tally, votes.STATE_VOTE_TALLY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_vote_jobs_match_sql(spark, small_dir, odd_dir, name, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_topic_totals_fan_out_and_empty_topic(spark):
    res = spark.createDataFrame(
        [("1", "10", "1", "0", "0", " 5 ", "1", "NA"), ("2", "10", "1", "1", "0", "2", "NA", "1"), ("3", "11", "0", "0", "0", "7", "0", "0")],
        "rcid string, assembly_session string, disarmament string, human_rights string, economic_development string, yes_votes string, no_votes string, abstain string",
    )
    sv = spark.createDataFrame(
        [("1", "10", "X", "Valdoria", "1"), ("2", "10", "X", "Valdoria", "1"), ("3", "11", "Y", "Other", "1")],
        "rcid string, assembly_session string, state_code string, state_name string, vote string",
    )
    got = {r.topic: (r.yes, r.no, r.abstain) for r in votes.topic_vote_totals(res, sv, "Valdoria").collect()}
    # session 10 has two Valdoria rows, so each session-10 resolution counts twice
    assert got == {"disarmament": (14.0, 2.0, 2.0), "human_rights": (4.0, None, 2.0), "economic_development": (None, None, None)}
