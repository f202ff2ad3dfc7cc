"""Assembly resolutions and state votes (loaded from CSV, every column text).

The notebook job joins resolutions to one country's votes on the session
alone, so a session's resolutions repeat once per matching vote row, and
totals yes/no/abstain votes per topic flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.aggregates import topic_totals
from lakekit.operators.agreement import pair_agreement
from lakekit.session import work_dir
from lakekit.sinks.files import write_compacted
from lakekit.sources import read_table
from lakekit.sources.files import scan_csv

TOPICS = ["disarmament", "human_rights", "economic_development"]
COUNTS = ["yes_votes", "no_votes", "abstain"]
DEFAULT_COUNTRY = "Valdoria"


def number(c: str):
    """Text count as a number after trimming; 'NA' and other non-numbers are NULL."""
    return F.expr(f"try_cast(trim(`{c}`) AS double)")


def topic_vote_totals(resolutions: DataFrame, state_votes: DataFrame, country: str) -> DataFrame:
    """Yes/no/abstain totals per topic over resolutions joined to ``country``'s votes by session.

    The many-to-many join is never materialised: the country's vote rows are
    counted per session (one row per session), each resolution is weighted by
    that count, and all three topics are totalled in one pass.  The result is
    the same as summing over the joined rows.
    """
    per_session = (
        state_votes.filter(F.col("state_name") == F.lit(country))
        .groupBy("assembly_session")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    res = resolutions.select("assembly_session", *TOPICS, *[number(c).alias(c) for c in COUNTS])
    joined = res.join(per_session, "assembly_session")
    out = topic_totals(joined, TOPICS, COUNTS, weight=F.col("matches"))
    return out.select("topic", F.col("yes_votes").alias("yes"), F.col("no_votes").alias("no"), "abstain")


def vote_topic_totals(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Topic totals for one country, also written as a single CSV file with header."""
    totals = topic_vote_totals(read_table(spark, data_dir, "resolutions"), read_table(spark, data_dir, "state_votes"), country)
    write_compacted(totals, work_dir(spark, "vote_topic_totals"), files=1)
    return totals


def vote_topic_totals_csv(
    spark: SparkSession, resolutions_csv: str, votes_csv: str, out: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """The notebook job on its CSV inputs: read both with header, every column as text,
    total votes per topic for ``country`` and write the result as one CSV file with header."""
    totals = topic_vote_totals(scan_csv(spark, resolutions_csv, multiLine="true"), scan_csv(spark, votes_csv), country)
    write_compacted(totals, out, files=1)
    return spark.read.schema("topic string, yes double, no double, abstain double").option("header", "true").csv(out)


def typed_resolutions(resolutions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, stray header rows).

    Stray headers (rcid exactly 'rcid') are set aside.  Values are trimmed and
    cast; 'NA', empty or invalid values become NULL.  Copies collapse to one
    row per rcid.
    """
    headers = resolutions.filter(F.col("rcid") == "rcid")
    body = resolutions.filter(F.col("rcid").isNull() | (F.col("rcid") != "rcid"))

    def cast(c: str, t: str):
        return F.expr(f"try_cast(trim(`{c}`) AS {t})").alias(c)

    typed = body.select(
        cast("rcid", "bigint"),
        cast("assembly_session", "int"),
        F.expr("try_to_date(trim(vote_date), 'yyyy-MM-dd')").alias("vote_date"),
        F.trim("unres").alias("unres"),
        F.trim("short_title").alias("short_title"),
        *[cast(c, "int") for c in TOPICS + COUNTS],
    ).dropDuplicates()
    return typed, headers


def resolution_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed resolutions; stray header rows are written to a quarantine folder."""
    typed, headers = typed_resolutions(read_table(spark, data_dir, "resolutions"))
    headers.write.parquet(work_dir(spark, "resolution_quarantine"))
    return typed


def state_vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes, no, abstain, absent, non-member and other votes per state, with roll calls."""
    votes = read_table(spark, data_dir, "state_votes")
    v = F.trim("vote")
    codes = {"yes": "1", "abstain": "2", "no": "3", "absent": "8", "non_member": "9"}
    counted = [F.count_if(v == F.lit(code)).alias(name) for name, code in codes.items()]
    other = F.count_if(v.isNull() | ~v.isin(list(codes.values()))).alias("other")
    agg = votes.groupBy("state_code").agg(*counted, other, F.count_distinct("rcid").alias("roll_calls"))
    return agg.select("state_code", "yes", "no", "abstain", "absent", "non_member", "other", "roll_calls")


def vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of states votes alike; a state with different votes in a roll call is left out of it."""
    votes = read_table(spark, data_dir, "state_votes").withColumn("vote", F.trim("vote")).filter(F.col("vote").isin("1", "2", "3"))
    single = votes.groupBy("rcid", "state_code").agg(F.min("vote").alias("vote"), F.max("vote").alias("other")).filter("vote = other")
    pairs = pair_agreement(single, "rcid", "state_code", "vote").toDF("state_a", "state_b", "n_common", "n_same")
    return pairs.withColumn("agreement", F.col("n_same") / F.col("n_common"))


VOTE_AGREEMENT_SQL = """
WITH v AS (SELECT rcid, state_code, min(trim(vote)) AS vote FROM state_votes WHERE trim(vote) IN ('1', '2', '3')
           GROUP BY rcid, state_code HAVING count(DISTINCT trim(vote)) = 1)
SELECT a.state_code AS state_a, b.state_code AS state_b, count(*) AS n_common, count(*) FILTER (WHERE a.vote = b.vote) AS n_same,
       count(*) FILTER (WHERE a.vote = b.vote) / count(*) AS agreement
FROM v a JOIN v b ON a.rcid = b.rcid AND a.state_code < b.state_code GROUP BY 1, 2
"""

VOTE_TOPIC_TOTALS_SQL = f"""
WITH j AS (
  SELECT r.*, TRY_CAST(trim(r.yes_votes) AS DOUBLE) AS y, TRY_CAST(trim(r.no_votes) AS DOUBLE) AS n,
         TRY_CAST(trim(r.abstain) AS DOUBLE) AS a
  FROM resolutions r JOIN state_votes v ON r.assembly_session = v.assembly_session
  WHERE v.state_name = '{DEFAULT_COUNTRY}')
SELECT 'disarmament' AS topic, sum(y) FILTER (WHERE disarmament = '1') AS yes,
       sum(n) FILTER (WHERE disarmament = '1') AS no, sum(a) FILTER (WHERE disarmament = '1') AS abstain FROM j
UNION ALL
SELECT 'human_rights', sum(y) FILTER (WHERE human_rights = '1'), sum(n) FILTER (WHERE human_rights = '1'),
       sum(a) FILTER (WHERE human_rights = '1') FROM j
UNION ALL
SELECT 'economic_development', sum(y) FILTER (WHERE economic_development = '1'),
       sum(n) FILTER (WHERE economic_development = '1'), sum(a) FILTER (WHERE economic_development = '1') FROM j
"""

RESOLUTION_TYPED_LOAD_SQL = """
SELECT DISTINCT TRY_CAST(trim(rcid) AS BIGINT) AS rcid, TRY_CAST(trim(assembly_session) AS INTEGER) AS assembly_session,
       TRY_CAST(try_strptime(trim(vote_date), '%Y-%m-%d') AS DATE) AS vote_date, trim(unres) AS unres,
       trim(short_title) AS short_title,
       TRY_CAST(trim(disarmament) AS INTEGER) AS disarmament, TRY_CAST(trim(human_rights) AS INTEGER) AS human_rights,
       TRY_CAST(trim(economic_development) AS INTEGER) AS economic_development,
       TRY_CAST(trim(yes_votes) AS INTEGER) AS yes_votes, TRY_CAST(trim(no_votes) AS INTEGER) AS no_votes,
       TRY_CAST(trim(abstain) AS INTEGER) AS abstain
FROM resolutions WHERE rcid IS DISTINCT FROM 'rcid'
"""

STATE_VOTE_TALLY_SQL = """
SELECT state_code, count(*) FILTER (WHERE trim(vote) = '1') AS yes, count(*) FILTER (WHERE trim(vote) = '3') AS no,
       count(*) FILTER (WHERE trim(vote) = '2') AS abstain, count(*) FILTER (WHERE trim(vote) = '8') AS absent,
       count(*) FILTER (WHERE trim(vote) = '9') AS non_member,
       count(*) FILTER (WHERE vote IS NULL OR trim(vote) NOT IN ('1', '2', '3', '8', '9')) AS other,
       count(DISTINCT rcid) AS roll_calls
FROM state_votes GROUP BY state_code
"""
