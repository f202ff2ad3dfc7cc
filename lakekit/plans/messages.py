"""Short messages from a keyword stream (``message_feed``: arrival time + raw JSON line).

A line is valid when it parses as a JSON object with a numeric ``id``; the
rest are malformed and set aside.  Messages delivered more than once count
once, taken from their earliest arrival.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.json import json_object
from lakekit.functions.text import (
    EMAIL_PATTERN,
    count_in,
    entity_items,
    entity_summary,
    find_all,
    ipv4_addresses,
    tokens,
)
from lakekit.operators.aggregates import histogram
from lakekit.operators.enrich import enrich_batches as run_enrichment
from lakekit.operators.latest import earliest_per_key
from lakekit.plans.cdc import top_k_per_group
from lakekit.session import work_dir
from lakekit.sources import read_table

# Declared message schema (no inference); ``_corrupt`` receives lines that do not fit.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("location", T.StringType()),
                ]
            ),
        ),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Sentiment lexicon: positive and negative words (lower case).
POSITIVE_WORDS = ["excelente", "great", "genial", "love", "feliz", "awesome", "increíble", "bueno"]
NEGATIVE_WORDS = ["terrible", "malo", "awful", "lento", "hate", "fallo", "horrible", "triste"]


def parse_created_at(c) -> F.Column:
    """'Wed Jan 10 11:04:52 +0000 2024' as a UTC timestamp; NULL when it does not parse.

    The weekday is dropped before parsing (Spark's parser takes no weekday
    text); the date itself determines the instant.
    """
    rest = F.regexp_replace(c, r"^\s*[A-Za-z]{3}\s+", "")
    return F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy"))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Every line parsed with the declared schema, with ``valid`` marking objects with a numeric id."""
    parsed = F.from_json("line", MESSAGE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    out = feed.select("received_at", "line", parsed.alias("m"))
    # Syntax errors give an all-NULL record and a non-numeric id a NULL id, while a
    # type mismatch elsewhere keeps the other fields (partial result): validity is
    # "the id parsed as a number" in a line that holds nothing but the object.
    valid = F.col("m.id").isNotNull() & json_object("line").isNotNull()
    return out.withColumn("valid", valid)


def clean_messages(parsed: DataFrame, *columns: str) -> DataFrame:
    """One row per message id from its earliest delivery: all columns but the raw line, or the id and ``columns``.

    Only these columns go through the de-duplication shuffle.
    """
    rows = parsed.filter("valid").select(
        F.col("m.id").alias("message_id"),
        F.col("received_at"),
        parse_created_at(F.col("m.created_at")).alias("created_at"),
        F.col("m.text").alias("text"),
        F.col("m.user.screen_name").alias("screen_name"),
        F.col("m.user.name").alias("user_name"),
        F.col("m.user.location").alias("location"),
        F.col("m.retweet_count").alias("retweet_count"),
        F.col("m.lang").alias("lang"),
        "line",
    )
    rows = rows.select("message_id", "received_at", *columns) if columns else rows.drop("line")
    return earliest_per_key(rows, ["message_id"], ["received_at"])


def messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_messages(parse_lines(read_table(spark, data_dir, "message_feed")), *columns)


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages; malformed lines are written with their arrival time to a quarantine folder."""
    parsed = parse_lines(read_table(spark, data_dir, "message_feed"))
    parsed.filter(~F.col("valid")).select("received_at", "line").write.parquet(work_dir(spark, "message_quarantine"))
    return clean_messages(parsed).select(
        "message_id", "created_at", "text", "screen_name", "user_name", "location", "retweet_count", "lang", "received_at"
    )


def sentiment(df: DataFrame, text: str = "text") -> DataFrame:
    """Add Sentiment label and positive/negative scores (shares of tokens) from the lexicon.

    The larger share gives the label; no hits is NEUTRAL, a non-zero tie MIXED.
    """
    toks = tokens(text)
    n = F.size(toks)
    pos = count_in(toks, POSITIVE_WORDS)
    neg = count_in(toks, NEGATIVE_WORDS)
    with_counts = df.withColumn("_n", n).withColumn("_pos", pos).withColumn("_neg", neg)
    label = (
        F.when((F.col("_pos") == 0) & (F.col("_neg") == 0), "NEUTRAL")
        .when(F.col("_pos") > F.col("_neg"), "POSITIVE")
        .when(F.col("_neg") > F.col("_pos"), "NEGATIVE")
        .otherwise("MIXED")
    )
    def share(c: str):
        return F.when(F.col("_n") > 0, F.col(c) / F.col("_n")).otherwise(F.lit(0.0))

    return with_counts.select(
        *[F.col(c) for c in df.columns],
        label.alias("sentiment"),
        share("_pos").alias("score_positive"),
        share("_neg").alias("score_negative"),
    )


def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment label and scores per message."""
    return sentiment(messages(spark, data_dir, "text")).select(
        "message_id", "sentiment", "score_positive", "score_negative"
    )


def extract_entities(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``entities`` (EMAIL first, then IP_ADDRESS, each in order of occurrence)."""
    emails = entity_items("EMAIL", find_all(text, EMAIL_PATTERN))
    ips = entity_items("IP_ADDRESS", ipv4_addresses(text))
    return df.withColumn("entities", F.concat(emails, ips))


def message_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP entities per message, counted and summarised as 'Type:Text,' items."""
    ents = extract_entities(messages(spark, data_dir, "text"))
    return ents.select(
        "message_id", F.size("entities").cast("int").alias("n_entities"), entity_summary(F.col("entities")).alias("entities")
    )


def trending_terms(found: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """Per ``day``, the ``k`` terms whose share of messages rose most against the ``days`` before.

    ``found`` has a ``day`` and an array of distinct ``terms`` per message.  Shares are
    compared as whole numbers: all terms of a day have the same two totals.  Days without messages in
    the days before have no rows.
    """
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    before = lambda df: df.withColumn("day", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))))
    totals = found.groupBy("day").agg(F.count(F.lit(1)).alias("total"))
    counts = found.select("day", F.explode("terms").alias("term")).groupBy("day", "term").agg(F.count(F.lit(1)).alias("n_messages"))
    totals = totals.join(before(totals).groupBy("day").agg(F.sum("total").alias("total_before")), "day")
    number = F.datediff("day", F.lit("1970-01-01"))
    recent = Window.partitionBy("term").orderBy(number).rangeBetween(-days, -1)
    rows = counts.withColumn("n_before", F.coalesce(F.sum("n_messages").over(recent), F.lit(0))).join(totals, "day")
    rows = rows.withColumn("gain", whole("n_messages") * whole("total_before") - whole("n_before") * whole("total")).filter("gain > 0")
    top = top_k_per_group(rows, "day", [F.col("gain").desc(), F.col("term").asc()], k, "term")
    share = F.col("n_messages") / F.col("total")
    return top.select("day", "rank_no", "term", "n_messages", share.alias("share"), (share - F.col("n_before") / F.col("total_before")).alias("rise"))


def message_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day of the feed, the 10 terms whose share of messages rose most against the seven days before."""
    dated = messages(spark, data_dir, "created_at", "text").filter("created_at IS NOT NULL")
    return trending_terms(dated.select(F.to_date("created_at").alias("day"), F.array_distinct(tokens("text")).alias("terms")))


def retweet_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of retweet counts."""
    return histogram(messages(spark, data_dir, "retweet_count"), "retweet_count", bins=10)


def message_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct messages and accounts, and malformed lines."""
    parsed = parse_lines(read_table(spark, data_dir, "message_feed"))
    return parsed.agg(
        F.count_distinct(F.when(F.col("valid"), F.col("m.id"))).alias("n_messages"),
        F.count_distinct(F.when(F.col("valid"), F.col("m.user.screen_name"))).alias("n_users"),
        F.count_if(~F.col("valid")).alias("n_malformed"),
    )


EXACT_BELOW = 2000


def message_user_count_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct messages and accounts (HyperLogLog++, relative error ``rsd``).

    ``rsd`` 0.01 gives 2^14 registers, a standard error of about 0.8%, so an
    estimate is within 2% of the truth in about 98.6% of runs; more registers
    make every partial sketch (and its generated code) much larger.

    One pass builds the sketches.  Any estimate under ``EXACT_BELOW`` is
    replaced by an exact distinct count, which is cheap exactly then: a
    low-cardinality distinct collapses to a few rows per partition before the
    shuffle.
    """
    valid = parse_lines(read_table(spark, data_dir, "message_feed")).filter("valid").select(
        F.col("m.id").alias("id"), F.col("m.user.screen_name").alias("screen_name")
    )
    est = valid.agg(
        F.approx_count_distinct("id", rsd).alias("n_messages_approx"),
        F.approx_count_distinct("screen_name", rsd).alias("n_users_approx"),
    ).collect()[0]
    values = {name: est[name] for name in ("n_messages_approx", "n_users_approx")}
    small = [(name, col) for name, col in (("n_messages_approx", "id"), ("n_users_approx", "screen_name")) if est[name] < EXACT_BELOW]
    if small:
        exact = valid.agg(*[F.count_distinct(col).alias(name) for name, col in small]).collect()[0]
        values.update({name: exact[name] for name, _ in small})
    return spark.createDataFrame([(values["n_messages_approx"], values["n_users_approx"])], "n_messages_approx bigint, n_users_approx bigint")


def sentiment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count and mean positive score per (trimmed location, sentiment)."""
    msgs = messages(spark, data_dir, "text", "location")
    loc = F.trim("location")
    scored = sentiment(msgs).withColumn("location", F.when(loc != "", loc))
    return scored.groupBy("location", "sentiment").agg(
        F.count(F.lit(1)).alias("n_messages"), F.avg("score_positive").alias("avg_score_positive")
    )


def message_length_model() -> Callable[[pd.Series], pd.Series]:
    """A stand-in scorer: text length in characters; it fails on a missing text."""

    def score(texts: pd.Series) -> pd.Series:
        if texts.isna().any():
            raise ValueError("missing text")
        return texts.str.len().astype("float64")

    return score


def enrich_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a caller-supplied model over every message in batches, one result per row.

    Here the model is :func:`message_length_model`; any scorer, labeller or
    translator with the same shape plugs in.  Failed batches are retried row
    by row so one bad row does not fail its neighbours; failures fill ``error``.
    """
    msgs = messages(spark, data_dir, "text")
    return run_enrichment(msgs, message_length_model, "text", "result double", batch_size=64)


# ---------------------------------------------------------------- DuckDB statements of the results

_PARSED = """(SELECT received_at, line,
    coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') END, false) AS valid
  FROM message_feed)"""
_MESSAGES = f"""(SELECT * FROM (
  SELECT CAST(json_extract(line, '$.id') AS BIGINT) AS message_id, received_at,
         CAST(try_strptime(regexp_replace(json_extract_string(line, '$.created_at'), '^\\s*[A-Za-z]{{3}}\\s+', ''),
                           '%b %d %H:%M:%S %z %Y') AS TIMESTAMP) AS created_at,
         json_extract_string(line, '$.text') AS text, json_extract_string(line, '$.user.screen_name') AS screen_name,
         json_extract_string(line, '$.user.name') AS user_name, json_extract_string(line, '$.user.location') AS location,
         TRY_CAST(json_extract(line, '$.retweet_count') AS BIGINT) AS retweet_count,
         json_extract_string(line, '$.lang') AS lang,
         row_number() OVER (PARTITION BY CAST(json_extract(line, '$.id') AS BIGINT) ORDER BY received_at, line) AS rn
  FROM (SELECT * FROM {_PARSED} WHERE valid)) WHERE rn = 1)"""

MESSAGE_PARSE_SQL = f"""
SELECT message_id, created_at, text, screen_name, user_name, location, retweet_count, lang, received_at FROM {_MESSAGES}
"""

_TOKENS = "list_transform(regexp_extract_all(coalesce(text, ''), '[\\p{L}\\p{Nd}_]+'), lambda t: lower(t))"


def _lex(words) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


_SCORED = f"""(SELECT *, CASE WHEN p = 0 AND q = 0 THEN 'NEUTRAL' WHEN p > q THEN 'POSITIVE' WHEN q > p THEN 'NEGATIVE' ELSE 'MIXED' END AS sentiment,
     CASE WHEN n > 0 THEN p / n ELSE 0.0 END AS score_positive, CASE WHEN n > 0 THEN q / n ELSE 0.0 END AS score_negative
  FROM (SELECT *, len(tk) AS n, len(list_filter(tk, lambda t: list_contains({_lex(POSITIVE_WORDS)}, t))) AS p,
               len(list_filter(tk, lambda t: list_contains({_lex(NEGATIVE_WORDS)}, t))) AS q
        FROM (SELECT *, {_TOKENS} AS tk FROM {_MESSAGES})))"""

MESSAGE_SENTIMENT_SQL = f"SELECT message_id, sentiment, score_positive, score_negative FROM {_SCORED}"

SENTIMENT_BY_LOCATION_SQL = f"""
SELECT CASE WHEN trim(location) = '' THEN NULL ELSE trim(location) END AS location, sentiment,
       count(*) AS n_messages, avg(score_positive) AS avg_score_positive
FROM {_SCORED} GROUP BY 1, 2
"""

_IPS = """list_filter(regexp_extract_all(coalesce(text, ''), '[0-9.]+'),
   lambda r: regexp_matches(r, '^[0-9]{1,3}(\\.[0-9]{1,3}){3}$') AND list_bool_and(list_transform(string_split(r, '.'), lambda p: coalesce(TRY_CAST(p AS INTEGER) <= 255, false))))"""
_EMAILS = "regexp_extract_all(coalesce(text, ''), '[\\p{L}\\p{Nd}._%+-]+@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)+')"

MESSAGE_ENTITIES_SQL = f"""
SELECT message_id, CAST(len(e) + len(i) AS INTEGER) AS n_entities,
       array_to_string(list_transform(e, lambda x: 'EMAIL:' || x || ',') || list_transform(i, lambda x: 'IP_ADDRESS:' || x || ','), '') AS entities
FROM (SELECT message_id, {_EMAILS} AS e, {_IPS} AS i FROM {_MESSAGES})
"""

RETWEET_HISTOGRAM_SQL = f"""
WITH v AS (SELECT CAST(retweet_count AS DOUBLE) AS x FROM {_MESSAGES} WHERE retweet_count IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
      FROM b0 WHERE lo0 IS NOT NULL),
r AS (SELECT x, lo, hi, (hi - lo) / 10 AS w,
             least(greatest(CAST(floor((x - lo) * (10 / (hi - lo))) AS INTEGER) + 1, 1), 10) AS raw FROM v, b),
c AS (SELECT CASE WHEN x < lo + (raw - 1) * w THEN raw - 1 WHEN raw < 10 AND x >= lo + raw * w THEN raw + 1 ELSE raw END AS bin,
             count(*) AS n FROM r GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 10) AS lower,
       CASE WHEN g.bin = 10 THEN hi ELSE lo + g.bin * ((hi - lo) / 10) END AS upper, coalesce(c.n, 0) AS n
FROM b, (SELECT unnest(range(1, 11)) AS bin) g LEFT JOIN c ON c.bin = g.bin
"""

MESSAGE_USER_COUNT_SQL = f"""
SELECT (SELECT count(DISTINCT CAST(json_extract(line, '$.id') AS BIGINT)) FROM {_PARSED} WHERE valid) AS n_messages,
       (SELECT count(DISTINCT json_extract_string(line, '$.user.screen_name')) FROM {_PARSED} WHERE valid) AS n_users,
       (SELECT count(*) FROM {_PARSED} WHERE NOT valid OR valid IS NULL) AS n_malformed
"""

MESSAGE_TRENDING_TERMS_SQL = f"""
WITH m AS (
    SELECT CAST(created_at AS DATE) AS day, list_distinct(regexp_extract_all(lower(coalesce(text, '')), '[\\p{{L}}\\p{{Nd}}_]+')) AS terms
    FROM ({MESSAGE_PARSE_SQL.strip().rstrip(";")}) WHERE created_at IS NOT NULL
), totals AS (
    SELECT day, count(*) AS total FROM m GROUP BY day
), counts AS (
    SELECT day, term, count(*) AS n FROM (SELECT day, unnest(terms) AS term FROM m) GROUP BY ALL
), both_totals AS (
    SELECT a.day, a.total, sum(b.total) AS earlier FROM totals a JOIN totals b ON b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL
), rises AS (
    SELECT c.day, c.term, c.n, t.total, t.earlier,
           coalesce((SELECT sum(o.n) FROM counts o WHERE o.term = c.term AND o.day BETWEEN c.day - 7 AND c.day - 1), 0) AS n_earlier
    FROM counts c JOIN both_totals t ON t.day = c.day
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n * earlier - n_earlier * total DESC, term) AS INT) AS rank_no,
       term, n AS n_messages, n / total AS share, n / total - n_earlier / earlier AS rise
FROM rises WHERE n * earlier > n_earlier * total
QUALIFY rank_no <= 10
"""
