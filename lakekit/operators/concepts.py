"""Phrase-to-concept linking by token n-grams.

Every phrase of a caller-supplied dictionary is tokenised the same way as
the documents.  Each document yields its n-grams of all phrase lengths
present (as one joined key per start position and length) and these are
equi-joined to the dictionary.  The dictionary is broadcast when its row
count is under ``BROADCAST_ROWS`` (checked, not assumed); a larger one is
joined with a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.text import ALNUM_PATTERN, tokens

BROADCAST_ROWS = 100_000


def concept_dictionary(spark: SparkSession, entries: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """(phrase, category, code) rows as a DataFrame."""
    return spark.createDataFrame(list(entries), "phrase string, category string, code string")


def code_concepts(docs: DataFrame, key: str, text: str, dictionary: DataFrame, pattern: str = ALNUM_PATTERN) -> DataFrame:
    """One row per dictionary phrase found in a document: key, start (0-based token), phrase, category, code."""
    d = dictionary.select(
        "phrase", "category", "code", F.array_join(tokens("phrase", pattern), " ").alias("gram"), F.size(tokens("phrase", pattern)).alias("n")
    ).filter(F.col("n") > 0)
    lengths = sorted(r[0] for r in d.select("n").distinct().collect())
    small = d.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    d_join = F.broadcast(d) if small else d
    if not lengths:
        return docs.sparkSession.createDataFrame([], f"{key} string, start int, phrase string, category string, code string")
    toks = docs.select(F.col(key), tokens(text, pattern).alias("toks"))
    places = F.transform("toks", lambda _, i: F.transform(F.array(*map(F.lit, lengths)), lambda n: F.struct(i.alias("start"), n.alias("n"))))
    inside = F.filter(F.flatten(places), lambda p: p["start"] + p["n"] <= F.size("toks"))
    grams = toks.select(F.col(key), "toks", F.explode(inside).alias("g")).select(
        F.col(key), "g.start", "g.n", F.array_join(F.slice("toks", F.col("g.start") + 1, F.col("g.n")), " ").alias("gram")
    )
    return grams.join(d_join, ["gram", "n"]).select(F.col(key), F.col("start").cast("int"), "phrase", "category", "code")
