"""Text-quality rules judged per document and per host.

A document fails on its own when it is very short or mostly repeats itself.  A
host fails when so many of its documents break a rule that the rest are not
worth keeping either; its rules also cover symbols and repeated lines, which a
single document may well have.  Small hosts say little about themselves, so their failure
rates are shrunk towards the corpus rate by a beta prior fitted to all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.stages import written
from lakekit.sources.tables import read_table

WINDOW = 5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the windows' hashes in text order."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def repeats(ordered: Column) -> Column:
        hash_at = lambda i: F.get(ordered, i)["h"]
        same = F.filter(ordered, lambda x, i: x["h"].eqNullSafe(hash_at(i - 1)) | x["h"].eqNullSafe(hash_at(i + 1)))
        return _let(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(_let(ordered, repeats))


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """Per document: its words, their characters, symbols, repeated lines and repeated words.

    A NULL text counts as empty.  Only the three named columns are read, so other
    columns of ``docs`` may have any name; rows that repeat an id stay separate.
    """
    return _counts_and_lines(docs, id_column, text_column, host_column).drop("n_lines")


def _counts_and_lines(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """``text_counts`` and the number of lines that are not blank."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    return (
        docs.select(F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), text.alias("text"))
        .withColumn("words", F.array_remove(F.split("text", "[ \\t-\\r]+"), ""))
        .select(
            "doc_id",
            "host",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"),
            _let(
                F.transform("words", lambda w: F.xxhash64(w)),
                lambda h: F.when(
                    F.size(h) >= WINDOW,
                    F.transform(F.slice(h, 1, F.size(h) - (WINDOW - 1)), lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, WINDOW)))),
                ).otherwise(F.array().cast("array<bigint>")),
            ).alias("windows"),
        )
        .select(
            *("doc_id", "host", "n_words", "word_chars", "n_symbols"),
            F.col("lines.repeated").alias("n_dup_lines"),
            _let(F.col("windows"), _repeated_words).alias("n_repeat_words"),
            F.col("lines.n").alias("n_lines"),
        )
    )


def host_verdicts(counts: DataFrame, rules: dict[str, Column], max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, shrunk failure rate of each rule, and ``host_kept``.

    ``rules`` maps a name to a condition that is true for a failing row.  The beta
    prior of a rule has the mean and the between-host variance of its failure
    rates; hosts that differ no more than chance would are all given the mean.
    """
    hosts = counts.groupBy("host").agg(F.count("*").alias("n"), *(F.sum(F.when(rule, 1).otherwise(0)).alias(name) for name, rule in rules.items()))
    total = F.sum("n")
    moments = hosts.agg(
        total.alias("n"),
        F.sum(1 / F.col("n")).alias("inverse"),
        F.count("*").alias("hosts"),
        *(F.sum(name).alias(name) for name in rules),
        *(F.sum(F.col(name) * F.col(name) / F.col("n")).alias(f"{name}_squares") for name in rules),
    ).first()
    kept = F.lit(True)
    for name in rules:
        documents = moments["n"] or 1
        mean = (moments[name] or 0) / documents
        spread = max(0.0, (moments[f"{name}_squares"] or 0) / documents - mean * mean)
        noise = mean * (1 - mean) * moments["hosts"] / documents
        between = spread - noise
        weight = (mean * (1 - mean) - spread) / between if between > 0 else float(documents)
        weight = min(max(weight, 1.0), float(documents))
        rate = (F.col(name) + mean * weight) / (F.col("n") + weight)
        hosts = hosts.withColumn(f"{name}_rate", rate)
        kept = kept & (F.col(f"{name}_rate") <= max_rate)
    return hosts.select("host", F.col("n").alias("host_docs"), *(f"{name}_rate" for name in rules), kept.alias("host_kept"))


def judge_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_rate: float = 0.5,
    max_symbol_percent: int = 30,
    max_dup_line_percent: int = 30,
) -> DataFrame:
    """Every document's counts, whether it fails by itself, and whether it is kept.

    A document is kept when it passes the rules and its host does.  Symbols (per
    100 words) and repeated lines (per 100 lines) count against the host only.
    Documents without a host form one group of their own.  An empty table gives no
    rows.
    """
    few = F.col("n_words") < min_words
    repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    symbols = 100 * F.col("n_symbols") > max_symbol_percent * F.col("n_words")
    dup_lines = 100 * F.col("n_dup_lines") > max_dup_line_percent * F.col("n_lines")
    counts = written(_counts_and_lines(docs, id_column, text_column, host_column), "host-rules")
    hosts = host_verdicts(counts, {"few_words": few, "repeats": repeats, "symbols": symbols, "dup_lines": dup_lines}, max_rate)
    failed = few | repeats
    return (
        counts.alias("d")
        .join(hosts.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("host_kept")).alias("kept"), "d.host")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the keep decision of every row of ``documents``."""
    return judge_documents(read_table(spark, data_dir, "documents"))
