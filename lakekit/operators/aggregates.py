"""Reusable aggregates: per-flag totals, column summaries, null audits,
equal-width histograms and confusion matrices.

Each is a single global or grouped aggregate followed by an ``unpivot`` /
``stack`` of a handful of values, so the data is scanned once and only a few
numbers leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.numbers import exact_mean


def stack_columns(names: Sequence[str], exprs: Sequence[str], label: str, out_cols: Sequence[str]) -> str:
    parts = ", ".join(f"'{n}', {', '.join(e)}" for n, e in zip(names, exprs))
    return f"stack({len(names)}, {parts}) AS ({label}, {', '.join(out_cols)})"


def topic_totals(
    df: DataFrame, flags: Sequence[str], measures: Sequence[str], weight: Column | None = None, flag_value: str = "1"
) -> DataFrame:
    """One row per flag: sums of the measures over rows whose flag equals ``flag_value``.

    Flags may overlap (a row counts for each of its flags).  A flag with no
    matching row gives NULL sums.  ``weight`` multiplies each row's measures
    (the row's multiplicity, when rows were pre-aggregated).  All flags are
    totalled in one pass.
    """
    w = weight if weight is not None else F.lit(1)
    aggs = []
    for f in flags:
        for m in measures:
            aggs.append(F.sum(F.when(F.col(f) == F.lit(flag_value), F.col(m) * w)).cast("double").alias(f"{f}__{m}"))
    wide = df.agg(*aggs)
    exprs = [[f"`{f}__{m}`" for m in measures] for f in flags]
    return wide.selectExpr(stack_columns(list(flags), exprs, "topic", list(measures)))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per column, as typed values (one pass).

    The mean comes from an exact decimal sum where decimals hold the values, so
    it does not depend on partitioning.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            exact_mean(F.col(c)).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    exprs = [[f"`{c}__{s}`" for s in ("count", "mean", "stddev", "min", "max")] for c in cols]
    return wide.selectExpr(stack_columns(list(cols), exprs, "column_name", ["count", "mean", "stddev", "min", "max"]))


def missing(c: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_missing(field: T.StructField) -> Column:
    return missing(F.col(field.name), field.dataType)


def filled(c: Column, dtype: T.DataType, value: int = 0) -> Column:
    """``c`` with NULL (and NaN) replaced: numbers by ``value``, text by its text form."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(value).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.NumericType):
        return F.coalesce(c, F.lit(value).cast(dtype))
    if isinstance(dtype, T.StringType):
        return F.coalesce(c, F.lit(str(value)))
    return c


def null_audit(df: DataFrame) -> DataFrame:
    """Missing cells per column: (column_name, null_count), one pass."""
    aggs = [F.count_if(is_missing(f)).alias(f.name) for f in df.schema.fields]
    wide = df.agg(*aggs)
    exprs = [[f"`{f.name}`"] for f in df.schema.fields]
    return wide.selectExpr(stack_columns([f.name for f in df.schema.fields], exprs, "column_name", ["null_count"]))


def fill_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Fill every column: numbers (NaN included) with ``value``, text with its text form."""
    return df.select(*[filled(F.col(f.name), f.dataType, value).alias(f.name) for f in df.schema.fields])


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram from min to max; the last bin also holds the maximum.

    When min equals max the range is widened by 0.5 on each side.  Every bin
    is returned, empty ones with n = 0; no rows when there are no values.
    The bounds are one global aggregate (two numbers); the counts a second
    pass grouped by bin number.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).collect()[0]
    schema = "bin int, lower double, upper double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col("x")

    def lower(b):
        return F.lit(lo) + (b - 1).cast("double") * F.lit(width)

    def upper(b):
        return F.lit(lo) + b.cast("double") * F.lit(width)

    # Scale by bins / (hi - lo) (no division by an inexact width), then step
    # one bin if floating point put x outside the reported [lower, upper).
    raw = F.least(F.greatest(F.floor((x - F.lit(lo)) * F.lit(bins / (hi - lo))).cast("int") + 1, F.lit(1)), F.lit(bins))
    fixed = F.when(x < lower(raw), raw - 1).when((raw < bins) & (x >= upper(raw)), raw + 1).otherwise(raw)
    binned = values.select(fixed.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = [(b, lo + (b - 1) * width, hi if b == bins else lo + b * width) for b in range(1, bins + 1)]
    frame = spark.createDataFrame(edges, "bin int, lower double, upper double")
    return frame.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """TN, FP, FN, TP with counts and shares of all rows; all four cells always present."""
    a, p = F.col(label), F.col(prediction)
    wide = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if((a == 0) & (p == 0)).alias("TN"),
        F.count_if((a == 0) & (p == 1)).alias("FP"),
        F.count_if((a == 1) & (p == 0)).alias("FN"),
        F.count_if((a == 1) & (p == 1)).alias("TP"),
    )
    long = wide.selectExpr(
        "total", "stack(4, 'TN', 0, 0, TN, 'FP', 0, 1, FP, 'FN', 1, 0, FN, 'TP', 1, 1, TP) AS (cell, actual, predicted, n)"
    )
    share = F.when(F.col("total") > 0, F.col("n") / F.col("total"))
    return long.select(
        "cell",
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.col("n").cast("bigint"),
        share.alias("share"),
    )


def format_share(share: Column) -> Column:
    """Share as a percentage with two decimals, halves rounded up, then '%' ('12.34%')."""
    pct = F.round((share * 100).cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return F.concat(pct.cast("string"), F.lit("%"))
