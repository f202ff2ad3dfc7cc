"""How far the distribution of a value has moved between periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distribution_drift(values: DataFrame, baseline: Column) -> DataFrame:
    """Greatest gap between the cumulative shares of each period and of the ``baseline`` period.

    ``values`` has ``feature``, ``period`` (long) and ``value`` (double); NULL and NaN values
    are missing.  Returns ``(feature, period, n_baseline, n_period, drift)`` for every
    later period; ``drift`` is NULL when either side has no values.

    Between two values of a period only the baseline's share moves, and only upwards, so the
    greatest gap lies at one of the period's values or just before it.  Values
    are counted first, then ranked within narrow ranges; the counts of whole ranges
    give what lies below, so no task has to sort all values of a feature.
    """
    value = F.when(~F.isnan("value"), F.col("value"))
    # Grows with the value: each range spans about one per cent.
    size = F.floor(F.least(F.log1p(F.abs("value")) * 100, F.lit(1e6)))
    part = F.coalesce(F.when(F.col("value") < 0, -size).otherwise(size), F.lit(0))
    counts = values.groupBy("feature", "period", value.alias("value")).agg(F.count(value).alias("n"))
    counts = counts.withColumn("part", part).withColumn("base", F.when(F.col("period") == baseline, F.col("n")).otherwise(0))

    ranges = counts.groupBy("feature", "part", "period").agg(F.sum("n").alias("n"), F.sum("base").alias("base"))
    lower = Window.partitionBy("feature").orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    own_lower = Window.partitionBy("feature", "period").orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    below = ranges.select(
        "feature",
        "part",
        "period",
        F.coalesce(F.sum("base").over(lower), F.lit(0)).alias("base_below"),
        F.coalesce(F.sum("n").over(own_lower), F.lit(0)).alias("own_below"),
        F.sum("base").over(Window.partitionBy("feature")).alias("n_baseline"),
        F.sum("n").over(Window.partitionBy("feature", "period")).alias("n_period"),
    )

    up_to = Window.partitionBy("feature", "part").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own_up_to = Window.partitionBy("feature", "part", "period").orderBy("value")
    ranked = counts.select(
        "feature",
        "part",
        "period",
        "n",
        F.sum("base").over(up_to).alias("base_up_to"),
        F.sum("base").over(Window.partitionBy("feature", "part", "value")).alias("base_here"),
        F.sum("n").over(own_up_to).alias("own_up_to"),
    ).filter(F.col("period") > baseline)

    base, own = F.col("base_below") + F.col("base_up_to"), F.col("own_below") + F.col("own_up_to")
    gap = lambda b, o: F.abs(F.try_divide(b, F.col("n_baseline")) - F.try_divide(o, F.col("n_period")))
    widest = F.greatest(gap(base, own), gap(base - F.col("base_here"), own - F.col("n")))
    return ranked.join(below, ["feature", "part", "period"]).groupBy("feature", "period", "n_baseline", "n_period").agg(F.max(widest).alias("drift"))
