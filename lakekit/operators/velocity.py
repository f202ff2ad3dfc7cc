"""How busy a key was shortly before each of its events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recent_activity(events: DataFrame, event: str, key: str, time: str, amount: str, span: int, period: int = 7 * 86_400) -> DataFrame:
    """(``event``, n, total, since_last): each key's earlier events in the ``span`` seconds before each of its events.

    ``n`` and ``total`` (of ``amount``) cover events from ``span`` seconds before up to,
    but not including, the same second; ``since_last`` reaches back without limit and
    is NULL for a key's first events.  ``time`` counts whole seconds.  Amounts are added
    as decimals, so that what leaves the span cancels exactly.

    Every event adds to running totals when it happens and is taken off once it is out
    of the span.  Totals run within a ``period`` of a key and are carried from period to
    period, so a key with a large share of all events is spread over many tasks.
    """
    exact = F.coalesce(F.col(amount).try_cast("decimal(38,18)"), F.lit(0).cast("decimal(38,18)"))
    happened = events.select(event, key, F.col(time).alias("at"), F.lit(1).alias("one"), exact.alias("value"), F.col(time).alias("seen"))
    left = happened.select(F.lit(None).cast(events.schema[event].dataType).alias(event), key, (F.col("at") + span).alias("at"), (-F.col("one")).alias("one"), (-F.col("value")).alias("value"), F.lit(None).cast("long").alias("seen"))
    rows = happened.unionByName(left).withColumn("part", F.floor(F.col("at") / period))

    def totals(over: Column | None) -> list[Column]:
        sums = {"n": F.sum("one"), "total": F.sum("value"), "last": F.max("seen")}
        return [(c if over is None else c.over(over)).alias(name) for name, c in sums.items()]

    before = Window.partitionBy(key, "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.select(event, key, "part", "at", "seen", *totals(before)).filter("seen IS NOT NULL")
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(key, "part").agg(*totals(None))
    carried = parts.select(F.col(key).alias("_key"), F.col("part").alias("_part"), *[f(c).over(earlier).alias(f"_{c}") for f, c in ((F.sum, "n"), (F.sum, "total"), (F.max, "last"))])
    both = inside.join(carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col("part") == F.col("_part")))
    add = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))
    return both.select(event, add("n").cast("long").alias("n"), add("total").cast("double").alias("total"), (F.col("at") - F.coalesce("last", "_last")).alias("since_last"))
