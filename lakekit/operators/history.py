"""What a change feed did over time: the versions of every record, and the effect of every drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for the day of changes without a time; lower than any day.
NO_DAY = -(1 << 31)


def record_versions(changes: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_delete: Column) -> DataFrame:
    """Every version of every record, with the period in which it held.

    ``order_by`` starts with the time of a change and ends with its id; rows that repeat an id count once.  Adds
    ``version_no`` (from 1), ``valid_from``, ``valid_to`` (the time of the record's
    next change) and ``is_current`` (there is none).  A delete ends a version and
    has no row of its own.

    A record's changes are ordered within each day; only each day's first change and
    number of versions are then put in order over all days, so a record that holds a
    large share of the feed is not sorted by one task.
    """
    time, identity = order_by[0], order_by[-1]
    rows = changes.withColumn("_day", F.coalesce(F.unix_date(F.to_date(time)), F.lit(NO_DAY))).withColumn("_version", (~F.coalesce(is_delete, F.lit(False))).cast("long"))
    day = [*keys, "_day"]
    order = [F.col(c).asc_nulls_first() for c in order_by]
    within = Window.partitionBy(*day).orderBy(*order)
    # Copies of a change are neighbours; the last one stays, so that what follows it is another change.
    rows = rows.withColumn("_next", F.lead(F.struct(F.col(identity).alias("id"), F.col(time).alias("time"))).over(within))
    rows = rows.withColumn("_last", ~F.col("_next.id").eqNullSafe(F.col(identity)) | F.col("_next").isNull())
    rows = rows.withColumn("_number", F.sum(F.when(F.col("_last"), F.col("_version")).otherwise(0)).over(within)).filter("_last")

    first = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]))
    days = rows.groupBy(*day).agg(F.sum("_version").alias("_n"), first.alias("_first"))
    over_days = Window.partitionBy(*keys).orderBy("_day")
    earlier = F.coalesce(F.sum("_n").over(over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select(*day, earlier.alias("_earlier"), F.lead("_first").over(over_days).alias("_later"))

    return rows.join(days, day).filter("_version = 1").select(
        *changes.columns,
        (F.col("_earlier") + F.col("_number")).cast("int").alias("version_no"),
        F.col(time).alias("valid_from"),
        F.when(F.col("_next").isNotNull(), F.col("_next.time")).otherwise(F.col("_later._o0")).alias("valid_to"),
        (F.col("_next").isNull() & F.col("_later").isNull()).alias("is_current"),
    )


def drop_effects(changes: DataFrame, table: str, key: str, drop: str, order_by: Sequence[str], is_delete: Column) -> DataFrame:
    """Per (``table``, ``drop``): changes, records inserted, updated, deleted and left as they were, and live records.

    A record's winner after a drop is its greatest change by ``order_by`` so far.  Each
    record's changes are first reduced to one winner per drop, so that the running
    winner passes over drops and not over changes.  Changes that repeat the last field
    of ``order_by`` count once.
    """
    candidate = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], (~F.coalesce(is_delete, F.lit(False))).alias("live"))
    per_drop = changes.groupBy(table, key, drop).agg(F.max(candidate).alias("best"), F.count_distinct(order_by[-1]).alias("n"))
    so_far = Window.partitionBy(table, key).orderBy(drop)
    states = per_drop.select(
        table,
        drop,
        "n",
        F.max("best").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("best").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
    )
    was, is_now = F.coalesce(F.col("before.live"), F.lit(False)), F.col("after.live")
    inserted, deleted, updated = is_now & ~was, was & ~is_now, was & is_now & (F.col("before") != F.col("after"))
    counts = states.groupBy(table, drop).agg(
        F.sum("n").alias("n_changes"),
        F.count_if(inserted).alias("inserted"),
        F.count_if(updated).alias("updated"),
        F.count_if(deleted).alias("deleted"),
        F.count_if(~(inserted | updated | deleted)).alias("unaffected"),
    )
    return counts.withColumn("n_live", F.sum(F.col("inserted") - F.col("deleted")).over(Window.partitionBy(table).orderBy(drop)))


def field_changes(changes: DataFrame, keys: Sequence[str], order_by: Sequence[str], fields: str) -> DataFrame:
    """One row per change and field whose value differs from the record's previous change.

    ``fields`` is a column with a map of texts, empty for a delete; ``order_by`` starts with the time of a change.
    Adds ``field``, ``old_value`` and ``new_value``, NULL where the field is absent.
    As for versions, changes are ordered within each day, and only the last state of
    each day is put in order over all days.  Both read the same shuffle, so ``fields`` is worked out once.
    """
    day = [*keys, "_day"]
    rows = changes.withColumn("_day", F.coalesce(F.unix_date(F.to_date(order_by[0])), F.lit(NO_DAY))).repartition(*day)
    within = Window.partitionBy(*day).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    rows = rows.withColumn("_previous", F.lag(fields).over(within))
    days = rows.groupBy(*day).agg(F.max_by(fields, F.struct(*order_by)).alias("_last"))
    days = days.select(*day, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")).alias("_yesterday"))

    nothing = F.create_map().cast("map<string,string>")
    old, new = F.coalesce("_previous", "_yesterday", nothing), F.col(fields)
    names = F.array_union(F.map_keys(old), F.map_keys(new))
    pairs = F.transform(names, lambda n: F.struct(n.alias("field"), F.try_element_at(old, n).alias("old_value"), F.try_element_at(new, n).alias("new_value")))
    different = F.filter(pairs, lambda p: ~p.old_value.eqNullSafe(p.new_value))
    kept = [c for c in changes.columns if c != fields]
    return rows.join(days, day).select(*kept, F.inline(different))


def live_by_day(changes: DataFrame, table: str, key: str, order_by: Sequence[str], is_delete: Column, status: str, amount: str) -> DataFrame:
    """Live records and their total ``amount`` per ``table``, ``day`` and ``status`` at the end of every day.

    The days are those on which anything changed.  ``amount`` is a decimal, so that
    totals stay exact.  A record counts from the day of its winning change to the
    day before the next one; changes without a time count from the first day.
    Only the arrivals and departures of each day are added up, so a record
    is not repeated for every day on which nothing happens to it.
    """
    day = F.to_date(order_by[0])
    days = changes.select(day.alias("day")).filter("day IS NOT NULL").distinct()
    winner = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], (~F.coalesce(is_delete, F.lit(False))).alias("live"), F.col(status).alias("status"), F.col(amount).alias("amount"))
    # A change of a later day always wins over those before, so each day's winner holds at its end.
    per_day = changes.groupBy(table, key, day.alias("_day")).agg(F.max(winner).alias("w"))
    until = F.lead("_day").over(Window.partitionBy(table, key).orderBy(F.col("_day").asc_nulls_first()))
    states = per_day.select(table, "_day", until.alias("_until"), "w.live", "w.status", "w.amount").filter("live")

    first, last = days.agg(F.min("day")).scalar(), days.agg(F.max("day")).scalar()
    one, has = F.lit(1).cast("long"), F.col("amount").isNotNull().cast("long")
    came = F.struct(F.coalesce("_day", first).alias("day"), one.alias("n"), has.alias("amounts"), F.col("amount").alias("sum"))
    went = F.struct(F.col("_until").alias("day"), (-one).alias("n"), (-has).alias("amounts"), (-F.col("amount")).alias("sum"))
    moves = states.select(table, "status", F.inline(F.array(came, went))).filter("day IS NOT NULL")
    per_status = moves.groupBy(table, "status", "day").agg(F.sum("n").alias("n"), F.sum("amounts").alias("amounts"), F.coalesce(F.sum("sum"), F.lit(0)).alias("sum"))

    over = Window.partitionBy(table, "status").orderBy("day")
    running = per_status.select(table, "status", "day", F.lead("day").over(over).alias("next"), *[F.sum(c).over(over).alias(c) for c in ("n", "amounts", "sum")])
    spans = running.filter("n > 0").withColumn("day", F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), last))))
    return spans.join(days, "day").select(table, "day", "status", F.col("n").alias("n_records"), F.when(F.col("amounts") > 0, F.col("sum").cast("double")).alias("total_amount"))
