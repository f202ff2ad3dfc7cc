"""Which products are bought together, also where single orders hold very many of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Pairs of products that one task counts; more of them are spread over more tasks.
PAIRS = 1_000_000


def _pairs(orders: DataFrame, parts: int) -> DataFrame:
    """``n`` orders that hold both, for every two products of an order, in both directions; by product."""
    first = orders.select(F.explode("products").alias("product"), "products")
    both = first.select("product", F.explode("products").alias("companion")).filter("product != companion")
    return both.repartition(parts, "product").groupBy("product", "companion").agg(F.count(F.lit(1)).alias("n"))


def _with_large_orders(pairs: DataFrame, held: DataFrame, top: int) -> DataFrame:
    """Add what large orders (``held``) contribute to ``pairs``, and the companions that only they give.

    Products in the same large orders form a group.  Towards any product, all members of
    a group have the same number of large orders in common, so only the ``top + 1``
    smallest of them (one may be the product itself) can be among its best companions,
    unless a smaller order holds both as well; such pairs are in ``pairs`` already.
    """
    groups = held.groupBy("product").agg(F.sort_array(F.collect_set("order")).alias("orders"))
    of = lambda name: groups.select(F.col("product").alias(name), F.col("orders").alias(f"orders_{name}"))
    shared = F.coalesce(F.size(F.array_intersect("orders_product", "orders_companion")), F.lit(0))
    counted = pairs.join(of("product"), "product", "left").join(of("companion"), "companion", "left")
    counted = counted.select("product", "companion", (F.col("n") + F.when(F.col("orders_product").isNotNull() & F.col("orders_companion").isNotNull(), shared).otherwise(0)).alias("n"))

    smallest = Window.partitionBy("orders").orderBy("product")
    members = groups.withColumn("place", F.row_number().over(smallest)).filter(F.col("place") <= top + 1).select("orders", F.col("product").alias("companion"))
    each = groups.select("orders").distinct().withColumn("order", F.explode("orders"))
    near = each.join(each.select("order", F.col("orders").alias("others")), "order").groupBy("orders", "others").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("orders").orderBy(F.desc("n"), "companion")
    listed = near.join(members.withColumnRenamed("orders", "others"), "others").withColumn("place", F.row_number().over(best)).filter(F.col("place") <= top + 1)
    only_large = groups.join(listed.select("orders", "companion", "n"), "orders").filter("product != companion").select("product", "companion", "n")
    return counted.unionByName(only_large).groupBy("product", "companion").agg(F.max("n").alias("n"))


def bought_together(lines: DataFrame, order: str, product: str, top: int = 10, large: int = 1000) -> DataFrame:
    """The ``top`` companions of each product: those that most orders hold together with it, ties to the smaller key.

    Gives ``product``, ``rank_no``, ``companion``, ``n_together``, ``n_orders`` (orders with
    the product) and ``share``.  Lines without an order or product are left out, and repeated
    ones count once.  Pairs are listed for orders of up to ``large`` lines only; larger
    ones are worked out by groups of products, with the same result.
    """
    lines = lines.select(F.col(order).alias("order"), F.col(product).alias("product")).dropna()
    sizes = lines.groupBy("order").count()
    n_pairs = F.sum(F.when(F.col("count") <= large, F.col("count") * (F.col("count") - 1)))
    most, total = sizes.agg(F.max("count"), n_pairs).first()
    parts = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), (total or 0) // PAIRS + 1)
    if (most or 0) <= large:
        held = lines.repartition(parts, "order").groupBy("order").agg(F.collect_set("product").alias("products"))
        pairs, each = _pairs(held, parts), held.select(F.explode("products").alias("product"))
    else:
        each = lines.distinct()
        big = sizes.filter(F.col("count") > large).select("order")
        small = each.join(big, "order", "left_anti").repartition(parts, "order").groupBy("order").agg(F.collect_list("product").alias("products"))
        pairs = _with_large_orders(_pairs(small, parts), each.join(big, "order", "left_semi"), top)
    ranked = pairs.withColumn("rank_no", F.row_number().over(Window.partitionBy("product").orderBy(F.desc("n"), "companion"))).filter(F.col("rank_no") <= top)
    orders = each.groupBy("product").agg(F.count(F.lit(1)).alias("n_orders"))
    return ranked.join(orders, "product").select("product", "rank_no", "companion", F.col("n").alias("n_together"), "n_orders", (F.col("n") / F.col("n_orders")).alias("share"))
