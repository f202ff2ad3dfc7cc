"""Sales reporting over the order star schema.

``sales_history_view`` is the reporting view of the sales sample: each sale
line with its order, customer and product.  ``segment_type_totals`` ranks
(customer segment, product type) pairs by whole-number revenue over it.

Join order is chosen for scale: the fact table (lineitem) meets the product
dimension first and then the order/customer pair, so lineitem-sized data is
shuffled at most twice, and only once when Spark's size-checked automatic
broadcast (``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time
by adaptive execution) can ship the dimensions.  No side is force-broadcast:
customer and part grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.operators.baskets import bought_together
from lakekit.sources import read_table


def sales_history(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, part: DataFrame) -> DataFrame:
    """Inner star join of sale lines to order, customer and product.

    Rows whose keys are missing or NULL drop out; repeated lines are kept.
    """
    lines = lineitem.select("l_orderkey", "l_partkey")
    products = part.select("p_partkey", "p_name", "p_type")
    order_cust = orders.select("o_orderkey", "o_custkey", "o_orderdate").join(
        customer.select("c_custkey", "c_name", "c_mktsegment"), F.col("o_custkey") == F.col("c_custkey")
    )
    joined = lines.join(products, F.col("l_partkey") == F.col("p_partkey")).join(
        order_cust, F.col("l_orderkey") == F.col("o_orderkey")
    )
    return joined.select(
        F.col("o_orderkey").alias("id"),
        F.col("o_custkey").alias("customerid"),
        F.to_date("o_orderdate").alias("dateorder"),
        F.col("c_name").alias("customername"),
        F.col("c_mktsegment").alias("city"),
        F.col("l_partkey").alias("productid"),
        F.col("p_name").alias("productname"),
        F.col("p_type").alias("category"),
    )


def sales_history_view(spark: SparkSession, data_dir: str, view_name: str = "sales_history") -> DataFrame:
    """The star view, also registered as a replaceable temporary view."""
    view = sales_history(
        read_table(spark, data_dir, "lineitem"),
        read_table(spark, data_dir, "orders"),
        read_table(spark, data_dir, "customer"),
        read_table(spark, data_dir, "part"),
    )
    view.createOrReplaceTempView(view_name)
    return view


def ranked_totals(df: DataFrame, keys: list[str], amount: str, rounding: str = "half_up") -> DataFrame:
    """Round each amount to a whole number, then count and sum per key.

    ``rounding`` is ``"half_up"`` (halves away from zero) or ``"truncate"``.
    Ordered by total descending (NULL totals last), then the keys ascending.
    """
    if rounding == "half_up":
        whole = F.round(F.col(amount), 0).cast("bigint")
    elif rounding == "truncate":
        whole = F.col(amount).cast("bigint")
    else:
        raise ValueError(f"unknown rounding {rounding!r}")
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(whole).cast("bigint").alias("total"))
    return agg.orderBy(F.col("total").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])


def segment_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and whole-number revenue per (customer segment, product type)."""
    lineitem = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice")
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_type")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    customer = read_table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment")
    order_seg = orders.join(customer, F.col("o_custkey") == F.col("c_custkey")).select("o_orderkey", "c_mktsegment")
    facts = lineitem.join(part, F.col("l_partkey") == F.col("p_partkey")).join(
        order_seg, F.col("l_orderkey") == F.col("o_orderkey")
    )
    return ranked_totals(facts, ["c_mktsegment", "p_type"], "l_extendedprice")


def cohort_retention(orders: DataFrame, customer: str, at: str, amount: str) -> DataFrame:
    """Per month of a first order and month since then: how many of these customers ordered, how often and for how much.

    Orders are summed up per customer and month first, so a customer with many
    orders adds no more than one row per month to what is ordered by time.
    Orders without a customer or date are left out.
    """
    month = F.trunc(F.to_date(at), "month")
    active = orders.filter(F.col(customer).isNotNull() & F.col(at).isNotNull()).groupBy(customer, month.alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("sum"))
    first = active.withColumn("cohort", F.min("month").over(Window.partitionBy(customer)))
    apart = F.round(F.months_between("month", "cohort")).cast("int")
    months = first.groupBy("cohort", apart.alias("month_no")).agg(F.count(F.lit(1)).alias("n_customers"), F.sum("n").alias("n_orders"), F.sum("sum").alias("revenue"))
    # All of a cohort's customers ordered in its first month.
    size = F.max("n_customers").over(Window.partitionBy("cohort"))
    return months.select("cohort", "month_no", size.alias("cohort_size"), "n_customers", (F.col("n_customers") / size).alias("retention"), "n_orders", "revenue")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month, and for how much."""
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_orderdate", "o_totalprice")
    return cohort_retention(orders, "o_custkey", "o_orderdate", "o_totalprice")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations: for each product, the 10 others most often bought in the same order."""
    return bought_together(read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey")


SALES_HISTORY_VIEW_SQL = """
SELECT o.o_orderkey AS id, o.o_custkey AS customerid, CAST(o.o_orderdate AS DATE) AS dateorder,
       c.c_name AS customername, c.c_mktsegment AS city, l.l_partkey AS productid,
       p.p_name AS productname, p.p_type AS category
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN part p ON l.l_partkey = p.p_partkey
"""

SEGMENT_TYPE_TOTALS_SQL = """
SELECT c.c_mktsegment AS c_mktsegment, p.p_type AS p_type, count(*) AS n,
       CAST(sum(CAST(round(l.l_extendedprice) AS BIGINT)) AS BIGINT) AS total
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY 1, 2
ORDER BY total DESC NULLS LAST, c_mktsegment ASC NULLS FIRST, p_type ASC NULLS FIRST
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (
    SELECT o_custkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, o_totalprice,
           CAST(date_trunc('month', min(o_orderdate) OVER (PARTITION BY o_custkey)) AS DATE) AS cohort
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT o_custkey) AS cohort_size FROM o GROUP BY cohort
)
SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS month_no, cohort_size,
       count(DISTINCT o_custkey) AS n_customers, count(DISTINCT o_custkey) / cohort_size AS retention,
       count(*) AS n_orders, sum(o_totalprice) AS revenue
FROM o JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL),
pairs AS (SELECT a.p AS product, b.p AS companion, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY n DESC, companion) AS rank_no FROM pairs),
orders_of AS (SELECT p AS product, count(*) AS n_orders FROM held GROUP BY p)
SELECT product, CAST(rank_no AS INT) AS rank_no, companion, n AS n_together, n_orders, n / n_orders AS share
FROM ranked JOIN orders_of USING (product) WHERE rank_no <= 10
"""
