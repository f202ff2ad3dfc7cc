"""Sample-data generators, sized from the given tables.

Every value is a hash draw on the row's key and the seed, so the same
parameters give the same rows on any partitioning; rows are generated by
``spark.range`` across the cluster, never on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.numbers import key_draw, key_draw_sql, uniform_int
from lakekit.session import work_dir
from lakekit.sinks.keyvalue import FileKeyValueTable, to_items, write_keyed_batches
from lakekit.sources import read_table

# Sizes of the full sales sample: orders, customers, products.
SALES_ORDERS = 1_572_864
SALES_CUSTOMERS = 2_048
SALES_PRODUCTS = 128


def _range(spark: SparkSession, n: int) -> DataFrame:
    """Keys 1..n spread over the cluster."""
    return spark.range(1, n + 1)


def generate_sales_tables(spark: SparkSession, scale: float, seed: int = 42) -> dict[str, DataFrame]:
    """customers, products and orders of the sales sample at ``scale``.

    Orders: 12 x max(1, round(orders / 12)) rows, foreign keys drawn from
    0..99 and 0..999 (so 0 and keys above the dimension sizes are orphans),
    dates spread evenly over the 12 month-starts of 2020.
    """
    n_orders = 12 * max(1, round(SALES_ORDERS * scale / 12))
    n_customers = max(1, round(SALES_CUSTOMERS * scale))
    n_products = max(1, round(SALES_PRODUCTS * scale))
    customers = _range(spark, n_customers).select(
        F.col("id"),
        F.concat(F.lit("name "), uniform_int("id", f"{seed}:customer_name", 0, 100).cast("string")).alias("customername"),
        F.concat(F.lit("city "), uniform_int("id", f"{seed}:customer_city", 0, 100).cast("string")).alias("city"),
    )
    products = _range(spark, n_products).select(
        F.col("id"),
        F.concat(F.lit("product "), uniform_int("id", f"{seed}:product_name", 0, 100).cast("string")).alias("productname"),
        F.concat(F.lit("category "), uniform_int("id", f"{seed}:product_category", 0, 10).cast("string")).alias("category"),
    )
    orders = _range(spark, n_orders).select(
        F.col("id"),
        uniform_int("id", f"{seed}:productid", 0, 100).alias("productid"),
        uniform_int("id", f"{seed}:customerid", 0, 1000).alias("customerid"),
        F.make_date(F.lit(2020), ((F.col("id") - 1) % 12 + 1).cast("int"), F.lit(1)).alias("dateorder"),
    )
    return {"customers": customers, "products": products, "orders": orders}


def generate_sales(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Sales sample sized from the orders table; customers and products are written, orders returned."""
    scale = read_table(spark, data_dir, "orders").count() / SALES_ORDERS
    tables = generate_sales_tables(spark, scale, seed)
    root = work_dir(spark, "generated_sales")
    tables["customers"].write.parquet(f"{root}/customers")
    tables["products"].write.parquet(f"{root}/products")
    return tables["orders"]


def generated_sales_history(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The sales reporting view over freshly generated sample tables.

    Orders are inner-joined to the generated customers and products, so
    orders whose drawn keys have no customer or product (key 0, keys above
    the dimension sizes) drop out, as the sample's view does.
    """
    scale = read_table(spark, data_dir, "orders").count() / SALES_ORDERS
    t = generate_sales_tables(spark, scale, seed)
    customers = t["customers"].withColumnRenamed("id", "c_id")
    products = t["products"].withColumnRenamed("id", "p_id")
    joined = t["orders"].join(customers, F.col("customerid") == F.col("c_id")).join(products, F.col("productid") == F.col("p_id"))
    return joined.select(
        "id", "customerid", "dateorder", "customername", "city", "productid", "productname", "category"
    )


def generate_transactions_table(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """n rows: tx_id in [1000, 99999) (not unique), a 2024 date with month 1-11 and day 1-27,
    amount in [100, 9999)."""
    return _range(spark, n).select(
        uniform_int("id", f"{seed}:tx_id", 1000, 99999).alias("tx_id"),
        F.make_date(F.lit(2024), uniform_int("id", f"{seed}:month", 1, 12), uniform_int("id", f"{seed}:day", 1, 28)).alias("tx_date"),
        (F.lit(100.0) + key_draw("id", f"{seed}:amount") * F.lit(9899.0)).alias("amount"),
    )


def generate_transactions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A transactions sample as long as card_tx."""
    n = read_table(spark, data_dir, "card_tx").count()
    return generate_transactions_table(spark, n, seed)


def _indexed(values: DataFrame, col: str) -> DataFrame:
    """Distinct values with a dense 0-based index in sorted order (distributed; no driver collect)."""
    ordered = values.select(col).distinct().orderBy(col)
    indexed = ordered.rdd.zipWithIndex().map(lambda p: (p[0][0], p[1]))
    return values.sparkSession.createDataFrame(indexed, f"{col} string, idx bigint")


def uuid_text(key: str, seed) -> Column:
    """36-character lower-case hex id (8-4-4-4-12) from a hash of seed and key."""
    h = F.md5(F.concat(F.lit(f"{seed}:uuid:"), F.col(key).cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def generate_people_table(spark: SparkSession, names: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """n people with names sampled from the passengers' names.

    First names: the last blank-separated word of each name; last names:
    the trimmed text before the first comma.  Birth dates: even year
    1900-1998, odd month 1-11, odd day 1-27, as unpadded 'y/m/d' text.
    """
    first = names.select(F.regexp_extract("name", r"(\S+)\s*$", 1).alias("v")).filter(F.col("v") != "")
    last = names.filter(F.col("name").contains(",")).select(F.trim(F.substring_index("name", ",", 1)).alias("v")).filter(F.col("v") != "")
    first_ix = _indexed(first, "v")
    last_ix = _indexed(last, "v")
    n_first = first_ix.count()
    n_last = last_ix.count()
    if n_first == 0 or n_last == 0:
        return spark.createDataFrame([], "uuid string, name string, lastname string, birthdate string")
    people = _range(spark, n).select(
        "id",
        F.floor(key_draw("id", f"{seed}:first") * F.lit(n_first)).alias("fi"),
        F.floor(key_draw("id", f"{seed}:last") * F.lit(n_last)).alias("li"),
    )
    year = F.lit(1900) + F.lit(2) * uniform_int("id", f"{seed}:year", 0, 50)
    month = F.lit(1) + F.lit(2) * uniform_int("id", f"{seed}:month", 0, 6)
    day = F.lit(1) + F.lit(2) * uniform_int("id", f"{seed}:day", 0, 14)
    joined = people.join(first_ix.withColumnRenamed("v", "name").withColumnRenamed("idx", "fi"), "fi").join(
        last_ix.withColumnRenamed("v", "lastname").withColumnRenamed("idx", "li"), "li"
    )
    return joined.select(
        uuid_text("id", seed).alias("uuid"),
        "name",
        "lastname",
        F.concat_ws("/", year.cast("string"), month.cast("string"), day.cast("string")).alias("birthdate"),
    )


def generate_people(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """People records from the passengers' names, also loaded into a key-value target in batches of 20."""
    passengers = read_table(spark, data_dir, "passengers").select("name")
    n = passengers.count()
    people = generate_people_table(spark, passengers, n, seed)
    table = FileKeyValueTable(work_dir(spark, "people_items"))
    table.truncate()
    write_keyed_batches(to_items(people, "uuid"), table.writer(), batch_size=20)
    return people


def _uniform_sql(key: str, seed: str, lo: int, hi: int) -> str:
    return f"CAST({lo} + floor({key_draw_sql(key, seed)} * {hi - lo}) AS INTEGER)"


def generate_sales_sql(seed: int = 42) -> str:
    return f"""
WITH n AS (SELECT 12 * greatest(1, CAST(round(count(*) / 12) AS BIGINT)) AS n FROM orders)
SELECT id, {_uniform_sql('id', f'{seed}:productid', 0, 100)} AS productid,
       {_uniform_sql('id', f'{seed}:customerid', 0, 1000)} AS customerid,
       make_date(2020, CAST((id - 1) % 12 + 1 AS INTEGER), 1) AS dateorder
FROM n, range(1, n.n + 1) t(id)
"""


def generate_transactions_sql(seed: int = 42) -> str:
    return f"""
SELECT {_uniform_sql('id', f'{seed}:tx_id', 1000, 99999)} AS tx_id,
       make_date(2024, {_uniform_sql('id', f'{seed}:month', 1, 12)}, {_uniform_sql('id', f'{seed}:day', 1, 28)}) AS tx_date,
       100.0 + {key_draw_sql('id', f'{seed}:amount')} * 9899.0 AS amount
FROM (SELECT count(*) AS n FROM card_tx), range(1, n + 1) t(id)
"""


def generate_people_sql(seed: int = 42) -> str:
    uuid_hex = f"md5('{seed}:uuid:' || CAST(id AS VARCHAR))"
    return f"""
WITH f AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS idx FROM (SELECT DISTINCT regexp_extract(name, '(\\S+)\\s*$', 1) AS v FROM passengers) WHERE v <> ''),
l AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS idx FROM (SELECT DISTINCT trim(split_part(name, ',', 1)) AS v FROM passengers WHERE contains(name, ',')) WHERE v <> ''),
p AS (SELECT id, CAST(floor({key_draw_sql('id', f'{seed}:first')} * (SELECT count(*) FROM f)) AS BIGINT) AS fi,
             CAST(floor({key_draw_sql('id', f'{seed}:last')} * (SELECT count(*) FROM l)) AS BIGINT) AS li
      FROM range(1, (SELECT count(*) FROM passengers) + 1) t(id))
SELECT substr({uuid_hex}, 1, 8) || '-' || substr({uuid_hex}, 9, 4) || '-' || substr({uuid_hex}, 13, 4) || '-' ||
       substr({uuid_hex}, 17, 4) || '-' || substr({uuid_hex}, 21, 12) AS uuid,
       f.v AS name, l.v AS lastname,
       CAST(1900 + 2 * {_uniform_sql('id', f'{seed}:year', 0, 50)} AS VARCHAR) || '/' ||
       CAST(1 + 2 * {_uniform_sql('id', f'{seed}:month', 0, 6)} AS VARCHAR) || '/' ||
       CAST(1 + 2 * {_uniform_sql('id', f'{seed}:day', 0, 14)} AS VARCHAR) AS birthdate
FROM p JOIN f ON p.fi = f.idx JOIN l ON p.li = l.idx
"""


def generated_sales_history_sql(seed: int = 42) -> str:
    return f"""
WITH s AS (SELECT count(*) / {SALES_ORDERS} AS scale FROM orders),
c AS (SELECT id AS c_id, 'name ' || CAST({_uniform_sql('id', f'{seed}:customer_name', 0, 100)} AS VARCHAR) AS customername,
             'city ' || CAST({_uniform_sql('id', f'{seed}:customer_city', 0, 100)} AS VARCHAR) AS city
      FROM s, range(1, greatest(1, CAST(round({SALES_CUSTOMERS} * s.scale) AS BIGINT)) + 1) t(id)),
p AS (SELECT id AS p_id, 'product ' || CAST({_uniform_sql('id', f'{seed}:product_name', 0, 100)} AS VARCHAR) AS productname,
             'category ' || CAST({_uniform_sql('id', f'{seed}:product_category', 0, 10)} AS VARCHAR) AS category
      FROM s, range(1, greatest(1, CAST(round({SALES_PRODUCTS} * s.scale) AS BIGINT)) + 1) t(id)),
o AS ({generate_sales_sql(seed)})
SELECT o.id, o.customerid, o.dateorder, c.customername, c.city, o.productid, p.productname, p.category
FROM o JOIN c ON o.customerid = c.c_id JOIN p ON o.productid = p.p_id
"""


GENERATE_SALES_SQL = generate_sales_sql()
GENERATED_SALES_HISTORY_SQL = generated_sales_history_sql()
GENERATE_TRANSACTIONS_SQL = generate_transactions_sql()
GENERATE_PEOPLE_SQL = generate_people_sql()
