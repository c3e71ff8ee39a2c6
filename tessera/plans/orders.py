"""Order and item jobs over the orders and item tables of the wide-column store.

``order_rows(order_id, customer_id, item_id, quantity, order_date)`` and
``item_catalog(item_id, item_name, price)`` are scans of row-keyed tables. The
catalogue is a reference table; joins against it are left to the optimizer,
which broadcasts it only while its measured size stays under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides, with
adaptive execution splitting a hot item's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.binary import double_to_hex, hex_lower
from tessera.functions.text import strip_control
from tessera.operators.cells import key_range, rows_to_cells
from tessera.operators.relational import aggregate_spec
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

ORDERS = "order_rows"
ITEMS = "item_catalog"


def order_value_by_item(spark: SparkSession, data_dir: str, threshold: str = "C0000002") -> DataFrame:
    """Total order value per item name for customers above ``threshold``.

    Orders are filtered before the join (the comparison is binary, so
    lower-case ids count as greater and null ids drop), then left-joined to the
    catalogue: an order with no catalogued item keeps a null name and lands in
    the null group. Quantities are summed per item before the join.
    """
    orders = read_table(spark, data_dir, ORDERS).select("customer_id", "item_id", "quantity")
    items = read_table(spark, data_dir, ITEMS).select("item_id", "item_name", "price")
    kept = orders.where(F.col("customer_id") > F.lit(threshold))
    ordered = kept.groupBy("item_id").agg(F.sum("quantity").alias("quantity"))
    joined = ordered.join(items, "item_id", "left")
    return joined.groupBy("item_name").agg(F.sum(F.col("price") * F.col("quantity")).alias("order_value"))


ORDER_VALUE_BY_ITEM_SQL = """
SELECT i.item_name,
       SUM(i.price * o.quantity) AS order_value
FROM order_rows o LEFT JOIN item_catalog i ON o.item_id = i.item_id
WHERE o.customer_id > 'C0000002'
GROUP BY i.item_name
"""


def item_demand_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue data and order totals per item id found on either side.

    Orders are aggregated per item before the full outer join, so a hot item
    is reduced map-side and the join sees one row per id on each side.
    """
    orders = read_table(spark, data_dir, ORDERS).where(F.col("item_id").isNotNull())
    demand = orders.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity").cast("bigint")).alias("total_quantity")
    )
    items = read_table(spark, data_dir, ITEMS).select("item_id", "item_name", "price", F.lit(True).alias("_cat"))
    joined = items.join(demand, "item_id", "full")
    return joined.select(
        "item_id",
        "item_name",
        "price",
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
        "total_quantity",
        F.col("_cat").isNotNull().alias("in_catalog"),
    )


ITEM_DEMAND_FULL_OUTER_SQL = """
WITH d AS (
  SELECT item_id, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS total_quantity
  FROM order_rows WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT COALESCE(i.item_id, d.item_id) AS item_id, i.item_name, i.price,
       CAST(COALESCE(d.orders, 0) AS BIGINT) AS orders, d.total_quantity,
       i.item_id IS NOT NULL AS in_catalog
FROM item_catalog i FULL OUTER JOIN d ON i.item_id = d.item_id
"""


def orders_with_known_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose item is catalogued, each once (a semi join never repeats rows)."""
    orders = read_table(spark, data_dir, ORDERS)
    items = read_table(spark, data_dir, ITEMS).select("item_id")
    return orders.join(items, "item_id", "left_semi").select(
        "order_id", "customer_id", "item_id", "quantity", "order_date"
    )


ORDERS_WITH_KNOWN_ITEMS_SQL = """
SELECT order_id, customer_id, item_id, quantity, order_date FROM order_rows o
WHERE EXISTS (SELECT 1 FROM item_catalog i WHERE i.item_id = o.item_id)
"""


def orders_with_unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose item id is null or not catalogued, with the reason."""
    orders = read_table(spark, data_dir, ORDERS).select("order_id", "item_id")
    items = read_table(spark, data_dir, ITEMS).select("item_id")
    missing = orders.join(items, "item_id", "left_anti")
    return missing.select(
        "order_id",
        "item_id",
        F.when(F.col("item_id").isNull(), F.lit("null_item")).otherwise(F.lit("unknown_item")).alias("reason"),
    )


ORDERS_WITH_UNKNOWN_ITEMS_SQL = """
SELECT order_id, item_id,
       CASE WHEN item_id IS NULL THEN 'null_item' ELSE 'unknown_item' END AS reason
FROM order_rows o
WHERE item_id IS NULL OR NOT EXISTS (SELECT 1 FROM item_catalog i WHERE i.item_id = o.item_id)
"""

QUANTITY_SPEC = [("quantity", "count"), ("quantity", "max"), ("quantity", "avg")]


def order_quantity_profile(spark: SparkSession, data_dir: str, spec: list[tuple[str, str]] | None = None) -> DataFrame:
    """Aggregates of order columns per item from ``(column, function)`` pairs."""
    orders = read_table(spark, data_dir, ORDERS)
    return aggregate_spec(orders, ["item_id"], spec or QUANTITY_SPEC)


ORDER_QUANTITY_PROFILE_SQL = """
SELECT item_id, COUNT(quantity) AS quantity_count, MAX(quantity) AS quantity_max,
       AVG(quantity) AS quantity_avg
FROM order_rows GROUP BY item_id
"""


def order_quantity_scaled(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    """Every order quantity times one shared factor, as a 64-bit integer.

    The factor is a literal folded into the generated code, which is what a
    broadcast of one value amounts to.
    """
    orders = read_table(spark, data_dir, ORDERS)
    return orders.select("order_id", (F.col("quantity").cast("bigint") * F.lit(factor)).alias("scaled"))


ORDER_QUANTITY_SCALED_SQL = """
SELECT order_id, CAST(quantity AS BIGINT) * 2 AS scaled FROM order_rows
"""


def parse_order_day(text):
    """Order day from ``yyyy-MM-dd`` or, failing that, ``M/d/yy`` (years 2000-2099)."""
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "M/d/yy"))


def order_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per order day, reading both date formats."""
    orders = read_table(spark, data_dir, ORDERS).select("item_id", "quantity", "order_date")
    items = read_table(spark, data_dir, ITEMS).select("item_id", "price")
    per_item = orders.groupBy(parse_order_day(F.col("order_date")).alias("order_day"), "item_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("quantity")
    )
    return per_item.join(items, "item_id", "left").groupBy("order_day").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0)).alias("revenue"),
    )


ORDER_DAILY_REVENUE_SQL = """
SELECT COALESCE(TRY_CAST(TRY_STRPTIME(o.order_date, '%Y-%m-%d') AS DATE),
                TRY_CAST(TRY_STRPTIME(o.order_date, '%m/%d/%y') AS DATE)) AS order_day,
       COUNT(*) AS orders,
       COALESCE(SUM(i.price * o.quantity), 0) AS revenue
FROM order_rows o LEFT JOIN item_catalog i ON o.item_id = i.item_id
GROUP BY 1
"""

ORDER_QUALIFIERS = {"customer_id": "CUSTOMERID", "item_id": "ITEMID", "quantity": "QUANTITY", "order_date": "DATE"}


def order_rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows as text cells of family '0', keyed by the order id; nulls leave no cell."""
    orders = read_table(spark, data_dir, ORDERS)
    return rows_to_cells(orders, "order_id", "0", ORDER_QUALIFIERS)


ORDER_ROWS_TO_CELLS_SQL = """
SELECT CAST(order_id AS VARCHAR) AS row_key, '0' AS family, q AS qualifier, v AS value FROM (
  SELECT order_id, 'CUSTOMERID' AS q, customer_id AS v FROM order_rows UNION ALL
  SELECT order_id, 'ITEMID', item_id FROM order_rows UNION ALL
  SELECT order_id, 'QUANTITY', CAST(quantity AS VARCHAR) FROM order_rows UNION ALL
  SELECT order_id, 'DATE', order_date FROM order_rows) t
WHERE v IS NOT NULL
"""


def item_cells_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item table as binary cells of family '0', values as lower-case hex.

    Names are UTF-8 bytes (untrimmed) under ITEMNAME, prices 8-byte
    big-endian doubles under PRICE; a null value writes no cell.
    """
    items = read_table(spark, data_dir, ITEMS)
    pairs = F.array(
        F.struct(F.lit("ITEMNAME").alias("qualifier"), hex_lower(F.encode("item_name", "UTF-8")).alias("value_hex")),
        F.struct(F.lit("PRICE").alias("qualifier"), F.when(F.col("price").isNotNull(), double_to_hex("price")).alias("value_hex")),
    )
    cells = items.select(F.col("item_id").alias("row_key"), F.inline(pairs))
    return cells.where(F.col("value_hex").isNotNull()).select(
        "row_key", F.lit("0").alias("family"), "qualifier", "value_hex"
    )


def item_names_in_range(spark: SparkSession, data_dir: str, start: str = "I000001", stop: str = "I000005", limit: int = 3) -> DataFrame:
    """The first ``limit`` items with ids in ``[start, stop)`` and a name: id key and trimmed name.

    The range filter reaches the Parquet scan; the top-k is a single
    ordered take, not a sort of the table.
    """
    items = read_table(spark, data_dir, ITEMS).select("item_id", "item_name")
    scoped = key_range(items, start, stop, key="item_id").where(F.col("item_name").isNotNull())
    return (
        scoped.orderBy("item_id")
        .limit(limit)
        .select(F.substring_index("item_id", " ", 1).alias("key"), strip_control("item_name").alias("name"))
    )


ITEM_NAMES_IN_RANGE_SQL = """
SELECT split_part(item_id, ' ', 1) AS key,
       regexp_replace(item_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name
FROM item_catalog
WHERE item_id >= 'I000001' AND item_id < 'I000005' AND item_name IS NOT NULL
ORDER BY item_id LIMIT 3
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a given week, how many order again in each later week.

    Orders are counted per customer and week first, so that a customer with
    very many orders is a few rows. Weeks begin on Monday; orders without a
    customer or a readable day are left out.
    """
    day = parse_order_day(F.col("order_date"))
    weeks = (
        read_table(spark, data_dir, ORDERS)
        .select("customer_id", F.trunc(day, "week").alias("week"))
        .where("customer_id is not null and week is not null")
        .groupBy("customer_id", "week")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    cohorts = (
        weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"))
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return cohorts.select("cohort_week", "weeks_later", size.alias("cohort_size"), "customers", "orders")


CUSTOMER_RETENTION_SQL = """
WITH dated AS (
  SELECT customer_id, COALESCE(TRY_CAST(TRY_STRPTIME(order_date, '%Y-%m-%d') AS DATE),
                               TRY_CAST(TRY_STRPTIME(order_date, '%m/%d/%y') AS DATE)) AS order_day
  FROM order_rows
), weekly AS (
  SELECT customer_id, CAST(DATE_TRUNC('week', order_day) AS DATE) AS week
  FROM dated WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
), firsts AS (SELECT customer_id, MIN(week) AS cohort_week FROM weekly GROUP BY customer_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_size,
       COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS orders
FROM weekly JOIN firsts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY ALL
"""


def item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of items that a customer ordered both of, with its common customers and its lift.

    A lift above 1 tells that the items go together more often than by chance.
    A customer counts once per item, so the rows before the last count grow
    with the distinct items of each customer and not with their orders.
    """
    used = read_table(spark, data_dir, ORDERS).select("customer_id", "item_id").where("customer_id is not null and item_id is not null")
    baskets = cut_lineage(used.distinct())
    everyone = baskets.select("customer_id").distinct().count()
    buyers = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    item = lambda end: baskets.select("customer_id", F.col("item_id").alias(f"item_{end}"))
    bought_by = lambda end: buyers.select(F.col("item_id").alias(f"item_{end}"), F.col("n").alias(f"customers_{end}"))
    pairs = item("a").join(item("b"), "customer_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("customers"))
    known = pairs.join(bought_by("a"), "item_a").join(bought_by("b"), "item_b")
    lift = F.col("customers") * F.lit(float(everyone)) / (F.col("customers_a") * F.col("customers_b"))
    return known.select("item_a", "item_b", "customers", "customers_a", "customers_b", lift.alias("lift"))


ITEM_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT customer_id, item_id FROM order_rows WHERE customer_id IS NOT NULL AND item_id IS NOT NULL),
c AS (SELECT item_id, COUNT(*) AS n FROM b GROUP BY item_id),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, customers, a.n AS customers_a, z.n AS customers_b,
       customers * (SELECT COUNT(DISTINCT customer_id) FROM b) / (a.n * z.n) AS lift
FROM p JOIN c a ON a.item_id = item_a JOIN c z ON z.item_id = item_b
"""
