"""The product master's past: validity ranges per code, and the list price in force at a sale.

Changes take effect in the order of their time.  Of several changes of one code at one time the
latest ``(seq, feed_id)`` counts.  Changes without a code or a time have no place in the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.time import utc_date
from tablesync.operators.changes import pick_per_key
from tablesync.session import path_exists, scratch_path
from tablesync.tables import read_feed, schema_of

CHANGE_KEY = ["plu", "changed_at"]


def dated_changes(feed: DataFrame) -> DataFrame:
    """The change that counts for each product code and time."""
    placed = feed.where(F.col("plu").isNotNull() & F.col("changed_at").isNotNull())
    return pick_per_key(placed, CHANGE_KEY, ["seq", "feed_id"], highest=True)


def record_changes(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Add the feed's changes to the table of changes at ``path`` and return the whole table.

    Changes already recorded are left out, so applying a feed again adds nothing.
    """
    new = dated_changes(feed)
    if path_exists(spark, f"{path}/_SUCCESS"):
        recorded = spark.read.schema(schema_of("product_feed")).parquet(path)
        new = new.join(recorded, "feed_id", "left_anti").select(feed.columns)
    new.write.mode("append").parquet(path)
    return spark.read.schema(schema_of("product_feed")).parquet(path)


def product_versions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of a product, valid from ``valid_from`` to before ``valid_to``.

    The master holds each code's state before all changes (``valid_from`` is NULL).  A delete ends a
    version and starts none.  ``unit`` and ``barcode`` are not in the feed and come from the master.
    """
    values = ["product_name", "category", "unit", "list_price", "barcode", "is_weighted"]
    first = products.select("plu", F.lit(None).cast("timestamp").alias("valid_from"), *values, F.lit("I").alias("op"))
    fixed = products.select("plu", "unit", "barcode")
    later = dated_changes(changes).join(fixed, "plu", "left").select("plu", F.col("changed_at").alias("valid_from"), *values, "op")
    in_time = Window.partitionBy("plu").orderBy(F.col("valid_from").asc_nulls_first())
    return (
        first.unionByName(later).withColumn("valid_to", F.lead("valid_from").over(in_time))
        .where(F.col("op") != "D").select("plu", "valid_from", "valid_to", *values)
    )


def prices_at_sale(lines: DataFrame, products: DataFrame, feed: DataFrame) -> DataFrame:
    """Each till line once, with the list price in force when it was sold.

    Lines and changes meet per product code and day, so a code with many lines spreads over as many
    tasks as it has days.  Each day starts from the state that the days before it left.
    """
    columns = ["line_id", "plu", "check_date_time", "price"]
    sold = lines.select(columns)
    coded = sold.where(F.col("plu").isNotNull()).withColumn("day", utc_date("check_date_time"))
    state = F.struct((F.col("op") != "D").alias("in_master"), F.when(F.col("op") != "D", F.col("list_price")).alias("list_price"))
    changes = dated_changes(feed).select("plu", utc_date("changed_at").alias("day"), F.col("changed_at").alias("at"), state.alias("state"))

    known = products.select("plu", F.struct(F.lit(True).alias("in_master"), "list_price").alias("first_state"))
    closing = changes.groupBy("plu", "day").agg(F.max_by("state", "at").alias("closing"))
    earlier_days = Window.partitionBy("plu").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        coded.select("plu", "day").distinct().join(closing, ["plu", "day"], "full").join(known, "plu", "left")
        .select("plu", "day", F.coalesce(F.last("closing", ignorenulls=True).over(earlier_days), "first_state").alias("state"))
    )

    marks = opening.withColumn("at", F.lit(None).cast("timestamp")).unionByName(changes).withColumn("is_line", F.lit(False))
    events = marks.unionByName(coded.withColumns({"at": F.col("check_date_time"), "is_line": F.lit(True)}), allowMissingColumns=True)
    so_far = Window.partitionBy("plu", "day").orderBy(F.col("at").asc_nulls_first(), "is_line").rowsBetween(Window.unboundedPreceding, 0)
    priced = events.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("is_line")
    # Copies lie in the same task already, so dropping them here needs no further shuffle.
    coded_once = priced.select("day", *columns, "state.in_master", "state.list_price").distinct()
    uncoded = sold.where(F.col("plu").isNull()).distinct()
    every = coded_once.drop("day").unionByName(uncoded, allowMissingColumns=True)
    return every.select(
        *columns, F.coalesce("in_master", F.lit(False)).alias("in_master"), "list_price",
        (F.col("price") - F.col("list_price")).alias("difference"),
    )


# ---------------------------------------------------------------- jobs over a folder of feeds


def products_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record the change feed and give every version of every product with its validity range."""
    changes = record_changes(spark, read_feed(spark, base_dir, "product_feed"), scratch_path(spark, "product_changes"))
    return product_versions(read_feed(spark, base_dir, "products"), changes)


def receipts_list_price_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every till line with the list price in force when it was sold."""
    return prices_at_sale(*(read_feed(spark, base_dir, name) for name in ("receipt_lines", "products", "product_feed")))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), used by the tests

COUNTING_CHANGES_SQL = """
SELECT * FROM product_feed WHERE plu IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plu, changed_at ORDER BY seq DESC, feed_id DESC) = 1
"""

PRODUCT_VERSIONS_SQL = f"""
WITH c AS ({COUNTING_CHANGES_SQL}),
v AS (SELECT plu, NULL::TIMESTAMPTZ AS valid_from, product_name, category, unit, list_price, barcode, is_weighted, 'I' AS op FROM products
      UNION ALL
      SELECT c.plu, c.changed_at, c.product_name, c.category, p.unit, c.list_price, p.barcode, c.is_weighted, c.op
      FROM c LEFT JOIN products p ON p.plu = c.plu)
SELECT plu, valid_from, (SELECT min(n.changed_at) FROM c n WHERE n.plu = v.plu AND (v.valid_from IS NULL OR n.changed_at > v.valid_from)) AS valid_to,
       product_name, category, unit, list_price, barcode, is_weighted
FROM v WHERE op <> 'D'
"""

PRICES_AT_SALE_SQL = f"""
WITH c AS ({COUNTING_CHANGES_SQL}),
l AS (SELECT DISTINCT line_id, plu, check_date_time, price FROM receipt_lines),
s AS (SELECT l.*, CASE WHEN c.plu IS NOT NULL THEN c.op <> 'D' ELSE p.plu IS NOT NULL END AS in_master,
             CASE WHEN c.plu IS NULL THEN p.list_price WHEN c.op <> 'D' THEN c.list_price END AS list_price
      FROM l ASOF LEFT JOIN c ON l.plu = c.plu AND l.check_date_time >= c.changed_at
      LEFT JOIN products p ON p.plu = l.plu)
SELECT *, price - list_price AS difference FROM s
"""
