"""What stands on the shelves: availability of listed products, and labels for changed prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.time import utc_date
from tablesync.operators.changes import insert_ignore
from tablesync.plans.products import update_prices
from tablesync.tables import read_feed, struct

OPEN = 1
PAIR = ["shop_id", "plu"]
LABELS = struct("shop_id BIGINT, plu BIGINT, old_price DECIMAL(12,2), new_price DECIMAL(12,2), label_text STRING")
#: First and last day of the availability report.
REPORTED = dt.date(2026, 1, 1), dt.date(2026, 12, 31)


def stretches(df: DataFrame, since: Column, until: Column, first: int, last: int) -> DataFrame:
    """Days of each shop and product from ``since`` to before ``until``, as stretches that do not touch.

    Days are numbers since 1970. Only those from ``first`` to ``last`` count.
    """
    days = df.where(F.col("shop_id").isNotNull() & F.col("plu").isNotNull()).select(
        *PAIR, F.greatest(since, F.lit(first)).alias("since"), F.least(until, F.lit(last + 1)).alias("until")
    ).where("since < until")
    in_order = Window.partitionBy(*PAIR).orderBy("since", "until")
    before = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("since") > before), F.col("since"))
    grouped = days.withColumn("begins", begins).withColumn("stretch", F.last("begins", ignorenulls=True).over(in_order))
    return grouped.groupBy(*PAIR, "stretch").agg(F.max("until").alias("until")).withColumnRenamed("stretch", "since")


def availability(assortment: DataFrame, cases: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Listed and missing products of every shop and day, and the share that was on the shelf.

    Stretches of days are counted where they begin and end, so no row is made per product and day.
    """
    first, last = ((day - dt.date(1970, 1, 1)).days for day in (first_day, last_day))
    in_day, out_day = F.unix_date("in_date"), F.coalesce(F.unix_date("out_date"), F.lit(last + 1))
    listed = stretches(assortment, in_day, out_day, first, last)
    closed = F.when(F.col("status") == OPEN, last + 1).otherwise(F.unix_date(utc_date("close_date")) + 1)
    # A closed case without a closing time was missing on no known day.
    missing = stretches(cases.where((F.col("status") == OPEN) | F.col("close_date").isNotNull()), F.unix_date(utc_date("start_date")), closed, first, last)
    both = listed.alias("l").join(missing.alias("m"), PAIR).select(
        "shop_id", F.greatest("l.since", "m.since").alias("since"), F.least("l.until", "m.until").alias("until")
    ).where("since < until")

    def steps(df: DataFrame, listed_step: int, missing_step: int) -> DataFrame:
        ends = F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))))
        return df.select("shop_id", ends.alias("end")).select(
            "shop_id", "end.day", (F.col("end.sign") * listed_step).alias("listed"), (F.col("end.sign") * missing_step).alias("missing")
        )

    changes = steps(listed, 1, 0).unionByName(steps(both, 0, 1))
    every_day = listed.select("shop_id").distinct().select(
        "shop_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), F.lit(0).alias("listed"), F.lit(0).alias("missing")
    )
    per_day = changes.unionByName(every_day).groupBy("shop_id", "day").agg(F.sum("listed").alias("listed"), F.sum("missing").alias("missing"))
    so_far = Window.partitionBy("shop_id").orderBy("day")
    totals = per_day.select(
        "shop_id", F.date_from_unix_date("day").alias("day"),
        F.sum("listed").over(so_far).alias("listed_products"), F.sum("missing").over(so_far).alias("missing_products"),
    )
    share = (F.col("listed_products") - F.col("missing_products")) / F.col("listed_products")
    return totals.where("listed_products > 0").withColumn("availability", share)


def price_labels(products: DataFrame, feed: DataFrame, assortment: DataFrame) -> DataFrame:
    """One label per shop that lists a product now whose price the feed changes."""
    new = update_prices(products, feed).select("plu", F.col("list_price").alias("new_price"))
    name = F.regexp_replace("product_name", r"(?U)^\s+|\s+$", "")
    changed = products.join(new, "plu").where("list_price <> new_price").select(
        "plu", F.col("list_price").alias("old_price"), "new_price",
        F.concat(name, F.lit(" "), F.col("new_price").cast("string"), F.lit("/"), F.col("unit")).alias("label_text"),
    )
    listing = assortment.where(F.col("out_date").isNull() & F.col("shop_id").isNotNull()).select(*PAIR).distinct()
    return listing.join(changed, "plu").select(*LABELS.names)


def order_labels(labels: DataFrame, products: DataFrame, feed: DataFrame, assortment: DataFrame) -> DataFrame:
    """The label table with a label for every changed price; those ordered already stay as they are."""
    return insert_ignore(labels, price_labels(products, feed, assortment), PAIR)


# ---------------------------------------------------------------- jobs over a folder of feeds


def availability_by_shop_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return availability(read_feed(spark, base_dir, "assortment"), read_feed(spark, base_dir, "stock_cases"), *REPORTED)


def price_labels_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = (read_feed(spark, base_dir, name) for name in ("products", "product_feed", "assortment"))
    return order_labels(spark.createDataFrame([], LABELS), *feeds)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), used by the tests

AVAILABILITY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
     listed AS (SELECT DISTINCT shop_id, plu, day FROM assortment JOIN days ON in_date <= day AND (out_date IS NULL OR out_date > day)),
     missing AS (SELECT DISTINCT shop_id, plu, day FROM stock_cases
                 JOIN days ON CAST(start_date AS DATE) <= day AND (status = 1 OR CAST(close_date AS DATE) >= day))
SELECT l.shop_id, l.day, count(l.plu) AS listed_products, count(m.plu) AS missing_products,
       (count(l.plu) - count(m.plu)) / count(l.plu) AS availability
FROM listed l LEFT JOIN missing m ON m.shop_id = l.shop_id AND m.plu = l.plu AND m.day = l.day
WHERE l.shop_id IS NOT NULL AND l.plu IS NOT NULL GROUP BY 1, 2
"""
