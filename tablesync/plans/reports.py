"""Sales reports for readers of finished rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.time import month_text, utc_date
from tablesync.tables import read_feed

SALE = 1
GROUPINGS = {"by_city": "city", "by_format": "shop_format", "by_category": "category"}


def sales_by_month(lines: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales with all subtotals by city, shop format and product category.

    ``by_city``, ``by_format`` and ``by_category`` tell which columns a row is grouped by; the others are
    NULL in it. Unknown shops and products form groups of their own, whose value is NULL too. Copies of a
    line count once. Lines are first summed per receipt, so that subtotals are made from fewer rows.
    """
    sales = lines.where(F.col("kind") == SALE).select(
        "line_id", "receipt_id", "shop_id", "plu", month_text(utc_date("check_date_time")).alias("month"), "quantity",
        (F.col("quantity") * F.col("price").cast("double")).alias("amount"),
    ).dropDuplicates(["line_id"])
    category = F.lower(F.regexp_replace("category", r"(?U)^\s+|\s+$", ""))
    described = sales.join(shops.select("shop_id", "city", "shop_format"), "shop_id", "left").join(
        products.select("plu", category.alias("category")), "plu", "left"
    )
    names = list(GROUPINGS.values())
    # NaN is no quantity.
    per_receipt = described.groupBy("month", *names, "receipt_id").agg(
        *(F.sum(F.when(~F.isnan(c), F.col(c))).alias(c) for c in ("quantity", "amount"))
    )
    subsets = [["month", *chosen] for size in range(len(names) + 1) for chosen in combinations(names, size)]
    return per_receipt.groupingSets(subsets, "month", *names).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in GROUPINGS.items()),
        F.count_distinct("receipt_id").alias("receipts"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("sold_quantity"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sales_amount"),
    ).select("month", *GROUPINGS, *names, "receipts", "sold_quantity", "sales_amount")


def sales_report_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_month(*(read_feed(spark, base_dir, name) for name in ("receipt_lines", "shops", "products")))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), used by the tests

SALES_BY_MONTH_SQL = """
WITH sales AS (SELECT DISTINCT line_id, receipt_id, shop_id, plu, check_date_time, quantity, price FROM receipt_lines WHERE kind = 1),
     described AS (SELECT strftime(CAST(check_date_time AS DATE), '%Y-%m') AS month, city, shop_format, lower(trim(category)) AS category,
                          receipt_id, CASE WHEN NOT isnan(quantity) THEN quantity END AS units, price
                   FROM sales LEFT JOIN shops USING (shop_id) LEFT JOIN products USING (plu))
SELECT month, grouping(city) = 0 AS by_city, grouping(shop_format) = 0 AS by_format, grouping(category) = 0 AS by_category,
       city, shop_format, category, count(DISTINCT receipt_id) AS receipts,
       coalesce(sum(units), 0.0) AS sold_quantity, coalesce(sum(units * CAST(price AS DOUBLE)), 0.0) AS sales_amount
FROM described GROUP BY month, CUBE (city, shop_format, category)
"""
