"""Checks and profiles run on the feeds before they are loaded anywhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.literals import render_inserts
from tablesync.functions.time import MICROS_PER_HOUR, utc_date
from tablesync.operators import prepare
from tablesync.tables import RETAIL_TABLES, SCHEMAS_DDL, read_feed, table_path

#: Target columns of the till-line export used to demonstrate column matching.
TILL_EXPORT_COLUMNS = ["LINE_ID", "shop_id", "plu", "check_date_time", "quantity", "price", "discount"]


def conform_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Till lines trimmed to the columns of the till export table (case-insensitive match)."""
    return prepare.conform_columns(read_feed(spark, base_dir, "receipt_lines"), TILL_EXPORT_COLUMNS, case_sensitive=False)


def drop_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Till lines that name a product."""
    return prepare.drop_null_rows(read_feed(spark, base_dir, "receipt_lines"), "plu")


def dedupe_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """One arbitrary till line per shop and product."""
    return prepare.dedupe_any(read_feed(spark, base_dir, "receipt_lines"), ["shop_id", "plu"])


def dedupe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Till lines without re-delivered copies."""
    return prepare.dedupe_rows(read_feed(spark, base_dir, "receipt_lines"))


def null_temporal_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, whether a date or timestamp column holds a NULL."""
    flags = [prepare.temporal_null_flag(read_feed(spark, base_dir, t), t) for t in RETAIL_TABLES]
    return reduce(DataFrame.unionByName, flags)


def null_column_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and NaN counts per column of every feed."""
    parts = [prepare.null_counts(read_feed(spark, base_dir, t), t) for t in RETAIL_TABLES]
    return reduce(DataFrame.unionByName, parts)


def fill_type_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shelf checks with NULLs replaced by the column store's type defaults."""
    return prepare.fill_type_defaults(read_feed(spark, base_dir, "shelf_checks"))


def coerce_columnar_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product master cast to column-store types."""
    return prepare.coerce_columnar_types(read_feed(spark, base_dir, "products"))


def columnar_table_definition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column-store definition of every feed, from the schemas in the files' footers."""
    parts = []
    for name in RETAIL_TABLES:
        schema = spark.read.parquet(table_path(base_dir, name)).schema
        parts.append(prepare.table_definition(spark, name, schema))
    return reduce(DataFrame.unionByName, parts)


def schema_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product feed's columns compared with the product master's."""
    source = spark.read.parquet(table_path(base_dir, "product_feed")).schema
    target = spark.read.parquet(table_path(base_dir, "products")).schema
    return prepare.schema_compare(spark, source, target)


CHECK_COLUMNS = ["check_id", "case_id", "shop_id", "check_date_time", "auditor", "remark"]


def checks_render_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shelf check as an INSERT statement, for dry runs and script export."""
    checks = read_feed(spark, base_dir, "shelf_checks")
    return render_inserts(checks, "shelf_checks", "check_id", CHECK_COLUMNS)


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines per sale day, how many arrived over a day late, and the longest delay in hours."""
    delay_micros = F.unix_micros("created") - F.unix_micros("check_date_time")
    return lines.groupBy(utc_date("check_date_time").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay_micros > F.lit(24 * MICROS_PER_HOUR)).alias("late_lines"),
        F.max(delay_micros / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def late_lines_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_lines(read_feed(spark, base_dir, "receipt_lines"))


def range_bounds(df: DataFrame, column: str, ranges: int = 16, accuracy: int = 10_000) -> DataFrame:
    """Cut points that split ``column`` into ``ranges`` nearly equal ranges.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them,
    so the estimate costs one pass with no shuffle of rows; the relative rank
    error is about ``1 / accuracy``.
    """
    probs = [k / ranges for k in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(column, probs, accuracy).alias("cuts"))
    return cuts.select(F.posexplode("cuts").alias("pos", column)).select(
        (F.col("pos") + 1).cast("int").alias("bound_no"), F.col(column)
    )


def partition_bounds_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return range_bounds(read_feed(spark, base_dir, "receipt_lines"), "line_id", 16)


def distinct_products_per_shop(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per shop (HyperLogLog++; copies count once by nature)."""
    return lines.where(F.col("shop_id").isNotNull()).groupBy("shop_id").agg(
        F.approx_count_distinct("plu", rsd).alias("distinct_plu")
    )


def approx_distinct_plu_per_shop(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_products_per_shop(read_feed(spark, base_dir, "receipt_lines"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row of a file table with probability ``fraction``.

    The choice hangs on the seed, the row's file and its place there, so the same files give the
    same sample however Spark splits them.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))


def sample_rows_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_rows(read_feed(spark, base_dir, "receipt_lines"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), used by the tests

CONFORMED_LINES_SQL = "SELECT line_id, shop_id, plu, check_date_time, quantity, price FROM receipt_lines"

LINES_WITH_PLU_SQL = "SELECT * FROM receipt_lines WHERE plu IS NOT NULL"

DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM receipt_lines"

FILLED_CHECKS_SQL = """
SELECT check_id, coalesce(case_id, 0) AS case_id, coalesce(shop_id, 0) AS shop_id, check_date_time,
       coalesce(auditor, '') AS auditor, coalesce(remark, '') AS remark
FROM shelf_checks
"""

COERCED_PRODUCTS_SQL = """
SELECT plu, product_name, category, unit, CAST(list_price AS DOUBLE) AS list_price, barcode,
       CAST(is_weighted AS TINYINT) AS is_weighted, date_trunc('second', updated_at) AS updated_at
FROM products
"""

LATE_LINES_BY_DAY_SQL = """
SELECT CAST(check_date_time AS DATE) AS sale_date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(created) - epoch_us(check_date_time) > 86400000000) AS late_lines,
       max((epoch_us(created) - epoch_us(check_date_time)) / 3600000000.0) AS max_delay_hours
FROM receipt_lines GROUP BY 1
"""

TEMPORAL_NULLS_SQL = """
SELECT 'receipt_lines' AS table_name, count(*) FILTER (WHERE check_date_time IS NULL OR created IS NULL OR fiscal_sent_at IS NULL) > 0 AS has_null FROM receipt_lines
UNION ALL SELECT 'shops', count(*) FILTER (WHERE opened_on IS NULL OR closed_on IS NULL) > 0 FROM shops
UNION ALL SELECT 'products', count(*) FILTER (WHERE updated_at IS NULL) > 0 FROM products
UNION ALL SELECT 'product_feed', count(*) FILTER (WHERE changed_at IS NULL) > 0 FROM product_feed
UNION ALL SELECT 'stock_cases', count(*) FILTER (WHERE start_date IS NULL OR close_date IS NULL) > 0 FROM stock_cases
UNION ALL SELECT 'shelf_checks', count(*) FILTER (WHERE check_date_time IS NULL) > 0 FROM shelf_checks
UNION ALL SELECT 'assortment', count(*) FILTER (WHERE in_date IS NULL OR out_date IS NULL) > 0 FROM assortment
UNION ALL SELECT 'delist_requests', count(*) FILTER (WHERE file_date IS NULL) > 0 FROM delist_requests
"""

RENDERED_CHECKS_SQL = """
SELECT check_id,
  'INSERT INTO shelf_checks (check_id, case_id, shop_id, check_date_time, auditor, remark) VALUES ('
  || CASE WHEN check_id IS NULL THEN 'null' WHEN check_id < 0 THEN '(' || check_id || ')' ELSE CAST(check_id AS VARCHAR) END || ', '
  || CASE WHEN case_id IS NULL THEN 'null' WHEN case_id < 0 THEN '(' || case_id || ')' ELSE CAST(case_id AS VARCHAR) END || ', '
  || CASE WHEN shop_id IS NULL THEN 'null' WHEN shop_id < 0 THEN '(' || shop_id || ')' ELSE CAST(shop_id AS VARCHAR) END || ', '
  || CASE WHEN check_date_time IS NULL THEN 'null'
          ELSE '''' || strftime(check_date_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || '''::TIMESTAMP' END || ', '
  || CASE WHEN auditor IS NULL THEN 'null' ELSE '''' || replace(auditor, '''', '''''') || '''' END || ', '
  || CASE WHEN remark IS NULL THEN 'null' ELSE '''' || replace(remark, '''', '''''') || '''' END
  || ')' AS statement
FROM shelf_checks
"""


def _null_report_sql() -> str:
    """One SELECT per feed column, from the declared schemas."""
    parts = []
    for table, ddl in SCHEMAS_DDL.items():
        for col in ddl.split(", "):
            name, type_name = col.split(" ", 1)
            dtype = {"INT": "int", "STRING": "string"}.get(type_name, type_name.lower())
            nan = f"count(*) FILTER (WHERE isnan({name}))" if type_name == "DOUBLE" else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type, "
                f"count(*) AS row_count, count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
                f"{nan} AS nan_count FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


NULL_REPORT_SQL = _null_report_sql()

_FEEDS_IN = ", ".join(f"'{t}'" for t in RETAIL_TABLES)

TABLE_DEFINITIONS_SQL = f"""
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type IN ('VARCHAR', 'BLOB') THEN 'String'
            WHEN data_type = 'BOOLEAN' THEN 'UInt8'
            WHEN data_type = 'TINYINT' THEN 'Int8'
            WHEN data_type = 'SMALLINT' THEN 'Int16'
            WHEN data_type = 'INTEGER' THEN 'Int32'
            WHEN data_type = 'BIGINT' THEN 'Int64'
            WHEN data_type = 'FLOAT' THEN 'Float32'
            WHEN data_type = 'DOUBLE' OR data_type LIKE 'DECIMAL%' THEN 'Float64'
            WHEN data_type = 'DATE' THEN 'Date'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'DateTime' END AS store_type,
       true AS is_sort_key
FROM information_schema.columns WHERE table_name IN ({_FEEDS_IN})
"""

_SPARK_TYPE_OF = """CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(replace(data_type, ' ', '')) END"""

SCHEMA_COMPARISON_SQL = f"""
WITH s AS (SELECT lower(column_name) AS c, {_SPARK_TYPE_OF} AS t FROM information_schema.columns WHERE table_name = 'product_feed'),
g AS (SELECT lower(column_name) AS c, {_SPARK_TYPE_OF} AS t FROM information_schema.columns WHERE table_name = 'products')
SELECT coalesce(s.c, g.c) AS column_name,
       CASE WHEN s.c IS NOT NULL AND g.c IS NOT NULL THEN 'both' WHEN s.c IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS status,
       s.t AS source_type, g.t AS target_type,
       CASE WHEN s.c IS NOT NULL AND g.c IS NOT NULL THEN s.t = g.t END AS same_type
FROM s FULL OUTER JOIN g ON s.c = g.c
"""
