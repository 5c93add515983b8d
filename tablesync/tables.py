"""Declared schemas of the retail feeds and readers that apply them.

Reading with a declared schema (instead of inferring it from whatever files
arrive) makes a feed with a drifted column fail loudly at the scan, and lets
Spark prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS_DDL = {
    "receipt_lines": (
        "line_id BIGINT, receipt_id BIGINT, shop_id BIGINT, plu BIGINT, check_date_time TIMESTAMP, "
        "created TIMESTAMP, kind TINYINT, quantity DOUBLE, price DECIMAL(12,2), is_promo BOOLEAN, "
        "cashier STRING, fiscal_sent_at TIMESTAMP, till_note STRING"
    ),
    "shops": (
        "shop_id BIGINT, shop_code STRING, shop_name STRING, city STRING, shop_format STRING, "
        "opened_on DATE, closed_on DATE"
    ),
    "products": (
        "plu BIGINT, product_name STRING, category STRING, unit STRING, list_price DECIMAL(12,2), "
        "barcode STRING, is_weighted BOOLEAN, updated_at TIMESTAMP"
    ),
    "product_feed": (
        "feed_id BIGINT, plu BIGINT, op STRING, seq BIGINT, changed_at TIMESTAMP, product_name STRING, "
        "category STRING, list_price DECIMAL(12,2), is_weighted BOOLEAN"
    ),
    "stock_cases": (
        "case_id BIGINT, shop_id BIGINT, plu BIGINT, start_date TIMESTAMP, close_date TIMESTAMP, "
        "status INT, lost_sales DOUBLE"
    ),
    "shelf_checks": (
        "check_id BIGINT, case_id BIGINT, shop_id BIGINT, check_date_time TIMESTAMP, auditor STRING, "
        "remark STRING"
    ),
    "assortment": "listing_id BIGINT, shop_id BIGINT, plu BIGINT, in_date DATE, out_date DATE",
    "delist_requests": "request_id BIGINT, listing_id BIGINT, file_name STRING, file_date DATE",
}

#: The eight feeds of the retail chain, in a stable report order.
RETAIL_TABLES = tuple(SCHEMAS_DDL)


# Spark types by the names used in the declarations above.
_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "TINYINT": T.ByteType(),
    "DOUBLE": T.DoubleType(),
    "DECIMAL(12,2)": T.DecimalType(12, 2),
    "BOOLEAN": T.BooleanType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def struct(ddl: str) -> T.StructType:
    """A ``StructType`` from ``name TYPE, ...`` using the simple type names above (no session needed)."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()]))
    return T.StructType(fields)


def schema_of(name: str) -> T.StructType:
    return struct(SCHEMAS_DDL[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed from ``base_dir`` with its declared schema."""
    if name in SCHEMAS_DDL:
        return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))
    return spark.read.parquet(table_path(base_dir, name))
