"""Writing a table in the column store's physical layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.plans.cases import close_cases
from tablesync.session import scratch_path
from tablesync.sinks.columnar import write_monthly
from tablesync.tables import read_feed

CASE_KEYS = ["shop_id", "plu", "case_id"]


def columnar_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-stock cases written as monthly folders of their start date, ordered by shop, product and case.

    Returns the rows read back from the written files, with the month text.
    """
    cases = read_feed(spark, base_dir, "stock_cases")
    path = scratch_path(spark, "cases_layout")
    write_monthly(cases, path, "start_date", CASE_KEYS)
    return spark.read.schema(cases.schema.add("month", "string")).parquet(path)


def save_in_buckets(df: DataFrame, table: str, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Save ``df`` as the catalog table ``table``, its files divided by hash of ``keys`` and sorted by them.

    Joins and groupings on exactly these keys then read each bucket where it lies instead of shuffling the
    table. One file is written per bucket; ``buckets`` should be at least ``spark.sql.shuffle.partitions``,
    or Spark may prefer to shuffle after all.
    """
    divided = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    divided.option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def cases_close_in_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close cases from shelf checks in a case table that lies in buckets of ``case_id``, so that only checks are shuffled."""
    path = scratch_path(spark, "cases-in-buckets")
    buckets = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    cases = save_in_buckets(read_feed(spark, base_dir, "stock_cases"), table, path, ["case_id"], buckets)
    return close_cases(cases, read_feed(spark, base_dir, "shelf_checks"))


LAID_OUT_CASES_SQL = "SELECT *, strftime(CAST(start_date AS DATE), '%Y%m') AS month FROM stock_cases"
