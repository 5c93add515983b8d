"""Write modes on embedded Derby and on the column store: validation first, nothing touched on failure."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablesync.plans import receipts
from tablesync.session import scratch_path
from tablesync.sinks.columnar import ColumnarTable, TableExistsError
from tablesync.sinks.jdbc import  update_constants
from tablesync.tables import read_feed

UTC = dt.timezone.utc


def _table(spark):
    return receipts.receipts_table(spark, scratch_path(spark, "receipts-test"))


def test_columnar_create_refuses_existing_and_keeps_rows(spark, sf0001):
    lines = read_feed(spark, sf0001, "receipt_lines")
    table = _table(spark)
    receipts.load_receipts(table, lines, "create")
    before = table.read().count()
    with pytest.raises(TableExistsError, match=table.path):
        receipts.load_receipts(table, lines, "create")
    assert table.read().count() == before == lines.count()


def test_columnar_rejects_bad_mode_and_non_date_partition(spark, sf0001):
    lines = read_feed(spark, sf0001, "receipt_lines")
    table = _table(spark)
    with pytest.raises(ValueError):
        receipts.load_receipts(table, lines, "overwrite")
    with pytest.raises(ValueError, match="DATE"):
        ColumnarTable(spark, table.path, "check_date_time").load(receipts.as_receipt_rows(lines), "append")
    assert not table.exists()


def test_null_timestamp_refused_before_recreate_touches_table(spark, sf0001):
    lines = read_feed(spark, sf0001, "receipt_lines")
    table = _table(spark)
    receipts.load_receipts(table, lines, "append")
    # A made-up copy of the feed where one line lost its arrival time.
    broken = lines.withColumn("created", F.when(F.col("line_id") == lines.agg(F.min("line_id")).first()[0], F.lit(None)).otherwise(F.col("created")))
    with pytest.raises(ValueError):
        receipts.load_receipts(table, broken, "recreate")
    assert table.read().count() == lines.count()


def test_columnar_files_are_key_ordered_within_month(spark, sf0001):
    table = _table(spark)
    receipts.load_receipts(table, read_feed(spark, sf0001, "receipt_lines"), "append")
    stored = table.read(with_month=True).withColumn("file", F.input_file_name())
    for month, files in stored.groupBy("month").agg(F.collect_set("file")).collect():
        ids = []
        for f in sorted(files):
            ids.extend(r.line_id for r in spark.read.parquet(f).select("line_id").collect())
        assert ids == sorted(ids)


def test_columnar_append_keeps_the_tables_columns(spark, sf0001):
    lines = read_feed(spark, sf0001, "receipt_lines")
    table = _table(spark)
    receipts.load_receipts(table, lines, "append")
    extra = receipts.as_receipt_rows(lines).withColumn("surplus", F.lit(1))
    table.load(extra, "append")
    back = table.read()
    assert "surplus" not in back.columns and back.count() == 2 * lines.count()


def test_column_store_ddl_text(spark):
    from pyspark.sql import types as T

    from tablesync.functions.types import UnsupportedColumnError, column_store_ddl

    schema = T.StructType([
        T.StructField("plu", T.LongType()), T.StructField("kind", T.ByteType()),
        T.StructField("sold_on", T.DateType()), T.StructField("at", T.TimestampType()),
    ])
    assert column_store_ddl("db.receipts", schema, "sold_on", ["plu"]) == (
        "CREATE TABLE db.receipts (`plu` Int64, `kind` Int8, `sold_on` Date, `at` DateTime) "
        "ENGINE = MergeTree() PARTITION BY toYYYYMM(`sold_on`) ORDER BY (`plu`)"
    )
    with pytest.raises(UnsupportedColumnError, match="engine"):
        column_store_ddl("t", T.StructType([T.StructField("engine", T.StringType())]), "d")
    with pytest.raises(ValueError):
        column_store_ddl("t", schema, "at")


def test_late_day_reload_equals_a_full_load(spark, sf0001):
    lines = read_feed(spark, sf0001, "receipt_lines")
    mark = dt.datetime(2026, 9, 1, tzinfo=UTC)
    table = _table(spark)
    receipts.load_receipts(table, lines.where(F.col("created") <= F.lit(mark)), "append")
    receipts.reload_late_days(table, lines, mark)
    full = _table(spark)
    receipts.load_receipts(full, lines, "append")
    got = sorted(map(tuple, table.read().collect()), key=str)
    assert got == sorted(map(tuple, full.read().collect()), key=str)
    receipts.reload_late_days(table, lines, mark)
    assert sorted(map(tuple, table.read().collect()), key=str) == got
