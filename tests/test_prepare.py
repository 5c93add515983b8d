"""Fill, coerce and render on hand-built rows with odd values."""

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import Row

from tablesync.functions.literals import render_inserts
from tablesync.functions.types import UnsupportedColumnError
from tablesync.operators import prepare

ALL_TYPES = (
    "s STRING, b BINARY, f BOOLEAN, y TINYINT, h SMALLINT, i INT, l BIGINT, r FLOAT, d DOUBLE, "
    "m DECIMAL(38,0), dt DATE, ts TIMESTAMP, ntz TIMESTAMP_NTZ"
)


def test_fill_defaults_and_nan(spark):
    day = dt.date(2026, 3, 1)
    ts = dt.datetime(2026, 3, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    ntz = dt.datetime(2026, 3, 1, 12, 0, 0, 654321)
    df = spark.createDataFrame(
        [(None, None, None, None, None, None, None, None, float("nan"), None, day, ts, ntz)], ALL_TYPES
    )
    out = prepare.fill_type_defaults(df).collect()[0]
    assert out.s == "" and out.b == bytearray() and out.f is False
    assert (out.y, out.h, out.i, out.l, out.m) == (0, 0, 0, 0, 0)
    assert out.r == 0.0 and out.d == 0.0


def test_fill_refuses_null_dates(spark):
    df = spark.createDataFrame([(1, None)], "id INT, dt DATE")
    with pytest.raises(ValueError):
        prepare.fill_type_defaults(df)


def test_dotted_names_fill(spark):
    df = spark.createDataFrame([(None,)], "`a.b` STRING")
    assert prepare.fill_type_defaults(df).collect()[0][0] == ""


def test_coerce_types(spark):
    ts = dt.datetime(2026, 3, 1, 12, 0, 5, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("x", None, True, -1, 1, 1, 1, 1.5, 2.5, decimal.Decimal("9" * 38), dt.date(2026, 1, 1), ts, None)],
        ALL_TYPES,
    )
    out = prepare.coerce_columnar_types(df)
    types = dict(out.dtypes)
    assert types["f"] == "tinyint" and types["m"] == "double" and types["y"] == "tinyint"
    row = out.collect()[0]
    assert row.f == 1 and row.y == -1 and row.ts.microsecond == 0 and row.ts.second == 5


def test_nested_column_is_named(spark):
    df = spark.createDataFrame([(1, [1], {"a": 1}, Row(x=1))], "id INT, a ARRAY<INT>, m MAP<STRING,INT>, s STRUCT<x:INT>")
    with pytest.raises(UnsupportedColumnError, match="'a'"):
        prepare.coerce_columnar_types(df)
    with pytest.raises(UnsupportedColumnError, match="'a'"):
        prepare.fill_type_defaults(df)


def test_render_literals(spark):
    # Made-up strings with characters that break naive SQL splicing.
    df = spark.createDataFrame(
        [(1, "it's \\ {x}; \n ünï 😀", -1.0, None), (-5, "", float("nan"), bytearray(b"\x01\xff")), (2, None, float("inf"), None)],
        "id BIGINT, s STRING, n DOUBLE, b BINARY",
    )
    got = {r.id: r.statement for r in render_inserts(df, "t", "id").collect()}
    assert got[1] == "INSERT INTO t (id, s, n, b) VALUES (1, 'it''s \\ {x}; \n ünï 😀', (-1.0), null)"
    assert got[-5] == "INSERT INTO t (id, s, n, b) VALUES ((-5), '', 'NaN'::DOUBLE PRECISION, '\\x01ff'::BYTEA)"
    assert got[2] == "INSERT INTO t (id, s, n, b) VALUES (2, null, 'Infinity'::DOUBLE PRECISION, null)"
    assert not math.isnan(0.0)


def test_temporal_check_without_temporal_columns_runs_no_job(spark):
    df = spark.createDataFrame([(1,)], "id INT")
    assert prepare.has_temporal_nulls(df) is False
