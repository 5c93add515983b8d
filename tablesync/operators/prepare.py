"""Preparing a DataFrame to fit its target table.

Every operator here is a single projection, filter or aggregation that
Catalyst can fuse with the scan before it; none of them shuffles except the
deduplications, which aggregate partially on the map side first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.time import whole_seconds
from tablesync.functions.types import (
    FLOAT_TYPES,
    INTEGRAL_TYPES,
    TEMPORAL_TYPES,
    UnsupportedColumnError,
    is_temporal,
    sql_type_name,
    store_type,
)


def quoted(name: str) -> Column:
    """Column reference that works for dotted or otherwise odd names."""
    return F.col("`" + name.replace("`", "``") + "`")


def _case_sensitive(spark: SparkSession | None) -> bool:
    if spark is None:
        return False
    return spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def shared_columns(source_columns: Sequence[str], target_columns: Iterable[str], case_sensitive: bool = False) -> list[str]:
    """Source column names that the target also has, in source order."""
    norm = (lambda s: s) if case_sensitive else (lambda s: s.lower())
    wanted = {norm(c) for c in target_columns}
    return [c for c in source_columns if norm(c) in wanted]


def conform_columns(df: DataFrame, target_columns: Iterable[str], case_sensitive: bool | None = None) -> DataFrame:
    """Keep only the columns the target has, in source order, under source names and types.

    Nothing is added or cast.  Raises ``ValueError`` when no column is shared,
    since such a write could only insert empty rows.
    """
    if case_sensitive is None:
        case_sensitive = _case_sensitive(df.sparkSession)
    keep = shared_columns(df.columns, list(target_columns), case_sensitive)
    if not keep:
        raise ValueError(f"source columns {df.columns} share no column with the target {list(target_columns)}")
    return df.select(*[quoted(c) for c in keep])


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL.  NaN is a value, so those rows stay."""
    return df.where(quoted(column).isNotNull())


def dedupe_any(df: DataFrame, columns: Sequence[str] | bool = True) -> DataFrame:
    """Keep one arbitrary whole row per value of ``columns`` (NULL counts as a value).

    ``True`` means every column.  Spark plans this as a partial aggregation on
    each map task followed by a final one, so a hot key is collapsed before
    the shuffle instead of landing whole in one task.
    """
    if columns is True:
        return df.dropDuplicates()
    if columns is False or not columns:
        return df
    return df.dropDuplicates(list(columns))


def dedupe_rows(df: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    """Remove re-delivered copies: one row per distinct whole row.

    When the feed promises that rows equal in ``copy_key`` are whole copies,
    grouping by that key gives the same rows while hashing far fewer bytes.
    """
    if copy_key:
        return df.dropDuplicates(list(copy_key))
    return df.dropDuplicates()


def temporal_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_temporal(f)]


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [quoted(c).isNull() for c in columns])


def has_temporal_nulls(df: DataFrame) -> bool:
    """True when some DATE or TIMESTAMP column holds a NULL.

    False without running a job when there is no such column.  Otherwise the
    scan reads only those columns, the ``IsNull`` filter is pushed to Parquet,
    and the job stops at the first hit.
    """
    cols = temporal_columns(df)
    if not cols:
        return False
    return not df.select(*[quoted(c) for c in cols]).where(any_null(cols)).isEmpty()


def temporal_null_flag(df: DataFrame, table_name: str) -> DataFrame:
    """One row ``(table_name, has_null)`` as a lazy DataFrame, for reports over many tables."""
    spark = df.sparkSession
    cols = temporal_columns(df)
    if not cols:
        return spark.createDataFrame([(table_name, False)], "table_name STRING, has_null BOOLEAN")
    hits = df.select(*[quoted(c) for c in cols]).where(any_null(cols)).limit(1)
    return hits.agg((F.count(F.lit(1)) > 0).alias("has_null")).select(
        F.lit(table_name).alias("table_name"), "has_null"
    )


def require_no_temporal_nulls(df: DataFrame) -> None:
    """Raise before anything is written if a date or timestamp is NULL."""
    if has_temporal_nulls(df):
        raise ValueError(
            "a DATE or TIMESTAMP column holds NULL; the column store has no default for dates "
            f"(checked columns: {temporal_columns(df)})"
        )


def _reject_nested(df: DataFrame) -> None:
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.DayTimeIntervalType, T.YearMonthIntervalType, T.CalendarIntervalType)):
            raise UnsupportedColumnError(
                f"column {f.name!r} has type {f.dataType.simpleString()}, which the column store cannot hold"
            )


def type_default(dtype: T.DataType):
    """The value a NULL becomes in a store without nullable columns; None for dates."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return ""
    if isinstance(dtype, T.BinaryType):
        return bytearray()
    if isinstance(dtype, T.BooleanType):
        return False
    if isinstance(dtype, INTEGRAL_TYPES + (T.DecimalType,)):
        return 0
    if isinstance(dtype, FLOAT_TYPES):
        return 0.0
    return None


def fill_type_defaults(df: DataFrame, validate: bool = True) -> DataFrame:
    """Replace NULLs with type defaults: '' , empty bytes, false, 0, 0.0 (NaN too).

    Dates and timestamps have no default: when one is NULL the call raises
    before returning.  Nested and interval columns are rejected by name.
    """
    _reject_nested(df)
    if validate:
        require_no_temporal_nulls(df)
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        dt = f.dataType
        if isinstance(dt, FLOAT_TYPES):
            expr = F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast(dt)).otherwise(c)
        elif isinstance(dt, T.BinaryType):
            expr = F.coalesce(c, F.lit(bytearray()).cast("binary"))
        elif isinstance(dt, TEMPORAL_TYPES):
            expr = c
        else:
            default = type_default(dt)
            expr = c if default is None else F.coalesce(c, F.lit(default).cast(dt))
        out.append(expr.alias(f.name))
    return df.select(*out)


def coerce_columnar_types(df: DataFrame, decimal_to_double: bool = True) -> DataFrame:
    """Cast columns to what the column store holds.

    Booleans become TINYINT 1/0, decimals the nearest DOUBLE (unless
    ``decimal_to_double`` is False), timestamps lose their fraction of a
    second; bytes keep their sign.  Nulls stay null.  Map, array, struct and
    interval columns raise an error naming the column.
    """
    _reject_nested(df)
    out = []
    for f in df.schema.fields:
        store_type(f)  # raises for any type the store cannot hold
        c = quoted(f.name)
        dt = f.dataType
        if isinstance(dt, T.BooleanType):
            expr = c.cast("tinyint")
        elif isinstance(dt, T.DecimalType) and decimal_to_double:
            expr = c.cast("double")
        elif isinstance(dt, T.TimestampType):
            expr = whole_seconds(c)
        elif isinstance(dt, T.TimestampNTZType):
            expr = F.date_trunc("second", c).cast("timestamp_ntz")
        else:
            expr = c
        out.append(expr.alias(f.name))
    return df.select(*out)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows ``(table_name, column_name, data_type, row_count, null_count, nan_count)``.

    One aggregation pass over the table computes every count; the result is
    turned into one row per column with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = quoted(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if isinstance(f.dataType, T.DoubleType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"__x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__x{i}"))
    totals = df.agg(*aggs)
    n = len(df.schema.fields)
    parts = []
    for i, f in enumerate(df.schema.fields):
        name = f.name.replace("'", "''")
        parts.append(f"'{name}', '{sql_type_name(f.dataType)}', __n{i}, __x{i}")
    stacked = totals.selectExpr(
        "__rows", f"stack({n}, {', '.join(parts)}) as (column_name, data_type, null_count, nan_count)"
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        F.col("__rows").alias("row_count"),
        F.col("null_count").cast("bigint"),
        F.col("nan_count").cast("bigint"),
    )


def table_definition(spark: SparkSession, table_name: str, schema: T.StructType, sort_keys: Sequence[str] | None = None) -> DataFrame:
    """Column-store definition of one table: store type per column and the sort keys.

    Keys default to every column.  A column the store cannot hold, or one named
    ``engine`` (reserved by the store's table syntax), raises naming it.
    """
    keys = [f.name for f in schema.fields] if not sort_keys else list(sort_keys)
    rows = []
    for pos, f in enumerate(schema.fields, start=1):
        if f.name.lower() == "engine":
            raise UnsupportedColumnError(f"table {table_name!r}: a column named {f.name!r} clashes with the store's engine clause")
        rows.append((table_name, f.name, pos, store_type(f), f.name in keys))
    return spark.createDataFrame(
        rows, "table_name STRING, column_name STRING, position INT, store_type STRING, is_sort_key BOOLEAN"
    )


def schema_compare(spark: SparkSession, source: T.StructType, target: T.StructType) -> DataFrame:
    """Shared, surplus and missing columns of a source against a target, by case-insensitive name."""
    src = {f.name.lower(): sql_type_name(f.dataType) for f in source.fields}
    tgt = {f.name.lower(): sql_type_name(f.dataType) for f in target.fields}
    rows = []
    for name in list(src) + [n for n in tgt if n not in src]:
        s, t = src.get(name), tgt.get(name)
        status = "both" if s and t else ("source_only" if s else "target_only")
        rows.append((name, status, s, t, (s == t) if s and t else None))
    return spark.createDataFrame(
        rows, "column_name STRING, status STRING, source_type STRING, target_type STRING, same_type BOOLEAN"
    )
