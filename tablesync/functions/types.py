"""Type rules for the column store (a store without nullable columns)."""

from __future__ import annotations

from pyspark.sql import types as T

# Column-store type for each Spark type it can hold.  Signed bytes stay signed
# (Int8) and decimals are stored as Float64.
STORE_TYPES = {
    T.StringType: "String",
    T.BinaryType: "String",
    T.BooleanType: "UInt8",
    T.ByteType: "Int8",
    T.ShortType: "Int16",
    T.IntegerType: "Int32",
    T.LongType: "Int64",
    T.FloatType: "Float32",
    T.DoubleType: "Float64",
    T.DecimalType: "Float64",
    T.DateType: "Date",
    T.TimestampType: "DateTime",
    T.TimestampNTZType: "DateTime",
}

TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class UnsupportedColumnError(ValueError):
    """A column whose type (or name) the target store cannot hold."""


def store_type(field: T.StructField) -> str:
    """Column-store type name for a field, or ``UnsupportedColumnError`` naming it."""
    for spark_type, name in STORE_TYPES.items():
        if type(field.dataType) is spark_type:
            return name
    raise UnsupportedColumnError(
        f"column {field.name!r} has type {field.dataType.simpleString()}, which the column store cannot hold"
    )


def sql_type_name(dtype: T.DataType) -> str:
    """Lower-case SQL spelling of a Spark type, e.g. ``decimal(12,2)``."""
    return dtype.simpleString().lower()


def is_temporal(field: T.StructField) -> bool:
    return isinstance(field.dataType, TEMPORAL_TYPES)


def column_store_ddl(table: str, schema, date_column: str, keys=None) -> str:
    """``CREATE TABLE`` text for a MergeTree column store: month partitions, sort keys (all columns by default).

    Columns are not nullable, so rows must be filled with type defaults first.
    A column the store cannot hold, or one named ``engine``, raises naming it.
    """
    fields = list(schema.fields)
    for f in fields:
        if f.name.lower() == "engine":
            raise UnsupportedColumnError(f"a column named {f.name!r} clashes with the store's engine clause")
    names = {f.name for f in fields}
    if date_column not in names or not isinstance(schema[date_column].dataType, T.DateType):
        raise ValueError(f"partition column {date_column!r} must be a DATE column of the rows")
    order = list(keys) if keys else [f.name for f in fields]
    cols = ", ".join(f"`{f.name}` {store_type(f)}" for f in fields)
    return (
        f"CREATE TABLE {table} ({cols}) ENGINE = MergeTree() "
        f"PARTITION BY toYYYYMM(`{date_column}`) ORDER BY ({', '.join(f'`{k}`' for k in order)})"
    )
