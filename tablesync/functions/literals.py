"""Render rows as SQL text with typed, escaped literals, using column expressions only.

Used for dry runs and for exporting a change set as a script that someone can
run against a database Spark cannot reach.  Every literal is built by JVM-side
string functions, so rendering runs inside whole-stage codegen with no Python
per row.  Timestamps render in UTC from epoch microseconds, independent of
the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.time import MICROS_PER_DAY, utc_date

_SIMPLE_IDENT = re.compile(r"^[a-z_][a-z0-9_]*$")


def quote_ident(name: str) -> str:
    """An identifier as SQL text: bare when plainly lower-case, else double-quoted."""
    if _SIMPLE_IDENT.match(name):
        return name
    return '"' + name.replace('"', '""') + '"'


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def _signed(text: Column, value: Column) -> Column:
    # A negative number after a minus sign would start a SQL comment ("--"),
    # so negatives are parenthesised.
    return F.when(value < 0, F.concat(F.lit("("), text, F.lit(")"))).otherwise(text)


def _quoted_text(c: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))


def utc_timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC."""
    micros = F.unix_micros(ts)
    tod = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hours = F.floor(tod / F.lit(3_600_000_000))
    minutes = F.floor(F.pmod(tod, F.lit(3_600_000_000)) / F.lit(60_000_000))
    seconds = F.floor(F.pmod(tod, F.lit(60_000_000)) / F.lit(1_000_000))
    fraction = F.pmod(tod, F.lit(1_000_000))
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        _pad(hours, 2),
        F.lit(":"),
        _pad(minutes, 2),
        F.lit(":"),
        _pad(seconds, 2),
        F.lit("."),
        _pad(fraction, 6),
    )


def sql_literal(c: Column, dtype: T.DataType, name: str = "") -> Column:
    """SQL literal text of a column value; NULL renders as ``null``."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        text = _quoted_text(c)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        text = _signed(c.cast("string"), c)
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = (
            F.when(F.isnan(c), F.lit("'NaN'::DOUBLE PRECISION"))
            .when(c == F.lit(float("inf")), F.lit("'Infinity'::DOUBLE PRECISION"))
            .when(c == F.lit(float("-inf")), F.lit("'-Infinity'::DOUBLE PRECISION"))
            .otherwise(_signed(c.cast("string"), c))
        )
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    elif isinstance(dtype, T.DateType):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit("'::DATE"))
    elif isinstance(dtype, T.TimestampType):
        text = F.concat(F.lit("'"), utc_timestamp_text(c), F.lit("'::TIMESTAMP"))
    elif isinstance(dtype, T.TimestampNTZType):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'::TIMESTAMP"))
    elif isinstance(dtype, T.BinaryType):
        text = F.concat(F.lit("'\\x"), F.lower(F.hex(c)), F.lit("'::BYTEA"))
    else:
        raise ValueError(f"column {name!r} has type {dtype.simpleString()}, which has no SQL literal form")
    return F.when(c.isNull(), F.lit("null")).otherwise(text)


def row_literals(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [sql_literal(F.col(f"`{c}`"), df.schema[c].dataType, c) for c in columns]


def insert_statement(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> Column:
    """``INSERT INTO table (a, b) VALUES (…, …)`` for each row, as a column."""
    columns = list(columns or df.columns)
    head = f"INSERT INTO {table} ({', '.join(quote_ident(c) for c in columns)}) VALUES ("
    return F.concat(F.lit(head), F.concat_ws(", ", *row_literals(df, columns)), F.lit(")"))


def upsert_statement(df: DataFrame, table: str, keys: Sequence[str], columns: Sequence[str] | None = None) -> Column:
    """Insert-or-update statement (``ON CONFLICT … DO UPDATE``) for each row."""
    columns = list(columns or df.columns)
    updates = [c for c in columns if c not in keys]
    tail = (
        f" ON CONFLICT ({', '.join(quote_ident(k) for k in keys)}) DO UPDATE SET "
        + ", ".join(f"{quote_ident(c)} = EXCLUDED.{quote_ident(c)}" for c in updates)
    )
    return F.concat(insert_statement(df, table, columns), F.lit(tail))


def delete_statement(df: DataFrame, table: str, keys: Sequence[str]) -> Column:
    """``DELETE FROM table WHERE k = …`` for each row."""
    conds = [F.concat(F.lit(f"{quote_ident(k)} = "), lit) for k, lit in zip(keys, row_literals(df, keys))]
    return F.concat(F.lit(f"DELETE FROM {table} WHERE "), F.concat_ws(" AND ", *conds))


def render_inserts(df: DataFrame, table: str, id_column: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``(id, statement)`` row per input row, copies included."""
    return df.select(F.col(f"`{id_column}`"), insert_statement(df, table, columns).alias("statement"))
