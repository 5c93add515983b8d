"""Compare a Spark result with an SQL statement of the expected rows, run by DuckDB over the same Parquet files."""

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.column_names, table.to_pylist()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(columns, rows):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    table = df.toArrow()
    return table.column_names, table.to_pylist()


def assert_matches_sql(df, base_dir: str, sql: str, columns=None):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(base_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    cols = columns or s_cols
    left = normalized(cols, s_rows)
    right = normalized([d_cols[s_cols.index(c)] for c in cols], d_rows)
    if left != right:
        extra = list((left - right).items())[:5]
        missing = list((right - left).items())[:5]
        raise AssertionError(f"rows differ: spark-only {extra} ... duckdb-only {missing}")
