"""Per-row statements on a SQLite file: batching, binding, empty partitions and rollback."""

import functools
import os
import sqlite3
import tempfile

import pytest

from tablesync.sinks.statements import bind_template, execute_rows, plain_value
from tablesync.sources.dbapi import read_dbapi


@pytest.fixture()
def db_path():
    folder = tempfile.mkdtemp(prefix="statements-")
    path = os.path.join(folder, "t.sqlite")
    with sqlite3.connect(path) as conn:
        conn.execute("PRAGMA journal_mode=WAL")
        conn.execute('CREATE TABLE T ("id" INTEGER PRIMARY KEY, "s" TEXT, "n" REAL)')
    return path


def test_bind_template_repeats_columns():
    sql, order = bind_template("UPDATE t SET a = {x} WHERE b = {y} OR c = {x}")
    assert sql == "UPDATE t SET a = ? WHERE b = ? OR c = ?"
    assert order == ["x", "y", "x"]


def test_values_are_bound_not_spliced(spark, db_path):
    # Made-up text that would break a statement built by string splicing.
    odd = ["it's", "a\\b", "{x}", "x; DROP TABLE T; --", "line\nbreak", "ünï 😀", "", None]
    df = spark.createDataFrame([(i, s, -1.5) for i, s in enumerate(odd)], "id BIGINT, s STRING, n DOUBLE").repartition(3)
    connect = functools.partial(sqlite3.connect, db_path, timeout=60.0)
    execute_rows(df, connect, "INSERT INTO T (id, s, n) VALUES ({id}, {s}, {n})", batch_size=2)
    with sqlite3.connect(db_path) as conn:
        got = dict(conn.execute("SELECT id, s FROM T").fetchall())
    assert [got[i] for i in range(len(odd))] == odd


def test_empty_partitions_and_batch_edges(spark, db_path):
    for n in (0, 1, 999, 1000, 1001):
        with sqlite3.connect(db_path) as conn:
            conn.execute("DELETE FROM T")
        df = spark.range(n).selectExpr("id", "CAST(NULL AS STRING) AS s", "CAST(0.0 AS DOUBLE) AS n").repartition(7)
        execute_rows(df, functools.partial(sqlite3.connect, db_path, timeout=60.0), "INSERT INTO T (id, s, n) VALUES ({id}, {s}, {n})")
        with sqlite3.connect(db_path) as conn:
            assert conn.execute("SELECT COUNT(*) FROM T").fetchone()[0] == n


def test_failing_row_rolls_back_its_partition(spark, db_path):
    df = spark.createDataFrame([(1, "a", 0.0), (1, "dup", 0.0)], "id BIGINT, s STRING, n DOUBLE").coalesce(1)
    with pytest.raises(Exception):
        execute_rows(df, functools.partial(sqlite3.connect, db_path, timeout=60.0), "INSERT INTO T (id, s, n) VALUES ({id}, {s}, {n})")
    with sqlite3.connect(db_path) as conn:
        assert conn.execute("SELECT COUNT(*) FROM T").fetchone()[0] == 0


def test_parallel_read_gets_every_row_once(spark, db_path):
    df = spark.range(-5, 500).selectExpr("id", "CAST(id AS STRING) AS s", "CAST(id * 0.5 AS DOUBLE) AS n")
    execute_rows(df, functools.partial(sqlite3.connect, db_path, timeout=60.0), "INSERT INTO T (id, s, n) VALUES ({id}, {s}, {n})", adapt=plain_value)
    back = read_dbapi(spark, "sqlite3", db_path, "T", df.schema, "id", 0, 300, 4)
    assert sorted(r.id for r in back.collect()) == list(range(-5, 500))


def test_filters_evaluated_by_the_database_when_pushdown_is_on(spark, db_path):
    df = spark.range(0, 300).selectExpr("id", "CAST(id % 7 AS STRING) AS s", "CAST(id AS DOUBLE) AS n")
    execute_rows(df, functools.partial(sqlite3.connect, db_path, timeout=60.0), "INSERT INTO T (id, s, n) VALUES ({id}, {s}, {n})")
    expected = sorted(r.id for r in df.where("id >= 100 AND s = '3'").collect())
    plain = read_dbapi(spark, "sqlite3", db_path, "T", df.schema, "id", 0, 300, 3).where("id >= 100 AND s = '3'")
    assert sorted(r.id for r in plain.collect()) == expected
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        pushed = read_dbapi(spark, "sqlite3", db_path, "T", df.schema, "id", 0, 300, 3).where("id >= 100 AND s = '3'")
        assert sorted(r.id for r in pushed.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
