"""Keyed changes on small hand-built tables, including NULL and repeated keys."""

import pytest
from pyspark.sql import functions as F

from tablesync.operators import changes, prepare

CONFLICT_SCHEMA = "k INT, v STRING, seq INT"


@pytest.fixture()
def conflicts(spark):
    target = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (None, "n", 0)], CONFLICT_SCHEMA)
    feed = spark.createDataFrame(
        [(2, "x", 1), (2, "y", 2), (1, None, 1), (3, "z", 1), (None, "p", 1), (None, "q", 2)], CONFLICT_SCHEMA
    )
    return target, feed


def rows(df):
    return sorted(tuple(r) for r in df.collect()), None


def as_set(df):
    return sorted(df.collect(), key=lambda r: (r.k is None, r.k or 0, r.v or "", r.seq))


def test_upsert_highest_seq_wins_and_null_keys_insert(conflicts):
    target, feed = conflicts
    out = changes.upsert(target, feed, "k", order_by=["seq"])
    got = sorted((r.k, r.v, r.seq) for r in out.collect() if r.k is not None)
    assert got == [(1, None, 1), (2, "y", 2), (3, "z", 1)]
    assert sorted(r.v for r in out.collect() if r.k is None) == ["n", "p", "q"]


def test_upsert_without_order_rejects_repeated_keys(conflicts):
    target, feed = conflicts
    with pytest.raises(ValueError, match="order_by"):
        changes.upsert(target, feed, "k")


def test_insert_ignore_keeps_existing_rows(conflicts):
    target, feed = conflicts
    out = changes.insert_ignore(target, feed, "k", order_by=["seq"])
    got = sorted((r.k, r.v, r.seq) for r in out.collect() if r.k is not None)
    assert got == [(1, "a", 0), (2, "b", 0), (3, "z", 1)]
    assert sorted(r.v for r in out.collect() if r.k is None) == ["n", "p", "q"]


def test_update_to_null_is_kept(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id INT, v STRING")
    feed = spark.createDataFrame([(1, None)], "id INT, v STRING")
    out = changes.update_from(target, feed, "id", {"v": F.col("c.v")})
    assert sorted(out.collect()) == [(1, None), (2, "b")]


def test_update_constants_with_repeated_and_unknown_ids(spark):
    target = spark.createDataFrame([("A", 1, 0), ("B", 2, 0)], "code STRING, id INT, v INT")
    ids = spark.createDataFrame([("A",), ("A",), ("Z",), (None,)], "code STRING")
    out = changes.update_constants(target, ids, {"v": 9}, target_keys="code")
    assert sorted(out.collect()) == [("A", 1, 9), ("B", 2, 0)]


def test_delete_matching_is_idempotent(spark):
    target = spark.createDataFrame([(1,), (2,), (None,)], "id INT")
    feed = spark.createDataFrame([(2,), (None,), (7,)], "id INT")
    once = changes.delete_matching(target, feed, "id")
    twice = changes.delete_matching(once, feed, "id")
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert sorted((r.id for r in once.collect()), key=str) == sorted([1, None], key=str)


def test_null_survivor_filter_before_dedupe(spark):
    # The NULL row must not be the survivor that erases key 1.
    df = spark.createDataFrame([(1, None), (1, "a")], "k INT, v STRING")
    out = prepare.dedupe_any(prepare.drop_null_rows(df, "v"), ["k"])
    assert out.collect() == [(1, "a")]


def test_conform_columns_case_insensitive_and_no_shared_column(spark):
    df = spark.createDataFrame([(1, 2, 3)], "c INT, A INT, extra INT")
    assert prepare.conform_columns(df, ["a", "b", "c"]).columns == ["c", "A"]
    with pytest.raises(ValueError):
        prepare.conform_columns(df, ["x", "y"])


def test_pick_per_key_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), (F.col("id") * 37 % 1000).alias("o"), "id")
    a = changes.pick_per_key(df.repartition(1), "k", ["o", "id"]).collect()
    b = changes.pick_per_key(df.repartition(13), "k", ["o", "id"]).collect()
    assert sorted(a) == sorted(b)


def test_name_key_lowercases_by_unicode_and_trims_outer_white_space(spark):
    from tablesync.plans.products import name_key

    # Made-up product names: Cyrillic capitals, accents, inner double space, tabs and no-break spaces.
    names = ["МОЛОКО", "  Crème  Brûlée \t", " Tea ", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r[0] for r in df.select(name_key(F.col("n"))).collect()]
    assert got == ["молоко", "crème  brûlée", "tea", None, ""]


def test_insert_computed_prices_in_cents(spark):
    from decimal import Decimal

    from tablesync.plans.products import PRICE_TABLE_SCHEMA, insert_prices

    feed = spark.createDataFrame(
        [(1, 10, "I", 1, None, " A ", None, Decimal("12.34"), None), (2, 11, "U", 2, None, "B", None, Decimal("1.00"), None),
         (3, None, "I", 3, None, None, None, None, None)],
        "feed_id BIGINT, plu BIGINT, op STRING, seq BIGINT, changed_at TIMESTAMP, product_name STRING, category STRING, "
        "list_price DECIMAL(12,2), is_weighted BOOLEAN",
    )
    out = insert_prices(spark.createDataFrame([], PRICE_TABLE_SCHEMA), feed).collect()
    assert sorted(map(tuple, out), key=str) == sorted([(10, "a", 1234), (None, None, None)], key=str)
