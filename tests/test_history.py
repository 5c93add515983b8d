"""Product versions and prices at sale on small made-up feeds."""

import datetime as dt
from decimal import Decimal

import pytest

from tablesync.plans import history
from tablesync.session import scratch_path
from tablesync.tables import schema_of


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def change(feed_id, plu, op, seq, when, price=None):
    return (feed_id, plu, op, seq, when, f"name {feed_id}", None, None if price is None else Decimal(price), False)


@pytest.fixture
def master(spark):
    return spark.createDataFrame([(1, "Milk", "dairy", "pc", Decimal("1.00"), "111", False, t(1))], schema_of("products"))


def versions(df):
    rows = df.selectExpr("plu", "day(valid_from) AS a", "day(valid_to) AS b", "product_name", "unit").collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_a_late_change_takes_its_place_and_a_repeated_feed_changes_nothing(spark, master):
    path = scratch_path(spark, "changes")
    feed = spark.createDataFrame([change(1, 1, "U", 5, t(10)), change(2, 1, "D", 6, t(20)), change(3, None, "I", 7, t(3))], schema_of("product_feed"))
    late = spark.createDataFrame([change(4, 1, "U", 2, t(5)), change(5, 2, "I", 9, t(6)), change(6, 2, "I", 8, t(6))], schema_of("product_feed"))
    for part in (feed, late, feed, late):
        changes = history.record_changes(spark, part, path)
    assert versions(history.product_versions(master, changes)) == sorted([
        (1, None, 5, "Milk", "pc"), (1, 5, 10, "name 4", "pc"), (1, 10, 20, "name 1", "pc"), (2, 6, None, "name 5", None),
    ], key=str)


def test_prices_follow_changes_within_and_across_days(spark, master):
    feed = spark.createDataFrame([
        change(1, 1, "U", 1, t(10, 12), "2.00"), change(2, 1, "D", 2, t(12)), change(3, 1, "I", 3, t(14)),
    ], schema_of("product_feed"))
    sales = [(1, 1, t(9)), (2, 1, t(10, 11)), (3, 1, t(10, 12)), (4, 1, t(11)), (5, 1, t(13)), (6, 1, t(15)), (7, 9, t(9)), (8, None, t(9)), (8, None, t(9)), (1, 1, t(9))]
    lines = spark.createDataFrame([(i, 1, 1, plu, at, at, 1, 1.0, Decimal("3.00"), None, None, None, None) for i, plu, at in sales], schema_of("receipt_lines"))
    got = {r.line_id: (r.in_master, r.list_price and float(r.list_price), r.difference and float(r.difference)) for r in history.prices_at_sale(lines, master, feed).collect()}
    assert history.prices_at_sale(lines, master, feed).count() == 8
    assert got == {1: (True, 1.0, 2.0), 2: (True, 1.0, 2.0), 3: (True, 2.0, 1.0), 4: (True, 2.0, 1.0),
                   5: (False, None, None), 6: (True, None, None), 7: (False, None, None), 8: (False, None, None)}
