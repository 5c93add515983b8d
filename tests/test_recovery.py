"""Stops in the middle of a replacement, repeated rounds and refused loads lose and double nothing."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tablesync.plans import products, receipts, validation
from tablesync.session import scratch_path
from tablesync.sinks.columnar import ColumnarTable
from tablesync.tables import read_feed


@pytest.fixture
def loaded(spark, sf0001):
    table = receipts.receipts_table(spark, scratch_path(spark, "recovery"))
    lines = read_feed(spark, sf0001, "receipt_lines")
    receipts.load_receipts(table, lines, "append")
    return table, lines


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


def test_a_stopped_replacement_is_read_from_its_copy_and_completed_by_the_next_writer(loaded, monkeypatch):
    table, lines = loaded
    before = table.read().count()
    month = table.months()[0]
    stored = table.read(with_month=True).where(F.col("month") == month)
    half = stored.where("line_id % 2 = 0")
    expected = before - stored.count() + half.count()
    finish = ColumnarTable.finish_swaps
    monkeypatch.setattr(ColumnarTable, "finish_swaps", stop)
    with pytest.raises(Stopped):
        table.replace_months(half)
    # Reads complete nothing themselves.
    assert table.read().count() == expected and month in table.months()
    monkeypatch.setattr(ColumnarTable, "finish_swaps", finish)
    some = table.prepare(receipts.as_receipt_rows(lines.limit(5)))
    table.add(some, "later")
    assert not table._unfinished() and table.read().count() == expected + 5


def test_a_repeated_stream_batch_replaces_itself_even_after_compaction(loaded):
    table, lines = loaded
    before = table.read().count()
    batches = [table.prepare(receipts.as_receipt_rows(lines.where(f"line_id % 3 = {i}"))) for i in range(2)]
    for number, batch in enumerate(batches, start=9):
        table.add(batch, f"stream-made-up-{number}")
    expected = before + sum(batch.count() for batch in batches)
    for _ in range(2):
        table.add(batches[1], "stream-made-up-10")
        assert table.read().count() == expected
        table.compact()
        loads = table.read(with_month=True).groupBy("month").agg(F.countDistinct("load").alias("n")).agg(F.max("n")).first()[0]
        assert loads == 2 and table.read().count() == expected


def test_reads_and_a_stream_do_not_disturb_each_other(loaded):
    table, lines = loaded
    before = table.read().count()
    batch = table.prepare(receipts.as_receipt_rows(lines.limit(50)).coalesce(1))
    with ThreadPoolExecutor(1) as pool:
        stream = pool.submit(lambda: [table.add(batch, f"stream-made-up-{i}") for i in range(6)])
        counts = []
        while not stream.done():
            counts.append(table.read().count())
        stream.result()
    assert all((n - before) % 50 == 0 for n in counts) and table.read().count() == before + 300


def test_reloading_a_day_without_lines_removes_its_rows(loaded):
    table, lines = loaded
    day = table.read().agg(F.min("receipt_date")).first()[0]
    others = lines.where(F.to_date("check_date_time") != F.lit(day))
    receipts.reload_day(table, others, day)
    assert table.read().where(F.col("receipt_date") == F.lit(day)).isEmpty()
    assert table.read().count() == others.count()


def test_a_month_named_without_rows_becomes_empty(loaded):
    table, _ = loaded
    month = table.months()[0]
    table.replace_months(table.read(with_month=True).where("false"), [month])
    assert month not in table.months()


def test_day_reload_hands_time_bounds_to_the_scan(spark, sf0001):
    lines = read_feed(spark, sf0001, "receipt_lines")
    some = receipts.sold_between(lines, dt.date(2026, 3, 1), dt.date(2026, 3, 2))
    assert "GreaterThanOrEqual(check_date_time" in some._jdf.queryExecution().toString()


def test_two_clean_loads_leave_one_quarantine_row_per_line(spark, sf0001):
    table = receipts.receipts_table(spark, scratch_path(spark, "recovery"))
    lines, known = (read_feed(spark, sf0001, name) for name in ("receipt_lines", "products"))
    for _ in range(2):
        receipts.clean_load(table, lines, known, table.path + "_quarantine")
    held = spark.read.parquet(table.path + "_quarantine")
    assert held.count() == held.select("line_id").distinct().count() > 0


def test_changes_dated_after_a_full_replay_are_applied_by_the_next(spark, sf0001):
    master, feed = (read_feed(spark, sf0001, name) for name in ("products", "product_feed"))
    state = scratch_path(spark, "recovery-replay")
    done = products.replay_days(spark, master, feed, state)
    plu = done.agg(F.min("plu")).first()[0]
    later = feed.limit(1).withColumns({
        "feed_id": F.lit(10**12), "plu": F.lit(plu), "op": F.lit("U"), "seq": F.lit(10**12),
        "changed_at": F.lit(dt.datetime(2027, 6, 1)), "product_name": F.lit("renamed later"),
    }).select(feed.columns)
    again = products.replay_days(spark, master, feed.unionByName(later), state)
    assert again.where(F.col("plu") == plu).first()["product_name"] == "renamed later"


def test_the_sample_does_not_depend_on_file_splits(spark, sf001):
    def sampled(split):
        old = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            return sorted(r[0] for r in validation.sample_rows_check(spark, sf001).select("line_id").collect())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)

    assert sampled("128m") == sampled("100k") != []
