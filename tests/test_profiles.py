"""Jobs without a single exact answer, checked against brute force or their stated error bounds."""

import math

from pyspark.sql import functions as F

from tablesync.plans import products, validation
from tablesync.tables import read_feed


def test_partition_bounds_within_one_percent(spark, sf001):
    lines = read_feed(spark, sf001, "receipt_lines")
    ids = sorted(r.line_id for r in lines.select("line_id").collect())
    n = len(ids)
    bounds = validation.partition_bounds_estimate(spark, sf001).orderBy("bound_no").collect()
    assert [b.bound_no for b in bounds] == list(range(1, 16))
    values = [b.line_id for b in bounds]
    assert values == sorted(values) and ids[0] <= values[0] and values[-1] <= ids[-1]
    import bisect
    for k, v in enumerate(values, start=1):
        assert abs(bisect.bisect_left(ids, v) - k * n / 16) <= 0.01 * n


def test_distinct_products_within_five_percent(spark, odd):
    est = {r.shop_id: r.distinct_plu for r in validation.approx_distinct_plu_per_shop(spark, odd).collect()}
    lines = read_feed(spark, odd, "receipt_lines").where("shop_id IS NOT NULL")
    exact = {r.shop_id: r.n for r in lines.groupBy("shop_id").agg(F.countDistinct("plu").alias("n")).collect()}
    assert set(est) == set(exact)
    for shop, n in exact.items():
        assert abs(est[shop] - n) <= math.ceil(0.05 * n)


def test_sample_size_and_repeatability(spark, sf001):
    n = read_feed(spark, sf001, "receipt_lines").count()
    a = validation.sample_rows_check(spark, sf001)
    b = validation.sample_rows_check(spark, sf001)
    size = a.count()
    assert abs(size - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_dedupe_any_keeps_one_whole_row_per_pair(spark, odd):
    lines = read_feed(spark, odd, "receipt_lines")
    out = validation.dedupe_any(spark, odd)
    assert out.count() == lines.select("shop_id", "plu").distinct().count()
    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    every = {key(r) for r in lines.collect()}
    assert all(key(r) in every for r in out.collect())


def test_null_report_matches_brute_force(spark, odd):
    report = {(r.table_name, r.column_name): r for r in validation.null_column_report(spark, odd).collect()}
    df = read_feed(spark, odd, "receipt_lines").toPandas()
    for c in df.columns:
        r = report[("receipt_lines", c)]
        assert r.row_count == len(df)
        if c == "quantity":
            raw = read_feed(spark, odd, "receipt_lines").select(c).collect()
            assert r.null_count == sum(1 for x in raw if x[0] is None)
            assert r.nan_count == sum(1 for x in raw if x[0] is not None and math.isnan(x[0]))
        else:
            assert r.null_count == int(df[c].isna().sum())


def test_table_definition_types(spark, sf0001):
    got = {(r.table_name, r.column_name): r.store_type for r in validation.columnar_table_definition(spark, sf0001).collect()}
    assert got[("receipt_lines", "kind")] == "Int8"
    assert got[("receipt_lines", "price")] == "Float64"
    assert got[("receipt_lines", "is_promo")] == "UInt8"
    assert got[("shops", "opened_on")] == "Date"
    assert got[("products", "updated_at")] == "DateTime"


def test_schema_compare(spark, sf0001):
    got = {r.column_name: (r.status, r.same_type) for r in validation.schema_compare(spark, sf0001).collect()}
    assert got["plu"] == ("both", True)
    assert got["feed_id"] == ("source_only", None)
    assert got["unit"] == ("target_only", None)


def test_replay_equals_merging_day_by_day(spark, sf0001):
    """Brute force in plain Python: apply each day's winners to a dict, in day order, NULL day last."""
    from tablesync.functions.time import utc_date

    master = {r.plu: r.asDict() for r in read_feed(spark, sf0001, "products").collect()}
    feed = read_feed(spark, sf0001, "product_feed").where("plu IS NOT NULL")
    rows = [r.asDict() for r in feed.withColumn("day", F.unix_date(utc_date("changed_at"))).collect()]
    days = sorted({r["day"] for r in rows if r["day"] is not None}) + [None]
    for d in days:
        winners = {}
        for r in rows:
            if r["day"] == d and (r["plu"] not in winners or (r["seq"], r["feed_id"]) > (winners[r["plu"]]["seq"], winners[r["plu"]]["feed_id"])):
                winners[r["plu"]] = r
        for plu, w in winners.items():
            old = master.pop(plu, None)
            if w["op"] != "D":
                master[plu] = {
                    "plu": plu, "product_name": w["product_name"], "category": w["category"],
                    "unit": old["unit"] if old else None, "list_price": w["list_price"],
                    "barcode": old["barcode"] if old else None, "is_weighted": w["is_weighted"],
                    "updated_at": w["changed_at"],
                }
    fast = products.products_replay_by_day(spark, sf0001)
    cols = fast.columns
    expected = sorted((tuple(m[c] for c in cols) for m in master.values()), key=str)
    assert sorted(map(tuple, fast.collect()), key=str) == expected


def test_replay_resumes_after_a_stop(spark, sf0001):
    import tempfile

    master = read_feed(spark, sf0001, "products")
    feed = read_feed(spark, sf0001, "product_feed")
    state = tempfile.mkdtemp(prefix="replay-")
    for day in ("2026-02-01", "2026-05-01"):
        products.replay_days(spark, master, feed.where(F.col("changed_at") < day), state)
    resumed = products.replay_days(spark, master, feed, state)
    once = products.replay_rounds(master, feed)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
