"""Jobs on till lines against plain loops over rows made up for the test."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablesync.plans.cases import orphan_checks
from tablesync.plans.sales import OPENED_CASES_SQL, SalesSummary, cases_open_from_sales, new_cases, open_cases, units_lost
from tablesync.tables import schema_of
from tests.expected import assert_matches_sql

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def line(line_id, at, shop=1, plu=1, kind=1, quantity=1.0, delay=dt.timedelta(hours=1)):
    return (line_id, line_id, shop, plu, at, at + delay, kind, quantity, None, None, None, None, None)


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, schema_of("receipt_lines")).repartition(4)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    made = []
    for i in range(900):
        at = START + dt.timedelta(minutes=rng.randrange(90 * 24 * 2) * 30)
        shop, plu = rng.choice([1, 1, 1, 2, None]), rng.choice([1, 1, 2, 3, None])
        quantity = rng.choice([1.0, 2.5, -1.0, None, float("nan")])
        made.append(line(i, at, shop, plu, rng.choice([1, 1, 1, 2, -1]), quantity, dt.timedelta(hours=rng.randrange(200))))
    return made + made[:50]


def test_units_lost(spark, rows):
    rng = random.Random(3)
    cases = []
    for i in range(120):
        start = START + dt.timedelta(minutes=rng.randrange(100 * 24 * 2) * 30)
        close = rng.choice([None, start - DAY, start + rng.randrange(1, 90) * dt.timedelta(hours=7)])
        cases.append((i, rng.choice([1, 2]), rng.choice([1, 2, 9]), start, close, rng.choice([1, 2, 2]), 5.0))
    found = {r.case_id: r for r in units_lost(spark.createDataFrame(cases, schema_of("stock_cases")), lines_frame(spark, rows)).collect()}
    once = {r[0]: r for r in rows}.values()
    closed = [c for c in cases if c[5] == 2 and c[4]]
    assert found.keys() == {c[0] for c in closed}
    for case_id, shop, plu, start, close, _, _ in closed:
        sold = [r[7] for r in once if r[2:4] == (shop, plu) and r[6] == 1 and r[7] == r[7] and r[7] is not None and start - 28 * DAY <= r[4] < start]
        rate = sum(sold) / 28 if sold else 3 / 7
        assert found[case_id].sale_lines == len(sold)
        assert found[case_id].daily_rate == pytest.approx(rate)
        assert found[case_id].lost_units == pytest.approx(rate * ((close - start) / DAY))


def test_cases_open_once_for_products_that_stopped(spark):
    def sold(first_id, plu, days, shop=1):
        return [line(first_id + i, START + day * DAY, shop, plu) for i, day in enumerate(days)]

    rows = (
        sold(0, 1, [0, 2, 4, 6, 8]) + sold(10, 2, [0, 1, 2, 3, 12]) + sold(20, 3, [0, 2, 4, 6]) + sold(30, 4, [0, 2, 4, 6, 8])
        + sold(40, 5, [0, 0, 0, 0, 0]) + sold(50, 6, [0, 9, 10, 11, 20]) + sold(60, 7, [0, 2, 4, 6, 8]) + sold(70, None, range(6))
    )
    # Products 1 and 7 stopped; 4 did too, but has an open case. 6 has been silent for no longer than before.
    closed = (5, 1, 7, START, START, 2, 1.0)
    cases = spark.createDataFrame([(8, 1, 4, START, None, 1, None), closed], schema_of("stock_cases"))
    path = tempfile.mkdtemp(prefix="cases-") + "/cases"
    cases.write.parquet(path)
    for _ in range(2):
        open_cases(spark, path, lines_frame(spark, rows + rows[:7]))
        now = spark.read.parquet(path)
        new = now.where("case_id NOT IN (5, 8)").collect()
        assert sorted(r[1:] for r in new) == [(1, p, (START + 8 * DAY).replace(tzinfo=None), None, 1, None) for p in (1, 7)]
        assert len({r.case_id for r in new}) == 2 and now.count() == 4
    assert new_cases(cases, lines_frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_opened_cases_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_matches_sql(cases_open_from_sales(spark, base).drop("case_id"), base, OPENED_CASES_SQL)


@pytest.mark.parametrize("cuts", [[], [10, 20, 80], [1, 2, 3, 50, 60, 61]])
def test_summary_does_not_depend_on_rounds(spark, rows, cuts):
    expected = defaultdict(lambda: [0, 0.0, None])
    for _, _, shop, plu, at, _, kind, quantity, *_ in {r[0]: r for r in rows}.values():
        if shop and plu:
            entry = expected[shop, plu, at.date()]
            entry[0] += 1
            if kind == 1:
                entry[1] += quantity if quantity is not None and quantity == quantity else 0.0
                entry[2] = max(entry[2] or at, at)
    summary, lines = SalesSummary(spark, tempfile.mkdtemp(prefix="sales-") + "/summary"), lines_frame(spark, rows)
    ends = [int((START + day * DAY).timestamp() * 1e6) for day in [*cuts, 200]]
    for until in ends:
        summary.add_round(lines, until)
        if until != ends[0]:
            summary.add_round(lines, until)  # repeated after a stop
    found = {(r.shop_id, r.plu, r.sale_date): r for r in summary.read().withColumn("last", F.unix_micros("last_sold_at")).collect()}
    assert found.keys() == expected.keys()
    for key, (count, sold, last) in expected.items():
        assert (found[key].line_count, found[key].last) == (count, last and int(last.timestamp() * 1e6))
        assert found[key].sold_quantity == pytest.approx(sold)
    if cuts:
        with pytest.raises(ValueError):
            summary.add_round(lines, ends[0])


def test_checks_that_close_no_case(spark):
    at = START + 5 * DAY
    cases = spark.createDataFrame([(1, 1, 1, at, None, 1, None)], schema_of("stock_cases"))
    rows = [(10, 1, 1, at, None, None), (11, 1, 1, at - DAY, None, None), (12, 9, 1, at, None, None), (13, None, 1, at, None, None)]
    found = orphan_checks(spark.createDataFrame(rows + rows, schema_of("shelf_checks")), cases).collect()
    assert sorted(map(tuple, found)) == [(11, 1, "before_start"), (12, 9, "unknown_case"), (13, None, "null_case")]
