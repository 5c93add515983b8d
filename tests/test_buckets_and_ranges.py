"""Tables in buckets, reconciliation by ranges of keys, and reads by measured cuts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tablesync.operators.changes import differing_ranges, reconcile, reconcile_by_ranges, update_from
from tablesync.plans import cases, layout, products
from tablesync.session import scratch_path
from tests.expected import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_matches_sql(products.sync_reconcile_by_ranges(spark, base), base, products.RECONCILED_PRODUCTS_SQL)
    assert_matches_sql(layout.cases_close_in_buckets(spark, base), base, cases.CLOSED_CASES_SQL)


def test_a_table_in_buckets_is_not_shuffled_for_a_change(spark):
    table = spark.range(2000).select(F.col("id").alias("k"), F.lit(0).alias("v"))
    target = layout.save_in_buckets(table, "numbers_in_buckets", scratch_path(spark, "numbers"), ["k"], 16)
    changes = spark.range(0, 4000, 3).select(F.col("id").alias("k"), F.lit(1).alias("n"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changed = update_from(target, changes, "k", {"v": F.col("c.n")}, unique=True)
        assert changed.agg(F.sum("v")).first()[0] == len(range(0, 2000, 3))
        plan = changed._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_only_ranges_that_differ_are_compared(spark):
    source = spark.range(10_000).select(F.col("id").alias("k"), F.lit("a").alias("x"), F.lit(None).cast("string").alias("y"))
    swapped = F.col("k") == 5_000
    target = source.where("k <> 17").select(
        "k", F.when(~swapped, F.col("x")).alias("x"), F.when(swapped, F.col("x")).alias("y")
    ).unionByName(spark.createDataFrame([(None, "a", "b"), (10_500, "a", None)], "k long, x string, y string"))
    ranges = differing_ranges(source, target, "k", ["x", "y"], 100)
    assert len(ranges) == 3 and sum(last - first + 1 for first, last in ranges) < 500
    expected = {tuple(row) for row in reconcile(source, target, "k", ["x", "y"]).collect()}
    assert expected == {(17, "missing"), (5_000, "changed"), (10_500, "extra"), (None, "extra")}
    assert {tuple(row) for row in reconcile_by_ranges(source, target, "k", ["x", "y"], 100).collect()} == expected
    assert reconcile_by_ranges(source.limit(0), target.limit(0), "k", ["x", "y"]).isEmpty()
    assert reconcile_by_ranges(source, source, "k", ["x", "y"]).isEmpty()
