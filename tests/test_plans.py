"""Physical plans: no Python UDF in any job, filters and pruning reach the Parquet scan."""

import pytest

from tablesync.plans import JOBS
from tablesync.plans.receipts import load_receipts, receipts_table
from tablesync.session import scratch_path
from tablesync.tables import read_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
SKIP = {"case_duration_model", "stockout_risk_model"}  # trained eagerly; checked by their own tests


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP))
def test_no_python_or_pairwise_joins_in_job_plans(spark, sf0001, name):
    plan = plan_of(JOBS[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIRWISE_NODES), plan


def test_column_store_read_prunes_months_and_pushes_dates(spark, sf0001):
    table = receipts_table(spark, scratch_path(spark, "receipts-plan"))
    load_receipts(table, read_feed(spark, sf0001, "receipt_lines"), "append")
    plan = plan_of(table.read(date_from="2026-06-01", date_to="2026-06-30"))
    assert "PartitionFilters: [isnotnull(month" in plan
    assert "GreaterThanOrEqual(receipt_date,2026-06-01)" in plan


def test_winner_selection_prunes_unused_columns(spark, sf0001):
    from tablesync.plans.cases import cases_close_from_checks

    plan = plan_of(cases_close_from_checks(spark, sf0001))
    assert "remark" not in plan and "auditor" not in plan


def test_column_store_writes_range_partition_on_month_and_keys(spark, sf0001):
    from tablesync.sinks.columnar import monthly_layout

    lines = read_feed(spark, sf0001, "stock_cases")
    plan = plan_of(monthly_layout(lines, "start_date", ["shop_id", "plu", "case_id"]))
    assert "rangepartitioning(month" in plan and "shop_id" in plan
