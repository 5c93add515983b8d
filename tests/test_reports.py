import pytest

from tablesync.plans import reports
from tests.expected import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_subtotals_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_matches_sql(reports.sales_report_subtotals(spark, base), base, reports.SALES_BY_MONTH_SQL)
