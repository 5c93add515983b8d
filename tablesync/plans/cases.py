"""Out-of-stock cases and the shelf checks that close them.

A check closes its case: ``close_date`` becomes the check time, ``status`` 2
and ``lost_sales`` the elapsed days times 3/7 (units lost per day).  When a
case has several checks the latest one wins, ties going to the highest check id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.time import fractional_days, month_text, utc_date
from tablesync.operators.changes import pick_per_key, update_from
from tablesync.sinks.keyed import KeyedTable
from tablesync.tables import read_feed

KEY = "case_id"
CHECK_ORDER = ["check_date_time", "check_id"]
CLOSED = 2


def lost_sales(close_date, start_date):
    """Units lost while a case was open: elapsed fractional days times 3/7."""
    return fractional_days(close_date, start_date) * F.lit(3.0) / F.lit(7.0)


def winning_checks(checks: DataFrame) -> DataFrame:
    """One check per case: the latest, ties to the highest check id (NULL case ids dropped).

    Only the columns a closing uses are carried through the shuffle; the
    auditor's free-text remark never leaves the scan.
    """
    return pick_per_key(checks.select(KEY, *CHECK_ORDER), KEY, CHECK_ORDER, highest=True)


def close_cases(cases: DataFrame, checks: DataFrame) -> DataFrame:
    """Close every checked case from its winning check; other cases keep all values."""
    return update_from(
        cases,
        winning_checks(checks),
        KEY,
        {
            "close_date": F.col("c.check_date_time"),
            "status": F.lit(CLOSED),
            "lost_sales": lost_sales(F.col("c.check_date_time"), F.col("t.start_date")),
        },
    )


def case_table(spark: SparkSession, path: str) -> KeyedTable:
    """A case table kept as files, whose cases are closed as shelf checks arrive."""
    return KeyedTable(spark, path, winning_checks, close_cases)


def orphan_checks(checks: DataFrame, cases: DataFrame) -> DataFrame:
    """Checks that cannot close a case properly, once per check id, with the problem."""
    distinct_checks = checks.select("check_id", KEY, "check_date_time").dropDuplicates(["check_id"])
    known = cases.select(KEY, "start_date", F.lit(True).alias("__known"))
    # Checks without a case match nothing; in the join they would all meet in one task.
    unnamed = distinct_checks.where(F.col(KEY).isNull()).select("check_id", KEY, F.lit("null_case").alias("problem"))
    j = distinct_checks.where(F.col(KEY).isNotNull()).join(known, KEY, "left")
    problem = F.when(F.col("__known").isNull(), "unknown_case").when(F.col("check_date_time") < F.col("start_date"), "before_start")
    return j.select("check_id", KEY, problem.alias("problem")).where(F.col("problem").isNotNull()).unionByName(unnamed)


def lost_sales_per_shop_month(cases: DataFrame) -> DataFrame:
    """Cases, closed cases and lost sales per shop and month of case start (UTC)."""
    return cases.groupBy("shop_id", month_text(utc_date("start_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("status") == CLOSED).alias("closed_cases"),
        F.coalesce(F.sum("lost_sales"), F.lit(0.0)).alias("lost_sales"),
    )


# ---------------------------------------------------------------- jobs over a folder of feeds


def cases_close_from_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return close_cases(read_feed(spark, base_dir, "stock_cases"), read_feed(spark, base_dir, "shelf_checks"))


def checks_orphan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_checks(read_feed(spark, base_dir, "shelf_checks"), read_feed(spark, base_dir, "stock_cases"))


def lost_sales_by_shop_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return lost_sales_per_shop_month(read_feed(spark, base_dir, "stock_cases"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), used by the tests

CLOSED_CASES_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY check_date_time DESC, check_id DESC) AS rn
                          FROM shelf_checks WHERE case_id IS NOT NULL) WHERE rn = 1)
SELECT c.case_id, c.shop_id, c.plu, c.start_date,
       CASE WHEN w.case_id IS NULL THEN c.close_date ELSE w.check_date_time END AS close_date,
       CASE WHEN w.case_id IS NULL THEN c.status ELSE 2 END AS status,
       CASE WHEN w.case_id IS NULL THEN c.lost_sales
            ELSE (epoch_us(w.check_date_time) - epoch_us(c.start_date)) / 86400000000.0 * 3.0 / 7.0 END AS lost_sales
FROM stock_cases c LEFT JOIN w ON c.case_id = w.case_id
"""

ORPHAN_CHECKS_SQL = """
WITH d AS (SELECT DISTINCT check_id, case_id, check_date_time FROM shelf_checks)
SELECT d.check_id, d.case_id,
       CASE WHEN d.case_id IS NULL THEN 'null_case'
            WHEN c.case_id IS NULL THEN 'unknown_case'
            ELSE 'before_start' END AS problem
FROM d LEFT JOIN stock_cases c ON d.case_id = c.case_id
WHERE d.case_id IS NULL OR c.case_id IS NULL OR d.check_date_time < c.start_date
"""

LOST_SALES_BY_SHOP_MONTH_SQL = """
SELECT shop_id, strftime(CAST(start_date AS DATE), '%Y-%m') AS month,
       count(*) AS cases, count(*) FILTER (WHERE status = 2) AS closed_cases,
       coalesce(sum(lost_sales), 0.0) AS lost_sales
FROM stock_cases GROUP BY 1, 2
"""
