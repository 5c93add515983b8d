"""Loading the till feed into the column-store receipts table.

The store keeps one row per till line in thirteen columns: the sale date
(``receipt_date``, the UTC date of the sale) picks the monthly partition,
times are cut to whole seconds, NULLs become type defaults, the price is a
DOUBLE and the promo flag a 0/1 byte.  ``fiscal_sent_at`` stays behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.time import month_text, utc_date
from tablesync.operators.prepare import dedupe_rows, require_no_temporal_nulls
from tablesync.session import scratch_path
from tablesync.sinks.columnar import ColumnarTable
from tablesync.tables import read_feed

STORE_COLUMNS = [
    "line_id", "receipt_id", "shop_id", "plu", "check_date_time", "receipt_date", "created", "kind",
    "quantity", "price", "is_promo", "cashier", "till_note",
]
DATE_COLUMN = "receipt_date"


def receipts_table(spark: SparkSession, path: str, keys=None) -> ColumnarTable:
    """The receipts table at ``path``: monthly folders of ``receipt_date``, keys default to all columns."""
    return ColumnarTable(spark, path, DATE_COLUMN, keys)


def as_receipt_rows(lines: DataFrame) -> DataFrame:
    """Till lines in the store's column order, with the UTC sale date added."""
    with_date = lines.withColumn(DATE_COLUMN, utc_date("check_date_time"))
    return with_date.select(*STORE_COLUMNS)


def load_receipts(table: ColumnarTable, lines: DataFrame, mode: str = "append", check: DataFrame | None = None) -> None:
    """Validate, prepare and load till lines under ``mode`` (copies are kept)."""
    table.load(as_receipt_rows(lines), mode, None if check is None else as_receipt_rows(check))


# ---------------------------------------------------------------- clean load and quarantine

QUARANTINE_REASON = "reason"


def classify_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with the first check it fails, or NULL when it is usable.

    Checks in order: a shop, a product code, a code the product master knows,
    a quantity that is a number.  The master is small and fixed in size, so
    adaptive execution broadcasts it from its measured size.
    """
    known = products.select("plu", F.lit(True).alias("__known")).dropDuplicates(["plu"])
    j = lines.join(known, "plu", "left")
    reason = (
        F.when(F.col("shop_id").isNull(), "null_shop")
        .when(F.col("plu").isNull(), "null_plu")
        .when(F.col("__known").isNull(), "unknown_plu")
        .when(F.col("quantity").isNull() | F.isnan("quantity"), "bad_quantity")
    )
    return j.select(*lines.columns, reason.alias(QUARANTINE_REASON))


def usable_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Usable lines, once per line id (filtered before deduplicating)."""
    ok = classify_lines(lines, products).where(F.col(QUARANTINE_REASON).isNull()).drop(QUARANTINE_REASON)
    return dedupe_rows(ok)


def quarantined_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, once per line id, with the reason."""
    bad = classify_lines(lines, products).where(F.col(QUARANTINE_REASON).isNotNull())
    return bad.select("line_id", QUARANTINE_REASON).dropDuplicates(["line_id"])


def clean_load(table: ColumnarTable, lines: DataFrame, products: DataFrame, quarantine_path: str) -> None:
    """Load usable lines once per line id and write the rest to a quarantine table beside it.

    Nothing is written when the lines are refused, and the quarantine of an earlier load is replaced.
    """
    # Copies are identical, so the usable lines before deduplication hold the same
    # NULL dates: validating them skips the deduplication shuffle.
    usable = classify_lines(lines, products).where(F.col(QUARANTINE_REASON).isNull()).drop(QUARANTINE_REASON)
    load_receipts(table, usable_lines(lines, products), "append", check=usable)
    quarantined_lines(lines, products).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(quarantine_path)


# ---------------------------------------------------------------- reloads and resumable loads


def sold_between(lines: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Lines sold from ``first`` to before ``end`` (UTC days), as a range that the file scan can use to skip data."""
    low, high = (F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)) for d in (first, end))
    return lines.where((F.col("check_date_time") >= low) & (F.col("check_date_time") < high))


def reload_day(table: ColumnarTable, lines: DataFrame, day: dt.date | str) -> None:
    """Replace the rows of one sale day with freshly prepared rows from the feed.

    The day's rows are validated and prepared before anything is removed;
    its month is then rebuilt (other days of the month as stored, plus the
    new day) and swapped in as a unit, so a rerun gives the same table.
    """
    day = dt.date.fromisoformat(str(day))
    day_lit = F.lit(day)
    fresh = as_receipt_rows(sold_between(lines, day, day + dt.timedelta(days=1)))
    require_no_temporal_nulls(fresh)
    prepared = table.prepare(fresh, validate=False).withColumn(table.month_column, month_text(day_lit, table.month_format))
    month = table.month_of(day)
    kept = table.read(with_month=True).where((F.col(table.month_column) == month) & (F.col(DATE_COLUMN) != day_lit))
    table.replace_months(kept.unionByName(prepared, allowMissingColumns=True), [month])


def reload_late_days(table: ColumnarTable, lines: DataFrame, since) -> None:
    """Reload every sale day that received lines arriving after ``since`` (the last load's mark).

    The touched days are found from the feed; each affected month is rebuilt
    from its stored rows of untouched days plus freshly prepared rows of the
    touched days, and all those months are replaced in one job, each month as
    a unit.  Rerunning with the same mark gives the same table.
    """
    late = lines.where(F.col("created") > F.lit(since).cast("timestamp"))
    days = late.select(utc_date("check_date_time").alias(DATE_COLUMN)).distinct()
    first, last = days.agg(F.min(DATE_COLUMN), F.max(DATE_COLUMN)).first()
    if first is None:
        return
    fresh = as_receipt_rows(sold_between(lines, first, last + dt.timedelta(days=1))).join(days, DATE_COLUMN, "left_semi")
    require_no_temporal_nulls(fresh)
    month = month_text(F.col(DATE_COLUMN), table.month_format)
    prepared = table.prepare(fresh, validate=False).withColumn(table.month_column, month)
    months = days.select(month.alias(table.month_column)).distinct()
    stored = table.read(with_month=True).join(months, table.month_column, "left_semi")
    kept = stored.join(days, DATE_COLUMN, "left_anti")
    table.replace_months(kept.unionByName(prepared, allowMissingColumns=True))


def finished_months(spark: SparkSession, progress_path: str) -> set[str]:
    try:
        return {r[0] for r in spark.read.parquet(progress_path).select("month").distinct().collect()}
    except Exception as exc:  # no progress recorded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise


def load_by_month(table: ColumnarTable, lines: DataFrame, progress_path: str) -> list[str]:
    """Load the feed one month of sale date at a time, oldest first, resumably.

    Each month replaces its folder (so a half-written month from a stopped
    run is replaced, not appended to) and is then recorded in
    ``progress_path``; a restart skips recorded months.  Returns
    the months loaded.
    """
    spark = table.spark
    rows = as_receipt_rows(lines)
    require_no_temporal_nulls(rows)
    month = month_text(F.col(DATE_COLUMN), table.month_format)
    months = sorted(r[0] for r in rows.select(month.alias("m")).distinct().collect())
    done = finished_months(spark, progress_path)
    loaded = []
    for m in months:
        if m in done:
            continue
        first = dt.datetime.strptime(m, "%Y%m").date()
        part = as_receipt_rows(sold_between(lines, first, (first + dt.timedelta(days=31)).replace(day=1)))
        prepared = table.prepare(part, validate=False).withColumn(table.month_column, F.lit(m))
        table.replace_months(prepared)
        spark.createDataFrame([(m,)], "month STRING").write.mode("append").parquet(progress_path)
        loaded.append(m)
    return loaded


def month_count_check(lines: DataFrame, table: ColumnarTable) -> DataFrame:
    """Rows per month (yyyy-MM) in the feed and in the loaded table, and whether they match."""
    src = lines.groupBy(month_text(utc_date("check_date_time")).alias("month")).agg(F.count(F.lit(1)).alias("source_rows"))
    tgt = table.read().groupBy(month_text(F.col(DATE_COLUMN)).alias("month")).agg(F.count(F.lit(1)).alias("target_rows"))
    j = src.join(tgt, "month", "full")
    return j.select(
        "month",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    ).withColumn("matches", F.col("source_rows") == F.col("target_rows"))


# ---------------------------------------------------------------- jobs over a folder of feeds


def receipts_columnar_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the whole till feed into a new receipts table and read it back."""
    table = receipts_table(spark, scratch_path(spark, "receipts"))
    load_receipts(table, read_feed(spark, base_dir, "receipt_lines"), "append")
    return table.read()


def receipts_columnar_create(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the receipts table (refusing an existing one) and load the till feed."""
    table = receipts_table(spark, scratch_path(spark, "receipts"))
    load_receipts(table, read_feed(spark, base_dir, "receipt_lines"), "create")
    return table.read()


def receipts_clean_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load usable lines once each; unusable ones go to a quarantine table beside the load."""
    table = receipts_table(spark, scratch_path(spark, "receipts"))
    clean_load(table, read_feed(spark, base_dir, "receipt_lines"), read_feed(spark, base_dir, "products"), table.path + "_quarantine")
    return table.read()


def receipts_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table written beside a clean load."""
    table = receipts_table(spark, scratch_path(spark, "receipts"))
    quarantine = table.path + "_quarantine"
    clean_load(table, read_feed(spark, base_dir, "receipt_lines"), read_feed(spark, base_dir, "products"), quarantine)
    return spark.read.parquet(quarantine)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), used by the tests

PREPARED_RECEIPTS_SQL = """
SELECT line_id, receipt_id, coalesce(shop_id, 0) AS shop_id, coalesce(plu, 0) AS plu,
       date_trunc('second', check_date_time) AS check_date_time, CAST(check_date_time AS DATE) AS receipt_date,
       date_trunc('second', created) AS created, kind,
       CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END AS quantity,
       CAST(coalesce(price, 0) AS DOUBLE) AS price, CAST(coalesce(is_promo, false) AS TINYINT) AS is_promo,
       coalesce(cashier, '') AS cashier, coalesce(till_note, '') AS till_note
FROM receipt_lines
"""

CLEAN_RECEIPTS_SQL = PREPARED_RECEIPTS_SQL.replace(
    "FROM receipt_lines",
    """FROM (SELECT DISTINCT * FROM receipt_lines
      WHERE shop_id IS NOT NULL AND plu IN (SELECT plu FROM products)
        AND quantity IS NOT NULL AND NOT isnan(quantity))""",
)

QUARANTINED_LINES_SQL = """
SELECT DISTINCT line_id,
       CASE WHEN shop_id IS NULL THEN 'null_shop' WHEN plu IS NULL THEN 'null_plu'
            WHEN plu NOT IN (SELECT plu FROM products) THEN 'unknown_plu' ELSE 'bad_quantity' END AS reason
FROM receipt_lines
WHERE shop_id IS NULL OR plu IS NULL OR plu NOT IN (SELECT plu FROM products)
   OR quantity IS NULL OR isnan(quantity)
"""

JUNE_RECEIPTS_SQL = PREPARED_RECEIPTS_SQL + " WHERE CAST(check_date_time AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'"

MONTH_COUNTS_SQL = """
SELECT strftime(CAST(check_date_time AS DATE), '%Y-%m') AS month, count(*) AS source_rows,
       count(*) AS target_rows, true AS matches
FROM receipt_lines GROUP BY 1
"""
