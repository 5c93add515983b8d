"""Keeping the case table right and small: close by sales, merge overlapping cases, archive closed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.time import month_text, utc_date, whole_seconds
from tablesync.operators.changes import update_from
from tablesync.plans.cases import CLOSED, lost_sales
from tablesync.session import hadoop_fs, path_exists, scratch_path
from tablesync.tables import read_feed, schema_of

OPEN, SALE = 1, 1
PAIR = ["shop_id", "plu"]


# ---------------------------------------------------------------- products that sold again


def first_sales_after(cases: DataFrame, lines: DataFrame) -> DataFrame:
    """``case_id`` and ``sold_at``, the shop's first sale of the product after the case started.

    Sales are put in order by day only: the day on which a case starts is joined line by line, and of
    every later day its first sale is enough. A product that sells all the time fills no task so.
    Cases without a later sale are left out.
    """
    day = F.unix_date(utc_date("start_date")).alias("day")
    started = cases.select("case_id", *PAIR, "start_date", day)
    sales = lines.where((F.col("kind") == SALE) & F.col("shop_id").isNotNull() & F.col("plu").isNotNull()).select(
        *PAIR, F.unix_date(utc_date("check_date_time")).alias("day"), F.col("check_date_time").alias("sold_at")
    )
    same_day = started.join(sales, [*PAIR, "day"]).where(F.col("sold_at") > F.col("start_date")).select("case_id", "sold_at")
    first_of_day = sales.groupBy(*PAIR, "day").agg(F.min("sold_at").alias("sold_at")).withColumn("case_id", F.lit(None).cast("long"))
    # Latest day first, so that the sum over later days grows by one row at a time.
    later = Window.partitionBy(*PAIR).orderBy(-F.col("day")).rangeBetween(Window.unboundedPreceding, -1)
    in_order = first_of_day.unionByName(started.drop("start_date").withColumn("sold_at", F.lit(None).cast("timestamp")))
    later_day = in_order.withColumn("sold_at", F.min("sold_at").over(later)).where("case_id IS NOT NULL AND sold_at IS NOT NULL")
    return same_day.unionByName(later_day.select("case_id", "sold_at")).groupBy("case_id").agg(F.min("sold_at").alias("sold_at"))


def close_by_sales(cases: DataFrame, lines: DataFrame) -> DataFrame:
    """Close every open case whose product sold again in the shop, at the time of that sale."""
    sold = first_sales_after(cases.where(F.col("status") == OPEN), lines)
    return update_from(
        cases,
        sold,
        "case_id",
        {
            "close_date": F.col("c.sold_at"),
            "status": F.lit(CLOSED),
            "lost_sales": lost_sales(F.col("c.sold_at"), F.col("t.start_date")),
        },
        unique=True,
    )


# ---------------------------------------------------------------- overlapping cases

#: End of cases that are still open.
NEVER = "9999-12-31 00:00:00"


def remaining_ids(cases: DataFrame) -> DataFrame:
    """``cases`` with ``ends`` and ``remaining_id``, the case into which each one is merged (itself, if none).

    Cases of one shop and product that overlap, directly or through others, become the earliest of them.
    A closed case without a closing time has no known end and merges with nothing.
    """
    ends = F.when(F.col("status") == OPEN, F.lit(NEVER).cast("timestamp")).otherwise(
        F.when(F.col("close_date").isNotNull(), F.greatest("close_date", "start_date"))
    )
    with_end = cases.withColumn("ends", ends)
    in_order = Window.partitionBy(*PAIR).orderBy("start_date", "case_id")
    before = F.max("ends").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("start_date") > before)
    # The last case that began a group, up to each row.
    first = F.last(F.when(F.col("begins"), F.col("case_id")), ignorenulls=True).over(in_order)
    merged = with_end.where("ends IS NOT NULL").withColumn("begins", begins).withColumn("remaining_id", first).drop("begins")
    return merged.unionByName(with_end.where("ends IS NULL").withColumn("remaining_id", F.col("case_id")))


def merge_overlapping(cases: DataFrame, checks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The remaining cases, with ``merged_cases``, and the checks with their case ids moved to them.

    Both come from the same grouping, so a caller that replaces both tables keeps them consistent.
    Checks that name no case, or an unknown one, stay as they are.
    """
    grouped = remaining_ids(cases)
    row = F.struct(*cases.columns)
    groups = grouped.groupBy("remaining_id").agg(
        F.min_by(row, F.struct("start_date", "case_id")).alias("first"),
        F.count("*").alias("merged_cases"),
        F.max((F.col("status") == OPEN).cast("int")).alias("open"),
        F.max("ends").alias("ends"),
    )
    closed = F.when(F.col("open") == 0, F.col("ends"))
    new: dict[str, Column] = {
        "close_date": closed,
        "status": F.when(F.col("open") == 1, OPEN).otherwise(CLOSED),
        "lost_sales": lost_sales(closed, F.col("first.start_date")),
    }
    alone = F.col("merged_cases") == 1
    kept = groups.select(
        *(F.when(alone, F.col(f"first.{c}")).otherwise(new.get(c, F.col(f"first.{c}"))).alias(c) for c in cases.columns), "merged_cases"
    )
    moved = grouped.where("remaining_id <> case_id").select("case_id", "remaining_id")
    return kept, update_from(checks, moved, "case_id", {"case_id": F.col("c.remaining_id")}, unique=True)


def checks_per_case(cases: DataFrame, checks: DataFrame) -> DataFrame:
    """``cases`` with ``check_count``, how many different checks name each."""
    counts = checks.where("case_id IS NOT NULL").groupBy("case_id").agg(F.count_distinct("check_id").alias("check_count"))
    return cases.join(counts, "case_id", "left").fillna(0, ["check_count"])


# ---------------------------------------------------------------- archive


class CaseArchive:
    """A working table of cases and an archive of closed ones, each case in exactly one of them.

    A move writes the closed cases to the archive first, then the working table without them to a new
    folder. Spark's success mark in that folder is the moment of the move: before it, readers see the
    earlier working table and leave the unfinished move out of the archive. A move that was stopped is
    simply made again and replaces what it left. One job may move at a time; readers only read. Folders
    of earlier working tables stay until someone removes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def last_move(self) -> int | None:
        """Number of the last finished move, 0 after the table was made, None before."""
        live = f"{self.path}/live"
        if not path_exists(self.spark, live):
            return None
        fs, folder = hadoop_fs(self.spark, live)
        moves = [int(status.getPath().getName().removeprefix("after-")) for status in fs.listStatus(folder)]
        return max((move for move in moves if path_exists(self.spark, f"{live}/after-{move}/_SUCCESS")), default=None)

    def create(self, cases: DataFrame) -> None:
        if self.last_move() is not None:
            raise ValueError(f"there is a case table in {self.path} already")
        self._write_live(cases, 0)

    def _write_live(self, cases: DataFrame, move: int) -> None:
        cases.write.mode("overwrite").parquet(f"{self.path}/live/after-{move}")

    def live(self) -> DataFrame:
        return self.spark.read.schema(schema_of("stock_cases")).parquet(f"{self.path}/live/after-{self.last_move()}")

    def archived(self) -> DataFrame:
        """Cases of finished moves, with ``closed_month``, by which the files are divided."""
        schema = schema_of("stock_cases").add("closed_month", "string")
        moves = range(1, (self.last_move() or 0) + 1)
        parts = [path for move in moves if path_exists(self.spark, path := f"{self.path}/archive/move-{move}")]
        if not parts:
            return self.spark.createDataFrame([], schema)
        tables = [self.spark.read.schema(schema).parquet(part) for part in parts]
        together = tables[0]
        for table in tables[1:]:
            together = together.unionByName(table)
        return together

    def move_closed(self) -> None:
        """Move every closed case with a closing time. Does nothing if there is none."""
        live, move = self.live(), self.last_move() + 1
        done = F.coalesce((F.col("status") == CLOSED) & F.col("close_date").isNotNull(), F.lit(False))
        if live.where(done).isEmpty():
            return
        lost = F.when(F.isnan("lost_sales"), 0.0).otherwise(F.coalesce("lost_sales", F.lit(0.0)))
        stored = live.where(done).withColumns({
            "closed_month": month_text(utc_date("close_date")), "start_date": whole_seconds("start_date"),
            "close_date": whole_seconds("close_date"), "lost_sales": lost,
        })
        stored.repartitionByRange("closed_month", "case_id").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("closed_month").parquet(f"{self.path}/archive/move-{move}")
        self._write_live(live.where(~done), move)

    def read(self) -> DataFrame:
        """All cases, with the table that holds each in ``store``."""
        return self.archived().drop("closed_month").withColumn("store", F.lit("archive")).unionByName(
            self.live().withColumn("store", F.lit("live"))
        )


# ---------------------------------------------------------------- jobs over a folder of feeds


def cases_close_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return close_by_sales(read_feed(spark, base_dir, "stock_cases"), read_feed(spark, base_dir, "receipt_lines"))


def cases_merge_overlapping(spark: SparkSession, base_dir: str) -> DataFrame:
    cases, checks = merge_overlapping(read_feed(spark, base_dir, "stock_cases"), read_feed(spark, base_dir, "shelf_checks"))
    return checks_per_case(cases, checks)


def cases_archive_closed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the closed cases of a copy of the case table and return both tables' rows."""
    archive = CaseArchive(spark, scratch_path(spark, "case-archive"))
    archive.create(read_feed(spark, base_dir, "stock_cases"))
    archive.move_closed()
    return archive.read()


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), used by the tests

CLOSED_BY_SALES_SQL = """
WITH sold AS (SELECT c.case_id, min(r.check_date_time) AS sold_at FROM stock_cases c JOIN receipt_lines r
              ON r.shop_id = c.shop_id AND r.plu = c.plu AND r.kind = 1 AND r.check_date_time > c.start_date
              WHERE c.status = 1 GROUP BY 1)
SELECT c.case_id, c.shop_id, c.plu, c.start_date, coalesce(s.sold_at, c.close_date) AS close_date,
       CASE WHEN s.case_id IS NULL THEN c.status ELSE 2 END AS status,
       CASE WHEN s.case_id IS NULL THEN c.lost_sales
            ELSE (epoch_us(s.sold_at) - epoch_us(c.start_date)) / 86400000000.0 * 3.0 / 7.0 END AS lost_sales
FROM stock_cases c LEFT JOIN sold s ON s.case_id = c.case_id
"""

ARCHIVED_CASES_SQL = """
SELECT case_id, shop_id, plu, date_trunc('second', start_date) AS start_date, date_trunc('second', close_date) AS close_date, status,
       CASE WHEN lost_sales IS NULL OR isnan(lost_sales) THEN 0.0 ELSE lost_sales END AS lost_sales, 'archive' AS store
FROM stock_cases WHERE status = 2 AND close_date IS NOT NULL
UNION ALL
SELECT case_id, shop_id, plu, start_date, close_date, status, lost_sales, 'live'
FROM stock_cases WHERE status <> 2 OR close_date IS NULL
"""
