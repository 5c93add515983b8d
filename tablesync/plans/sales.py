"""What the tills say about stock: units lost in each case, products that stopped selling, daily sales.

Till lines are only ever grouped by shop, product and day before anything is put in order, so that a
product which a shop sells all the time is spread over its days instead of filling one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.time import MICROS_PER_DAY, fractional_days, utc_date
from tablesync.operators.changes import insert_rows
from tablesync.session import hadoop_fs, path_exists, scratch_path
from tablesync.tables import read_feed

SALE = 1
OPEN, CLOSED = 1, 2
PAIR = ["shop_id", "plu"]


def is_number(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.isnan(column)


# ---------------------------------------------------------------- units lost while a case was open

#: Days of sales before a case that its daily rate is taken from.
RATE_DAYS = 28
#: Units a day for products without any sale in that time.
FIXED_RATE = 3.0 / 7.0


def units_lost(cases: DataFrame, lines: DataFrame) -> DataFrame:
    """Units each closed case lost, at the rate its shop sold the product in the 28 days before.

    A window of 28 times 24 hours is a part of its first day, 27 whole days and a part of its last. The
    two parts are running sums within a day, read where the window begins and ends; the whole days are a
    moving sum over one row per day. So a line is summed once however many cases' windows hold it.
    Returned: ``case_id``, ``sale_lines``, ``daily_rate``, ``lost_units``. Copies of a line count once.
    """
    closed = cases.where((F.col("status") == CLOSED) & F.col("close_date").isNotNull())
    ends = closed.select(*PAIR, "case_id", F.unix_micros("start_date").alias("at"), F.explode(F.array(F.lit(True), F.lit(False))).alias("is_end"))
    ends = ends.withColumn("at", F.when(F.col("is_end"), F.col("at")).otherwise(F.col("at") - RATE_DAYS * MICROS_PER_DAY))
    sold = lines.where((F.col("kind") == SALE) & is_number("quantity") & F.col("shop_id").isNotNull() & F.col("plu").isNotNull())
    sold = sold.select(*PAIR, "line_id", F.unix_micros("check_date_time").alias("at"), "quantity")

    def by_day(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY).cast("int")).repartition(*PAIR, "day")

    events = by_day(sold).dropDuplicates([*PAIR, "day", "line_id"]).unionByName(by_day(ends), allowMissingColumns=True)
    # A window holds its first instant but not its last: where times are equal, ends come before lines.
    within = Window.partitionBy(*PAIR, "day").orderBy("at", F.col("line_id").isNotNull())
    before = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = within.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def part(value: Column) -> Column:
        return F.when(F.col("is_end"), F.sum(value).over(before)).otherwise(F.sum(value).over(after))

    parts = events.select("*", part(F.col("quantity")).alias("units"), F.when(
        F.col("is_end"), F.count("line_id").over(before)).otherwise(F.count("line_id").over(after)).alias("lines")).where("case_id IS NOT NULL")

    days = events.groupBy(*PAIR, "day").agg(F.sum("quantity").alias("units"), F.count("line_id").alias("lines"), F.max("is_end").alias("wanted"))
    whole = Window.partitionBy(*PAIR).orderBy("day").rangeBetween(1 - RATE_DAYS, -1)
    whole_days = days.select(*PAIR, "day", F.sum("units").over(whole).alias("day_units"), F.sum("lines").over(whole).alias("day_lines"), "wanted")
    last_days = parts.where("is_end").select(*PAIR, "day", "case_id").join(whole_days.where("wanted").drop("wanted"), [*PAIR, "day"])

    found = parts.select("case_id", "units", "lines").unionByName(last_days.select("case_id", F.col("day_units").alias("units"), F.col("day_lines").alias("lines")))
    sums = found.groupBy("case_id").agg(F.sum("units").alias("units"), F.coalesce(F.sum("lines"), F.lit(0)).alias("sale_lines"))
    rate = F.when(F.col("sale_lines") > 0, F.col("units") / RATE_DAYS).otherwise(FIXED_RATE)
    return (
        closed.join(sums, "case_id")
        .select("case_id", "sale_lines", rate.alias("daily_rate"), fractional_days("close_date", "start_date").alias("days"))
        .select("case_id", "sale_lines", "daily_rate", (F.col("daily_rate") * F.col("days")).alias("lost_units"))
    )


# ---------------------------------------------------------------- products that stopped selling

#: Days on which a product must have sold before its silence means anything.
MIN_SALE_DAYS = 5


def stopped_selling(lines: DataFrame) -> DataFrame:
    """``shop_id``, ``plu`` and last sale of products that a shop sold regularly and then no more.

    A product stopped selling if more days have passed from its last sale day to the feed's than in its
    longest gap between two sale days, of which it needs five or more.
    """
    sales = lines.where((F.col("kind") == SALE) & F.col("shop_id").isNotNull() & F.col("plu").isNotNull())
    days = sales.groupBy(*PAIR, utc_date("check_date_time").alias("day")).agg(F.max("check_date_time").alias("last_sale"))
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy(*PAIR).orderBy("day")))
    pairs = days.withColumn("gap", gap).groupBy(*PAIR).agg(
        F.count("*").alias("n_days"), F.max("gap").alias("longest_gap"), F.max("day").alias("last_day"), F.max("last_sale").alias("last_sale")
    )
    newest = sales.agg(F.max(utc_date("check_date_time")).alias("newest_day"))
    return (
        pairs.where(F.col("n_days") >= MIN_SALE_DAYS).join(F.broadcast(newest))  # one row
        .where(F.date_diff("newest_day", "last_day") > F.col("longest_gap")).select(*PAIR, "last_sale")
    )


def new_cases(cases: DataFrame, lines: DataFrame) -> DataFrame:
    """A case for every product that stopped selling in a shop where none is open for it, from its last sale on.

    New case ids lie above all ids in ``cases``. With the result in ``cases``, a second run finds nothing.
    """
    missing = stopped_selling(lines).join(cases.where(F.col("status") == OPEN).select(*PAIR), PAIR, "left_anti")
    highest = cases.agg(F.coalesce(F.max("case_id"), F.lit(0)).alias("highest"))
    found = missing.join(F.broadcast(highest)).select(  # one row
        (F.col("highest") + 1 + F.monotonically_increasing_id()).alias("case_id"), *PAIR, F.col("last_sale").alias("start_date"), F.lit(OPEN).alias("status")
    )
    return insert_rows(cases.limit(0), found)


def open_cases(spark: SparkSession, cases_path: str, lines: DataFrame) -> None:
    """Add the new cases to the case table at ``cases_path``. Spark shows them once the whole job is done; a repeated run adds nothing twice."""
    cases = spark.read.parquet(cases_path)
    new_cases(cases, lines).write.mode("append").parquet(cases_path)


# ---------------------------------------------------------------- daily sales, kept up to date in rounds

SUMMARY_KEY = [*PAIR, "sale_date"]


def daily_sales(lines: DataFrame) -> DataFrame:
    """Lines, units sold and last sale per shop, product and day. Copies of a line count once."""
    is_sale = F.col("kind") == SALE
    once = lines.where(F.col("shop_id").isNotNull() & F.col("plu").isNotNull()).select(
        *PAIR, utc_date("check_date_time").alias("sale_date"), "line_id", "check_date_time", "kind", "quantity"
    ).repartition(*SUMMARY_KEY).dropDuplicates([*SUMMARY_KEY, "line_id"])
    return once.groupBy(*SUMMARY_KEY).agg(
        F.count("*").alias("line_count"), F.coalesce(F.sum(F.when(is_sale & is_number("quantity"), F.col("quantity"))), F.lit(0.0)).alias("sold_quantity"),
        F.max(F.when(is_sale, F.col("check_date_time"))).alias("last_sold_at"),
    )


class SalesSummary:
    """Daily sales at ``path``, to which every round adds the lines that arrived since the one before.

    A round's sums are stored under the time it reaches to and merged with the others' on reading. A
    round that is repeated takes the place of its first run, so a stop at any point doubles nothing. A
    line belongs to the round of its arrival; copies share that time. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def rounds(self) -> list[int]:
        """Ends of the stored rounds, in microseconds since 1970, earliest first."""
        if not path_exists(self.spark, self.path):
            return []
        fs, folder = hadoop_fs(self.spark, self.path)
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(name.removeprefix("until=")) for name in names if name.startswith("until="))

    def add_round(self, lines: DataFrame, until: int) -> None:
        """Add what arrived up to ``until`` (microseconds since 1970) and after the round before it.

        Only the newest round may be repeated, since later ones begin where it ends.
        """
        ends = self.rounds()
        if ends and until < ends[-1]:
            raise ValueError(f"a round until {ends[-1]} is stored already")
        arrived = F.unix_micros("created")
        since = max((end for end in ends if end < until), default=None)
        new = lines.where(arrived <= until) if since is None else lines.where((arrived > since) & (arrived <= until))
        daily_sales(new).withColumn("until", F.lit(until)).write.partitionBy("until").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).groupBy(*SUMMARY_KEY).agg(
            F.sum("line_count").alias("line_count"), F.sum("sold_quantity").alias("sold_quantity"), F.max("last_sold_at").alias("last_sold_at")
        )


# ---------------------------------------------------------------- jobs over a folder of feeds


def cases_lost_sales_from_tills(spark: SparkSession, base_dir: str) -> DataFrame:
    return units_lost(read_feed(spark, base_dir, "stock_cases"), read_feed(spark, base_dir, "receipt_lines"))


def cases_open_from_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open cases in a copy of the case table and return the new ones."""
    cases, path = read_feed(spark, base_dir, "stock_cases"), scratch_path(spark, "cases")
    cases.write.parquet(path)
    open_cases(spark, path, read_feed(spark, base_dir, "receipt_lines"))
    return spark.read.parquet(path).join(cases.select("case_id"), "case_id", "left_anti")


def sales_summary_by_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales after four rounds, cut at quarters of the feed by arrival."""
    lines, summary = read_feed(spark, base_dir, "receipt_lines"), SalesSummary(spark, scratch_path(spark, "sales-summary"))
    arrived = F.unix_micros("created")
    ends = lines.agg(F.percentile_approx(arrived, [0.25, 0.5, 0.75]), F.max(arrived)).first()
    for until in sorted({*(ends[0] or []), ends[1]} - {None}):
        summary.add_round(lines, until)
    return summary.read()


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), used by the tests

UNITS_LOST_SQL = """
WITH sold AS (SELECT DISTINCT line_id, shop_id, plu, check_date_time, quantity FROM receipt_lines
              WHERE kind = 1 AND quantity IS NOT NULL AND NOT isnan(quantity)),
     closed AS (SELECT case_id, shop_id, plu, start_date, close_date FROM stock_cases WHERE status = 2 AND close_date IS NOT NULL),
     sums AS (SELECT c.case_id, any_value(c.start_date) AS start_date, any_value(c.close_date) AS close_date,
                     count(s.line_id) AS sale_lines, sum(s.quantity) AS units
              FROM closed c LEFT JOIN sold s ON s.shop_id = c.shop_id AND s.plu = c.plu
                   AND s.check_date_time >= c.start_date - INTERVAL 28 DAYS AND s.check_date_time < c.start_date
              GROUP BY c.case_id),
     rated AS (SELECT *, CASE WHEN sale_lines > 0 THEN units / 28 ELSE 3.0 / 7.0 END AS daily_rate FROM sums)
SELECT case_id, sale_lines, daily_rate,
       daily_rate * (epoch_us(close_date) - epoch_us(start_date)) / 86400000000.0 AS lost_units FROM rated
"""

OPENED_CASES_SQL = """
WITH sales AS (SELECT shop_id, plu, check_date_time, CAST(check_date_time AS DATE) AS day FROM receipt_lines
               WHERE kind = 1 AND shop_id IS NOT NULL AND plu IS NOT NULL),
     days AS (SELECT shop_id, plu, day, day - lag(day) OVER (PARTITION BY shop_id, plu ORDER BY day) AS gap
              FROM (SELECT DISTINCT shop_id, plu, day FROM sales)),
     pairs AS (SELECT shop_id, plu, max(gap) AS gap, max(day) AS day FROM days GROUP BY ALL HAVING count(*) >= 5)
SELECT p.shop_id, p.plu, (SELECT max(check_date_time) FROM sales s WHERE s.shop_id = p.shop_id AND s.plu = p.plu) AS start_date,
       CAST(NULL AS TIMESTAMP) AS close_date, 1 AS status, CAST(NULL AS DOUBLE) AS lost_sales
FROM pairs p WHERE (SELECT max(day) FROM sales) - p.day > p.gap
  AND NOT EXISTS (SELECT 1 FROM stock_cases c WHERE c.shop_id = p.shop_id AND c.plu = p.plu AND c.status = 1)
"""

DAILY_SALES_SQL = """
SELECT shop_id, plu, CAST(check_date_time AS DATE) AS sale_date, count(*) AS line_count,
       coalesce(sum(quantity) FILTER (WHERE kind = 1 AND quantity IS NOT NULL AND NOT isnan(quantity)), 0.0) AS sold_quantity,
       max(check_date_time) FILTER (WHERE kind = 1) AS last_sold_at
FROM (SELECT DISTINCT line_id, shop_id, plu, check_date_time, kind, quantity FROM receipt_lines)
WHERE shop_id IS NOT NULL AND plu IS NOT NULL GROUP BY ALL
"""
