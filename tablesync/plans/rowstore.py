"""Jobs that move the retail feeds into and out of a row-store database over JDBC.

The database is named by a ``Database`` (any JDBC URL).  Spark does the
reading, cleaning and winner selection; the database only receives staged
rows and applies each change set in one transaction, so the target is never
pulled into Spark and a failed job leaves it untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.prepare import dedupe_rows, drop_null_rows
from tablesync.plans.cases import winning_checks
from tablesync.operators.changes import pick_per_key
from tablesync.plans.products import FEED_ORDER, feed_as_rows, latest_changes
from tablesync.sinks.jdbc import (
    apply_staged,
    delete_matching_sql,
    drop_quietly,
    insert_missing_sql,
    insert_rows,
    merge_cdc_statements,
    merge_update_sql,
    stage,
    update_constants,
    write_table,
)
from tablesync.sources.jdbc import Database, read_parallel, read_query, read_table
from tablesync.tables import schema_of, struct


def custom_schema(schema: T.StructType, columns: Sequence[str] | None = None) -> str:
    """``customSchema`` text restoring declared Spark types when reading a table back."""
    fields = [f for f in schema.fields if columns is None or f.name in columns]
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)


def read_declared(spark: SparkSession, db: Database, table: str, schema: T.StructType) -> DataFrame:
    """Read a table back with the declared types of ``schema`` (columns in that order)."""
    df = read_table(spark, db, table, custom_schema=custom_schema(schema))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def elapsed_micros_sql(db: Database, later: str, earlier: str) -> str:
    """SQL for ``later - earlier`` in whole microseconds."""
    if db.dialect == "derby":
        return f"({{fn TIMESTAMPDIFF(SQL_TSI_FRAC_SECOND, {earlier}, {later})}} / 1000)"
    if db.dialect == "sqlite":
        # Its date functions round fractions to milliseconds, so microseconds are taken from the text.
        late, early = (f"(CAST(strftime('%s', substr({x}, 1, 19)) AS BIGINT) * 1000000 + CAST(substr({x}, 21) AS BIGINT))"
                       for x in (later, earlier))
        return f"({late} - {early})"
    return f"CAST(ROUND(EXTRACT(EPOCH FROM ({later} - {earlier})) * 1000000) AS BIGINT)"


def timestamp_literal(db: Database, value: dt.datetime) -> str:
    """A JDBC timestamp escape, understood by every JDBC driver, or the text that SQLite keeps."""
    text = "'" + value.strftime("%Y-%m-%d %H:%M:%S.%f") + "'"
    return text if db.dialect == "sqlite" else "{ts " + text + "}"


# ---------------------------------------------------------------- exports of the case table



def export_cases(cases: DataFrame, db: Database, table: str, mode: str) -> None:
    """Write the case table to the row store under a table-lifecycle mode."""
    write_table(cases, db, table, mode)


# ---------------------------------------------------------------- shelf checks into the checks table


def insertable_checks(checks: DataFrame) -> DataFrame:
    """Checks with a case id, once per check id (filter first, then deduplicate)."""
    return dedupe_rows(drop_null_rows(checks, "case_id"), copy_key=["check_id"])


def insert_checks(checks: DataFrame, db: Database, table: str, ignore_existing: bool = False) -> int:
    """Insert checks into an existing checks table, writing the columns both share.

    With ``ignore_existing`` check ids already in the table are skipped, so a
    replayed batch inserts nothing twice.
    """
    rows = insertable_checks(checks)
    return insert_rows(rows, db, table, keys=["check_id"] if ignore_existing else None)


# ---------------------------------------------------------------- case closing inside the database


def close_cases_in_database(checks: DataFrame, db: Database, table: str) -> int:
    """Close cases in the database table from their winning checks, atomically.

    One winning check per case is staged; a single MERGE sets close time,
    status 2 and lost sales (elapsed days times 3/7, computed by the
    database from the stored start date).  Returns the number of staged changes.
    """
    winners = winning_checks(checks).select("case_id", "check_date_time", "check_id")
    days = f"CAST({elapsed_micros_sql(db, 's.' + db.quote('check_date_time'), 't.' + db.quote('start_date'))} AS DOUBLE) / 86400000000.0"
    set_sql = {
        "close_date": f"s.{db.quote('check_date_time')}",
        "status": "2",
        "lost_sales": f"{days} * 3.0 / 7.0",
    }
    return apply_staged(winners, db, lambda stg: [merge_update_sql(db, table, stg, ["case_id"], set_sql)], index_keys=["case_id"])


# ---------------------------------------------------------------- product feed merged inside the database



def merge_feed_in_database(feed: DataFrame, db: Database, table: str) -> int:
    """Apply the product feed to the master held in the database, atomically.

    The latest change per code is staged with a delete flag computed in Spark;
    the database deletes, updates (keeping unit and barcode) or inserts.
    """
    winners = latest_changes(feed).select(
        "plu", "product_name", "category", "list_price", "is_weighted", "changed_at",
        (F.col("op") == "D").alias("is_delete"),
    )
    q = db.quote
    set_sql = {c: f"s.{q(c)}" for c in ["product_name", "category", "list_price", "is_weighted"]}
    set_sql["updated_at"] = f"s.{q('changed_at')}"
    insert_sql = {c: f"s.{q(c)}" for c in ["plu", "product_name", "category", "list_price", "is_weighted"]}
    insert_sql["updated_at"] = f"s.{q('changed_at')}"
    delete_when = f"s.{q('is_delete')} = TRUE"
    return apply_staged(
        winners, db, lambda stg: merge_cdc_statements(db, table, stg, ["plu"], set_sql, insert_sql, delete_when), index_keys=["plu"]
    )


# ---------------------------------------------------------------- other keyed changes inside the database


def delist_one_file_in_database(requests: DataFrame, file_name: str, file_date, db: Database, table: str) -> int:
    """Set one constant, the file's date, as ``out_date`` on every listing the file names.

    Repeated, NULL and unknown ids change nothing.
    """
    listed = requests.where(F.col("file_name") == F.lit(file_name))
    return update_constants(listed, db, table, ["listing_id"], {"out_date": file_date})


def delete_feed_in_database(feed: DataFrame, db: Database, table: str) -> int:
    """Delete every product code named by a delete row of the feed, in one transaction."""
    codes = feed.where((F.col("op") == "D") & F.col("plu").isNotNull()).select("plu").distinct()
    return apply_staged(codes, db, lambda stg: [delete_matching_sql(db, table, stg, ["plu"])], index_keys=["plu"])


def insert_new_products_in_database(feed: DataFrame, db: Database, table: str) -> int:
    """Insert the feed's insert rows for codes the table lacks; NULL codes are inserted as they are.

    One change per new code is staged (lowest seq, then lowest feed id), and
    the insert leaves existing codes untouched.
    """
    changes = feed_as_rows(feed.where(F.col("op") == "I"))
    first = pick_per_key(changes, "plu", FEED_ORDER, highest=False).drop("seq", "feed_id")
    nulls = changes.where(F.col("plu").isNull()).drop("seq", "feed_id")
    return apply_staged(
        first.unionByName(nulls), db, lambda stg: [insert_missing_sql(db, table, stg, ["plu"], first.columns)], index_keys=["plu"]
    )


def update_prices_in_database(feed: DataFrame, db: Database, table: str) -> int:
    """Guarded price update inside the database: positive prices from insert and update rows only."""
    qualifying = feed.where(
        F.col("op").isin("I", "U") & F.col("plu").isNotNull() & F.col("list_price").isNotNull()
        & (F.col("list_price") > F.lit(0).cast("decimal(12,2)"))
    )
    winners = pick_per_key(qualifying, "plu", FEED_ORDER, highest=True).select("plu", "list_price", "changed_at")
    q = db.quote
    set_sql = {
        "list_price": f"s.{q('list_price')}",
        "updated_at": f"COALESCE(s.{q('changed_at')}, t.{q('updated_at')})",
    }
    return apply_staged(winners, db, lambda stg: [merge_update_sql(db, table, stg, ["plu"], set_sql)], index_keys=["plu"])


# ---------------------------------------------------------------- reads that let the database work


RECEIPT_SCHEMA = schema_of("receipt_lines")
SHOP_DAY_SCHEMA = "shop_id BIGINT, sale_date DATE, line_count BIGINT, return_count BIGINT, sold_quantity DOUBLE, sales_amount DOUBLE"


def shop_day_totals_sql(db: Database, table: str) -> str:
    """Per-shop, per-day till totals as a query the database evaluates."""
    q = db.quote
    day = f"CAST({q('check_date_time')} AS DATE)"
    if db.dialect == "derby":
        # Doubles are kept as text there (see the NaN note in the JDBC sink).
        qty = f"DOUBLE({q('quantity')})"
        number = f"{q('quantity')} IS NOT NULL AND {q('quantity')} <> 'NaN'"
    elif db.dialect == "sqlite":
        qty, day = q("quantity"), f"substr({q('check_date_time')}, 1, 10)"
        number = f"{qty} IS NOT NULL AND {qty} <> 'NaN'"
    else:
        qty = q("quantity")
        number = f"{q('quantity')} IS NOT NULL AND {q('quantity')} <> 'NaN'::float8"
    return (
        f"SELECT {q('shop_id')} AS {q('shop_id')}, {day} AS {q('sale_date')}, "
        f"COUNT(*) AS {q('line_count')}, "
        f"SUM(CASE WHEN {q('kind')} = 2 THEN 1 ELSE 0 END) AS {q('return_count')}, "
        f"COALESCE(SUM(CASE WHEN {q('kind')} = 1 AND {number} THEN {qty} END), 0.0) AS {q('sold_quantity')}, "
        f"COALESCE(SUM(CASE WHEN {q('kind')} = 1 AND {number} AND {q('price')} IS NOT NULL "
        f"THEN {qty} * {q('price')} END), 0.0) AS {q('sales_amount')} "
        f"FROM {table} GROUP BY {q('shop_id')}, {day}"
    )


def shop_day_totals(spark: SparkSession, db: Database, table: str) -> DataFrame:
    """Read per-shop, per-day totals grouped by the database; only result rows travel."""
    df = read_query(spark, db, shop_day_totals_sql(db, table), custom_schema=SHOP_DAY_SCHEMA)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in struct(SHOP_DAY_SCHEMA).fields])


def copy_to_rowstore(lines: DataFrame, db: Database, table: str) -> None:
    """Copy a feed into a new row-store table, values exact (NaN included)."""
    write_table(lines, db, table, "create", nan_safe=True)


def read_receipts_parallel(spark: SparkSession, db: Database, table: str, ranges: int = 16) -> DataFrame:
    """Read the row-store copy of the till feed in parallel ``line_id`` ranges, with declared types."""
    df = read_parallel(spark, db, table, "line_id", ranges, custom_schema=custom_schema(RECEIPT_SCHEMA))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RECEIPT_SCHEMA.fields])


# ---------------------------------------------------------------- incremental copy by high-water mark


def _utc(value: dt.datetime) -> dt.datetime:
    """A naive UTC wall-clock time as an aware instant, for comparisons in Spark."""
    return value.replace(tzinfo=dt.timezone.utc)


class IncrementalSync:
    """Copy a feed to a row-store table in rounds, each above the last stored high-water mark.

    A round stages the rows with ``mark < column <= cutoff`` and then, in one
    transaction, deletes that window from the target, inserts the staged rows
    and stores the cutoff as the new mark.  A repeated round therefore
    replaces its window instead of appending it twice, and the mark is never
    ahead of the committed rows.
    """

    def __init__(self, db: Database, table: str, column: str, mark_table: str = "SYNC_MARKS"):
        self.db = db
        self.table = table
        self.column = column
        self.mark_table = mark_table

    def _ensure_mark_table(self, spark: SparkSession) -> None:
        if not self.db.exists(spark, self.mark_table):
            self.db.execute(spark, [
                f"CREATE TABLE {self.mark_table} ({self.db.quote('table_name')} VARCHAR(256) NOT NULL PRIMARY KEY, "
                f"{self.db.quote('mark')} TIMESTAMP)"
            ])

    def mark(self, spark: SparkSession):
        self._ensure_mark_table(spark)
        q = self.db.quote
        return self.db.scalar(
            spark, f"SELECT {q('mark')} FROM {self.mark_table} WHERE {q('table_name')} = '{self.table}'"
        )

    def run_round(self, source: DataFrame, cutoff: dt.datetime, previous: dt.datetime | None) -> int:
        """Copy rows with ``previous < column <= cutoff`` and store ``cutoff`` as the mark, unless a later one is stored."""
        spark = source.sparkSession
        self._ensure_mark_table(spark)
        c = F.col(self.column)
        cut = F.lit(_utc(cutoff))
        window = c <= cut if previous is None else (c > F.lit(_utc(previous))) & (c <= cut)
        rows = source.where(window)
        q = self.db.quote
        cols = ", ".join(q(x) for x in source.columns)
        low = "" if previous is None else f"{q(self.column)} > {timestamp_literal(self.db, previous)} AND "
        window_sql = f"{low}{q(self.column)} <= {timestamp_literal(self.db, cutoff)}"

        # Rows above the stored mark were never committed (rows and mark commit
        # together), so the window only needs clearing when a round is repeated.
        mark = self.mark(spark)
        repeated = mark is not None and (previous is None or previous < dt.datetime.fromisoformat(str(mark)))
        clear = [f"DELETE FROM {self.table} WHERE {window_sql}"] if repeated else []

        stored = max(cutoff, dt.datetime.fromisoformat(str(mark))) if mark is not None else cutoff

        def statements(stg: str) -> list[str]:
            return clear + [
                f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {stg}",
                f"DELETE FROM {self.mark_table} WHERE {q('table_name')} = '{self.table}'",
                f"INSERT INTO {self.mark_table} ({q('table_name')}, {q('mark')}) VALUES ('{self.table}', {timestamp_literal(self.db, stored)})",
            ]

        return apply_staged(rows, self.db, statements, nan_safe=True)

    def cutoffs(self, source: DataFrame, first: dt.datetime, step: dt.timedelta) -> list[dt.datetime]:
        """Cutoffs every ``step`` from ``first`` until one passes the largest value of the column."""
        micros = source.agg(F.max(F.unix_micros(self.column))).first()[0]
        out = [first]
        if micros is None:
            return out
        latest = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
        while out[-1] < latest:
            out.append(out[-1] + step)
        return out

    def run(self, source: DataFrame, first: dt.datetime, step: dt.timedelta) -> int:
        """Run the rounds still pending after the stored mark; returns how many ran.

        Catching up over many rounds costs one Spark job: every pending row is
        staged once (indexed on the mark column), then each round is its own
        transaction inserting its window from the staging table and storing
        its cutoff, so a stop between rounds loses nothing and repeats nothing.
        """
        spark = source.sparkSession
        mark = self.mark(spark)
        mark = None if mark is None else dt.datetime.fromisoformat(str(mark))
        rounds, previous = [], None
        for cut in self.cutoffs(source, first, step):
            if mark is None or cut > mark:
                rounds.append((previous, cut))
            previous = cut
        if not rounds:
            return 0
        low, high = rounds[0][0], rounds[-1][1]
        c = F.col(self.column)
        window = c <= F.lit(_utc(high)) if low is None else (c > F.lit(_utc(low))) & (c <= F.lit(_utc(high)))
        q = self.db.quote
        cols = ", ".join(q(x) for x in source.columns)
        name, _ = stage(source.where(window), self.db, nan_safe=True)
        try:
            self.db.execute(spark, [f"CREATE INDEX {name}_K ON {name} ({q(self.column)})"])
            for prev, cut in rounds:
                lower = "" if prev is None else f"{q(self.column)} > {timestamp_literal(self.db, prev)} AND "
                self.db.execute(spark, [
                    f"DELETE FROM {self.table} WHERE {lower}{q(self.column)} <= {timestamp_literal(self.db, cut)}",
                    f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {name} "
                    f"WHERE {lower}{q(self.column)} <= {timestamp_literal(self.db, cut)}",
                    f"DELETE FROM {self.mark_table} WHERE {q('table_name')} = '{self.table}'",
                    f"INSERT INTO {self.mark_table} ({q('table_name')}, {q('mark')}) "
                    f"VALUES ('{self.table}', {timestamp_literal(self.db, cut)})",
                ])
        finally:
            drop_quietly(spark, self.db, name)
        return len(rounds)
