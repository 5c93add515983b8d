"""A column-store table kept as Parquet files: one folder per month, rows in key order.

The layout mirrors a MergeTree table partitioned by month and ordered by its
sort keys: queries on a date range prune whole month folders, and the key
order inside each month makes Parquet's min/max statistics skip row groups.

Loads validate first (an unknown mode, a partition column that is not a DATE
or a NULL date or timestamp raise before anything is touched), fill NULLs
with type defaults (the store has no nullable columns) and cast to store
types.  Every load is a folder of its own within its months, written and
committed by Spark, so a load that is repeated under its name replaces itself.
Whole months are replaced through a staged copy with a note beside it: while
the note stands, reads take those months from the copy, and the next writer
completes what was stopped.  Reads never write.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.time import month_text, utc_date
from tablesync.operators.prepare import (
    coerce_columnar_types,
    conform_columns,
    fill_type_defaults,
    quoted,
    require_no_temporal_nulls,
)
from tablesync.session import hadoop_fs, path_exists, remove_own_path

MODES = ("append", "recreate", "create")
#: Folder (and column) that tells the loads of a month apart.
LOAD = "load"


def monthly_layout(df: DataFrame, date_column: str, keys: Sequence[str] | None = None,
                   month_column: str = "month", month_format: str = "yyyyMM") -> DataFrame:
    """Rows plus their month, range-partitioned and sorted by (month, keys).

    The month comes from a DATE column, or from the UTC date of a timestamp.
    Keys default to every column in order.  Range partitioning on the full key
    tuple spreads even a hot shop over many tasks, and each task holds a
    contiguous key range of one or two months, so every month's files follow
    key order.
    """
    dtype = df.schema[date_column].dataType
    day = quoted(date_column) if isinstance(dtype, T.DateType) else utc_date(quoted(date_column))
    order = [month_column] + (list(keys) if keys else [c for c in df.columns if c != month_column])
    cols = [quoted(c) for c in order]
    return df.withColumn(month_column, month_text(day, month_format)).repartitionByRange(*cols).sortWithinPartitions(*cols)


def write_monthly(df: DataFrame, path: str, date_column: str, keys: Sequence[str] | None = None,
                  month_column: str = "month", month_format: str = "yyyyMM") -> None:
    """Write rows as one folder per month, key-ordered within each month, to a new path."""
    monthly_layout(df, date_column, keys, month_column, month_format).write.partitionBy(month_column).mode(
        "errorifexists"
    ).parquet(path)


class TableExistsError(RuntimeError):
    """Raised by ``create`` when the table is already there."""


class ColumnarTable:
    """A monthly-partitioned, key-ordered Parquet table at ``path``.

    ``date_column`` (a DATE) picks the month; ``keys`` order rows within each
    month and default to every column in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str,
        keys: Sequence[str] | None = None,
        month_column: str = "month",
        month_format: str = "yyyyMM",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.date_column = date_column
        self.keys = list(keys) if keys else None
        self.month_column = month_column
        self.month_format = month_format
        self._replaced: list[str] = []

    # ------------------------------------------------------------ state

    def exists(self) -> bool:
        return path_exists(self.spark, self.path) or bool(self._unfinished())

    def _stored_schema(self) -> T.StructType:
        swap = next((swap for swap in self._unfinished().values() if swap["whole"]), None)
        stored = T.StructType.fromJson(json.loads(swap["schema"])) if swap else self.spark.read.parquet(self.path).schema
        own = [T.StructField(name, T.StringType()) for name in (self.month_column, LOAD)]
        return T.StructType([f for f in stored.fields if f.name not in (self.month_column, LOAD)] + own)

    def _stored(self) -> DataFrame:
        """All rows with their month and load; months of an unfinished replacement come from its copy."""
        while True:
            swaps = self._unfinished()
            schema = self._stored_schema()
            copies = [self.spark.read.schema(schema).parquet(f"{staged}/rows") for staged in swaps]
            if not any(swap["whole"] for swap in swaps.values()):
                months = sorted({month for swap in swaps.values() for month in swap["months"]})
                table = self.spark.read.schema(schema).parquet(self.path)
                copies.append(table.where(~F.col(self.month_column).isin(months)) if months else table)
            # A replacement that began or ended while the files were listed may have moved some.
            if self._unfinished().keys() == swaps.keys():
                return reduce(DataFrame.unionByName, copies)

    def read(self, where: Column | None = None, date_from=None, date_to=None, with_month: bool = False) -> DataFrame:
        """The stored rows, optionally filtered; nothing is cached.

        A date range filters ``date_column`` (pushed into the Parquet scan) and
        the month folders (partition pruning), so only matching months are read.
        ``with_month`` adds the month and the name of the load that brought the row.
        """
        df = self._stored()
        d = F.col(self.date_column)
        if date_from is not None:
            df = df.where((d >= F.lit(date_from).cast("date")) & (F.col(self.month_column) >= month_text(F.lit(date_from).cast("date"), self.month_format)))
        if date_to is not None:
            df = df.where((d <= F.lit(date_to).cast("date")) & (F.col(self.month_column) <= month_text(F.lit(date_to).cast("date"), self.month_format)))
        if where is not None:
            df = df.where(where)
        return df if with_month else df.drop(self.month_column, LOAD)

    # ------------------------------------------------------------ preparing rows

    def _check_partition_column(self, df: DataFrame) -> None:
        names = {f.name: f for f in df.schema.fields}
        if self.date_column not in names:
            raise ValueError(f"partition column {self.date_column!r} is missing from the rows")
        if not isinstance(names[self.date_column].dataType, T.DateType):
            raise ValueError(
                f"partition column {self.date_column!r} must be DATE, not {names[self.date_column].dataType.simpleString()}"
            )

    def prepare(self, df: DataFrame, validate: bool = True) -> DataFrame:
        """Rows as the store holds them: NULLs filled with type defaults, store types."""
        self._check_partition_column(df)
        if validate:
            require_no_temporal_nulls(df)
        return coerce_columnar_types(fill_type_defaults(df, validate=False))

    def _write(self, rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
        """Write rows with their month and load in the table's physical order; ``overwrite`` replaces equal loads only."""
        keys = [quoted(c) for c in self.keys or [c for c in rows.columns if c not in (self.month_column, LOAD)]]
        month, load = quoted(self.month_column), quoted(LOAD)
        rows.repartitionByRange(month, *keys).sortWithinPartitions(month, load, *keys).write.partitionBy(
            self.month_column, LOAD
        ).option("partitionOverwriteMode", "dynamic").mode(mode).parquet(path)

    def _placed(self, prepared: DataFrame, load: str) -> DataFrame:
        return prepared.withColumn(self.month_column, month_text(quoted(self.date_column), self.month_format)).withColumn(LOAD, F.lit(load))

    # ------------------------------------------------------------ loads

    def load(self, df: DataFrame, mode: str = "append", check: DataFrame | None = None) -> None:
        """Validate, prepare and write ``df`` under a table-lifecycle mode.

        ``append`` adds rows, creating a missing table; ``create`` refuses an
        existing table; ``recreate`` stages the prepared rows and only then
        replaces the whole table, definition included.  ``check`` may name a
        cheaper frame with the same NULL dates (e.g. the rows before removing
        identical copies) for the validation pass.
        """
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
        self._check_partition_column(df)
        require_no_temporal_nulls(df if check is None else check)
        self.finish_swaps()
        if mode == "create" and self.exists():
            raise TableExistsError(f"table {self.path} already exists")
        prepared = self.prepare(df, validate=False)
        if mode == "recreate":
            self._swap(self._placed(prepared, uuid.uuid4().hex), whole=True)
        else:
            self.add(prepared, uuid.uuid4().hex)

    def add(self, prepared: DataFrame, load: str) -> None:
        """Append prepared rows as the load of that name, in place of an earlier one of the same name and months."""
        self.finish_swaps()
        if self.exists():
            # Like any append, keep only the columns the table already has.
            prepared = conform_columns(prepared, [f.name for f in self._stored_schema().fields if f.name not in (self.month_column, LOAD)])
        self._write(self._placed(prepared, load), self.path, "overwrite")

    def month_of(self, day: dt.date) -> str:
        """The month folder's value for a date."""
        return self.spark.range(1).select(month_text(F.lit(day), self.month_format)).first()[0]

    def replace_months(self, rows_with_month: DataFrame, months: Sequence[str] | None = None) -> None:
        """Replace ``months`` with the rows given for them (stored form, month column included).

        Without ``months`` those present in the rows are replaced; a month named without rows
        becomes empty. Rows keep their load, if they name one. All rows are written beside the table
        first and then noted there. A stop before the note leaves the table as it was; after it, reads
        show the new rows and the next writer completes the replacement. One writer at a time may change
        a table. A read that began before a month was replaced can miss its files and must be repeated.
        """
        self._swap(rows_with_month, months=months)

    @property
    def _swap_root(self) -> str:
        return f"{self.path}_swaps"

    def _swap(self, rows: DataFrame, whole: bool = False, months: Sequence[str] | None = None) -> None:
        staged = f"{self._swap_root}/{uuid.uuid4().hex}"
        load = F.lit(uuid.uuid4().hex)
        rows = rows.withColumn(LOAD, F.coalesce(LOAD, load) if LOAD in rows.columns else load)
        self._write(rows, f"{staged}/rows")
        months = sorted({*(months or []), *self._folders(f"{staged}/rows", self.month_column)})
        self._note(staged, "ready", {"whole": whole, "months": months, "schema": rows.schema.json()})
        self.finish_swaps()
        # Reads that began before now may still use the copy, so it goes with the next replacement.
        while self._replaced:
            remove_own_path(self.spark, self._replaced.pop())
        self._replaced.append(staged)

    def _note(self, staged: str, name: str, content: dict) -> None:
        """Write a small file that appears under its name only when it is complete."""
        fs, note = hadoop_fs(self.spark, f"{staged}/{name}")
        _, draft = hadoop_fs(self.spark, f"{staged}/{name}.draft")
        out = fs.create(draft, True)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        fs.rename(draft, note)

    def _unfinished(self) -> dict[str, dict]:
        """Replacements that are noted but not completed, by their folder."""
        if not path_exists(self.spark, self._swap_root):
            return {}
        fs, root = hadoop_fs(self.spark, self._swap_root)
        folders = [status.getPath().toString() for status in fs.listStatus(root)]
        return {
            staged: json.loads(self.spark.read.text(f"{staged}/ready", wholetext=True).first()[0])
            for staged in folders
            if path_exists(self.spark, f"{staged}/ready") and not path_exists(self.spark, f"{staged}/done")
        }

    def finish_swaps(self) -> None:
        """Complete every noted replacement; for writers only. Doing one twice gives the same table."""
        for staged, swap in self._unfinished().items():
            rows = self.spark.read.schema(T.StructType.fromJson(json.loads(swap["schema"]))).parquet(f"{staged}/rows")
            held = set(self._folders(f"{staged}/rows", self.month_column))
            gone = set(self._folders(self.path, self.month_column)) if swap["whole"] else set(swap["months"])
            for month in sorted(held | gone):
                if month in held:
                    part = rows.where(F.col(self.month_column) == month).drop(self.month_column)
                    self._write_month(part, month)
                else:
                    self._set_aside(month)
            self._note(staged, "done", {})

    def _write_month(self, rows: DataFrame, month: str) -> None:
        """Let Spark put these rows in the place of all that the month holds."""
        keys = [quoted(c) for c in self.keys or [c for c in rows.columns if c != LOAD]]
        rows.repartitionByRange(*keys).sortWithinPartitions(quoted(LOAD), *keys).write.partitionBy(LOAD).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(f"{self.path}/{self.month_column}={month}")

    def _set_aside(self, month: str) -> None:
        """Take a month out of the table; its files stay beside the table."""
        if path_exists(self.spark, f"{self.path}/{self.month_column}={month}"):
            fs, source = hadoop_fs(self.spark, f"{self.path}/{self.month_column}={month}")
            _, target = hadoop_fs(self.spark, f"{self._swap_root}/emptied-{uuid.uuid4().hex}/{month}")
            fs.mkdirs(target.getParent())
            fs.rename(source, target)

    def months(self) -> list[str]:
        """The months of the table, from the file listing (no data read)."""
        swaps = self._unfinished()
        found = set() if any(swap["whole"] for swap in swaps.values()) else set(self._folders(self.path, self.month_column))
        for staged, swap in swaps.items():
            found = (found - set(swap["months"])) | set(self._folders(f"{staged}/rows", self.month_column))
        return sorted(found)

    def _folders(self, path: str, column: str) -> list[str]:
        """Values of ``column`` that have a folder in ``path``."""
        if not path_exists(self.spark, path):
            return []
        fs, jpath = hadoop_fs(self.spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
        return sorted(name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}="))

    def _last_batches(self) -> list[str]:
        """The newest load of every stream, which the stream may repeat after a restart."""
        newest: dict[str, int] = {}
        for month in self._folders(self.path, self.month_column):
            for load in self._folders(f"{self.path}/{self.month_column}={month}", LOAD):
                if load.startswith("stream-"):
                    stream, batch = load.rsplit("-", 1)
                    newest[stream] = max(newest.get(stream, 0), int(batch))
        return [f"{stream}-{batch}" for stream, batch in newest.items()]

    def compact(self) -> None:
        """Rewrite each month as one key-ordered load, rows unchanged.

        The last batch of every stream keeps its place, so that the stream can repeat it. Months are
        rewritten one at a time, so scratch space stays bounded by the largest month and a stop
        leaves every month either as before or fully rewritten.
        """
        self.finish_swaps()
        own = F.when(F.col(LOAD).isin(self._last_batches()), F.col(LOAD))
        for month in self.months():
            self.replace_months(self._stored().where(F.col(self.month_column) == month).withColumn(LOAD, own))

    def month_counts(self) -> DataFrame:
        return self.read(with_month=True).groupBy(self.month_column).count()
