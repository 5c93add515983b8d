"""Reading a table through a Python DB-API driver, in parallel key ranges.

For databases Spark has no JDBC driver for but Python does (SQLite, or any
module with a DB-API ``connect``), this registers a PySpark data source.
Each Spark partition opens its own connection on an executor and reads one
range of an integer key, so the table is never fetched through the driver.
Rows outside the bounds and NULL keys fall into the first and last ranges.
"""

from __future__ import annotations

import datetime as dt
import importlib
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
)

# Readers run in Python workers, which may not have this package installed:
# ship this module's code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "tablesync_dbapi"


class _Range(InputPartition):
    def __init__(self, low, high):
        self.low = low
        self.high = high


def _to_python(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.TimestampType) and isinstance(value, str):
        parsed = dt.datetime.fromisoformat(value)
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(dtype, T.DoubleType):
        return float(value)
    return value


class DbApiReader(DataSourceReader):
    def __init__(self, options, schema: T.StructType):
        self.options = options
        self.schema = schema

    def _connect(self):
        module = importlib.import_module(self.options["module"])
        return module.connect(self.options["database"])

    def partitions(self):
        column = self.options.get("partitioncolumn")
        n = int(self.options.get("numpartitions", "1"))
        if not column or n <= 1:
            return [_Range(None, None)]
        low, high = int(self.options["lowerbound"]), int(self.options["upperbound"])
        step = max(1, -(-(high - low) // n))
        cuts = [low + i * step for i in range(1, n) if low + i * step < high]
        bounds = [None] + cuts + [None]
        return [_Range(bounds[i], bounds[i + 1]) for i in range(len(bounds) - 1)]

    def _pushed(self) -> tuple[list[str], list]:
        return [], []

    def read(self, partition: _Range):
        table = self.options["table"]
        column = self.options.get("partitioncolumn")
        cols = ", ".join(f'"{f.name}"' for f in self.schema.fields)
        conds, params = self._pushed()
        sql = f"SELECT {cols} FROM {table}"
        if column and (partition.low is not None or partition.high is not None):
            if partition.low is not None:
                conds.append(f'"{column}" >= ?')
                params.append(partition.low)
            if partition.high is not None:
                conds.append(f'("{column}" < ? OR "{column}" IS NULL)' if partition.low is None else f'"{column}" < ?')
                params.append(partition.high)
        if conds:
            sql += " WHERE " + " AND ".join(conds)
        conn = self._connect()
        try:
            cur = conn.cursor()
            cur.execute(sql, params)
            types = [f.dataType for f in self.schema.fields]
            while True:
                chunk = cur.fetchmany(10_000)
                if not chunk:
                    break
                for row in chunk:
                    yield tuple(_to_python(v, t) for v, t in zip(row, types))
        finally:
            conn.close()


_COMPARISONS = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}


def _bind(value):
    if isinstance(value, dt.datetime):
        value = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


class FilteringDbApiReader(DbApiReader):
    """A reader that lets the database evaluate simple comparisons on top-level columns."""

    def __init__(self, options, schema: T.StructType):
        super().__init__(options, schema)
        self.conditions: list[str] = []
        self.values: list = []

    def pushFilters(self, filters):
        for f in filters:
            if len(f.attribute) != 1:
                yield f
            elif type(f) in _COMPARISONS and isinstance(f.value, (int, float, str, dt.date)) and not isinstance(f.value, bool):
                self.conditions.append(f'"{f.attribute[0]}" {_COMPARISONS[type(f)]} ?')
                self.values.append(_bind(f.value))
            elif isinstance(f, IsNull):
                self.conditions.append(f'"{f.attribute[0]}" IS NULL')
            elif isinstance(f, IsNotNull):
                self.conditions.append(f'"{f.attribute[0]}" IS NOT NULL')
            else:
                yield f

    def _pushed(self) -> tuple[list[str], list]:
        return list(self.conditions), list(self.values)


class DbApiDataSource(DataSource):
    """``spark.read.format("tablesync_dbapi")`` with options module, database, table and optional ranges."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        raise ValueError("pass the table's schema with .schema(...)")

    def reader(self, schema: T.StructType):
        if str(self.options.get("pushfilters", "false")).lower() == "true":
            return FilteringDbApiReader(self.options, schema)
        return DbApiReader(self.options, schema)


def read_dbapi(
    spark: SparkSession,
    module: str,
    database: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read ``table`` through the DB-API ``module`` in ``num_partitions`` key ranges.

    When the session allows filter pushdown for Python data sources
    (``spark.sql.python.filterPushdown.enabled``), simple comparisons in later
    filters are evaluated by the database; otherwise Spark filters the rows.
    """
    spark.dataSource.register(DbApiDataSource)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false").lower() == "true"
    reader = (
        spark.read.format(SOURCE_NAME).schema(schema).option("module", module).option("database", database)
        .option("table", table).option("pushFilters", str(pushdown).lower())
    )
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions))
        )
    return reader.load()
