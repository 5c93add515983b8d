"""Running a caller's SQL template once per row, from the executors.

This is the escape hatch for changes a staged, set-based statement cannot
express: every row fills the ``{column}`` slots of a template, rows are sent
in batches with ``executemany``, and each Spark partition commits once.

Values are always bound as parameters, never spliced into the SQL text; a
partition with no rows opens no connection; any error rolls the partition
back and the connection is always closed.  Nothing about the rows is logged.
Because each partition commits on its own, a task retried after its commit
runs its rows again: the job is at-least-once, so templates should be
idempotent (an UPDATE setting values, an INSERT guarded by a key).
"""

from __future__ import annotations

import datetime as dt
import decimal
import re
import sys
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The per-partition function runs in Python workers, which may not have this
# package installed: ship this module's code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLOT = re.compile(r"\{(\w+)\}")


def bind_template(template: str, paramstyle: str = "qmark") -> tuple[str, list[str]]:
    """Turn ``{column}`` slots into the driver's parameter markers.

    Returns the SQL and the column feeding each marker, in order; a column
    used twice is bound twice.
    """
    order: list[str] = []

    def marker(m: re.Match) -> str:
        name = m.group(1)
        order.append(name)
        return {"qmark": "?", "format": "%s", "numeric": f":{len(order)}", "named": f":{name}", "pyformat": f"%({name})s"}[paramstyle]

    return _SLOT.sub(marker, template), order


def plain_value(value):
    """A value for drivers without timestamp or decimal types (SQLite).

    Timestamps become ``YYYY-MM-DD HH:MM:SS.ffffff`` text in UTC, dates ISO
    text and decimals their exact text.
    """
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.astimezone()
        return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _batches(rows: Iterable, size: int):
    it = iter(rows)
    while True:
        chunk = list(islice(it, size))
        if not chunk:
            return
        yield chunk


def execute_rows(
    df: DataFrame,
    connect: Callable[[], object],
    template: str,
    batch_size: int = 1000,
    paramstyle: str = "qmark",
    adapt: Callable[[object], object] | None = None,
) -> None:
    """Run ``template`` once per row of ``df`` on the executors (see the module notes).

    ``connect`` is a picklable zero-argument factory returning a DB-API
    connection (e.g. ``functools.partial(sqlite3.connect, path, timeout=60)``).
    ``adapt`` converts each value before binding (``plain_value`` for SQLite).
    """
    sql, order = bind_template(template, paramstyle)
    missing = sorted(set(order) - set(df.columns))
    if missing:
        raise ValueError(f"template names columns the rows lack: {missing}")
    needed = sorted(set(order))
    rows_df = df.select(*needed)
    named = paramstyle in ("named", "pyformat")

    def run_partition(rows):
        conn = None
        try:
            for chunk in _batches(rows, batch_size):
                if conn is None:
                    conn = connect()
                params = []
                for r in chunk:
                    values = {c: (adapt(r[c]) if adapt else r[c]) for c in needed}
                    params.append(values if named else [values[c] for c in order])
                cur = conn.cursor()
                cur.executemany(sql, params)
                cur.close()
            if conn is not None:
                conn.commit()
        except Exception:
            if conn is not None:
                conn.rollback()
            raise
        finally:
            if conn is not None:
                conn.close()

    rows_df.foreachPartition(run_partition)


def create_table_sql(table: str, columns: Sequence[tuple[str, str]]) -> str:
    return f"CREATE TABLE {table} (" + ", ".join(f'"{n}" {t}' for n, t in columns) + ")"
