"""Writing DataFrames to a SQL database and applying keyed changes inside it.

Bulk writes use Spark's JDBC writer: every partition writes over its own
connection in batches and commits once.  Whenever a write replaces or
changes existing rows, the rows are first staged in a uniquely named table,
the staged count is checked against the rows Spark produced, and only then
does one transaction on the driver apply the change (``DELETE`` + ``INSERT``,
``DROP`` + ``RENAME`` or a ``MERGE``).  A failure at any point leaves the
target as it was, and the staging table is always dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.changes import one_change_per_key
from tablesync.operators.prepare import conform_columns, dedupe_any, drop_null_rows, quoted, shared_columns
from tablesync.sources.jdbc import Database

WRITE_MODES = ("append", "append_existing", "truncate", "recreate", "create")


class MissingTableError(RuntimeError):
    """The target table must exist for this mode."""


class StagingCountError(RuntimeError):
    """The staging table does not hold exactly the rows Spark produced (e.g. a retried task)."""


def _text_double_types(df: DataFrame, db: Database) -> str | None:
    # Derby's DOUBLE rejects NaN and infinities; text keeps every value exactly
    # and reads back as DOUBLE through a declared schema.
    if db.dialect != "derby":
        return None
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return ", ".join(f"`{c}` VARCHAR(40)" for c in cols) or None


def _jdbc_write(df: DataFrame, db: Database, table: str, mode: str, batch_size: int, num_partitions: int | None,
                nan_safe: bool = False) -> None:
    if num_partitions and df.rdd.getNumPartitions() > num_partitions:
        # Cap the concurrent connections with a shuffle rather than Spark's
        # coalesce, so the work before the write keeps its parallelism.
        df = df.repartition(num_partitions)
    if db.dialect == "sqlite":
        db.write(df, table, mode)
        return
    writer = df.write.format("jdbc").option("url", db.url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in db.properties.items():
        writer = writer.option(k, v)
    if nan_safe:
        types = _text_double_types(df, db)
        if types:
            writer = writer.option("createTableColumnTypes", types)
    writer.mode(mode).save()


def stage(df: DataFrame, db: Database, batch_size: int = 1000, num_partitions: int | None = None,
          nan_safe: bool = False, prefix: str = "STG", attempts: int = 2) -> tuple[str, int]:
    """Write ``df`` to a new, uniquely named staging table and check its row count.

    The count of rows Spark produced is observed during the same write (each
    task counted once), then compared with what the staging table holds.  A
    mismatch means a task was retried after it had committed (e.g. a lost
    executor); the staging table is dropped and the rows staged again into a
    fresh one, up to ``attempts`` times.  Returns the staging table name and
    its row count.
    """
    for attempt in range(1, attempts + 1):
        try:
            return _stage_once(df, db, batch_size, num_partitions, nan_safe, prefix)
        except StagingCountError:
            if attempt == attempts:
                raise
    raise AssertionError("unreachable")


def _stage_once(df: DataFrame, db: Database, batch_size: int, num_partitions: int | None, nan_safe: bool,
                prefix: str) -> tuple[str, int]:
    name = f"{prefix}_{uuid.uuid4().hex[:16]}".upper()
    obs = Observation(f"staged_{name.lower()}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    try:
        _jdbc_write(observed, db, name, "errorifexists", batch_size, num_partitions, nan_safe)
        produced = obs.get["rows"]
        staged = db.scalar(df.sparkSession, f"SELECT COUNT(*) FROM {name}")
        if int(staged) != int(produced):
            raise StagingCountError(f"staging table {name} holds {staged} rows, Spark produced {produced}")
    except Exception:
        drop_quietly(df.sparkSession, db, name)
        raise
    return name, int(produced)


def drop_quietly(spark, db: Database, table: str) -> None:
    """Drop a staging table this module created, ignoring a table that is already gone."""
    if db.exists(spark, table):
        db.execute(spark, [f"DROP TABLE {table}"])


def apply_staged(
    df: DataFrame,
    db: Database,
    statements: Callable[[str], Sequence[str]],
    batch_size: int = 1000,
    num_partitions: int | None = None,
    nan_safe: bool = False,
    index_keys: Sequence[str] | None = None,
) -> int:
    """Stage ``df``, then run ``statements(staging_table)`` in one transaction; always drop the staging table.

    ``index_keys`` are indexed on the staging table first (in the same
    transaction), so the database joins the change set to the target by
    index lookups instead of scanning the staging table once per target row.
    """
    spark = df.sparkSession
    name, rows = stage(df, db, batch_size, num_partitions, nan_safe)
    index = [f"CREATE INDEX {name}_K ON {name} ({', '.join(db.quote(k) for k in index_keys)})"] if index_keys else []
    try:
        db.execute(spark, index + list(statements(name)))
    finally:
        drop_quietly(spark, db, name)
    return rows


# ---------------------------------------------------------------- table-lifecycle writes


def write_table(
    df: DataFrame,
    db: Database,
    table: str,
    mode: str = "append",
    batch_size: int = 1000,
    num_partitions: int | None = None,
    nan_safe: bool = False,
) -> None:
    """Write ``df`` to ``table`` under one of five explicit modes.

    - ``append``: keep the columns the target has (case-insensitive), add rows;
      a missing table is created from the DataFrame's schema.
    - ``append_existing``: as ``append``, but a missing table raises before writing.
    - ``truncate``: replace the rows, keep the table's definition; surplus
      columns are dropped.  Rows are staged first, so a failed read keeps the old rows.
    - ``recreate``: replace rows and definition with the DataFrame's; staged first.
    - ``create``: create and load; an existing table raises.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {WRITE_MODES}")
    spark = df.sparkSession
    exists = db.exists(spark, table)
    if mode == "append_existing" and not exists:
        raise MissingTableError(f"table {table} does not exist")
    if mode == "create" and exists:
        raise RuntimeError(f"table {table} already exists")
    if not exists:
        _jdbc_write(df, db, table, "errorifexists" if mode == "create" else "append", batch_size, num_partitions, nan_safe)
        return
    if mode in ("append", "append_existing"):
        conformed = conform_columns(df, db.schema_of(spark, table).names)
        _jdbc_write(conformed, db, table, "append", batch_size, num_partitions, nan_safe)
        return
    if mode == "truncate":
        target_cols = db.schema_of(spark, table).names
        conformed = conform_columns(df, target_cols)
        by_lower = {c.lower(): c for c in target_cols}
        cols = ", ".join(db.quote(by_lower[c.lower()]) for c in conformed.columns)
        staged_cols = ", ".join(db.quote(c) for c in conformed.columns)
        apply_staged(
            conformed, db,
            lambda stg: [f"DELETE FROM {table}", f"INSERT INTO {table} ({cols}) SELECT {staged_cols} FROM {stg}"],
            batch_size, num_partitions, nan_safe,
        )
        return
    # recreate
    name, _ = stage(df, db, batch_size, num_partitions, nan_safe)
    try:
        replace_table(spark, db, name, table)
    except Exception:
        drop_quietly(spark, db, name)
        raise


def replace_table(spark: SparkSession, db: Database, staged: str, table: str) -> None:
    """Put ``staged`` in the place of ``table``.

    The old table is set aside and dropped only when the new one is in place, so that a failing
    step leaves a complete table under its name even where renames are not transactional.
    """
    schema, dot, _ = table.rpartition(".")
    aside = f"{schema}{dot}OLD_{uuid.uuid4().hex[:16]}".upper() if db.dialect == "derby" else f"{schema}{dot}old_{uuid.uuid4().hex[:16]}"
    db.execute(spark, [rename_table(db, table, aside)])
    try:
        db.execute(spark, [rename_table(db, staged, table)])
    except Exception:
        db.execute(spark, [rename_table(db, aside, table)])
        raise
    db.execute(spark, [f"DROP TABLE {aside}"])


def rename_table(db: Database, old: str, new: str) -> str:
    if db.dialect in ("derby", "clickhouse"):
        return f"RENAME TABLE {old} TO {new}"
    return f"ALTER TABLE {old} RENAME TO {new}"


# ---------------------------------------------------------------- keyed changes inside the database


def _on(db: Database, keys: Sequence[str], left: str = "t", right: str = "s") -> str:
    return " AND ".join(f"{left}.{db.quote(k)} = {right}.{db.quote(k)}" for k in keys)


def merge_update_sql(db: Database, table: str, staging: str, keys: Sequence[str], set_sql: Mapping[str, str],
                     where: str | None = None) -> str:
    """UPDATE target rows matched by a staged change; ``set_sql`` values and ``where`` are SQL over ``t.`` and ``s.``.

    Written as ``UPDATE … WHERE EXISTS`` with correlated values, so the
    database walks the target once and finds each change through the
    staging table's key index, whether or not the target is indexed.
    """
    on = _on(db, keys)
    sets = ", ".join(
        f"{db.quote(c)} = (SELECT {e} FROM {staging} s WHERE {on})" if "s." in e else f"{db.quote(c)} = {e}"
        for c, e in set_sql.items()
    )
    matched = f"{on} AND ({where})" if where else on
    return f"UPDATE {table} AS t SET {sets} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {matched})"


def merge_cdc_statements(
    db: Database,
    table: str,
    staging: str,
    keys: Sequence[str],
    set_sql: Mapping[str, str],
    insert_sql: Mapping[str, str],
    delete_when: str,
) -> list[str]:
    """Statements applying a winning change per key: delete, update or insert.

    One MERGE, or a statement for each of the three where the database has no MERGE.
    """
    if db.dialect == "sqlite":
        on = _on(db, keys)
        return [
            f"DELETE FROM {table} AS t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {on} AND {delete_when})",
            merge_update_sql(db, table, staging, keys, set_sql, f"NOT ({delete_when})"),
            f"INSERT INTO {table} ({', '.join(map(db.quote, insert_sql))}) SELECT {', '.join(insert_sql.values())} "
            f"FROM {staging} s LEFT JOIN {table} t ON {on} WHERE t.{db.quote(keys[0])} IS NULL AND NOT ({delete_when})",
        ]
    sets = ", ".join(f"{db.quote(c)} = {e}" for c, e in set_sql.items())
    cols = ", ".join(db.quote(c) for c in insert_sql)
    vals = ", ".join(insert_sql.values())
    return [
        f"MERGE INTO {table} t USING {staging} s ON {_on(db, keys)} "
        f"WHEN MATCHED AND {delete_when} THEN DELETE "
        f"WHEN MATCHED AND NOT ({delete_when}) THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED AND NOT ({delete_when}) THEN INSERT ({cols}) VALUES ({vals})"
    ]


def insert_missing_sql(db: Database, table: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """INSERT staged rows whose key the table does not hold yet (insert-ignore); rows with a NULL key always go in.

    Written as a join, for which every database finds a fast plan, whether or not the target is indexed.
    """
    cols = ", ".join(db.quote(c) for c in columns)
    scols = ", ".join(f"s.{db.quote(c)}" for c in columns)
    return (
        f"INSERT INTO {table} ({cols}) SELECT {scols} FROM {staging} s "
        f"LEFT JOIN {table} t ON {_on(db, keys)} WHERE t.{db.quote(keys[0])} IS NULL"
    )


def delete_matching_sql(db: Database, table: str, staging: str, keys: Sequence[str]) -> str:
    return f"DELETE FROM {table} AS t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {_on(db, keys)})"


def rows_for_table(df: DataFrame, db: Database, table: str, fields: Sequence[str] | None = None) -> DataFrame:
    """The columns that ``df`` and an existing ``table`` share, spelled as in the table; ``fields`` narrows them."""
    spark = df.sparkSession
    if not db.exists(spark, table):
        raise MissingTableError(f"table {table} does not exist")
    target_cols = db.schema_of(spark, table).names
    if fields is not None:
        missing = {f.lower() for f in fields} - {c.lower() for c in shared_columns(df.columns, target_cols)}
        if missing:
            raise ValueError(f"fields {sorted(missing)} are not in both the rows and table {table}")
        target_cols = [c for c in target_cols if c.lower() in {f.lower() for f in fields}]
    by_lower = {c.lower(): c for c in target_cols}
    conformed = conform_columns(df, target_cols)
    return conformed.select(*[quoted(c).alias(by_lower[c.lower()]) for c in conformed.columns])


def insert_rows(df: DataFrame, db: Database, table: str, keys: Sequence[str] | None = None,
                batch_size: int = 1000, num_partitions: int | None = None, fields: Sequence[str] | None = None,
                not_null: str | None = None, distinct_by: Sequence[str] | bool = False) -> int:
    """Insert the columns both sides share, or those in ``fields``, into an existing table.

    Rows with a NULL in ``not_null`` stay out, and one row per value of ``distinct_by`` goes in
    (``True``: per whole row).  With ``keys`` the insert ignores keys the table already holds,
    through a staged ``INSERT … WHERE NOT EXISTS`` in one transaction, so a replayed
    batch inserts nothing twice.  Returns the number of rows staged, -1 without ``keys``.
    """
    if not_null:
        df = drop_null_rows(df, not_null)
    if distinct_by is True:
        rows = rows_for_table(df, db, table, fields).distinct()
    else:
        rows = rows_for_table(dedupe_any(df, distinct_by), db, table, fields)
    if not keys:
        _jdbc_write(rows, db, table, "append", batch_size, num_partitions)
        return -1
    return apply_staged(
        rows, db, lambda stg: [insert_missing_sql(db, table, stg, keys, rows.columns)], batch_size, num_partitions,
        index_keys=keys,
    )


def insert_computed(df: DataFrame, db: Database, table: str, values: Mapping[str, str], keys: Sequence[str] | None = None,
                    batch_size: int = 1000, num_partitions: int | None = None) -> int:
    """Insert a row per row of ``df`` whose columns the database computes, all in one transaction.

    ``values`` maps columns of ``table`` to SQL expressions over the new row ``s``, functions of the
    database included; other columns get their defaults.  With ``keys``, rows whose computed keys the
    table holds stay out, so a repeated insert adds nothing; ``df`` should then have one row per key.
    Returns the number of rows staged.
    """
    if missing := set(keys or []) - set(values):
        raise ValueError(f"no values for the keys {sorted(missing)}")
    if not db.exists(df.sparkSession, table):
        raise MissingTableError(f"table {table} does not exist")
    columns = ", ".join(map(db.quote, values))
    known = " AND ".join(f"t.{db.quote(key)} = ({values[key]})" for key in keys or [])

    def statements(staging: str) -> list[str]:
        new = f" WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {known})" if known else ""
        return [f"INSERT INTO {table} ({columns}) SELECT {', '.join(values.values())} FROM {staging} s{new}"]

    return apply_staged(df, db, statements, batch_size, num_partitions)


def upsert_rows(df: DataFrame, db: Database, table: str, keys: Sequence[str], order_by: Sequence[str] | None = None,
                fields: Sequence[str] | None = None, batch_size: int = 1000, num_partitions: int | None = None,
                rules: Mapping[str, str] | None = None, where: str | None = None) -> int:
    """Update the rows of ``table`` whose ``keys`` match and insert the others, in one transaction.

    ``fields`` names the columns to write besides the keys; by default all that both sides share.
    A matched row takes the new values, except where ``rules`` has an SQL expression for the column, over
    the stored row ``t`` and the new row ``s``: ``{"n": "t.n + s.n"}`` adds up.  Matched rows for which the
    SQL condition ``where`` isn't true stay as they are.
    Repeated keys raise unless ``order_by`` picks the highest row of each.  A NULL key matches
    nothing, so its rows are inserted as they are.  Returns the number of rows staged.
    """
    has_null = F.lit(False)
    for key in keys:
        has_null = has_null | quoted(key).isNull()
    changes = one_change_per_key(df, keys, order_by).unionByName(df.where(has_null))
    rows = rows_for_table(changes, db, table, None if fields is None else [*keys, *fields])
    by_lower = {c.lower(): c for c in rows.columns}
    own_keys = [by_lower[k.lower()] for k in keys]
    sets = {c: f"s.{db.quote(c)}" for c in rows.columns if c not in own_keys}
    for column, rule in (rules or {}).items():
        if by_lower.get(column.lower()) not in sets:
            raise ValueError(f"there is a rule for {column!r}, which is no column to update")
        sets[by_lower[column.lower()]] = rule

    def statements(staging: str) -> list[str]:
        update = [merge_update_sql(db, table, staging, own_keys, sets, where)] if sets else []
        return [*update, insert_missing_sql(db, table, staging, own_keys, rows.columns)]

    return apply_staged(rows, db, statements, batch_size, num_partitions, index_keys=own_keys)


def update_constants(df: DataFrame, db: Database, table: str, keys: Sequence[str], constants: Mapping[str, object],
                     batch_size: int = 1000, num_partitions: int | None = None) -> int:
    """Set the same ``constants`` (column to value) on every row of ``table`` whose ``keys`` occur in ``df``.

    Values are staged with the keys in the table's own types, so none is written into SQL text.
    Repeated, NULL and unknown keys change nothing.  Returns the number of distinct keys.
    """
    types = {f.name.lower(): f for f in db.schema_of(df.sparkSession, table).fields}
    wanted = rows_for_table(df, db, table, keys).dropna().distinct()
    targets = {types[c.lower()].name: F.lit(v).cast(types[c.lower()].dataType) for c, v in constants.items()}
    names = {name: f"new_{i}" for i, name in enumerate(targets)}
    staged = wanted.select("*", *(value.alias(names[name]) for name, value in targets.items()))
    sets = {name: f"s.{db.quote(names[name])}" for name in targets}
    return apply_staged(
        staged, db, lambda stg: [merge_update_sql(db, table, stg, wanted.columns, sets)], batch_size, num_partitions,
        index_keys=wanted.columns,
    )


COLUMN_STORE_MODES = ("append", "recreate", "create")


def load_column_store(
    df: DataFrame,
    db: Database,
    table: str,
    date_column: str,
    mode: str = "append",
    keys: Sequence[str] | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Load rows into a column-store table over JDBC, validating before anything is touched.

    An unknown mode, a partition column that is not a DATE or a NULL date or
    timestamp raise first.  Rows are then filled with type defaults and cast
    to store types.  A missing table is created (with the store's engine
    clause when the database is a column store), ``create`` refuses an
    existing table, and ``recreate`` stages the prepared rows before the old
    table is dropped.
    """
    from tablesync.functions.types import column_store_ddl
    from tablesync.operators.prepare import coerce_columnar_types, fill_type_defaults, require_no_temporal_nulls

    if mode not in COLUMN_STORE_MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {COLUMN_STORE_MODES}")
    if date_column not in df.columns or not isinstance(df.schema[date_column].dataType, T.DateType):
        raise ValueError(f"partition column {date_column!r} must be a DATE column of the rows")
    require_no_temporal_nulls(df)
    spark = df.sparkSession
    exists = db.exists(spark, table)
    if mode == "create" and exists:
        raise RuntimeError(f"table {table} already exists")
    prepared = coerce_columnar_types(fill_type_defaults(df, validate=False))

    def create(name: str) -> None:
        if db.dialect == "clickhouse":
            db.execute(spark, [column_store_ddl(name, prepared.schema, date_column, keys)])
            _jdbc_write(prepared, db, name, "append", batch_size, num_partitions)
        else:
            _jdbc_write(prepared, db, name, "errorifexists", batch_size, num_partitions)

    if mode == "recreate" and exists:
        staged = f"STG_{uuid.uuid4().hex[:16]}".upper()
        try:
            create(staged)
            replace_table(spark, db, staged, table)
        except Exception:
            drop_quietly(spark, db, staged)
            raise
    elif exists:
        _jdbc_write(conform_columns(prepared, db.schema_of(spark, table).names), db, table, "append", batch_size, num_partitions)
    else:
        create(table)
