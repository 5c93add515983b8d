"""Keyed changes expressed as joins: ``(target, changes, keys, ...) -> new target``.

A database applies INSERT / UPDATE / DELETE by matching keys; here the same
effect is a join of the target with the changes.  Matching is plain equality,
so a NULL key never matches (as in SQL), and a marker column, never
``coalesce``, tells matched rows apart so that an update *to* NULL survives.

Repeated keys in a change set are reduced to one winner per key before
applying.  The winner is taken with ``max``/``min`` over a struct of the order
columns followed by the row: an aggregation with a map-side partial step, so
even a key holding a third of all rows is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.prepare import quoted

_MATCH = "__matched"
_ROW = "__row"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _all_keys_set(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & quoted(k).isNotNull()
    return cond


def pick_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str | Column],
    highest: bool = True,
) -> DataFrame:
    """One row per non-NULL key: the one with the highest (or lowest) ``order_by`` tuple.

    Later order columns break ties of earlier ones.  Rows with a NULL key are
    dropped here; callers that keep them pass them on separately.
    """
    keys = _keys(keys)
    order_cols = [quoted(c) if isinstance(c, str) else c for c in order_by]
    packed = F.struct(
        *[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
        F.struct(*[quoted(c) for c in df.columns]).alias(_ROW),
    )
    agg = F.max(packed) if highest else F.min(packed)
    return (
        df.where(_all_keys_set(keys))
        .groupBy(*[quoted(k) for k in keys])
        .agg(agg.alias("__w"))
        .select(f"__w.{_ROW}.*")
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a non-NULL key repeats: the change would depend on row order."""
    dup = df.where(_all_keys_set(keys)).groupBy(*[quoted(k) for k in keys]).count().where("count > 1")
    if not dup.isEmpty():
        raise ValueError(f"change rows repeat keys {list(keys)}; pass order_by to choose a winner per key")


def one_change_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] | None,
    highest: bool = True,
    unique: bool = False,
) -> DataFrame:
    """Changes reduced to one per non-NULL key; ``unique`` says the caller already guarantees it."""
    if order_by:
        return pick_per_key(changes, keys, order_by, highest)
    if not unique:
        require_unique_keys(changes, keys)
    return changes.where(_all_keys_set(keys))


def update_from(
    target: DataFrame,
    changes: DataFrame,
    keys: str | Sequence[str],
    set_exprs: Mapping[str, Column],
    order_by: Sequence[str | Column] | None = None,
    highest: bool = True,
    change_keys: Sequence[str] | None = None,
    unique: bool = False,
) -> DataFrame:
    """UPDATE target rows that match a change, SET computed from both rows.

    ``set_exprs`` maps a target column to an expression over ``t.<col>`` (the
    target row) and ``c.<col>`` (the change row).  Unmatched target rows keep
    every value; changes matching no target row insert nothing.  With repeated
    change keys, ``order_by`` picks the winner, else the call raises (pass
    ``unique=True`` when the changes are unique by construction, e.g. grouped
    by the key, to skip that check).
    """
    keys = _keys(keys)
    change_keys = _keys(change_keys) if change_keys else keys
    winners = one_change_per_key(changes, change_keys, order_by, highest, unique)
    t = target.alias("t")
    c = winners.withColumn(_MATCH, F.lit(True)).alias("c")
    cond = [F.col(f"t.{tk}") == F.col(f"c.{ck}") for tk, ck in zip(keys, change_keys)]
    joined = t.join(c, cond, "left")
    matched = F.col(f"c.{_MATCH}").isNotNull()
    out = []
    for name in target.columns:
        if name in set_exprs:
            out.append(F.when(matched, set_exprs[name]).otherwise(F.col(f"t.`{name}`")).cast(target.schema[name].dataType).alias(name))
        else:
            out.append(F.col(f"t.`{name}`").alias(name))
    return joined.select(*out)


def update_constants(
    target: DataFrame,
    ids: DataFrame,
    values: Mapping[str, object],
    target_keys: str | Sequence[str] = "id",
    id_keys: str | Sequence[str] | None = None,
) -> DataFrame:
    """Set columns to constants on every target row whose key is listed in ``ids``.

    Repeated and unknown ids are harmless; a None constant sets NULL.
    """
    target_keys = _keys(target_keys)
    id_keys = _keys(id_keys) if id_keys else target_keys
    listed = ids.select(*[quoted(k) for k in id_keys]).where(_all_keys_set(id_keys)).distinct()
    set_exprs = {col: F.lit(v) for col, v in values.items()}
    return update_from(target, listed, target_keys, set_exprs, change_keys=id_keys, unique=True)


def delete_matching(target: DataFrame, changes: DataFrame, keys: str | Sequence[str], change_keys: Sequence[str] | None = None) -> DataFrame:
    """DELETE target rows whose key appears in ``changes`` (NULL keys match nothing)."""
    keys = _keys(keys)
    change_keys = _keys(change_keys) if change_keys else keys
    listed = changes.select(*[quoted(k).alias(f"__k{i}") for i, k in enumerate(change_keys)])
    cond = [quoted(tk) == F.col(f"__k{i}") for i, tk in enumerate(keys)]
    return target.join(listed, cond, "left_anti")


def align_to(df: DataFrame, target_schema) -> DataFrame:
    """Reorder and cast to the target's columns; target columns the rows lack become NULL."""
    have = {c.lower(): c for c in df.columns}
    out = []
    for f in target_schema.fields:
        src = have.get(f.name.lower())
        expr = quoted(src) if src is not None else F.lit(None)
        out.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*out)


def insert_rows(target: DataFrame, rows: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """INSERT the columns both sides share (or only ``fields``); others become NULL."""
    from tablesync.operators.prepare import conform_columns

    cols = list(fields) if fields else target.columns
    shared = conform_columns(rows, cols)
    return target.unionByName(align_to(shared, target.schema))


def insert_computed(target: DataFrame, rows: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """INSERT rows whose target columns are computed by ``exprs`` instead of copied."""
    computed = rows.select(*[e.alias(name) for name, e in exprs.items()])
    return insert_rows(target, computed)


def _split_null_keys(changes: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    ok = _all_keys_set(keys)
    return changes.where(ok), changes.where(~ok)


def insert_ignore(
    target: DataFrame,
    changes: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str | Column] | None = None,
    highest: bool = False,
) -> DataFrame:
    """INSERT changes whose key is not in the target; existing rows win unchanged.

    One change per new key is inserted (``order_by`` chooses, lowest first by
    default; without it any one row).  A NULL key never conflicts, so each such
    row is inserted as it is.
    """
    keys = _keys(keys)
    keyed, null_keyed = _split_null_keys(changes, keys)
    one = pick_per_key(keyed, keys, order_by, highest) if order_by else keyed.dropDuplicates(keys)
    new = delete_matching(one, target, keys)
    return target.unionByName(align_to(new.unionByName(null_keyed), target.schema))


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Whole-row upsert: a change replaces the target row with its key or adds it.

    Target columns absent from the changes become NULL on replaced and new
    rows.  NULL-key changes never match and are each inserted.  Repeated keys
    need ``order_by`` (highest wins), otherwise the call raises.
    """
    keys = _keys(keys)
    keyed, null_keyed = _split_null_keys(changes, keys)
    winners = one_change_per_key(keyed, keys, order_by, highest=True)
    kept = delete_matching(target, winners, keys)
    return kept.unionByName(align_to(winners.unionByName(null_keyed), target.schema))


def merge_changes(
    target: DataFrame,
    winners: DataFrame,
    keys: str | Sequence[str],
    set_columns: Mapping[str, Column],
    delete_when: Column | None = None,
) -> DataFrame:
    """Apply one winning change per key: delete, update or insert (a MERGE).

    ``winners`` has at most one row per key.  A winner satisfying
    ``delete_when`` removes the key; any other winner sets ``set_columns``
    (expressions over ``w.<col>``) and keeps the other target columns, which
    are NULL for a key new to the target.  Keys without a winner keep their row.
    """
    keys = _keys(keys)
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    w = winners.withColumn(_MATCH, F.lit(True)).alias("w")
    cond = [F.col(f"t.{k}") == F.col(f"w.{k}") for k in keys]
    j = t.join(w, cond, "full")
    has_w = F.col(f"w.{_MATCH}").isNotNull()
    out = []
    for f in target.schema.fields:
        name = f.name
        if name in keys:
            expr = F.coalesce(F.col(f"t.`{name}`"), F.col(f"w.`{name}`"))
        elif name in set_columns:
            expr = F.when(has_w, set_columns[name]).otherwise(F.col(f"t.`{name}`"))
        else:
            expr = F.col(f"t.`{name}`")
        out.append(expr.cast(f.dataType).alias(name))
    keep = ~has_w if delete_when is None else (~has_w | ~F.coalesce(delete_when, F.lit(False)))
    return j.where(keep).select(*out)


def cdc_merge(
    target: DataFrame,
    feed: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str | Column],
    set_columns: Mapping[str, Column],
    op_column: str = "op",
    delete_op: str = "D",
) -> DataFrame:
    """Merge a change feed: per key the latest change by ``order_by`` wins.

    Feed rows with a NULL key are ignored.  A winning ``delete_op`` removes the
    key; any other op sets ``set_columns`` and keeps the remaining columns.
    """
    keys = _keys(keys)
    winners = pick_per_key(feed, keys, order_by, highest=True)
    return merge_changes(target, winners, keys, set_columns, F.col(f"w.{op_column}") == F.lit(delete_op))


def reconcile(source: DataFrame, target: DataFrame, keys: str | Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Keys that differ between a source and its synced copy: missing, extra or changed.

    Values compare NULL-safely: two NULLs are equal, a NULL differs from any value.
    """
    keys = _keys(keys)
    s = source.withColumn("__in_s", F.lit(True)).alias("s")
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    cond = [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys]
    j = s.join(t, cond, "full")
    in_s, in_t = F.col("s.__in_s").isNotNull(), F.col("t.__in_t").isNotNull()
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"s.`{c}`").eqNullSafe(F.col(f"t.`{c}`"))
    status = (
        F.when(in_s & ~in_t, "missing").when(in_t & ~in_s, "extra").when(~same, "changed")
    )
    return j.select(*[F.coalesce(F.col(f"s.{k}"), F.col(f"t.{k}")).alias(k) for k in keys], status.alias("status")).where(
        F.col("status").isNotNull()
    )


def row_digests(df: DataFrame, columns: Sequence[str], group: Column) -> DataFrame:
    """Row count and digest of ``columns`` per ``group``; equal rows in any order give equal digests."""
    # A hash skips NULLs, so where they stand is hashed as well.
    nulls = F.concat(*(quoted(c).isNull().cast("int").cast("string") for c in columns))
    row = F.xxhash64(nulls, *(quoted(c) for c in columns)).cast("decimal(38,0)")
    return df.groupBy(group.alias("__group")).agg(F.count("*").alias("rows"), F.sum(row).alias("digest"))


def differing_ranges(source: DataFrame, target: DataFrame, key: str, compare: Sequence[str], ranges: int) -> list[tuple[int, int]]:
    """First and last key of each stretch in which the two tables differ, at most ``ranges`` of them."""
    ends = [df.agg(F.min(quoted(key)), F.max(quoted(key))).first() for df in (source, target)]
    known = [int(value) for row in ends for value in row if value is not None]
    if not known:
        return []
    first, width = min(known), (max(known) - min(known)) // ranges + 1
    group = F.floor((quoted(key) - F.lit(first)) / F.lit(width))
    columns = [key, *compare]
    s, t = (row_digests(df.where(quoted(key).isNotNull()), columns, group) for df in (source, target))
    same = F.col("s.rows").eqNullSafe(F.col("t.rows")) & F.col("s.digest").eqNullSafe(F.col("t.digest"))
    differ = s.alias("s").join(t.alias("t"), "__group", "full").where(~same).select("__group").collect()
    stretches: list[tuple[int, int]] = []
    for i in sorted(int(row[0]) for row in differ):
        start, end = first + i * width, first + (i + 1) * width - 1
        if stretches and stretches[-1][1] == start - 1:
            start = stretches.pop()[0]
        stretches.append((start, end))
    return stretches


def reconcile_by_ranges(source: DataFrame, target: DataFrame, key: str, compare: Sequence[str], ranges: int = 256) -> DataFrame:
    """The same as ``reconcile`` for a whole-number key, for copies that hardly differ.

    Both tables are first reduced to one digest per range of keys. Only rows in ranges whose digests
    differ are joined; their limits are plain comparisons, which reach the scan.
    """
    wanted = quoted(key).isNull()
    for first, last in differing_ranges(source, target, key, compare, ranges):
        wanted = wanted | quoted(key).between(first, last)
    return reconcile(source.where(wanted), target.where(wanted), key, compare)
