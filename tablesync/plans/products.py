"""Keeping the product master in step with its change feed.

The feed carries inserts (``I``), updates (``U``) and deletes (``D``) per
product code, ordered by the source's commit sequence ``seq`` with
``feed_id`` breaking ties.  Arrival order means nothing: rows come late and
some are re-delivered, so every job here picks winners by ``(seq, feed_id)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.literals import delete_statement, upsert_statement
from tablesync.functions.time import utc_date
from tablesync.operators.changes import (
    cdc_merge,
    delete_matching,
    insert_computed,
    insert_ignore,
    merge_changes,
    pick_per_key,
    reconcile,
    reconcile_by_ranges,
    update_from,
    upsert,
)
from tablesync.session import scratch_path
from tablesync.sinks.keyed import KeyedTable
from tablesync.tables import read_feed

KEY = "plu"
FEED_ORDER = ["seq", "feed_id"]
PRODUCT_COLUMNS = ["plu", "product_name", "category", "unit", "list_price", "barcode", "is_weighted", "updated_at"]


def _feed_values(prefix: str) -> dict:
    """Columns an insert or update sets, from the winning feed row."""
    return {
        "product_name": F.col(f"{prefix}.product_name"),
        "category": F.col(f"{prefix}.category"),
        "list_price": F.col(f"{prefix}.list_price"),
        "is_weighted": F.col(f"{prefix}.is_weighted"),
        "updated_at": F.col(f"{prefix}.changed_at"),
    }


def feed_as_rows(feed: DataFrame) -> DataFrame:
    """Feed rows shaped like product rows (``changed_at`` becomes ``updated_at``), keeping the order columns."""
    return feed.select(
        "plu", "product_name", "category", "list_price", "is_weighted",
        F.col("changed_at").alias("updated_at"), "seq", "feed_id",
    )


def merge_feed(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the feed: per product code the latest change wins; ``D`` removes, ``I``/``U`` set values.

    ``unit`` and ``barcode`` are not in the feed: they keep the master's
    values, or are NULL for a code new to the master.
    """
    return cdc_merge(products, feed, KEY, FEED_ORDER, _feed_values("w"))


def latest_changes(feed: DataFrame) -> DataFrame:
    """The feed reduced to its latest change per product code (NULL codes dropped)."""
    return pick_per_key(feed, KEY, FEED_ORDER, highest=True)


def product_table(spark: SparkSession, path: str) -> KeyedTable:
    """A product master kept as files, to which the feed is applied as it arrives."""
    return KeyedTable(spark, path, latest_changes, merge_feed)


def upsert_feed(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Whole-row upsert of the feed's insert and update rows; absent columns become NULL."""
    changes = feed_as_rows(feed.where(F.col("op").isin("I", "U")))
    return upsert(products, changes, KEY, order_by=FEED_ORDER)


def insert_new_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Insert the feed's insert rows for codes not yet in the master; the first change per code wins."""
    changes = feed_as_rows(feed.where(F.col("op") == "I"))
    return insert_ignore(products, changes, KEY, order_by=FEED_ORDER, highest=False)


def delete_from_feed(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Remove every code named by a delete row, whatever happened to it later."""
    return delete_matching(products, feed.where(F.col("op") == "D"), KEY)


def update_prices(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Guarded price update: only insert/update rows with a positive price touch existing codes."""
    qualifying = feed.where(
        F.col("op").isin("I", "U") & F.col("plu").isNotNull() & F.col("list_price").isNotNull()
        & (F.col("list_price") > F.lit(0).cast("decimal(12,2)"))
    )
    return update_from(
        products,
        qualifying,
        KEY,
        {"list_price": F.col("c.list_price"), "updated_at": F.coalesce(F.col("c.changed_at"), F.col("t.updated_at"))},
        order_by=FEED_ORDER,
    )


PRICE_TABLE_SCHEMA = "plu BIGINT, name_key STRING, price_cents BIGINT"


def name_key(name) -> "F.Column":
    """Product name trimmed of surrounding white space and lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def insert_prices(price_table: DataFrame, feed: DataFrame) -> DataFrame:
    """Insert the feed's insert rows into a price table through computed values."""
    return insert_computed(
        price_table,
        feed.where(F.col("op") == "I"),
        {
            "plu": F.col("plu"),
            "name_key": name_key(F.col("product_name")),
            "price_cents": (F.col("list_price") * 100).cast("bigint"),
        },
    )


def reconcile_with(source: DataFrame, target: DataFrame) -> DataFrame:
    """Codes that are missing, extra or changed in ``target`` compared with ``source``."""
    return reconcile(source, target, KEY, [c for c in PRODUCT_COLUMNS if c != KEY])


def reconcile_copy(source: DataFrame, copy: DataFrame) -> DataFrame:
    """The same for a copy that hardly differs: only ranges of codes with different digests are compared row by row."""
    return reconcile_by_ranges(source, copy, KEY, [c for c in PRODUCT_COLUMNS if c != KEY])


NULL_DAY = 2_147_483_647  # the round for changes without a time runs after every dated day


def replay_rounds(products: DataFrame, feed: DataFrame) -> DataFrame:
    """The master after applying the feed one UTC day at a time, as nightly merges would.

    Rounds run in day order, then one round for rows without ``changed_at``;
    within a round the latest ``(seq, feed_id)`` wins, and a later round
    overrides an earlier one whatever the seqs.  The result of all rounds is
    computed in one pass: per code only its last round's winner decides the
    values, and ``unit``/``barcode`` survive only if the code was in the master
    and no earlier round deleted it (a re-inserted code starts with NULLs).
    """
    day = F.coalesce(F.unix_date(utc_date("changed_at")), F.lit(NULL_DAY)).alias("round_day")
    per_round = pick_per_key(feed.select("*", day), [KEY, "round_day"], FEED_ORDER, highest=True)
    per_code = per_round.groupBy(KEY).agg(
        F.max(F.struct("round_day", F.struct(*per_round.columns).alias("row"))).alias("last"),
        F.count_if(F.col("op") == "D").alias("deletes"),
    )
    winners = per_code.select(
        "last.row.*",
        ((F.col("deletes") - F.when(F.col("last.row.op") == "D", 1).otherwise(0)) > 0).alias("deleted_before"),
    )
    merged = merge_changes(
        products,
        winners,
        KEY,
        {
            **_feed_values("w"),
            "unit": F.when(F.col("w.deleted_before"), F.lit(None)).otherwise(F.col("t.unit")),
            "barcode": F.when(F.col("w.deleted_before"), F.lit(None)).otherwise(F.col("t.barcode")),
        },
        delete_when=F.col("w.op") == F.lit("D"),
    )
    return merged


def replay_days(
    spark: SparkSession,
    master: DataFrame,
    feed: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Nightly replay with a durable record: apply the pending days of the feed.

    Each run applies its days as one change (one new master version under ``state_dir``) and then
    records the last finished day with that version. A restarted run reads the record and
    continues with the next day. Changes without ``changed_at`` belong to no day: they run after the
    last pending day, and those already applied are kept by ``feed_id`` with the version. Returns
    the master after this run.
    """
    state = state_dir.rstrip("/")
    progress_path = f"{state}/progress"
    try:
        done = spark.read.parquet(progress_path).orderBy(F.desc("run")).first()
    except Exception as exc:  # nothing recorded yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        done = None
    keyed = feed.where(F.col("plu").isNotNull())
    day = F.unix_date(utc_date("changed_at"))
    dated, undated = keyed.where(F.col("changed_at").isNotNull()), keyed.where(F.col("changed_at").isNull())
    current, last_day, applied = master, None, None
    if done is not None:
        last_day = done["round_day"]
        current = spark.read.schema(master.schema).parquet(f"{done['version']}/master")
        applied = spark.read.schema("feed_id LONG").parquet(f"{done['version']}/undated")
        undated = undated.join(applied, "feed_id", "left_anti")
    if last_day is not None:
        dated = dated.where(day > F.lit(last_day))
    through = dated.agg(F.max(day)).first()[0]
    chunk = dated.unionByName(undated)
    if through is None and chunk.isEmpty():
        return current
    version = f"{state}/version-{uuid.uuid4().hex[:12]}"
    replay_rounds(current, chunk).write.parquet(f"{version}/master")
    now_applied = chunk.where(F.col("changed_at").isNull()).select("feed_id")
    (now_applied if applied is None else now_applied.unionByName(applied)).write.parquet(f"{version}/undated")
    record = [((done["run"] if done else 0) + 1, through if through is not None else last_day, version)]
    spark.createDataFrame(record, "run INT, round_day INT, version STRING").write.mode("append").parquet(progress_path)
    return spark.read.schema(master.schema).parquet(f"{version}/master")


def script_statements(feed: DataFrame, table: str = "products") -> DataFrame:
    """The feed's net effect per code as SQL text, for a database without direct access.

    One statement per surviving change: an insert-or-update for ``I``/``U``
    and a delete for ``D``.  ``seq`` gives the order in which to run them.
    """
    latest = latest_changes(feed)
    rows = latest.select(
        "plu", "seq", "feed_id", "op", "product_name", "category", "list_price", "is_weighted",
        F.col("changed_at").alias("updated_at"),
    )
    cols = ["plu", "product_name", "category", "list_price", "is_weighted", "updated_at"]
    return rows.select(
        "plu", "seq", "feed_id", "op",
        F.when(F.col("op") == "D", delete_statement(rows, table, [KEY]))
        .otherwise(upsert_statement(rows, table, [KEY], cols))
        .alias("statement"),
    )


# ---------------------------------------------------------------- jobs over a folder of feeds


def products_cdc_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_feed(read_feed(spark, base_dir, "products"), read_feed(spark, base_dir, "product_feed"))


def products_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return upsert_feed(read_feed(spark, base_dir, "products"), read_feed(spark, base_dir, "product_feed"))


def products_insert_ignore(spark: SparkSession, base_dir: str) -> DataFrame:
    return insert_new_products(read_feed(spark, base_dir, "products"), read_feed(spark, base_dir, "product_feed"))


def products_delete_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return delete_from_feed(read_feed(spark, base_dir, "products"), read_feed(spark, base_dir, "product_feed"))


def products_update_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return update_prices(read_feed(spark, base_dir, "products"), read_feed(spark, base_dir, "product_feed"))


def products_computed_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    empty = spark.createDataFrame([], PRICE_TABLE_SCHEMA)
    return insert_prices(empty, read_feed(spark, base_dir, "product_feed"))


def products_feed_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_changes(read_feed(spark, base_dir, "product_feed"))


def sync_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_with(products_cdc_merge(spark, base_dir), read_feed(spark, base_dir, "products"))


def sync_reconcile_by_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged master, stored first since it is read twice, compared with the master before the merge."""
    merged, path = products_cdc_merge(spark, base_dir), scratch_path(spark, "merged-products")
    merged.write.parquet(path)
    return reconcile_copy(spark.read.schema(merged.schema).parquet(path), read_feed(spark, base_dir, "products"))


def products_replay_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master rebuilt from the feed day by day, with progress recorded in a fresh state folder."""
    state = scratch_path(spark, "product_replay")
    return replay_days(spark, read_feed(spark, base_dir, "products"), read_feed(spark, base_dir, "product_feed"), state)


def products_script_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return script_statements(read_feed(spark, base_dir, "product_feed"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), used by the tests

LATEST_FEED_SQL = """
SELECT feed_id, plu, op, seq, changed_at, product_name, category, list_price, is_weighted
FROM (SELECT *, row_number() OVER (PARTITION BY plu ORDER BY seq DESC, feed_id DESC) AS rn
      FROM product_feed WHERE plu IS NOT NULL) WHERE rn = 1
"""

MERGED_PRODUCTS_SQL = f"""
WITH w AS ({LATEST_FEED_SQL})
SELECT coalesce(p.plu, w.plu) AS plu,
       CASE WHEN w.plu IS NULL THEN p.product_name ELSE w.product_name END AS product_name,
       CASE WHEN w.plu IS NULL THEN p.category ELSE w.category END AS category,
       p.unit,
       CASE WHEN w.plu IS NULL THEN p.list_price ELSE w.list_price END AS list_price,
       p.barcode,
       CASE WHEN w.plu IS NULL THEN p.is_weighted ELSE w.is_weighted END AS is_weighted,
       CASE WHEN w.plu IS NULL THEN p.updated_at ELSE w.changed_at END AS updated_at
FROM products p FULL OUTER JOIN w ON p.plu = w.plu
WHERE w.plu IS NULL OR w.op <> 'D'
"""

UPSERTED_PRODUCTS_SQL = """
WITH c AS (SELECT * FROM product_feed WHERE op IN ('I', 'U')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plu ORDER BY seq DESC, feed_id DESC) AS rn
                     FROM c WHERE plu IS NOT NULL) WHERE rn = 1)
SELECT plu, product_name, category, unit, list_price, barcode, is_weighted, updated_at
FROM products WHERE plu NOT IN (SELECT plu FROM w)
UNION ALL
SELECT plu, product_name, category, NULL, list_price, NULL, is_weighted, changed_at FROM w
UNION ALL
SELECT plu, product_name, category, NULL, list_price, NULL, is_weighted, changed_at FROM c WHERE plu IS NULL
"""

INSERT_IGNORED_PRODUCTS_SQL = """
WITH c AS (SELECT * FROM product_feed WHERE op = 'I'),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plu ORDER BY seq, feed_id) AS rn
                     FROM c WHERE plu IS NOT NULL) WHERE rn = 1)
SELECT plu, product_name, category, unit, list_price, barcode, is_weighted, updated_at FROM products
UNION ALL
SELECT plu, product_name, category, NULL, list_price, NULL, is_weighted, changed_at FROM f
WHERE plu NOT IN (SELECT plu FROM products)
UNION ALL
SELECT plu, product_name, category, NULL, list_price, NULL, is_weighted, changed_at FROM c WHERE plu IS NULL
"""

DELETED_PRODUCTS_SQL = """
SELECT * FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_feed f WHERE f.op = 'D' AND f.plu = p.plu)
"""

UPDATED_PRICES_SQL = """
WITH q AS (SELECT * FROM product_feed
           WHERE op IN ('I', 'U') AND plu IS NOT NULL AND list_price IS NOT NULL AND list_price > 0),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plu ORDER BY seq DESC, feed_id DESC) AS rn FROM q)
      WHERE rn = 1)
SELECT p.plu, p.product_name, p.category, p.unit,
       CASE WHEN w.plu IS NULL THEN p.list_price ELSE w.list_price END AS list_price,
       p.barcode, p.is_weighted,
       CASE WHEN w.plu IS NULL THEN p.updated_at ELSE coalesce(w.changed_at, p.updated_at) END AS updated_at
FROM products p LEFT JOIN w ON p.plu = w.plu
"""

COMPUTED_PRICES_SQL = """
SELECT plu, lower(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) AS name_key,
       CAST(list_price * 100 AS BIGINT) AS price_cents
FROM product_feed WHERE op = 'I'
"""

RECONCILED_PRODUCTS_SQL = f"""
WITH s AS ({MERGED_PRODUCTS_SQL})
SELECT coalesce(s.plu, t.plu) AS plu,
       CASE WHEN t.plu IS NULL THEN 'missing' WHEN s.plu IS NULL THEN 'extra' ELSE 'changed' END AS status
FROM s FULL OUTER JOIN products t ON s.plu = t.plu
WHERE s.plu IS NULL OR t.plu IS NULL
   OR s.product_name IS DISTINCT FROM t.product_name OR s.category IS DISTINCT FROM t.category
   OR s.unit IS DISTINCT FROM t.unit OR s.list_price IS DISTINCT FROM t.list_price
   OR s.barcode IS DISTINCT FROM t.barcode OR s.is_weighted IS DISTINCT FROM t.is_weighted
   OR s.updated_at IS DISTINCT FROM t.updated_at
"""

REPLAYED_PRODUCTS_SQL = """
WITH f AS (SELECT *, coalesce(CAST(CAST(changed_at AS DATE) - DATE '1970-01-01' AS BIGINT), 2147483647) AS d
           FROM product_feed WHERE plu IS NOT NULL),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plu, d ORDER BY seq DESC, feed_id DESC) AS rn FROM f)
      WHERE rn = 1),
l AS (SELECT plu, max(d) AS last_d, count(*) FILTER (WHERE op = 'D') AS deletes FROM r GROUP BY plu),
w AS (SELECT r.*, (l.deletes - CASE WHEN r.op = 'D' THEN 1 ELSE 0 END) > 0 AS deleted_before
      FROM r JOIN l ON r.plu = l.plu AND r.d = l.last_d)
SELECT coalesce(p.plu, w.plu) AS plu,
       CASE WHEN w.plu IS NULL THEN p.product_name ELSE w.product_name END AS product_name,
       CASE WHEN w.plu IS NULL THEN p.category ELSE w.category END AS category,
       CASE WHEN w.plu IS NOT NULL AND w.deleted_before THEN NULL ELSE p.unit END AS unit,
       CASE WHEN w.plu IS NULL THEN p.list_price ELSE w.list_price END AS list_price,
       CASE WHEN w.plu IS NOT NULL AND w.deleted_before THEN NULL ELSE p.barcode END AS barcode,
       CASE WHEN w.plu IS NULL THEN p.is_weighted ELSE w.is_weighted END AS is_weighted,
       CASE WHEN w.plu IS NULL THEN p.updated_at ELSE w.changed_at END AS updated_at
FROM products p FULL OUTER JOIN w ON p.plu = w.plu
WHERE w.plu IS NULL OR w.op <> 'D'
"""
