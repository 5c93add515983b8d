"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each permutation of the shingles yields two signature
values, the lowest and the highest hash, so half as many permutations are needed as with lowest
hashes alone. Values are banded: documents that agree on a whole band are candidates, and every
link is confirmed on the full sets.

Work never grows with the pairs of a group. Documents with equal sets form one class, of which only
the first goes on. Within a band's bucket all are first compared with one member only. What those
links leave apart is compared in blocks of bounded size, and only links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tablesync.llm.word_hashes import RunHashes, hash_words, mix
from tablesync.llm.workers import ship_package
from tablesync.session import remove_own_path, scratch_path

#: Two documents with a similarity of 0.8 share none of 48 bands of 7 values once in 80,000 times.
BANDS, BAND_WIDTH = 48, 7
PERMUTATIONS = BANDS * BAND_WIDTH // 2
#: Estimates from this many values stray by 0.022 at 0.8; pairs are ruled out only 0.1 below the threshold.
MARGIN = 0.1
#: Members of a bucket compared with as many others at once.
BLOCK = 512

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text that has words, A to Z lower-cased."""
    for rows, hashes, bounds in hash_words(texts, lower=True):
        runs = RunHashes(hashes)
        for i, row in enumerate(range(rows.start, rows.stop)):
            start, end = int(bounds[i]), int(bounds[i + 1])
            if start < end:
                at = np.arange(start, max(start + 1, end - size + 1))
                yield row, np.unique(runs.of(at, np.minimum(at + size, end)))


def sign(sets: list[np.ndarray]) -> np.ndarray:
    """Lowest and highest hash under every permutation, one row per set."""
    x = np.concatenate(sets)
    x = (x >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), 2 * PERMUTATIONS), np.uint32)
    for i in range(PERMUTATIONS):
        hashed = x * _FACTORS[i] + _SHIFTS[i]
        out[:, 2 * i] = np.minimum.reduceat(hashed, starts)
        out[:, 2 * i + 1] = np.maximum.reduceat(hashed, starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band. A band takes its values from different permutations."""
    values = np.concatenate([signature[:, 0::2], signature[:, 1::2]], axis=1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS)).copy()
    for i in range(BAND_WIDTH):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i * BANDS : (i + 1) * BANDS] + np.uint64(1))
    return keys.view(np.int64)


def sign_documents(docs: DataFrame, shingle_size: int, text_col: str = "text") -> DataFrame:
    """``doc_id``, number of shingles, digest of the set, band keys and one byte of every signature value."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests = np.zeros(len(batch), np.int64), [None] * len(batch)
            bands, sketches = [None] * len(batch), [None] * len(batch)
            rows, sets, held = [], [], 0

            def flush() -> None:
                if rows:
                    signature = sign(sets)
                    for row, keys, sketch in zip(rows, band_keys(signature), signature.astype(np.uint8), strict=True):
                        bands[row], sketches[row] = keys, sketch.tobytes()

            for row, shingles in shingle_sets(batch.column(1), shingle_size):
                n[row] = len(shingles)
                digests[row] = np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes()
                rows.append(row)
                sets.append(shingles)
                held += len(shingles)
                if held > 1 << 16:  # small enough for the processor's cache
                    flush()
                    rows, sets, held = [], [], 0
            flush()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": n, "digest": pa.array(digests, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.binary()),
            })

    return docs.select("doc_id", text_col).mapInArrow(
        signed, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
    )


def agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, corrected for bytes that agree by chance."""
    return ((left == right).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


@F.arrow_udf(BooleanType())
def may_link(left: pa.Array, right: pa.Array, at_least: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
    return pa.array(agreement(a, b) >= at_least.to_numpy(zero_copy_only=False))


def list_shingles(docs: DataFrame, wanted: DataFrame, shingle_size: int) -> DataFrame:
    """``doc_id`` and full shingle set of the documents whose ids are in ``wanted``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1), shingle_size))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array([row for row, _ in found], pa.int64())),
                "shingles": pa.array([s.tobytes() for _, s in found], pa.binary()),
            })

    return docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        listed, "doc_id long, shingles binary"
    )


def are_linked(a: bytes, b: bytes, threshold_pct: int) -> bool:
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= threshold_pct * (len(a) + len(b) - both)


def confirm_links(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""

    @F.arrow_udf(BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([are_linked(a.as_py(), b.as_py(), threshold_pct) for a, b in zip(left, right, strict=True)])

    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")), "b")
        .where(similar("a_set", "b_set"))
        .select("a", "b")
    )


def smallest_reachable(links: DataFrame, work: str) -> DataFrame:
    """``doc_id`` and ``component``, the smallest id linked with it at any distance, for all ids in ``links``.

    Each round links the neighbours of an id to the smallest of them, once for all neighbours and
    once for smaller ones only, until every id points straight at the smallest. The links stay in
    the shared store; a round takes the place of the one before.
    """
    spark = links.sparkSession
    path = f"{work}/links-0"
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().write.parquet(path)
    step, before = 0, None
    while True:
        now = spark.read.parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct()
            )
        before, step = state, step + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        path, old = f"{work}/links-{step}", path
        small.where("a != b").distinct().write.parquet(path)
        remove_own_path(spark, old)


def compare_blocks(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Links between ``members`` of a bucket that lie in different components.

    ``members`` has ``bucket``, ``n_members``, ``doc_id``, ``component``, ``bands``, ``sketch`` and
    ``shingles``. A large bucket is cut into blocks and each pair of blocks compared in its own
    group. Sketches rule out most pairs, full sets decide. A pair that shares several buckets is
    compared in the first.
    """
    blocks = F.ceil(F.col("n_members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.withColumns({"blocks": blocks, "own": own}).withColumn("other", other)
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .select("bucket", "i", "j", "own", "doc_id", "component", "bands", "sketch", "shingles")
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, components = (group.column(c).to_numpy() for c in ("doc_id", "component"))
        own, i, j = (group.column(c).to_numpy() for c in ("own", "i", "j"))
        bucket = group.column("bucket")[0].as_py()
        bands = np.array(group.column("bands").to_pylist(), np.int64).reshape(len(ids), -1)
        sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        sets = group.column("shingles").to_pylist()
        a, b = [], []
        for row in range(len(ids)):
            apart = components != components[row]
            apart &= (ids > ids[row]) if i[0] == j[0] else (own > own[row])
            near = np.flatnonzero(apart)
            near = near[agreement(sketches[near], sketches[row]) >= threshold_pct / 100 - MARGIN]
            shared = bands[near] == bands[row]
            near = near[bands[row][shared.argmax(axis=1)] == bucket]
            linked = [other for other in near if are_linked(sets[row], sets[other], threshold_pct)]
            a += [ids[row]] * len(linked)
            b += ids[linked].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def group_documents(docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked if their sets of ``shingle_size``-word shingles have a similarity
    (shared by all) of at least ``threshold_pct`` percent; a shorter text is one shingle. The
    component is the smallest id reachable over links, and that document is kept. Documents
    without words, or with a NULL id, are linked with nothing and kept. Repeated ids are expected
    to be repeated rows: each is returned, with the same component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = scratch_path(spark, "near-duplicates")
    texts = docs.select("doc_id", "text")
    sign_documents(texts, shingle_size).write.parquet(f"{work}/signed")
    signed = spark.read.parquet(f"{work}/signed")

    wordy = signed.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    classes = wordy.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    # Joined by both, so that a set which many documents share is spread over all tasks.
    firsts = wordy.join(classes.withColumnRenamed("class_id", "doc_id"), ["digest", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    placed = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_members")).where("n_members > 1")
    placed.join(shared, "bucket").write.parquet(f"{work}/buckets")
    buckets = spark.read.parquet(f"{work}/buckets")

    sketches = signed.select("doc_id", "sketch").dropDuplicates(["doc_id"])
    least = F.lit(threshold_pct / 100 - MARGIN)
    pairs = (
        buckets.where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")).distinct()
        .join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("a_sketch")), "a")
        .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("b_sketch")), "b")
        .where(may_link("a_sketch", "b_sketch", least)).select("a", "b")
    )
    pairs.write.parquet(f"{work}/first-pairs")
    pairs = spark.read.parquet(f"{work}/first-pairs")
    list_shingles(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle_size).write.parquet(f"{work}/first-sets")
    confirm_links(pairs, spark.read.parquet(f"{work}/first-sets"), threshold_pct).write.parquet(f"{work}/first-links")
    links = spark.read.parquet(f"{work}/first-links")
    joined = smallest_reachable(links, f"{work}/first")

    # Buckets that still hold several components.
    members = buckets.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = members.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b AND bucket IS NOT NULL")
    # A bucket of two was compared in full.
    members.where("n_members > 2").join(split.select("bucket"), "bucket").write.parquet(f"{work}/open-buckets")
    open_members = spark.read.parquet(f"{work}/open-buckets")
    list_shingles(texts, open_members, shingle_size).write.parquet(f"{work}/open-sets")
    compared = open_members.join(signed.select("doc_id", "bands", "sketch").dropDuplicates(["doc_id"]), "doc_id").join(
        spark.read.parquet(f"{work}/open-sets").dropDuplicates(["doc_id"]), "doc_id"
    )
    compare_blocks(compared, threshold_pct).write.parquet(f"{work}/other-links")
    components = smallest_reachable(links.unionByName(spark.read.parquet(f"{work}/other-links")), f"{work}/other")

    # Components are looked up once per different set, and documents without one stay out of the join.
    placed_sets = classes.join(components.withColumnRenamed("doc_id", "class_id"), "class_id", "left").select(
        "digest", F.coalesce("component", "class_id").alias("component")
    )
    alone = signed.where("digest IS NULL OR doc_id IS NULL").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component"))
    found = wordy.select("doc_id", "n_shingles", "digest").join(placed_sets, "digest").drop("digest").unionByName(alone)
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def grouped_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of every document, for sets of four-word shingles with a similarity of 0.8 or more."""
    return group_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), shingle_size=4)
