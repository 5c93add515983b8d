"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual time is the
words that its source has delivered by then, divided by the source's target. Taking documents of
all sources in order of virtual time keeps the mix at its weights at every point, so it can be cut
at any total budget. Time is read at the middle of a document: one that a cut falls into is taken
if more than half of it fits, and no source misses its target by more than half a document.
Small sources are repeated, up to a set number of times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.session import scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def count_words(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    blank = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.size(F.filter(F.split(blank, " "), lambda word: word != "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """``target`` words of every source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in code point order,
    NULL last, get ``weights`` in turn and share the total of all sizes by weight. No target
    exceeds ``max_repeats`` times its source; the excess is shared again among the others. With
    the sources ordered by the share at which they are full, running sums give that split
    directly. The windows here see one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sizes.select(
        "source",
        "source_size",
        F.get(F.array(*map(F.lit, weights)), turn - 1).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most"),
    )
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    # Weights from here on are summed, not subtracted, so that the last one is never rounded to zero.
    weight_left = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    share = weighed.withColumn("share", left / weight_left)
    return share.select(
        "source",
        "source_size",
        F.least("most", F.col("weight") * F.max("share").over(everything)).alias("target"),
    )


def running_total(rows: DataFrame, keys: Sequence[str], place: str, order: Sequence[str], value: str, out: str, slots: int) -> DataFrame:
    """Sum of ``value`` up to and including each row, by ``place`` (0 to 1) and then ``order``, within ``keys``.

    No group of ``keys`` is sorted in one task: ``place`` is cut into ``slots`` ranges, their
    sums are added up, and each row needs only its own range besides.
    """
    slotted = rows.withColumn("slot", F.least(F.floor(F.col(place) * slots), F.lit(slots - 1)).cast("int"))
    sums = slotted.groupBy(*keys, "slot").agg(F.sum(value).alias("slot_sum"))
    earlier = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, "slot", F.coalesce(F.sum("slot_sum").over(earlier), F.lit(0)).alias("slot_start"))
    within = Window.partitionBy(*keys, "slot").orderBy(place, *order).rowsBetween(Window.unboundedPreceding, 0)
    summed = slotted.withColumn("in_slot", F.sum(value).over(within))
    same = F.lit(True)
    for name in (*keys, "slot"):
        same = same & summed[name].eqNullSafe(starts[name])
    return summed.join(starts, same).select(
        *(summed[c] for c in rows.columns), (F.col("slot_start") + F.col("in_slot")).alias(out)
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3, seed: int = 17, slots: int = 2048,
    budget: int | None = None,
) -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (the source's
    words in the mix), ``copies`` and ``taken`` (words, copies counted). The order within a source
    comes from a hash of ``doc_id`` and ``seed``, so reruns agree. Documents without words take no
    room and get no copies. NULL sources form one source. ``doc_id`` tells documents apart: rows
    repeated in full count as further documents of the same place in the queue. ``slots`` ranges
    per source bound what one task sorts; raise it with the number of documents. ``budget`` cuts the mix
    at that many words; without it the mix has as many as all documents, and every source its target.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "document-sizes")
    docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).write.parquet(path)
    sized = spark.read.parquet(path)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    # 53 bits of the hash, as a place from 0 to 1 that a double holds exactly.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(2**53))
    queued = running_total(
        sized.where("size > 0").withColumn("place", place), ["source"], "place", ["doc_id"], "size", "served", slots
    )
    joined = queued.join(targets, queued["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rounds = joined.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).withColumn(
        "delivered", F.col("copy") * F.col("source_size") + F.col("served")
    )
    running = rounds.withColumn("time", (F.col("delivered") - F.col("size") / 2) / F.col("target")).where("time <= 1").select(
        "doc_id", "source", "size", "copy", "time",
        # What a document exceeds its source's target by is not taken from the others.
        (F.least("delivered", "target") - (F.col("delivered") - F.col("size"))).alias("due"),
    )
    if budget is None:
        budget = targets.agg(F.sum("target")).first()[0] or 0
    timed = running_total(running, [], "time", ["doc_id", "copy"], "due", "total", slots)
    taken = (
        timed.where(F.col("total") - F.col("due") / 2 <= budget)
        .groupBy("doc_id", "source").agg(F.count("*").alias("copies"), F.sum("size").alias("taken"))
    )
    told = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    return told.join(
        taken, told["doc_id"].eqNullSafe(taken["doc_id"]) & told["source"].eqNullSafe(taken["source"]), "left"
    ).select(
        told["doc_id"], told["source"], "size", "source_size", "target",
        F.coalesce("copies", F.lit(0)).alias("copies"), F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, target and words taken of every document, sources weighed 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
