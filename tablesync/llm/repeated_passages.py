"""Remove passages that an earlier document already has, by relative Lempel-Ziv parsing.

Documents are parsed against a reference made of all documents with smaller ids. The reference is
indexed by blocks: every run of ``window`` words has a rarest-looking piece, its lowest hash of
``GRAM`` words, and neighbouring runs with the same piece form a block. Equal runs lie in blocks
with the same piece wherever they occur, so blocks are found by it.

A block that an earlier document has from end to end is one long factor. At the edges of factors,
where blocks share their piece but not all their words, runs are compared one by one. What a
factor or a single run covers is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.word_hashes import RunHashes, hash_words
from tablesync.llm.workers import ship_package
from tablesync.session import remove_own_path, scratch_path

WINDOW, GRAM = 50, 16
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def parse_blocks(words: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Blocks of one document from its word hashes: the piece, the hash of all their words, first run and number of runs."""
    n = len(words) - window + 1
    if n < 1:
        return {name: np.zeros(0, np.int64) for name in ("piece", "block", "start", "n")}
    runs = RunHashes(words)
    at = np.arange(len(words) - gram + 1)
    pieces = lowest(runs.of(at, at + gram), window - gram + 1)
    starts = np.flatnonzero(np.concatenate([[True], pieces[1:] != pieces[:-1]]))
    ends = np.concatenate([starts[1:], [n]])
    return {
        "piece": pieces[starts].view(np.int64), "block": runs.of(starts, ends + window - 1).view(np.int64),
        "start": starts, "n": ends - starts,
    }


def documents_with_hashes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for rows, hashes, bounds in hash_words(batch.column("text")):
        for i, row in enumerate(range(rows.start, rows.stop)):
            yield row, hashes[bounds[i] : bounds[i + 1]]


def index_blocks(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per block of every document: ``doc_id``, ``text_key``, ``piece``, ``block``, ``start``, ``n``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, words in documents_with_hashes(batch):
                if len(words) >= window:
                    parts.append(parse_blocks(words, window))
                    rows.append(np.full(len(parts[-1]["n"]), row))
            if parts:
                at = pa.array(np.concatenate(rows))
                columns = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").take(at), "text_key": batch.column("text_key").take(at)}
                    | {"piece": columns["piece"], "block": columns["block"]}
                    | {name: columns[name].astype(np.int32) for name in ("start", "n")}
                )

    return docs.mapInArrow(parse, "doc_id long, text_key long, piece long, block long, start int, n int")


def store_shared_blocks(spark: SparkSession, blocks: DataFrame) -> DataFrame:
    """The blocks whose piece occurs in several documents; all others have nothing that is repeated."""
    path = scratch_path(spark, "passage-blocks")
    blocks.write.parquet(f"{path}/all")
    stored = spark.read.parquet(f"{path}/all")
    shared = stored.groupBy("piece").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    stored.join(shared.where("first_id < last_id").select("piece"), "piece").write.parquet(f"{path}/shared")
    remove_own_path(spark, f"{path}/all")
    return spark.read.parquet(f"{path}/shared")


def list_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Hash of every run that starts in the listed ``blocks`` (start and number) of each document."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("blocks")
            for row, words in documents_with_hashes(batch):
                blocks = listed[row].as_py()
                at = np.unique(np.concatenate([np.arange(b["start"], b["start"] + b["n"]) for b in blocks]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.repeat(batch.column("doc_id")[row], len(at)),
                    "text_key": pa.repeat(batch.column("text_key")[row], len(at)),
                    "run": RunHashes(words).of(at, at + window).view(np.int64), "start": at.astype(np.int32),
                })

    return docs.mapInArrow(spell, "doc_id long, text_key long, run long, start int")


def repeated_runs(docs: DataFrame, blocks: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of every document that start in an earlier one, as ``start`` and number ``n`` of neighbours."""
    seen = blocks.groupBy("piece", "block").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Whole blocks that an earlier document has.
    copied = seen.where("first_id < last_id").select("block", "first_id")
    factors = blocks.join(copied, "block").where("doc_id > first_id").select("doc_id", "text_key", "start", "n")
    # Different blocks around one piece can share some of their runs. The first document with a
    # block stands for all others that have it.
    disputed = seen.groupBy("piece").agg(F.count("*").alias("n_blocks"), F.min("first_id").alias("a"), F.max("first_id").alias("b"))
    edges = (
        blocks.join(seen.join(disputed.where("n_blocks > 1 AND a < b"), "piece").select("block", "first_id"), "block")
        .where("doc_id = first_id")
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("blocks"))
    )
    runs = list_runs(docs.join(edges, ["doc_id", "text_key"]), window)
    earliest = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    single = runs.join(earliest.where("first_id < last_id"), "run").where("doc_id > first_id")
    return factors.unionByName(single.select("doc_id", "text_key", "start", F.lit(1).alias("n")))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if a run of ``window`` words that covers it also starts in a document with a
    smaller ``doc_id``; runs are judged on the input. Kept words are joined by one space. Texts that
    are NULL, empty or shorter than ``window`` lose nothing, and neither do documents with a NULL
    id, which also serve as nobody's reference. Rows with equal ids do not affect each other.
    Columns of ``docs`` with the names of new ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL").withColumn("text_key", F.xxhash64("text"))
    repeats = repeated_runs(texts, store_shared_blocks(spark, index_blocks(texts, window)), window)
    spans = repeats.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans, strict=True):
            words = [w for w in SPACE.split(text.as_py() or "") if w]
            found = found.as_py() or []
            change = np.zeros(len(words) + 1, np.int32)
            for span in found:
                change[span["start"]] += 1
                change[span["start"] + span["n"] + window - 1] -= 1
            kept = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered] if found else words
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept_text": " ".join(kept)})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))

    new = ("n_words", "n_removed", "kept_text")
    columns = [c for c in docs.columns if c not in new]
    # Other columns travel in one, so that their names can't clash with those used here.
    others = F.struct(*(docs[f"`{c}`"] for c in columns if c != "text")).alias("others")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), others)
    judged = keyed.join(spans, ["doc_id", "text_key"], "left").withColumn("cut", cut("text", "spans"))
    return judged.select(
        *(F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in columns),
        *(F.col(f"cut.{name}") for name in new),
    )


def shortened_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, removed words and digest of what is left of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
