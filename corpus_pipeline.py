"""From raw documents to token ids: filter, remove duplicates, mix and encode.

Each stage takes the documents that the stage before it left, as a table, and returns those that
go on. ``run`` writes every stage's result to the shared scratch folder and reads it back, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import byte_pairs, near_duplicates, quality_rules, repeated_passages, source_mixing
from tablesync.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.filter_documents(docs)


def keep_first_of_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_duplicates.group_documents(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("others")
    cut = repeated_passages.remove_repeats(docs.select("doc_id", "text", others)).where("n_removed = 0 OR n_removed < n_words")
    changed = F.col("n_removed") > 0
    new = {
        "text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.char_length("kept_text").cast("long")).otherwise(F.col("others.n_chars")),
    }
    return cut.select(*(new.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document as often as the mix of its source takes it.

    Repeated rows share the copies of their ``doc_id``. Documents without a ``doc_id`` have no place
    in the mix and go.
    """
    mixed = source_mixing.mix_sources(docs).where("copies > 0")
    copies = mixed.groupBy("doc_id").agg(F.round(F.max("copies") / F.count("*")).cast("int").alias("copies")).where("copies > 0")
    once_a_copy = F.explode(F.sequence(F.lit(1), copies["copies"]))
    return docs.join(copies, "doc_id").select(*(docs[c] for c in docs.columns), once_a_copy.alias("nth copy")).drop("nth copy")


def encode_and_decode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks)
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.decode("decoded", "utf-8").alias("text"),
    )


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_first_of_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("token_ids", encode_and_decode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    work = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
