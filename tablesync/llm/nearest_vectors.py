"""Nearest vectors by inner product, as a join of blocks with quantised products.

Queries and candidates are dealt into blocks and every block of queries meets every block of
candidates once. There both are rounded to 8 bits and multiplied as matrices. The rounding errors
bound each product from below and above; only pairs whose upper bound reaches the k-th best lower
bound are computed again in double precision. The result is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.workers import ship_package

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
#: Rows of queries multiplied at once, and pairs computed again at once.
STRIPE, PAIRS = 256, 1 << 16


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scale per row, and the lengths of the rounded rows and of what rounding took."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    rounded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def block_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, float, int]]:
    """The ``k`` candidates nearest to each query: query, inner product, candidate."""
    q_codes, q_scale, q_norm, q_error = quantise(queries)
    codes, scale, norm, error = quantise(vectors)
    # Sums of products of codes are whole numbers that single precision holds up to 1,000 dimensions.
    exact = np.float32 if vectors.shape[1] <= 1000 else np.float64
    codes = codes.astype(exact).T
    found = []
    for start in range(0, len(queries), STRIPE):
        rows = slice(start, start + STRIPE)
        product = (q_codes[rows].astype(exact) @ codes).astype(np.float64) * q_scale[rows, None] * scale
        slack = q_norm[rows, None] * error + q_error[rows, None] * (norm + error)
        slack += 1e-12 * (q_norm[rows, None] * norm)
        own = query_ids[rows, None] == ids
        lower = np.where(own, -np.inf, product - slack)
        kth = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(lower), -np.inf)
        at, candidate = np.nonzero((product + slack >= kth[:, None]) & ~own)
        scores = np.concatenate([
            np.einsum("ij,ij->i", queries[rows][at[i : i + PAIRS]], vectors[candidate[i : i + PAIRS]]) for i in range(0, len(at), PAIRS)
        ] or [np.zeros(0)])
        bounds = np.searchsorted(at, np.arange(len(product) + 1))
        for row, query in enumerate(query_ids[rows].tolist()):
            mine = slice(bounds[row], bounds[row + 1])
            best = heapq.nsmallest(k, zip((-scores[mine]).tolist(), ids[candidate[mine]].tolist(), strict=True))
            found += [(query, -negative, other) for negative, other in best]
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest of every query.

    Candidates are all rows but those with the query's own id; ties go to the smaller id. Vectors that are
    NULL, zero, or hold NULL or non-finite components take no part, and neither do NULL ids. Vectors are
    compared with others of the same length. A repeated query is answered once; repeated candidates
    each count.
    """
    ship_package(vectors.sparkSession)
    good = vectors.select("vec_id", F.col("embedding").alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    good = good.withColumn("length", F.size("vector"))
    queries = good.where(is_query).dropDuplicates(["vec_id"])
    n_queries, n = vectors.where(is_query).count(), vectors.count()
    parts, slots = (max(1, math.ceil(a / b)) for a, b in ((n_queries, QUERY_BLOCK), (n, CANDIDATE_BLOCK)))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Rows in their own block, once for each block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            (q_ids, q), (ids, x) = (
                (t.column("vec_id").to_numpy(), np.stack(t.column("vector").to_numpy()).astype(np.float64)) for t in (left, right)
            )
            found = block_nearest(q_ids, q, ids, x, k)
        query, score, other = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})

    keys = ("length", "part", "slot")
    compared = (
        dealt(queries, "part", parts, "slot", slots).groupBy(*keys)
        .cogroup(dealt(good, "slot", slots, "part", parts).groupBy(*keys))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return compared.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of every vector whose id is divisible by 20, among all others."""
    return nearest(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
