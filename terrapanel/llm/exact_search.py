"""Exact top-k inner products by the threshold algorithm.

Candidates lie in blocks, each with one list per dimension sorted by value. For a
query the lists are read in step from their good ends. Vectors met there are
scored in full, and reading stops once the sum of the values at the reading depth
cannot reach the k-th best score, or so few vectors are left that scoring them is
cheaper than reading on. Query groups meet all blocks; their best
results are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapanel.catalog import read_table

BLOCK_VECTORS = 20_000
GROUP_QUERIES = 1_000
FIRST_DEPTH = 16


def best_in_block(vectors: np.ndarray, lists: np.ndarray, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the ``k`` best rows other than the one with id ``own``; ties go to the smaller id.

    ``lists`` has, for each dimension, the row numbers by rising value.
    """
    n, used = len(vectors), np.flatnonzero(query)
    seen = ids == own
    rows, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
    depth, at = FIRST_DEPTH, 0
    while at < n:
        upto, left = min(n, depth), np.flatnonzero(~seen)
        if len(left) <= upto - at or not len(used):
            # A row costs as much to score as a place in every list to read, so the few rows left are scored at once.
            new, upto = left, n
        else:
            places = np.where(query[used] > 0, n - 1 - np.arange(at, upto)[:, None], np.arange(at, upto)[:, None])
            met = np.zeros(n, bool)
            met[lists[places, used]] = True
            new = np.flatnonzero(met & ~seen)
        seen[new] = True
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, vectors[new] @ query])
        if len(rows) > k:
            first = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[first], scores[first]
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
        at, depth = upto, 4 * depth
        if at < n and len(rows) == k and vectors[lists[places[-1], used], used] @ query[used] < scores[-1]:
            break
    return rows, scores


def finite_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id`` and ``values``, each component as floor(scale * x); vectors that are null or hold a null or non-finite component go."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    kept = vectors.filter(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & ~F.exists(column, lambda x: ~finite(x)))
    return kept.select("vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("values"))


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5, block: int = BLOCK_VECTORS, group: int = GROUP_QUERIES) -> DataFrame:
    """Per query its ``k`` candidates of largest inner product: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``values`` (array of long). Vectors meet
    only those of as many components, and never one of their own id. A query id
    that is repeated is asked once, with the least of its vectors.
    """
    queries = queries.groupBy("vec_id").agg(F.min("values").alias("values"))
    n_blocks = max(1, math.ceil(candidates.count() / block))
    n_groups = max(1, math.ceil(queries.count() / group))

    def dealt(vectors: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return vectors.select("vec_id", "values", F.size("values").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and there.num_rows:
            ids, own = there["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            vectors, wanted = (t["values"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (there, asked))
            if vectors.size and vectors.shape[1] * float(np.abs(vectors).max()) * float(np.abs(wanted).max()) < 2**53:
                vectors, wanted = vectors.astype(np.float64), wanted.astype(np.float64)  # exact, and much faster to multiply
            lists = np.argsort(vectors, axis=0)
            for query_id, query in zip(own, wanted):
                rows, scores = best_in_block(vectors, lists, query, ids, query_id, k)
                found["query_id"] += [query_id] * len(rows)
                found["vec_id"] += ids[rows].tolist()
                found["score"] += scores.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    keys = ("dims", "query_group", "block")
    asked = dealt(queries, "query_group", n_groups, "block", n_blocks).groupBy(*keys)
    there = dealt(candidates, "block", n_blocks, "query_group", n_groups).groupBy(*keys)
    found = asked.cogroup(there).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fiftieth vector's five best matches among all others."""
    vectors = finite_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), "embedding", 256)
    return top_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
