"""Exact top-k inner products with block-at-a-time pruning.

Vectors are cut into blocks in id order.  A block knows the largest and smallest value of every
component, so a query bounds its best score in the block by the sum of its component maxima.
Each query visits blocks from the highest bound down and stops when the next bound is below its
k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

BLOCK = 512
SHARD = 16_384
QUERIES = 4_096


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Scaled and floored components, one row per vector, short vectors filled with zeros."""
    rows = pa.concat_arrays(vectors.chunks) if vectors.num_chunks != 1 else vectors.chunk(0)
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * rows.flatten().to_numpy())
    return out


def top_scores(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and score of each query's ``k`` best vectors.

    Values are whole numbers.  ``ids`` ascend, and ties go to the first.  A vector whose id is
    the query's ``own`` is left out.
    """
    reach = len(vectors).bit_length()
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest * (1 << reach) >= 2.0 ** 53:  # no longer exact as doubles: use whole numbers
        queries, vectors = (np.vectorize(int, otypes=[object])(m) if m.size else m.astype(object)
                            for m in (queries, vectors))
        lowest, kind = -(1 << 2200), object
    else:
        lowest, kind = -(1 << 62), np.int64
    edges = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, edges), np.minimum.reduceat(vectors, edges)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    # one sortable number holds a score and, for ties, how early the vector comes
    best = np.full((len(queries), k), lowest, kind)
    active = np.arange(len(queries))
    for turn in range(len(edges)):
        block = order[active, turn]
        bound = bounds[active, block].astype(kind) * (1 << reach) + (1 << reach) - 1
        go_on = bound >= best[active, 0]
        active, block = active[go_on], block[go_on]
        if not len(active):
            break
        for b in np.unique(block):
            asking = active[block == b]
            at = np.arange(edges[b], min(edges[b] + BLOCK, len(vectors)))
            scores = (queries[asking] @ vectors[at].T).astype(kind)
            merged = scores * (1 << reach) + ((1 << reach) - 1 - at)
            merged[own[asking][:, None] == ids[at]] = lowest
            merged = np.concatenate([best[asking], merged], 1)
            merged.sort(axis=1)
            best[asking] = merged[:, -k:]
    query, place = np.nonzero(best > lowest)
    found = best[query, place]
    return (query, ((1 << reach) - 1 - found % (1 << reach)).astype(np.int64), found >> reach)


def _searched(k: int, scale: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        none = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        if not queries.num_rows or not vectors.num_rows:
            return none
        vectors = vectors.sort_by("vec_id")
        width = max(max(len(v) for t in (queries, vectors) for v in t["embedding"]), 1)
        asked, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        query, place, score = top_scores(
            _matrix(queries["embedding"], width, scale), asked,
            _matrix(vectors["embedding"], width, scale), ids, k)
        limit = (1 << 63) - 1
        score = [max(-limit, min(limit, int(s))) for s in score]
        return pa.table({"query_id": asked[query], "vec_id": ids[place],
                         "score": pa.array(score, pa.int64())})
    return run


def top_k_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64
                         ) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product of ``floor(scale * x)``.

    Both sides need ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that are
    null or hold a null or non-finite component take no part, nor do rows without an id.  A
    vector with the query's own id is left out; ties go to the smaller id.  A shorter vector
    counts as filled up with zeros; a score beyond 64 bits is set to the nearest 64-bit
    number.  Of queries that share an id, the largest vector counts.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.

    Vectors are split into shards and queries into groups of fixed sizes; a task holds one of
    each, and only the best ``k`` of a shard leave it.
    """
    usable = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fields = [F.col("vec_id").cast("long").alias("vec_id"), "embedding"]
    vectors = vectors.where(usable).select(*fields)
    queries = stored(queries.where(usable).select(*fields).groupBy("vec_id")
                     .agg(F.max("embedding").alias("embedding")), "vector_search")
    shards = -(-vectors.count() // SHARD) or 1
    groups = -(-queries.count() // QUERIES) or 1

    def part(n: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = queries.select("*", part(groups).alias("g"), every(shards).alias("s")).groupBy("g", "s")
    held = vectors.select("*", part(shards).alias("s"), every(groups).alias("g")).groupBy("g", "s")
    best = asked.cogroup(held).applyInArrow(_searched(k, scale),
                                            "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every vector whose id is divisible by 20, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
