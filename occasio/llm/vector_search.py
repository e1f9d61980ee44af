"""Exact top-k vector search with distance bounds from segment means and deviations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occasio.llm.common import staged, table

#: Segments of the coarse and the fine statistics.
RESOLUTIONS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and standard deviation of each segment, times the root of its length.

    The squared distance of two such rows is a lower bound on the squared
    distance of the vectors.  A row is as long as its vector.
    """
    parts = np.array_split(vectors.astype(np.float64), min(segments, vectors.shape[1]), axis=1)
    return np.hstack([f(p, axis=1, keepdims=True) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)])


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest inner products of each query with the vectors of one block, its own id left out.

    With |q - v|^2 = |q|^2 + |v|^2 - 2 qv, a lower bound on the distance is an
    upper bound on the product.  The best candidates by the coarse bound are
    computed first; what cannot reach the k-th of them is dropped, by the
    coarse and then by the fine bound.  The rest is computed exactly.
    """
    out = []
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in RESOLUTIONS]
    query_norms, norms = (queries.astype(np.float64) ** 2).sum(1), (vectors.astype(np.float64) ** 2).sum(1)
    for i, query in enumerate(queries):
        alive = np.nonzero(ids != query_ids[i])[0]
        floor = None
        for of_queries, of_vectors in levels:
            distance = ((of_vectors[alive] - of_queries[i]) ** 2).sum(1)
            bound = (query_norms[i] + norms[alive] - distance) / 2
            if floor is None and len(alive) > k:
                first = alive[np.argpartition(-bound, k - 1)[:k]]
                floor = (vectors[first] @ query).min()
            if floor is not None:
                # Rounding must not drop a candidate: the slack is far above it.
                keep = bound >= floor - 1e-6 * (1 + query_norms[i] + norms[alive])
                alive = alive[keep]
        scores = vectors[alive] @ query
        best = _top(scores, ids[alive], k)
        out.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[alive][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def quantised(vector: Column, scale: int = 1024) -> Column:
    """Each component as floor(scale * x); null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer
    than ``k`` rows if there are fewer candidates; ties go to the smaller
    id.  Rows with the query's own id are no candidates, null ids or vectors
    take no part, and vectors of another length than the query's aren't
    compared.  A repeated candidate row counts as often as it is there; a
    repeated query id is answered once, for its smallest vector.

    Candidates and queries are dealt into blocks of bounded size, and each
    pair of blocks is one task's group.
    """
    vectors = vectors.where("vec_id is not null and vector is not null and size(vector) > 0")
    queries = (queries.where("vec_id is not null and vector is not null and size(vector) > 0")
               .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    n, m = (max(1, -(-table.count() // rows)) for table, rows in ((vectors, block_rows), (queries, query_rows)))

    def deal(table: DataFrame, blocks: int, own: str, others: int, other: str) -> DataFrame:
        return table.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own), F.size("vector").alias("length"),
                            "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ["block", "query_block", "length"]

    def run(block: pd.DataFrame, of_queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or of_queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(of_queries["vec_id"].to_numpy(), np.stack(of_queries["vector"].to_numpy()),
                            block["vec_id"].to_numpy(), np.stack(block["vector"].to_numpy()), k)

    found = deal(vectors, n, "block", m, "query_block").groupBy(*keys).cogroup(
        deal(queries, m, "query_block", n, "block").groupBy(*keys)).applyInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most similar vectors for every hundredth one, among all."""
    vectors = staged(table(spark, base_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("vector")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
