"""Approximate aggregates for very large review volumes.

Sketches are mergeable partial aggregates: each task builds a small sketch
per group and only sketches cross the shuffle, so a hot item costs one
sketch per task rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL register count exponent: 2**14 registers, about 0.8% relative error,
# and exact counting while a group holds few values.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` from mergeable HLL sketches."""
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LG_K)).cast("double").alias(out))


def approx_quantiles(df: DataFrame, key: str, value: str, probs: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key`` and the exact count of non-null values."""
    q = F.percentile_approx(F.col(value), list(probs), QUANTILE_ACCURACY)
    out = df.groupBy(key).agg(F.count(value).alias("n_values"), q.alias("_q"))
    cols = [F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)]
    return out.select(key, "n_values", *cols)


def top_counts(df: DataFrame, key: str, n: int = 20, out: str = "n_reviews_est") -> DataFrame:
    """The ``n`` most frequent keys with their counts, rank 1..n, ties by key.

    Counting is a partial aggregation (one pass over the rows); only per-task
    partial counts are shuffled, and the final top-n is a bounded ordered take.
    """
    from occasio.operators.ranking import top_k

    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(out))
    return top_k(counts, [], F.desc(out), n, tie=(key,)).select(F.col("rank").cast("int"), key, out)
