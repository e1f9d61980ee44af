"""Exact, repeatable random positions, samples, folds and draws.

Every draw comes from :func:`occasio.functions.random.unit_hash`, keyed by
the row's own id, so results repeat across runs and survive recomputation of
lost partitions.  An exact global shuffle order is built without a
single-partition window: rows are bucketed by the leading part of their draw,
each bucket is ranked in its own task, and small per-bucket offsets (one row
per bucket) turn bucket ranks into global positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occasio.functions.random import unit_hash

# Target rows per bucket when ranking a global shuffle order.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 1 << 16


def global_position(df: DataFrame, draw: Column, key: str, n_rows: int | None = None,
                    out: str = "position") -> DataFrame:
    """Add ``position`` 0..n-1: the row's rank by ``(draw, key)`` over the whole frame.

    ``draw`` must be uniform in [0, 1) so buckets are balanced.
    """
    n = n_rows if n_rows is not None else df.count()
    buckets = max(1, min(MAX_BUCKETS, math.ceil(n / ROWS_PER_BUCKET)))
    with_draw = df.withColumn("_u", draw).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    sizes = with_draw.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    w = Window.partitionBy("_b").orderBy("_u", key)
    ranked = with_draw.withColumn("_r", F.row_number().over(w) - 1)
    # One row per bucket (at most MAX_BUCKETS rows): a bounded broadcast.
    return (ranked.join(F.broadcast(offsets), "_b")
            .withColumn(out, (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_u", "_b", "_r", "_off"))


def round_half_even(x: float) -> int:
    return int(round(x))


def sample_exact(df: DataFrame, key: str, frac: float = 0.6, seed: int = 42, purpose: str = "sample") -> DataFrame:
    """Exactly ``round(frac*n)`` rows (halves to even), without replacement."""
    n = df.count()
    target = round_half_even(frac * n)
    pos = global_position(df, unit_hash(seed, purpose, F.col(key)), key, n)
    return pos.where(F.col("position") < target).drop("position")


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled folds 0..k-1 whose sizes differ by at most one."""
    pos = global_position(df, unit_hash(seed, "fold", F.col(key)), key)
    return pos.withColumn("fold", (F.col("position") % k).cast("int")).drop("position")


def split_validation(df: DataFrame, key: str, frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark exactly ``ceil(frac*n)`` random rows ``is_validation``."""
    n = df.count()
    target = math.ceil(frac * n)
    pos = global_position(df, unit_hash(seed, "validation", F.col(key)), key, n)
    return pos.withColumn("is_validation", F.col("position") < target).drop("position")


def index_catalog(catalog: DataFrame, key: str = "product_code", seed: int = 42) -> tuple[DataFrame, int]:
    """Give each catalog row a dense index 0..m-1 (a fixed shuffle); return it and ``m``."""
    m = catalog.count()
    if m == 0:
        raise ValueError("cannot draw from an empty catalog")
    indexed = global_position(catalog, unit_hash(seed, "catalog-index", F.col(key)), key, m, out="_idx")
    return indexed, m


# Catalogs up to this many rows (about 10 MB with labels) are broadcast to the
# draw join; larger ones are joined with a shuffle on the uniform index.
BROADCAST_CATALOG_ROWS = 100_000


def assign_items(rows: DataFrame, catalog: DataFrame, row_key: str = "review_id", seed: int = 42,
                 purpose: str = "item", keep: tuple[str, ...] = ("product_code", "prod_name")) -> DataFrame:
    """Give every row a catalog entry drawn uniformly with replacement.

    Each row draws an index ``floor(u*m)`` into the densely indexed catalog;
    the draw is independent of the row's content.  The equi-join on the index
    is uniform, so no key is hot.
    """
    indexed, m = index_catalog(catalog, keep[0], seed)
    side = indexed.select(F.col("_idx"), *keep)
    if m <= BROADCAST_CATALOG_ROWS:
        side = F.broadcast(side)
    drawn = rows.withColumn("_idx", F.least(F.floor(unit_hash(seed, purpose, F.col(row_key)) * m).cast("bigint"), F.lit(m - 1)))
    return drawn.join(side, "_idx", "inner").drop("_idx")


def draw_label(labels: Column, scores: Column, u: Column) -> Column:
    """Pick uniformly among labels whose score is above 0, given a draw ``u``."""
    pairs = F.arrays_zip(labels.alias("l"), scores.alias("s"))
    positive = F.transform(F.filter(pairs, lambda p: F.coalesce(p["s"], F.lit(0.0)) > 0), lambda p: p["l"])
    n = F.size(positive)
    return F.when(n > 0, F.element_at(positive, (F.floor(u * n) + 1).cast("int")))


def assign_label(df: DataFrame, row_key: str = "review_id", seed: int = 42, out: str = "rented_for") -> DataFrame:
    """Draw each row's occasion among its product's positive top-3 labels."""
    labels = F.array(F.col("rf11_top1"), F.col("rf11_top2"), F.col("rf11_top3"))
    scores = F.array(F.col("rf11_s1"), F.col("rf11_s2"), F.col("rf11_s3"))
    return df.withColumn(out, draw_label(labels, scores, unit_hash(seed, "label", F.col(row_key))))
