"""Top-k lists per context.

Per-group top-k is a ``row_number`` window partitioned by the group.  Spark
inserts a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most ``k`` rows per group and a context with millions of candidate
products still ranks in one small task.  Global top-k uses
``orderBy().limit()`` (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared rounded to this many decimals, so summation noise never
# reorders a list; exact ties fall back to the tie-break columns.
SCORE_DECIMALS = 9


def top_k(df: DataFrame, partition: Sequence[str], order: Column, k: int,
          tie: Sequence[str] = ("product_code",), rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per partition by ``order`` then ``tie``; add ``rank`` 1..k."""
    ordering = [order, *[F.asc(c) for c in tie]]
    if not partition:
        limited = df.orderBy(*ordering).limit(k)
        return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*ordering)))
    w = Window.partitionBy(*partition).orderBy(*ordering)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# Lists hold at most k rows per context; up to this many rows are broadcast to
# the (large) test side, so test rows are never shuffled by a hot context.
BROADCAST_LIST_ROWS = 500_000


def desc_score(col: str) -> Column:
    return F.desc(F.round(F.col(col), SCORE_DECIMALS))


def recommend_by_mean(means: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` products per context by raw mean rating."""
    return top_k(means, ["context"], desc_score("mean_rating"), n).select("context", "rank", "product_code", "mean_rating")


def top_rated(scores: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products per context by smoothed rating score."""
    return top_k(scores, ["context"], desc_score("cf_rating_score"), n).select(
        "context", "rank", "product_code", "cf_rating_score", "cf_fit_score", "n_users")


HYBRID_WEIGHTS = (0.5, 0.3, 0.2)  # smoothed rating, smoothed fit, style similarity


def hybrid_scores(scores: DataFrame, style: DataFrame | None, weights: Sequence[float] = HYBRID_WEIGHTS) -> DataFrame:
    """Blend smoothed rating, smoothed fit and style similarity for every scored cell.

    ``style`` holds ``(context, product_code, style_score)``; missing pairs score 0.
    """
    w_rating, w_fit, w_style = (float(x) for x in weights)
    if style is not None:
        # One row a cell, packed when stored: the hint keeps Spark from taking them for small and broadcasting them.
        joined = scores.join(style.select("context", "product_code", "style_score").hint("merge"), ["context", "product_code"], "left")
    else:
        joined = scores.withColumn("style_score", F.lit(None).cast("double"))
    joined = joined.withColumn("style_score", F.coalesce(F.col("style_score"), F.lit(0.0)))
    return joined.withColumn(
        "final_score",
        F.lit(w_rating) * F.col("cf_rating_score") + F.lit(w_fit) * F.col("cf_fit_score")
        + F.lit(w_style) * F.col("style_score"))


def recommend_hybrid(scores: DataFrame, style: DataFrame | None, n: int = 10,
                     weights: Sequence[float] = HYBRID_WEIGHTS) -> DataFrame:
    """Top ``n`` products per context by the weighted blend."""
    blended = hybrid_scores(scores, style, weights)
    return top_k(blended, ["context"], desc_score("final_score"), n).select(
        "context", "rank", "product_code", "final_score", "cf_rating_score", "cf_fit_score", "style_score", "n_users")


def recommend_for_rows(rows: DataFrame, lists: DataFrame, row_key: str = "review_id") -> DataFrame:
    """Give each row its context's list (products with ``n_users > 0``), one row per product.

    The lists are at most ``k`` rows per context, so the join fans each row out
    to at most ``k`` rows; rows whose context has no list get none.
    """
    kept = broadcast_if_small(lists.where(F.col("n_users") > 0), BROADCAST_LIST_ROWS)
    return (rows.where(F.col("context").isNotNull()).select(row_key, "context")
            .join(kept, "context", "inner")
            .select(row_key, "rank", "product_code", "final_score", "cf_rating_score", "cf_fit_score", "style_score"))


def recommend_unseen(reviews: DataFrame, scores: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` best products, by smoothed rating, of their latest context, without those they reviewed.

    The latest context is that of the last review with one, by ``review_date``
    and then ``review_id``.  A user who reviewed ``m`` of a context's products
    finds ``n`` others among its first ``n + m``, so each user meets only that
    many places of the ranked context, never the whole of it.
    """
    place = F.row_number().over(Window.partitionBy("context").orderBy(desc_score("cf_rating_score"), "product_code"))
    ranked = scores.withColumn("place", place)
    known = reviews.where(F.col("user_id").isNotNull())
    seen = known.select("user_id", "product_code").distinct()
    dated = F.when(F.col("context").isNotNull(), F.struct("review_date", "review_id", "context"))
    latest = known.groupBy("user_id").agg(F.max(dated)["context"].alias("context")).where(F.col("context").isNotNull())
    needed = latest.join(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("m")), "user_id").select(
        "user_id", "context", F.explode(F.sequence(F.lit(1), (F.col("m") + n).cast("int"))).alias("place"))
    fresh = needed.join(ranked, ["context", "place"]).join(seen, ["user_id", "product_code"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "user_id", "rank", "context", "product_code", "cf_rating_score", "cf_fit_score", "n_users")
