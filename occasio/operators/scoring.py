"""Cell statistics per (context, product): means, smoothed scores, counts.

Every aggregate here is a grouped aggregation that Spark splits into a
map-side partial and a final merge, so a hot product or context costs one
partial row per task instead of one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ("context", "product_code")


def context_item_means(rated: DataFrame) -> DataFrame:
    """Mean rating per (context, product_code) over rated rows; repeats each count."""
    return rated.groupBy(*CELL).agg(F.avg("rating").alias("mean_rating"))


def bayesian_scores(rated: DataFrame, weight: float = 5.0) -> DataFrame:
    """Smoothed rating and fit scores per cell, shrunk toward the global means.

    ``score = (weight*m + n_users*R) / (weight + n_users)`` where ``R`` is the
    cell's mean over rows, ``n_users`` its distinct users and ``m`` the mean
    over every rated row; the same for fit.  Rows are first reduced to one row
    per (cell, user), so distinct users come from a plain count and the hot
    cells are pre-aggregated before the cell-level shuffle.
    """
    per_user = (rated.groupBy(*CELL, "user_id")
                .agg(F.sum("rating").alias("sum_rating"), F.sum("fit_score").alias("sum_fit"),
                     F.count(F.lit(1)).alias("n_rows")))
    return scores_from_user_cells(per_user, weight)


def scores_from_user_cells(per_user: DataFrame, weight: float = 5.0) -> DataFrame:
    """Smoothed scores from per-(cell, user) sums: ``sum_rating``, ``sum_fit``, ``n_rows``."""
    totals = per_user.agg(F.sum("sum_rating").alias("r"), F.sum("sum_fit").alias("f"),
                          F.sum("n_rows").alias("n"))
    global_rating = totals.select(F.col("r") / F.col("n")).scalar()
    global_fit = totals.select(F.col("f").cast("double") / F.col("n")).scalar()
    cells = (per_user.groupBy(*CELL)
             .agg(F.count(F.lit(1)).alias("n_users"), F.sum("sum_rating").alias("sr"),
                  F.sum("sum_fit").alias("sf"), F.sum("n_rows").alias("nr")))
    w = F.lit(float(weight))
    n = F.col("n_users").cast("double")
    mean_r = F.col("sr") / F.col("nr")
    mean_f = F.col("sf").cast("double") / F.col("nr")
    return cells.select(
        *CELL,
        ((w * global_rating + n * mean_r) / (w + n)).alias("cf_rating_score"),
        ((w * global_fit + n * mean_f) / (w + n)).alias("cf_fit_score"),
        F.col("n_users").cast("bigint").alias("n_users"),
    )


def context_leaderboard(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` contexts with the highest and the ``n`` with the lowest mean score."""
    from occasio.operators.ranking import top_k

    per_context = scores.groupBy("context").agg(F.avg("cf_rating_score").alias("avg_score"))
    top = top_k(per_context, [], F.desc(F.round("avg_score", 9)), n, tie=("context",)).withColumn("side", F.lit("top"))
    bottom = top_k(per_context, [], F.asc(F.round("avg_score", 9)), n, tie=("context",)).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "rank", "context", "avg_score")


def item_popularity(reviews: DataFrame, key: str = "item_id") -> DataFrame:
    """Reviews per item, whatever their rating."""
    return reviews.groupBy(key).agg(F.count(F.lit(1)).alias("n_reviews"))


def mean_rating_lookup(view: DataFrame) -> DataFrame:
    """Mean rating per context, per product and overall (the default for unseen keys)."""
    rated = view.where(F.col("rating").isNotNull())
    ctx = (rated.where(F.col("context").isNotNull()).groupBy(F.col("context").alias("key"))
           .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_rated"))
           .select(F.lit("context").alias("kind"), "key", "mean_rating", "n_rated"))
    prod = (rated.groupBy(F.col("product_code").alias("key"))
            .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_rated"))
            .select(F.lit("product").alias("kind"), "key", "mean_rating", "n_rated"))
    glob = rated.agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_rated")).select(
        F.lit("global").alias("kind"), F.lit(None).cast("string").alias("key"), "mean_rating", "n_rated")
    return ctx.unionByName(prod).unionByName(glob)


def lookup_mean(df: DataFrame, lookup: DataFrame, kind: str, key_col: str, out: str) -> DataFrame:
    """Attach the mean rating of ``key_col`` from a lookup, the global mean when unseen."""
    table = lookup.where(F.col("kind") == kind).select(F.col("key").alias(key_col), F.col("mean_rating").alias(out))
    global_mean = lookup.where(F.col("kind") == "global").select("mean_rating").scalar()
    if kind == "product":  # as many as the catalog has, so they are not broadcast
        table = table.hint("merge")
    return df.join(table, key_col, "left").withColumn(out, F.coalesce(F.col(out), global_mean))


def context_profile(view: DataFrame, height_col: str = "height_cm") -> DataFrame:
    """Rows and mean height per non-null context."""
    return (view.where(F.col("context").isNotNull()).groupBy("context")
            .agg(F.count(F.lit(1)).alias("n_users"), F.avg(height_col).alias("mean_height_cm")))


def cluster_sizes(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Rows per cluster and their share of all rows."""
    total = df.select(F.count(F.lit(1)).cast("double")).scalar()
    return (df.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("share", F.col("n_rows") / total))


def context_history(view: DataFrame) -> DataFrame:
    """Interactions per (context, product), repeats kept."""
    return (view.where(F.col("context").isNotNull() & F.col("product_code").isNotNull())
            .groupBy(*CELL).agg(F.count(F.lit(1)).alias("n_interactions")))


def modal_value(df: DataFrame, col: str, count_name: str = "n_rows") -> DataFrame:
    """The most frequent non-null value of ``col``, the smallest on a tie, with its count."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    best = counts.agg(F.min_by(F.struct(col, count_name), F.struct(-F.col(count_name), F.col(col))).alias("b"))
    return best.select(F.col("b")[col].alias(col), F.col("b")[count_name].alias(count_name))
