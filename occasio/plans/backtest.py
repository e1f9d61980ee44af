"""How well context lists would have served reviewers, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occasio.functions.keys import context_key
from occasio.operators.ranking import desc_score, top_k
from occasio.operators.scoring import CELL
from occasio.operators.views import distinct_reviews
from occasio.plans.common import rental, write_table
from occasio.plans.sql import REVIEW_VIEW

SUMS = ("n_users", "n_rated", "sum_rating", "n_reviews")
# Changes of cells that one task spreads over the months in which they stood.
CHANGES_PER_TASK = 50_000


def month_of(instant: Column) -> Column:
    return F.trunc(instant, "month")


def cells_by_month(reviews: DataFrame, months: DataFrame) -> DataFrame:
    """What was known of each context and product at the start of each month.

    ``reviews`` has ``context``, ``product_code``, ``user_id``, ``rating`` and
    ``loaded_at``; ``months`` has the first days in question.  Returns, from
    the first month after a cell's first arrival, its distinct users with a
    rating, its ratings' count and sum, and its reviews, rated or not.

    Reviews are reduced to what each month adds to a cell before the sums run
    on from month to month.  Only months that change a cell are shuffled and
    stored; each task then repeats its rows for the months without news.
    """
    # A calendar's months are few, so the list goes into the plan.
    days = F.array(*[F.lit(r.month) for r in months.select("month").distinct().orderBy("month").collect()]).cast("array<date>")
    counted_from = F.get(F.filter(days, lambda day: day > month_of(F.col("loaded_at"))), F.lit(0))
    arrived = reviews.select(*CELL, "user_id", "rating", counted_from.alias("month")).where("month is not null")
    new_users = arrived.where("rating is not null").groupBy(*CELL, "user_id").agg(F.min("month").alias("month")).groupBy(*CELL, "month").agg(
        F.count("user_id").alias("n_users")).select(*CELL, "month", "n_users", F.lit(0).alias("n_rated"), F.lit(0.0).alias("sum_rating"), F.lit(0).alias("n_reviews"))
    added = arrived.groupBy(*CELL, "month").agg(F.count("rating").alias("n_rated"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("sum_rating"),
                                                F.count(F.lit(1)).alias("n_reviews")).withColumn("n_users", F.lit(0))
    so_far = Window.partitionBy(*CELL).orderBy("month")
    changes = write_table(reviews.sparkSession, added.unionByName(new_users).groupBy(*CELL, "month").agg(*[F.sum(c).alias(c) for c in SUMS]).select(
        *CELL, "month", F.lead("month").over(so_far).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in SUMS]), "backtest_changes")
    begin = F.array_position(days, F.col("month"))
    end = F.coalesce(F.array_position(days, F.col("until")), F.size(days) + 1)
    return changes.repartition(max(1, -(-changes.count() // CHANGES_PER_TASK))).select(
        *CELL, F.explode(F.slice(days, begin.cast("int"), (end - begin).cast("int"))).alias("month"), *SUMS)


def lists_by_month(cells: DataFrame, k: int = 10, weight: float = 5.0) -> DataFrame:
    """Two lists of ``k`` products for each month and context: by smoothed rating, and by number of reviews."""
    means = cells.groupBy("month").agg((F.sum("sum_rating") / F.sum("n_rated")).alias("mean"))
    score = (weight * F.col("mean") + F.col("n_users") * F.col("sum_rating") / F.col("n_rated")) / (weight + F.col("n_users"))
    rated = cells.where("n_rated > 0").join(F.broadcast(means), "month").withColumn("score", score)
    smoothed = top_k(rated, ["month", "context"], desc_score("score"), k)
    popular = top_k(cells, ["month", "context"], F.desc("n_reviews"), k)
    return smoothed.select("month", F.lit("smoothed").alias("ranker"), *CELL, "rank").unionByName(
        popular.select("month", F.lit("popular").alias("ranker"), *CELL, "rank"))


def backtest_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall and mean reciprocal rank of each month's reviews on lists from what had arrived before the month.

    A review that arrives late counts in its own month, but shapes lists only
    after its arrival.  So the figures are those that a monthly run would have
    got at the time.  Returns a row for each month (its first day) and ranker.
    """
    columns = ("review_id", "user_id", "item_id", "rating", "rented_for", "body_type", "review_date", "loaded_at")
    reviews = write_table(spark, distinct_reviews(rental(spark, base_dir), columns).select(
        "user_id", "rating", "loaded_at", month_of(F.col("review_date")).alias("month"), F.col("item_id").alias("product_code"),
        context_key(F.col("body_type"), F.col("rented_for")).alias("context")).where("context is not null"), "backtest_reviews")
    wanted = reviews.where("month is not null").groupBy("month", *CELL).agg(F.count(F.lit(1)).alias("n"))
    lists = write_table(spark, lists_by_month(cells_by_month(reviews, wanted.select("month"))), "backtest_lists")
    served = lists.select("month", "ranker", "context").distinct().withColumn("listed", F.lit(True))
    tried = wanted.withColumn("ranker", F.explode(F.array(F.lit("smoothed"), F.lit("popular"))))
    found = tried.join(lists, ["month", "ranker", *CELL], "left").join(served, ["month", "ranker", "context"], "left")
    return found.groupBy("month", "ranker").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("listed"), F.col("n"))), F.lit(0)).alias("n_listed"),
        (F.coalesce(F.sum(F.when(F.col("rank").isNotNull(), F.col("n"))), F.lit(0)) / F.sum("n")).alias("recall"),
        # Rounded, so that the order of the additions doesn't show.
        F.round(F.coalesce(F.sum(F.col("n") / F.col("rank")), F.lit(0.0)) / F.sum("n"), 12).alias("mrr"))


BACKTEST_BY_MONTH_SQL = f"""
WITH {REVIEW_VIEW},
r AS (SELECT *, date_trunc('month', review_date)::DATE AS month FROM v WHERE context IS NOT NULL),
months AS (SELECT DISTINCT month FROM r WHERE month IS NOT NULL),
known AS (SELECT m.month, r.* EXCLUDE (month) FROM months m JOIN r ON r.loaded_at < m.month),
means AS (SELECT month, avg(rating) AS mean FROM known GROUP BY month),
cells AS (
  SELECT month, context, product_code, count(*) AS n_reviews, avg(rating) AS r, count(DISTINCT user_id) FILTER (WHERE rating IS NOT NULL) AS u
  FROM known GROUP BY month, context, product_code
),
ranked AS (
  SELECT month, context, product_code, 'popular' AS ranker,
         row_number() OVER (PARTITION BY month, context ORDER BY n_reviews DESC, product_code) AS rank FROM cells
  UNION ALL
  SELECT month, context, product_code, 'smoothed',
         row_number() OVER (PARTITION BY month, context ORDER BY round((5 * mean + u * r) / (5 + u), 9) DESC, product_code)
  FROM cells JOIN means USING (month) WHERE r IS NOT NULL
),
lists AS (SELECT * FROM ranked WHERE rank <= 10),
tried AS (SELECT r.month, k.ranker, r.context, r.product_code FROM r, (VALUES ('smoothed'), ('popular')) k(ranker) WHERE r.month IS NOT NULL)
SELECT month, ranker, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lists l WHERE l.month = t.month AND l.ranker = t.ranker AND l.context = t.context))::BIGINT AS n_listed,
       avg(CASE WHEN l.rank IS NULL THEN 0.0 ELSE 1.0 END) AS recall, round(avg(coalesce(1.0 / l.rank, 0.0)), 12) AS mrr
FROM tried t LEFT JOIN lists l USING (month, ranker, context, product_code) GROUP BY month, ranker
"""
