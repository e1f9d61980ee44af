"""Context and product analytics over the rental review view.

The view keeps one row per review id, uses the item id as product code and
the stand-in context ``<body type>_<occasion>``.  Train rows are reviews
written before 2017; the rest test the lists and predictors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.functions.measures import height_cm
from occasio.operators import evaluation, ranking, scoring
from occasio.operators.sampling import assign_folds as draw_folds
from occasio.operators.views import rated_with_context
from occasio.plans.common import reviews, train_test, write_table
from occasio.plans.sql import HEIGHT_CM, HEIGHT_PARTS, REVIEW_VIEW, bayes_sql, fill


def context_item_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating of every rated (context, product) cell."""
    return scoring.context_item_means(rated_with_context(reviews(spark, base_dir)))


CONTEXT_ITEM_MEANS_SQL = f"""
WITH {REVIEW_VIEW}
SELECT context, product_code, avg(rating) AS mean_rating
FROM v WHERE rating IS NOT NULL AND context IS NOT NULL AND product_code IS NOT NULL
GROUP BY context, product_code
"""


def context_scores(view: DataFrame) -> DataFrame:
    return scoring.bayesian_scores(rated_with_context(view))


def bayesian_context_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed rating and fit scores per cell; the score table is written and returned."""
    return write_table(spark, context_scores(reviews(spark, base_dir)), "context_scores")


BAYESIAN_CONTEXT_SCORES_SQL = f"""
WITH {REVIEW_VIEW}, {bayes_sql('v')}
SELECT * FROM scores_v
"""


def context_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten contexts with the highest and ten with the lowest average smoothed score."""
    return scoring.context_leaderboard(context_scores(reviews(spark, base_dir)))


CONTEXT_LEADERBOARD_SQL = f"""
WITH {REVIEW_VIEW}, {bayes_sql('v')},
per AS (SELECT context, avg(cf_rating_score) AS avg_score FROM scores_v GROUP BY context),
ranked AS (
  SELECT 'top' AS side, row_number() OVER (ORDER BY round(avg_score, 9) DESC, context) AS rank, context, avg_score FROM per
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY round(avg_score, 9) ASC, context), context, avg_score FROM per
)
SELECT side, rank::INTEGER AS rank, context, avg_score FROM ranked WHERE rank <= 10
"""


def item_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per rental item, unrated ones included."""
    view = reviews(spark, base_dir)
    return scoring.item_popularity(view, "item_id")


ITEM_POPULARITY_SQL = f"""
WITH {REVIEW_VIEW}
SELECT item_id, count(*) AS n_reviews FROM v GROUP BY item_id
"""


def mean_rating_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per context, per product, and the global default."""
    return scoring.mean_rating_lookup(reviews(spark, base_dir))


MEAN_RATING_LOOKUP_SQL = f"""
WITH {REVIEW_VIEW}
SELECT 'context' AS kind, context AS key, avg(rating) AS mean_rating, count(*) AS n_rated
FROM v WHERE rating IS NOT NULL AND context IS NOT NULL GROUP BY context
UNION ALL
SELECT 'product', product_code, avg(rating), count(*) FROM v WHERE rating IS NOT NULL GROUP BY product_code
UNION ALL
SELECT 'global', NULL, avg(rating), count(*) FROM v WHERE rating IS NOT NULL
"""

def context_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and mean height (cm) per context."""
    view = reviews(spark, base_dir).withColumn("height_cm", height_cm(F.col("height")))
    return scoring.context_profile(view)


CONTEXT_PROFILE_SQL = f"""
WITH {REVIEW_VIEW},
h AS (SELECT *, {fill(HEIGHT_PARTS, h='height')} AS hp FROM v),
hh AS (SELECT *, {fill(HEIGHT_CM, p='hp')} AS height_cm FROM h)
SELECT context, count(*) AS n_users, avg(height_cm) AS mean_height_cm FROM hh WHERE context IS NOT NULL GROUP BY context
"""


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per stand-in body cluster (body type) and their share."""
    view = reviews(spark, base_dir).withColumn("cluster", F.lower(F.trim(F.col("body_type"))))
    return scoring.cluster_sizes(view, "cluster")


CLUSTER_SIZES_SQL = f"""
WITH {REVIEW_VIEW}
SELECT lower(trim(body_type)) AS cluster, count(*) AS n_rows, count(*) / (SELECT count(*) FROM v)::DOUBLE AS share
FROM v GROUP BY 1
"""


def context_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions per (context, product), repeats kept."""
    return scoring.context_history(reviews(spark, base_dir))


CONTEXT_HISTORY_SQL = f"""
WITH {REVIEW_VIEW}
SELECT context, product_code, count(*) AS n_interactions
FROM v WHERE context IS NOT NULL AND product_code IS NOT NULL GROUP BY context, product_code
"""


def modal_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent context (smallest on a tie) and its row count."""
    return scoring.modal_value(reviews(spark, base_dir), "context", "n_rows")


MODAL_CONTEXT_SQL = f"""
WITH {REVIEW_VIEW}
SELECT context, count(*) AS n_rows FROM v WHERE context IS NOT NULL
GROUP BY context ORDER BY n_rows DESC, context LIMIT 1
"""


def top_rated_items_per_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best products per context by smoothed rating score."""
    return ranking.top_rated(context_scores(reviews(spark, base_dir)), 10)


TOP_RATED_ITEMS_PER_CONTEXT_SQL = f"""
WITH {REVIEW_VIEW}, {bayes_sql('v')},
r AS (SELECT *, row_number() OVER (PARTITION BY context ORDER BY round(cf_rating_score, 9) DESC, product_code) AS rank FROM scores_v)
SELECT context, rank::INTEGER AS rank, product_code, cf_rating_score, cf_fit_score, n_users FROM r WHERE rank <= 10
"""


def train_means(train: DataFrame) -> DataFrame:
    return scoring.context_item_means(rated_with_context(train))


def recommend_top3_by_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three products per context by raw train mean rating."""
    train, _ = train_test(spark, base_dir)
    return ranking.recommend_by_mean(train_means(train), 3)


TRAIN_MEANS = """
means AS (SELECT context, product_code, avg(rating) AS mean_rating FROM tr
          WHERE rating IS NOT NULL AND context IS NOT NULL AND product_code IS NOT NULL GROUP BY 1, 2),
top3 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY context ORDER BY round(mean_rating, 9) DESC, product_code) AS rank FROM means) WHERE rank <= 3)
"""

RECOMMEND_TOP3_BY_MEAN_SQL = f"""
WITH {REVIEW_VIEW}, {TRAIN_MEANS}
SELECT context, rank::INTEGER AS rank, product_code, mean_rating FROM top3
"""


def holdout_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of train cell means on test reviews in contexts with a relevant test item."""
    train, test = train_test(spark, base_dir)
    return evaluation.holdout_rmse(train_means(train), test)


HOLDOUT_RMSE_SQL = f"""
WITH {REVIEW_VIEW}, {TRAIN_MEANS},
rel AS (SELECT DISTINCT context FROM te WHERE rating >= 8 AND context IS NOT NULL),
scored AS (SELECT te.rating, m.mean_rating FROM te JOIN means m USING (context, product_code)
           WHERE te.rating IS NOT NULL AND te.context IN (SELECT context FROM rel))
SELECT sqrt(avg((rating - mean_rating) ^ 2)) AS rmse, count(*)::BIGINT AS n_matched FROM scored
"""


def precision_recall_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macro precision, recall and F1 of train top-3 mean lists on test items rated 8+."""
    train, test = train_test(spark, base_dir)
    lists = ranking.recommend_by_mean(train_means(train), 3)
    return evaluation.precision_recall_f1(lists, test, 3, 8.0)


PRECISION_RECALL_F1_SQL = f"""
WITH {REVIEW_VIEW}, {TRAIN_MEANS},
rel AS (SELECT DISTINCT context, product_code FROM te WHERE rating >= 8 AND context IS NOT NULL),
per AS (
  SELECT r.context, count(*) AS n_rel, count(t.product_code) AS hits
  FROM rel r LEFT JOIN top3 t ON t.context = r.context AND t.product_code = r.product_code
  GROUP BY r.context
),
pr AS (SELECT hits / 3.0 AS p, hits / n_rel::DOUBLE AS r FROM per)
SELECT avg(p) AS precision, avg(r) AS recall,
       avg(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) AS f1, count(*)::BIGINT AS n_contexts
FROM pr
"""


def train_score_lists(train: DataFrame, n: int = 10) -> DataFrame:
    return ranking.top_rated(context_scores(train), n)


def ranking_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall, MRR and HitRate at 10 of train smoothed-score lists over every test review."""
    train, test = train_test(spark, base_dir)
    return evaluation.ranking_metrics(test, train_score_lists(train, 10))


SCORE_LISTS = f"""
{bayes_sql('tr')},
lists AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY context ORDER BY round(cf_rating_score, 9) DESC, product_code) AS rank FROM scores_tr) WHERE rank <= 10),
cand AS (
  SELECT coalesce(avg(CASE WHEN l.rank IS NOT NULL THEN 1.0 ELSE 0.0 END), 0) AS hit_rate,
         coalesce(avg(coalesce(1.0 / l.rank, 0.0)), 0) AS mrr, count(*)::BIGINT AS n_rows
  FROM te LEFT JOIN lists l USING (context, product_code) WHERE te.context IS NOT NULL
)"""

RANKING_METRICS_SQL = f"""
WITH {REVIEW_VIEW}, {SCORE_LISTS}
SELECT hit_rate AS recall, mrr, hit_rate, n_rows FROM cand
"""


def compare_rankers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of ranking metrics: smoothed-score lists against raw-mean lists."""
    train, test = train_test(spark, base_dir)
    candidate = evaluation.ranking_metrics(test, train_score_lists(train, 10))
    baseline = evaluation.ranking_metrics(test, ranking.recommend_by_mean(train_means(train), 10))
    return evaluation.compare_metrics(candidate, baseline)


COMPARE_RANKERS_SQL = f"""
WITH {REVIEW_VIEW}, {TRAIN_MEANS}, {SCORE_LISTS},
top10 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY context ORDER BY round(mean_rating, 9) DESC, product_code) AS rank FROM means) WHERE rank <= 10),
base AS (
  SELECT coalesce(avg(CASE WHEN l.rank IS NOT NULL THEN 1.0 ELSE 0.0 END), 0) AS hit_rate,
         coalesce(avg(coalesce(1.0 / l.rank, 0.0)), 0) AS mrr
  FROM te LEFT JOIN top10 l USING (context, product_code) WHERE te.context IS NOT NULL
),
m AS (
  SELECT 'recall' AS metric, c.hit_rate AS candidate, b.hit_rate AS baseline FROM cand c, base b
  UNION ALL SELECT 'mrr', c.mrr, b.mrr FROM cand c, base b
  UNION ALL SELECT 'hit_rate', c.hit_rate, b.hit_rate FROM cand c, base b
),
p AS (SELECT *, CASE WHEN baseline <> 0 THEN 100.0 * (candidate - baseline) / baseline END AS pct_change FROM m)
SELECT metric, candidate, baseline, pct_change,
       CASE WHEN (SELECT avg(pct_change) FROM p) > 5 THEN 'candidate'
            WHEN (SELECT avg(pct_change) FROM p) < -5 THEN 'baseline' ELSE 'similar' END AS verdict
FROM p
"""


def key_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and contexts of the test period already seen in training."""
    train, test = train_test(spark, base_dir)
    return (evaluation.key_overlap(train, test, "product_code", "product")
            .unionByName(evaluation.key_overlap(train, test, "context", "context")))


KEY_OVERLAP_SQL = f"""
WITH {REVIEW_VIEW},
k AS (
  SELECT 'product' AS kind,
    (SELECT count(DISTINCT product_code) FROM tr) AS n_train, (SELECT count(DISTINCT product_code) FROM te) AS n_test,
    (SELECT count(*) FROM (SELECT product_code FROM tr WHERE product_code IS NOT NULL INTERSECT SELECT product_code FROM te)) AS n_common
  UNION ALL
  SELECT 'context',
    (SELECT count(DISTINCT context) FROM tr), (SELECT count(DISTINCT context) FROM te),
    (SELECT count(*) FROM (SELECT context FROM tr WHERE context IS NOT NULL INTERSECT SELECT context FROM te))
)
SELECT kind, n_train::BIGINT AS n_train, n_test::BIGINT AS n_test, n_common::BIGINT AS n_common,
       CASE WHEN n_test > 0 THEN n_common / n_test::DOUBLE END AS match_rate FROM k
"""


def row_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of test reviews whose product, or whose cell, is known from training."""
    train, test = train_test(spark, base_dir)
    return evaluation.row_coverage(test, train, context_scores(train))


ROW_COVERAGE_SQL = f"""
WITH {REVIEW_VIEW}, {bayes_sql('tr')},
c AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE product_code IN (SELECT product_code FROM tr WHERE product_code IS NOT NULL)) AS n_known_product,
         count(*) FILTER (WHERE (context, product_code) IN (SELECT (context, product_code) FROM scores_tr)) AS n_scored_cell
  FROM te
)
SELECT n_rows::BIGINT AS n_rows, n_known_product::BIGINT AS n_known_product,
       CASE WHEN n_rows > 0 THEN 100.0 * n_known_product / n_rows END AS pct_known_product,
       n_scored_cell::BIGINT AS n_scored_cell,
       CASE WHEN n_rows > 0 THEN 100.0 * n_scored_cell / n_rows END AS pct_scored_cell
FROM c
"""


def usable_rated(view: DataFrame) -> DataFrame:
    return rated_with_context(view)


def assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five shuffled folds of near-equal size over rated reviews with a context."""
    rows = usable_rated(reviews(spark, base_dir))
    return draw_folds(rows, "review_id", 5, 42).select("review_id", "fold")


def kfold_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold RMSE of predicting a rating by its out-of-fold cell mean."""
    rows = usable_rated(reviews(spark, base_dir))
    folded = draw_folds(rows.select("review_id", "context", "product_code", "rating"), "review_id", 5, 42)
    return evaluation.kfold_rmse(folded, 5, 101)

