"""End-to-end evaluation reports and the matrix export."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.operators import evaluation, ranker, ranking, scoring, sentiment
from occasio.operators.sampling import assign_folds
from occasio.operators.views import is_train, one_per_review, rated_with_context, split_by_date
from occasio.plans import benchmark
from occasio.plans.analytics import context_scores, train_means
from occasio.plans.common import fitted_table, rental, reviews, write_table
from occasio.session import fresh_dir
from occasio.sources import matrix

SEED = 42


def _metric_rows(df: DataFrame, section: str, metrics: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return df.select(F.lit(section).alias("section"), F.explode(F.array(*entries)).alias("e")).select("section", "e.metric", "e.value")


def sentiment_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 0-10 rating from the sentiment of every rental review's text (NULL for blank text)."""
    rows = one_per_review(rental(spark, base_dir)).select("review_id", "rating", "review_text")
    scored = sentiment.score_text(rows, "review_text")
    return scored.select("review_id", "rating", F.col("logits")[0].alias("logit_negative"),
                         F.col("logits")[1].alias("logit_neutral"), F.col("logits")[2].alias("logit_positive"),
                         "sentiment_rating")


def sentiment_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The model learned from the rated reviews of the training period, stored for later runs."""
    def fit() -> DataFrame:
        train = one_per_review(rental(spark, base_dir)).where(is_train()).select("review_text", "rating")
        path = fresh_dir(spark, "models", "sentiment")
        sentiment.fit(write_table(spark, train, "sentiment_rows")).write().save(path)
        return spark.createDataFrame([(path,)], "path string")

    return PipelineModel.load(fitted_table(spark, base_dir, "sentiment_model", fit).first()["path"])


def train_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings of the test period's reviews, predicted from their texts by a model of the earlier ones."""
    rows = one_per_review(rental(spark, base_dir)).where(~is_train() & ~sentiment.is_blank(F.col("review_text")))
    return sentiment.predict(sentiment_model(spark, base_dir), rows.select("review_id", "rating", "review_text")).drop("review_text")


def fill_missing_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental reviews with missing ratings predicted from their text; the filled table is written."""
    rows = one_per_review(rental(spark, base_dir))
    filled = write_table(spark, sentiment.fill_ratings(rows, "review_text", "rating"), "reviews_filled")
    return filled.select("review_id", "rating", "predicted_rating", "rating_filled")


def build_context_item_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the context-by-product matrix of mean ratings as wide CSV; returns where it is and its size."""
    means = scoring.context_item_means(rated_with_context(reviews(spark, base_dir)))
    # Written once: the header and the rows read the means again.
    return matrix.write_matrix(write_table(spark, means, "context_item_means"), fresh_dir(spark, "context_item_matrix"))


def matrix_to_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the written matrix back as long (context, product, mean rating) scores."""
    return matrix.read_matrix(spark, build_context_item_matrix(spark, base_dir).first()["path"])


def evaluate_mean_recommender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold RMSE on train, holdout RMSE, and top-3 precision, recall and F1 on test."""
    train, test = split_by_date(reviews(spark, base_dir))
    folded = assign_folds(rated_with_context(train).select("review_id", "context", "product_code", "rating"), "review_id", 5, SEED)
    kfold = evaluation.kfold_rmse(folded, 5, 101).where(F.col("fold") == -1)
    means = train_means(train)
    holdout = evaluation.holdout_rmse(means, test)
    prf = evaluation.precision_recall_f1(ranking.recommend_by_mean(means, 3), test)
    return reduce(DataFrame.unionByName, [
        _metric_rows(kfold, "kfold", ["rmse", "n_rows", "n_predicted"]),
        _metric_rows(holdout, "holdout", ["rmse", "n_matched"]),
        _metric_rows(prf, "top3", ["precision", "recall", "f1", "n_contexts"]),
    ])


def hybrid_recommend_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hybrid top-ten lists from train, scored on every test review: Recall, MRR, HitRate@10."""
    from occasio.plans.style import review_view_style
    train, test = split_by_date(reviews(spark, base_dir))
    lists = ranking.recommend_hybrid(context_scores(train), review_view_style(spark, base_dir, train), 10)
    return evaluation.ranking_metrics(test, lists)


def benchmark_rankers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted hybrid against the boosted rankers on the segmented pipeline, plus coverage.

    Train and test are the prepared, segmented interactions of both review
    sources; lists are top ten per context; metrics are Recall, MRR and
    HitRate at ten over every test interaction.  The nine-feature ranker is
    compared with the hybrid (percent change and winner); the four-feature
    ranker is reported alongside.
    """
    rows = benchmark.ranker_rows(spark, base_dir)
    # Trees grow in many short jobs that leave most of a cluster idle, so both rankers are fitted at once.
    with ThreadPoolExecutor(1) as pool:
        # The four-feature ranker (smoothed scores, users, style) with its own preset.
        four = pool.submit(inheritable_thread_target(spark)(lambda: ranker.train(rows, ranker.FOUR_FEATURE_PRESET, ranker.BASE_FEATURES)))
        both = benchmark.rank_both_ways(spark, base_dir)
        model4 = four.result()
    train, test, scores = both.train, both.test, both.scores
    hybrid = write_table(spark, evaluation.ranking_metrics(test, both.hybrid), "hybrid_metrics")
    boosted = write_table(spark, evaluation.ranking_metrics(test, both.boosted), "boosted_metrics")
    fit_quality = evaluation.regression_metrics(ranker.predict(both.model, both.rows.where(F.col("is_validation"))))

    preds4 = ranker.predict(model4, both.candidates, ranker.BASE_FEATURES).withColumnRenamed("prediction", "predicted_rating")
    boosted4 = evaluation.ranking_metrics(
        test, ranking.top_k(preds4, ["context"], ranking.desc_score("predicted_rating"), 10))

    compared = evaluation.compare_metrics(boosted, hybrid)
    overlap = (evaluation.key_overlap(train, test, "product_code", "product")
               .unionByName(evaluation.key_overlap(train, test, "context", "context")))
    coverage = evaluation.row_coverage(test, train, scores)
    return reduce(DataFrame.unionByName, [
        _metric_rows(hybrid, "hybrid", ["recall", "mrr", "hit_rate", "n_rows"]),
        _metric_rows(boosted, "boosted", ["recall", "mrr", "hit_rate", "n_rows"]),
        _metric_rows(boosted4, "boosted_four_features", ["recall", "mrr", "hit_rate", "n_rows"]),
        _metric_rows(fit_quality, "boosted_validation", ["rmse", "r2", "n_rows"]),
        compared.select(F.lit("pct_change").alias("section"), "metric", F.col("pct_change").alias("value")),
        compared.select(F.concat(F.lit("winner:"), F.col("verdict")).alias("section"), F.lit("mean_pct_change_rule").alias("metric"),
                        F.lit(None).cast("double").alias("value")).limit(1),
        overlap.select(F.concat(F.lit("overlap_"), F.col("kind")).alias("section"), F.explode(F.array(
            F.struct(F.lit("n_train").alias("metric"), F.col("n_train").cast("double").alias("value")),
            F.struct(F.lit("n_test").alias("metric"), F.col("n_test").cast("double").alias("value")),
            F.struct(F.lit("n_common").alias("metric"), F.col("n_common").cast("double").alias("value")),
            F.struct(F.lit("match_rate").alias("metric"), F.col("match_rate").alias("value")))).alias("e")).select("section", "e.metric", "e.value"),
        _metric_rows(coverage, "row_coverage", ["n_rows", "n_known_product", "pct_known_product", "n_scored_cell", "pct_scored_cell"]),
    ])
