"""Lists for single people: new items for each reviewer, and named products for each segmented interaction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.functions.measures import fit_score
from occasio.operators import catalog, embeddings, ranking, scoring
from occasio.operators.views import rated_with_context
from occasio.plans.analytics import context_scores
from occasio.plans.catalog import item_master
from occasio.plans.common import reviews, write_table
from occasio.plans.pipeline import segment_users
from occasio.plans.sql import REVIEW_VIEW, bayes_sql
from occasio.plans.style import history_of, product_style_texts, product_vectors


def recommend_unreviewed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best items of each reviewer's latest context that they haven't reviewed yet."""
    view = reviews(spark, base_dir)
    return ranking.recommend_unseen(view, write_table(spark, context_scores(view), "context_scores"), 10)


RECOMMEND_UNREVIEWED_ITEMS_SQL = f"""
WITH {REVIEW_VIEW}, {bayes_sql('v')},
latest AS (
  SELECT user_id, context FROM v WHERE user_id IS NOT NULL AND context IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY review_date DESC NULLS LAST, review_id DESC) = 1
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(cf_rating_score, 9) DESC, product_code))::INTEGER AS rank,
       context, product_code, cf_rating_score, cf_fit_score, n_users
FROM latest JOIN scores_v USING (context)
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.user_id = latest.user_id AND v.product_code = scores_v.product_code)
QUALIFY rank <= 10
"""


def recommend_for_segmented_users(spark: SparkSession, base_dir: str,
                                  make_encoder: Callable[[], embeddings.Encoder] | None = None,
                                  dim: int = embeddings.EMBED_DIM) -> DataFrame:
    """Hybrid top-ten lists with product names for every test interaction, by body cluster and occasion.

    Only products seen in training have a style vector.  ``make_encoder``
    supplies a sentence encoder with ``dim`` numbers a text; the default is
    feature hashing.
    """
    train, test = segment_users(spark, base_dir)
    seen = train.select("product_code").distinct()
    if make_encoder:
        texts = product_style_texts(spark, base_dir).join(seen, "product_code", "left_semi")
        vectors = write_table(spark, embeddings.model_vectors(texts, "style_text", make_encoder, dim), "encoded_products")
    else:
        vectors = product_vectors(spark, base_dir).join(seen, "product_code", "left_semi")
    scores = scoring.bayesian_scores(rated_with_context(train.withColumn("fit_score", fit_score(F.col("fit")))))
    centroids = embeddings.context_centroids(history_of(train, F.col("cluster_id").cast("string")), vectors, dim)
    style = embeddings.style_scores(scoring.context_history(train), centroids, vectors)
    lists = write_table(spark, catalog.attach_item_attributes(
        ranking.recommend_hybrid(scores, style, 10), item_master(spark, base_dir)), "segment_lists")
    return test.select("review_id", "context").join(lists, "context").select(
        "review_id", "context", "rank", "product_code", "prod_name", "final_score", "cf_rating_score", "cf_fit_score",
        "style_score", "n_users")
