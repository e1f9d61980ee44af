"""Style vectors of catalog products and style similarity of contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.functions.keys import pad_code
from occasio.functions.text import style_text
from occasio.operators import embeddings, scoring
from occasio.operators.catalog import LOAD_ORDER, first_per_key
from occasio.plans.common import stage_table
from occasio.plans.standardize import articles


def product_style_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One style text per padded product code (its first article)."""
    arts = articles(spark, base_dir).select(pad_code(F.col("product_code")).alias("product_code"), "prod_name",
                                            "detail_desc", LOAD_ORDER)
    firsts = first_per_key(arts.where(F.col("product_code").isNotNull()), "product_code")
    return firsts.select("product_code", style_text(F.col("prod_name"), F.col("detail_desc")).alias("style_text"))


def product_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Written style vectors per product code."""
    return stage_table(spark, base_dir, "product_vectors", lambda: embeddings.learned_vectors(
        product_style_texts(spark, base_dir), "style_text", key="product_code"))


def embed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """A dense style vector per catalog product from its name and description."""
    return product_vectors(spark, base_dir)


def history_of(df: DataFrame, segment: F.Column) -> DataFrame:
    """Interactions per (context, product) with the context's segment.

    A context lies in one segment, so both are counted together and no table
    of all products in all contexts is joined.
    """
    return (df.where(F.col("context").isNotNull() & F.col("product_code").isNotNull())
            .groupBy(*scoring.CELL, segment.alias("segment")).agg(F.count(F.lit(1)).alias("n_interactions")))


def review_view_style(spark: SparkSession, base_dir: str, view: DataFrame) -> DataFrame:
    """Style scores of the review view's scored cells (segment = body type)."""
    vecs = product_vectors(spark, base_dir)
    hist = history_of(view, F.lower(F.trim(F.col("body_type"))))
    cents = embeddings.context_centroids(hist, vecs)
    cells = scoring.context_history(view).select("context", "product_code")
    return embeddings.style_scores(cells, cents, vecs)


def segmented_style(spark: SparkSession, base_dir: str, train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Style scores of candidate pairs from segmented train interactions (segment = body cluster)."""
    vecs = product_vectors(spark, base_dir)
    cents = embeddings.context_centroids(history_of(train, F.col("cluster_id").cast("string")), vecs)
    return embeddings.style_scores(pairs, cents, vecs)


def context_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean style vector per context of the segmented train interactions, with fallbacks."""
    from occasio.plans.pipeline import segment_users
    train, _ = segment_users(spark, base_dir)
    vecs = product_vectors(spark, base_dir)
    return embeddings.context_centroids(history_of(train, F.col("cluster_id").cast("string")), vecs)


def style_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine of each scored (context, product) cell of train to its context's style centroid."""
    from occasio.plans.pipeline import segment_users
    train, _ = segment_users(spark, base_dir)
    pairs = scoring.context_history(train).select("context", "product_code")
    return segmented_style(spark, base_dir, train, pairs)


