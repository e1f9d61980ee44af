"""Audits, approximate summaries, review phrases and rating corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.functions.measures import size_numeric
from occasio.operators import audit, overrides, phrases, sketches
from occasio.operators.views import one_per_review
from occasio.plans.common import rental
from occasio.plans.catalog import _sql_list
from occasio.plans.sql import fill
from occasio.plans.standardize import CLEAN_TEXT
from occasio.sources import store
from occasio.sources.tables import REQUIRED, read_raw, read_table

AUDITED_TABLES = ("rental_reviews", "fit_reviews", "articles", "rating_overrides", "label_seeds")


def table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, null and distinct counts of every column of every input table, as stored."""
    parts = [audit.audit_table(read_raw(spark, base_dir, t), t, REQUIRED[t]) for t in AUDITED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _audit_sql(table: str, columns: list[str]) -> str:
    cols = ", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_{i}, count(DISTINCT \"{c}\") AS d_{i}" for i, c in enumerate(columns))
    rows = " UNION ALL ".join(f"SELECT '{table}' AS table_name, '{c}' AS column_name, n AS n_rows, n_{i} AS n_nulls, d_{i} AS n_distinct FROM t_{table}"
                              for i, c in enumerate(columns))
    return f"t_{table} AS (SELECT count(*) AS n, {cols} FROM {table})", rows


def table_audit_sql(columns: dict[str, list[str]]) -> str:
    ctes, rows = zip(*[_audit_sql(t, cols) for t, cols in columns.items()])
    return "WITH " + ", ".join(ctes) + "\nSELECT table_name, column_name, n_rows::BIGINT AS n_rows, n_nulls::BIGINT AS n_nulls, n_distinct::BIGINT AS n_distinct FROM (" + " UNION ALL ".join(rows) + ")"


def _declared_columns() -> dict[str, list[str]]:
    from occasio.sources.tables import SCHEMAS
    return {t: [f.name for f in SCHEMAS[t].fields] for t in AUDITED_TABLES}


TABLE_AUDIT_SQL = table_audit_sql(_declared_columns())


def approx_reviewers_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reviewers per rental item, with the exact review count."""
    reviews = one_per_review(rental(spark, base_dir)).select("review_id", "item_id", "user_id")
    return reviews.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), sketches.HLL_LG_K)).cast("double").alias("n_reviewers_est"),
        F.count(F.lit(1)).alias("n_reviews"))


def approx_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of numeric size per body type."""
    reviews = one_per_review(rental(spark, base_dir))
    rows = reviews.select(F.lower(F.trim(F.col("body_type"))).alias("body_type"), size_numeric(F.col("size")).alias("size_numeric"))
    return sketches.approx_quantiles(rows, "body_type", "size_numeric", (0.5, 0.9))


def approx_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most-reviewed rental items with their review counts."""
    reviews = one_per_review(rental(spark, base_dir)).select("review_id", "item_id")
    return sketches.top_counts(reviews, "item_id", 20, "n_reviews_est")


APPROX_TOP_ITEMS_SQL = """
WITH r AS (SELECT * FROM rental_reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1),
c AS (SELECT item_id, count(*)::DOUBLE AS n_reviews_est FROM r GROUP BY item_id)
SELECT rank::INTEGER AS rank, item_id, n_reviews_est FROM (
  SELECT row_number() OVER (ORDER BY n_reviews_est DESC, item_id) AS rank, item_id, n_reviews_est FROM c) WHERE rank <= 20
"""


def review_ngrams_by_occasion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty most frequent two- and three-word review phrases per raw occasion."""
    reviews = one_per_review(rental(spark, base_dir)).select("review_id", "rented_for", "review_text")
    return phrases.top_ngrams(reviews, "rented_for", "review_text")


REVIEW_NGRAMS_BY_OCCASION_SQL = fill("""
WITH r AS (SELECT * FROM rental_reviews WHERE rented_for IS NOT NULL AND review_text IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY review_id) = 1),
tok AS (SELECT rented_for, list_filter(regexp_extract_all({clean}, '[\\p{L}\\p{N}_]{2,}'), lambda t: NOT list_contains({stop}, t)) AS toks FROM r),
grams AS (
  SELECT rented_for, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS ngram FROM tok
  UNION ALL
  SELECT rented_for, unnest(list_transform(range(1, len(toks) - 1), lambda i: toks[i] || ' ' || toks[i + 1] || ' ' || toks[i + 2])) FROM tok
),
c AS (SELECT rented_for, ngram, count(*) AS occurrences FROM grams GROUP BY 1, 2)
SELECT rented_for, rank::INTEGER AS rank, ngram, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY rented_for ORDER BY occurrences DESC, ngram) AS rank FROM c) WHERE rank <= 30
""", clean=fill(CLEAN_TEXT, t="review_text"), stop=_sql_list(phrases.DEFAULT_PHRASE_STOP_WORDS))


def corrected_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental reviews (one per id) with corrected ratings and an ``overridden`` flag."""
    reviews = one_per_review(rental(spark, base_dir))
    return overrides.apply_overrides(reviews, read_table(spark, base_dir, "rating_overrides"))


def apply_rating_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the reviews and their corrected ratings into the stored review table, by review id.

    The same merge again changes nothing.  Only reviews of the input are returned.
    """
    merged = corrected_reviews(spark, base_dir)
    table = store.merge(merged, store.input_name(base_dir, "reviews_corrected"), "review_id")
    ids = rental(spark, base_dir).select(F.col("review_id").alias("id"))
    return table.join(ids, F.col("review_id").eqNullSafe(F.col("id")), "left_semi").select("review_id", "user_id", "item_id", "rating", "overridden")


APPLY_RATING_OVERRIDES_SQL = """
WITH r AS (SELECT * FROM rental_reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1),
o AS (SELECT user_id, item_id, max(rating) AS o FROM rating_overrides WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT review_id, r.user_id, r.item_id, coalesce(o.o, r.rating) AS rating, o.o IS NOT NULL AS overridden
FROM r LEFT JOIN o ON o.user_id = r.user_id AND o.item_id = r.item_id
"""

