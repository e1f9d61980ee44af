"""Standardization jobs: typed body measures, ratings, keys and texts.

Each job reads one or both review sources (one row per review id), applies
native column expressions and returns the raw value next to the clean one,
so a reader can audit every conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.functions import measures as M
from occasio.functions.text import WORD_CHAR, clean_review_text as clean_text_expr
from occasio.functions.measures import WHITESPACE
from occasio.operators import catalog, transforms
from occasio.operators.views import distinct_reviews, one_per_review
from occasio.plans.common import fit_source, fitted_table, rental
from occasio.plans.sql import HEIGHT_CM, HEIGHT_PARTS, fill, trim_ws
from occasio.sources.tables import read_table


def both_sources(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Rental and second-source reviews, one row per review id, tagged by source."""
    r = distinct_reviews(rental(spark, base_dir), ("review_id", *cols)).select(F.lit("rental").alias("source"), "review_id", *cols)
    f = distinct_reviews(fit_source(spark, base_dir), ("review_id", *cols)).select(F.lit("fit").alias("source"), "review_id", *cols)
    return r.unionByName(f)


BOTH_SOURCES = """
src AS (
  SELECT 'rental' AS source, * FROM (SELECT review_id, {cols} FROM rental_reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)
  UNION ALL
  SELECT 'fit', * FROM (SELECT review_id, {cols} FROM fit_reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)
)"""

ONE_RENTAL = "r AS (SELECT * FROM rental_reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)"
ONE_FIT = "f AS (SELECT * FROM fit_reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)"


def standardize_height(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-text heights of both sources in centimetres."""
    return both_sources(spark, base_dir, "height").withColumn("height_cm", M.height_cm(F.col("height")))


STANDARDIZE_HEIGHT_SQL = f"""
WITH {fill(BOTH_SOURCES, cols='height')},
h AS (SELECT *, {fill(HEIGHT_PARTS, h='height')} AS hp FROM src)
SELECT source, review_id, height, {fill(HEIGHT_CM, p='hp')} AS height_cm FROM h
"""


def standardize_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental weights in kilograms; skipped (no rows) for a source without weights."""
    df = rental(spark, base_dir)
    if "weight" not in df.columns:
        return df.sparkSession.createDataFrame([], "review_id bigint, weight string, weight_kg double")
    df = distinct_reviews(df, ("review_id", "weight"))
    return df.select("review_id", "weight", M.weight_kg(F.col("weight")).alias("weight_kg"))


WEIGHT_KG = ("CASE WHEN regexp_full_match(" + trim_ws("replace(lower({w}), 'lbs', '')") + r", '[0-9]+(\.[0-9]+)?') "
             "THEN " + trim_ws("replace(lower({w}), 'lbs', '')") + "::DOUBLE * 0.453592 END")

STANDARDIZE_WEIGHT_SQL = f"""
WITH {ONE_RENTAL}
SELECT review_id, weight, {fill(WEIGHT_KG, w='weight')} AS weight_kg FROM r
"""


def split_bust_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental bust sizes split into band and cup."""
    df = distinct_reviews(rental(spark, base_dir), ("review_id", "bust_size"))
    return df.select("review_id", "bust_size", M.bust_band(F.col("bust_size")).alias("bra_size"),
                     M.bust_cup(F.col("bust_size")).alias("cup_size"))


BUST_OK = "coalesce(regexp_full_match({b}, '([0-9]+)([A-Za-z/\\\\+].*)', 's'), false)"
BUST_BAND = "CASE WHEN " + BUST_OK + " THEN regexp_extract({b}, '^([0-9]+)', 1) ELSE 'unknown' END"
BUST_CUP = ("CASE WHEN " + BUST_OK + " THEN "
            + trim_ws("replace(lower(regexp_extract({b}, '^[0-9]+((?s).*)$', 1)), '+', '')") + " ELSE 'unknown' END")

SPLIT_BUST_SIZE_SQL = f"""
WITH {ONE_RENTAL}
SELECT review_id, bust_size, {fill(BUST_BAND, b='bust_size')} AS bra_size, {fill(BUST_CUP, b='bust_size')} AS cup_size FROM r
"""


def clean_band_cup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-source band and cup in the text form of split rental bust sizes."""
    df = distinct_reviews(fit_source(spark, base_dir), ("review_id", "bra_size", "cup_size"))
    return df.select("review_id", F.col("bra_size").alias("bra_size_raw"), F.col("cup_size").alias("cup_size_raw"),
                     M.band_text(F.col("bra_size")).alias("bra_size"), M.cup_text(F.col("cup_size")).alias("cup_size"))


BAND_TEXT = "coalesce(CAST(trunc(CASE WHEN NOT isnan({b}) THEN {b} END) AS BIGINT)::VARCHAR, 'unknown')"
CUP_TEXT = "coalesce(replace(lower({c}), '+', ''), 'unknown')"

CLEAN_BAND_CUP_SQL = f"""
WITH {ONE_FIT}
SELECT review_id, bra_size AS bra_size_raw, cup_size AS cup_size_raw,
       {fill(BAND_TEXT, b='bra_size')} AS bra_size, {fill(CUP_TEXT, c='cup_size')} AS cup_size FROM f
"""


def extract_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric clothing size read from the free-text sizes of both sources."""
    return both_sources(spark, base_dir, "size").withColumn("size_numeric", M.size_numeric(F.col("size")))


SIZE_NUMERIC = ("CASE WHEN regexp_full_match(regexp_extract({s}, '^[0-9.]+', 0), '[0-9]*\\.?[0-9]*') "
                "AND regexp_matches(regexp_extract({s}, '^[0-9.]+', 0), '[0-9]') "
                "THEN regexp_extract({s}, '^[0-9.]+', 0)::DOUBLE END")

EXTRACT_SIZE_SQL = f"""
WITH {fill(BOTH_SOURCES, cols='size')}
SELECT source, review_id, size, {fill(SIZE_NUMERIC, s='size')} AS size_numeric FROM src
"""


def rescale_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-source star quality on the 0-10 rating scale."""
    df = distinct_reviews(fit_source(spark, base_dir), ("review_id", "quality"))
    return df.select("review_id", "quality", M.rescale_quality(F.col("quality")).alias("rating"))


RESCALE_QUALITY_SQL = f"""
WITH {ONE_FIT}
SELECT review_id, quality, CASE WHEN quality IS NOT NULL AND NOT isnan(quality) THEN least(greatest(quality * 2, 0), 10) END AS rating FROM f
"""


def encode_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental fit feedback as +1, -1 or 0."""
    df = distinct_reviews(rental(spark, base_dir), ("review_id", "fit"))
    return df.select("review_id", "fit", M.fit_score(F.col("fit")).alias("fit_score"))


ENCODE_FIT_SQL = f"""
WITH {ONE_RENTAL}
SELECT review_id, fit, (CASE WHEN fit = 'fit' THEN 1 WHEN fit IN ('small', 'large') THEN -1 ELSE 0 END)::INTEGER AS fit_score FROM r
"""


def clean_review_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental review text normalised for phrase counting."""
    df = one_per_review(rental(spark, base_dir))
    return df.select("review_id", clean_text_expr(F.col("review_text")).alias("clean_text"))


CLEAN_TEXT = ("coalesce(regexp_replace(regexp_replace(lower({t}), '[^" + WORD_CHAR + WHITESPACE + "]', '', 'g'), "
              "'\\p{Nd}', '', 'g'), '')")

CLEAN_REVIEW_TEXT_SQL = f"""
WITH {ONE_RENTAL}
SELECT review_id, {fill(CLEAN_TEXT, t='review_text')} AS clean_text FROM r
"""


def _measures(spark: SparkSession, base_dir: str) -> DataFrame:
    df = both_sources(spark, base_dir, "height", "size")
    return df.select("source", "review_id", M.height_cm(F.col("height")).alias("height_cm"),
                     M.size_numeric(F.col("size")).alias("size_numeric"))


def imputed_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Height (cm) and numeric size of both sources, gaps filled with exact rental medians."""
    df = _measures(spark, base_dir)
    medians = transforms.fit_medians(df.where(F.col("source") == "rental"), ["height_cm", "size_numeric"])
    return df.select("source", "review_id", transforms.fill_with("height_cm", medians).alias("height_cm"),
                     transforms.fill_with("size_numeric", medians).alias("size_numeric"))


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing height and size of both sources filled with the exact rental medians."""
    return imputed_measures(spark, base_dir)


MEASURES_SQL = f"""
{fill(BOTH_SOURCES, cols='height, size')},
h AS (SELECT *, {fill(HEIGHT_PARTS, h='height')} AS hp FROM src),
m AS (SELECT source, review_id, {fill(HEIGHT_CM, p='hp')} AS height_cm, {fill(SIZE_NUMERIC, s='size')} AS size_numeric FROM h),
med AS (SELECT median(height_cm) AS mh, median(size_numeric) AS ms FROM m WHERE source = 'rental'),
imp AS (SELECT source, review_id, coalesce(height_cm, med.mh) AS height_cm, coalesce(size_numeric, med.ms) AS size_numeric FROM m, med)"""

IMPUTE_MEDIAN_SQL = f"""
WITH {MEASURES_SQL}
SELECT * FROM imp
"""


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing body type filled with the most frequent one (smallest on a tie)."""
    df = distinct_reviews(rental(spark, base_dir), ("review_id", "body_type"))
    mode = transforms.fit_mode(df, "body_type")
    return df.withColumn("body_type_filled", transforms.fill_with("body_type", mode))


IMPUTE_MODE_SQL = f"""
WITH {ONE_RENTAL},
md AS (SELECT body_type AS m FROM r WHERE body_type IS NOT NULL GROUP BY body_type ORDER BY count(*) DESC, body_type LIMIT 1)
SELECT review_id, body_type, coalesce(body_type, (SELECT m FROM md)) AS body_type_filled FROM r
"""


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Height and size z-scores with rental statistics, applied to both sources."""
    df = imputed_measures(spark, base_dir)
    params = transforms.fit_standard(df.where(F.col("source") == "rental"), ["height_cm", "size_numeric"])
    return df.select("source", "review_id", transforms.apply_standard("height_cm", params).alias("height_z"),
                     transforms.apply_standard("size_numeric", params).alias("size_z"))


STANDARD_SCALE_SQL = f"""
WITH {MEASURES_SQL},
st AS (SELECT avg(height_cm) AS mh, CASE WHEN stddev_pop(height_cm) = 0 THEN 1 ELSE stddev_pop(height_cm) END AS sh,
              avg(size_numeric) AS ms, CASE WHEN stddev_pop(size_numeric) = 0 THEN 1 ELSE stddev_pop(size_numeric) END AS ss
       FROM imp WHERE source = 'rental')
SELECT source, review_id, (height_cm - st.mh) / st.sh AS height_z, (size_numeric - st.ms) / st.ss AS size_z FROM imp, st
"""


def minmax_scale_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric size scaled to 0-10 with the rental range, which is stored for later runs."""
    df = both_sources(spark, base_dir, "size").select("source", "review_id", M.size_numeric(F.col("size")).alias("size_numeric"))
    params = fitted_table(spark, base_dir, "size_range", lambda: transforms.fit_minmax(df.where(F.col("source") == "rental"), "size_numeric"))
    rental_scaled = transforms.apply_minmax(F.col("size_numeric"), params)
    fit_scaled = transforms.apply_minmax(F.col("size_numeric"), params, clip=True)
    return df.withColumn("size_scaled", F.when(F.col("source") == "rental", rental_scaled).otherwise(fit_scaled))


MINMAX_SCALE_SIZE_SQL = f"""
WITH {fill(BOTH_SOURCES, cols='size')},
m AS (SELECT source, review_id, {fill(SIZE_NUMERIC, s='size')} AS size_numeric FROM src),
p AS (SELECT min(size_numeric) AS lo, max(size_numeric) AS hi FROM m WHERE source = 'rental'),
s AS (SELECT source, review_id, size_numeric,
             CASE WHEN size_numeric IS NULL THEN NULL WHEN p.hi = p.lo THEN 5.0 ELSE 10 * (size_numeric - p.lo) / (p.hi - p.lo) END AS sc
      FROM m, p)
SELECT source, review_id, size_numeric, CASE WHEN source = 'fit' AND sc IS NOT NULL THEN least(greatest(sc, 0), 10) ELSE sc END AS size_scaled FROM s
"""


def articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.with_load_order(read_table(spark, base_dir, "articles"))


def normalize_product_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw product code with its ten-character zero-padded form."""
    return catalog.normalize_product_codes(read_table(spark, base_dir, "articles"))


PAD_CODE = ("CASE WHEN length(" + trim_ws("{c}") + ") < 10 THEN lpad(" + trim_ws("{c}") + ", 10, '0') ELSE "
            + trim_ws("{c}") + " END")

NORMALIZE_PRODUCT_CODES_SQL = f"""
SELECT product_code, {fill(PAD_CODE, c='product_code')} AS product_code_padded
FROM (SELECT DISTINCT product_code FROM articles WHERE product_code IS NOT NULL)
"""


def build_item_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One lower-cased descriptive text per article (its first row)."""
    return catalog.item_texts(articles(spark, base_dir), "article_id", "desc_all")


ORDERED_ARTICLES = "a AS (SELECT *, row_number() OVER () AS load_order FROM articles)"


def _item_text_sql() -> str:
    from occasio.functions.text import ITEM_TEXT_FIELDS
    parts = ", ".join("nullif(" + trim_ws(c) + ", '')" for c in ITEM_TEXT_FIELDS)
    return f"lower(concat_ws(' ', {parts}))"


ITEM_TEXT = _item_text_sql()

BUILD_ITEM_TEXT_SQL = f"""
WITH {ORDERED_ARTICLES},
firsts AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY load_order) = 1)
SELECT article_id, product_code, {ITEM_TEXT} AS desc_all FROM firsts
"""


def build_style_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name plus description per article (its first row), the style encoder's input."""
    return catalog.style_texts(articles(spark, base_dir))


BUILD_STYLE_TEXT_SQL = f"""
WITH {ORDERED_ARTICLES},
firsts AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY load_order) = 1)
SELECT article_id, product_code,
       {trim_ws("coalesce(prod_name, 'no name') || ' ' || coalesce(detail_desc, 'no description')")} AS style_text
FROM firsts
"""
