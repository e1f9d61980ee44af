"""Both review sources as one table, whatever their columns are called."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.functions import measures as M
from occasio.operators.columns import harmonize_schema, normalize_columns
from occasio.operators.views import one_per_review
from occasio.plans.sql import HEIGHT_CM, HEIGHT_PARTS, fill
from occasio.plans.standardize import BAND_TEXT, BUST_BAND, BUST_CUP, CUP_TEXT, ONE_FIT, ONE_RENTAL, SIZE_NUMERIC, WEIGHT_KG
from occasio.sources.tables import read_raw

#: Names under which the sources deliver a column, the preferred one first.
ALIASES = {
    "review_id": ("review_id", "id"),
    "user_id": ("user_id", "user"),
    "product_code": ("product_code", "item_id"),
    "category": ("category",),
    "rating": ("rating", "quality"),
    "height": ("height",),
    "weight": ("weight",),
    "bust": ("bust_size", "bra_size"),
    "cup": ("cup_size",),
    "size": ("size",),
    "fit": ("fit",),
    "rented_for": ("rented_for",),
    "review_text": ("review_text",),
    "review_date": ("review_date",),
}
SHARED = ("review_id", "user_id", "product_code", "category", "rating", "height", "bust", "size", "fit", "review_text",
          "review_date")


def _canonical(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The columns ``names`` of a source, found by their aliases; fails when one has none."""
    source = normalize_columns(df)
    wanted = {name: ALIASES[name] for name in names}
    present = [c for c in source.columns if any(c in found for found in wanted.values())]
    return one_per_review(harmonize_schema(source.select(*present), wanted).select(*names))


def merge_reviews(rental: DataFrame, fit: DataFrame) -> DataFrame:
    """One row per source and review id, on common scales.

    Letter case, outer blanks, spaces and hyphens in column names make no
    difference, nor does their order.  Values that can't be read become NULL;
    no row is dropped.  Re-sent copies count once.
    """
    first, second = _canonical(rental, (*SHARED, "weight", "rented_for")), _canonical(fit, (*SHARED, "cup"))
    rating, bust = F.col("rating").cast("double"), F.col("bust")
    return _arranged(first, "rental", F.when(~F.isnan(rating), rating), M.weight_kg(F.col("weight")), M.bust_band(bust),
                     M.bust_cup(bust), F.col("rented_for")).unionByName(
        _arranged(second, "fit", M.rescale_quality(rating), F.lit(None).cast("double"), M.band_text(bust.cast("double")),
                  M.cup_text(F.col("cup")), F.lit(None).cast("string")))


def _arranged(df: DataFrame, source: str, rating: Column, weight: Column, band: Column, cup: Column,
              rented_for: Column) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"), F.col("review_id").cast("bigint").alias("review_id"), "user_id", "product_code",
        "category", rating.alias("rating"), M.height_cm(F.col("height")).alias("height_cm"), weight.alias("weight_kg"),
        band.alias("bra_size"), cup.alias("cup_size"), M.size_numeric(F.col("size")).alias("size"), "fit",
        rented_for.alias("rented_for"), "review_text", "review_date")


def merge_review_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All reviews of both sources on one schema."""
    return merge_reviews(read_raw(spark, base_dir, "rental_reviews"), read_raw(spark, base_dir, "fit_reviews"))


MERGE_REVIEW_SOURCES_SQL = f"""
WITH {ONE_RENTAL}, {ONE_FIT},
rh AS (SELECT *, {fill(HEIGHT_PARTS, h='height')} AS hp FROM r),
fh AS (SELECT *, {fill(HEIGHT_PARTS, h='height')} AS hp FROM f)
SELECT 'rental' AS source, review_id, user_id, item_id AS product_code, category,
       CASE WHEN NOT isnan(rating) THEN rating END AS rating, {fill(HEIGHT_CM, p='hp')} AS height_cm,
       {fill(WEIGHT_KG, w='weight')} AS weight_kg, {fill(BUST_BAND, b='bust_size')} AS bra_size,
       {fill(BUST_CUP, b='bust_size')} AS cup_size, {fill(SIZE_NUMERIC, s='size')} AS size, fit, rented_for, review_text, review_date
FROM rh
UNION ALL
SELECT 'fit', review_id, user_id, item_id, category,
       CASE WHEN NOT isnan(quality) THEN least(greatest(quality * 2, 0), 10) END, {fill(HEIGHT_CM, p='hp')}, NULL,
       {fill(BAND_TEXT, b='bra_size')}, {fill(CUP_TEXT, c='cup_size')}, {fill(SIZE_NUMERIC, s='size')}, fit, NULL, review_text, review_date
FROM fh
"""
