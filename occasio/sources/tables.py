"""Declared schemas and readers for the input tables.

Inputs are read from Parquet (``<base_dir>/<name>.parquet``) and checked
against a declared schema: required columns must exist, every declared column
is cast to its declared type, and optional columns that a source lacks are
reported rather than invented.  Only the columns a job asks for are selected,
so Catalyst prunes the Parquet scan to them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()

RENTAL_REVIEWS = T.StructType([
    T.StructField("review_id", L), T.StructField("user_id", S), T.StructField("item_id", S),
    T.StructField("rating", D), T.StructField("rented_for", S), T.StructField("body_type", S),
    T.StructField("category", S), T.StructField("height", S), T.StructField("weight", S),
    T.StructField("bust_size", S), T.StructField("size", S), T.StructField("fit", S),
    T.StructField("age", I), T.StructField("review_summary", S), T.StructField("review_text", S),
    T.StructField("review_date", TS), T.StructField("loaded_at", TS),
])

FIT_REVIEWS = T.StructType([
    T.StructField("review_id", L), T.StructField("item_id", S), T.StructField("waist", D),
    T.StructField("size", S), T.StructField("quality", D), T.StructField("cup_size", S),
    T.StructField("hips", D), T.StructField("bra_size", D), T.StructField("category", S),
    T.StructField("bust", S), T.StructField("height", S), T.StructField("user_name", S),
    T.StructField("length", S), T.StructField("fit", S), T.StructField("user_id", S),
    T.StructField("shoe_size", D), T.StructField("shoe_width", S),
    T.StructField("review_summary", S), T.StructField("review_text", S),
    T.StructField("review_date", TS), T.StructField("loaded_at", TS),
])

ARTICLES = T.StructType([
    T.StructField(name, S) for name in (
        "article_id", "product_code", "prod_name", "product_type_name", "product_group_name",
        "graphical_appearance_name", "colour_group_name", "perceived_colour_value_name",
        "perceived_colour_master_name", "department_name", "index_name", "index_group_name",
        "section_name", "garment_group_name", "detail_desc")
])

RATING_OVERRIDES = T.StructType([
    T.StructField("user_id", S), T.StructField("item_id", S), T.StructField("rating", D),
])

LABEL_SEEDS = T.StructType([
    T.StructField("position", I), T.StructField("label", S), T.StructField("seed_text", S),
])

ITEM_PRODUCTS = T.StructType([
    T.StructField("link_id", L), T.StructField("item_id", S), T.StructField("product_code", S),
])

SCHEMAS: dict[str, T.StructType] = {
    "rental_reviews": RENTAL_REVIEWS,
    "fit_reviews": FIT_REVIEWS,
    "articles": ARTICLES,
    "rating_overrides": RATING_OVERRIDES,
    "label_seeds": LABEL_SEEDS,
    "item_products": ITEM_PRODUCTS,
}

# Columns a table must carry for the jobs to run; everything else is optional.
REQUIRED: dict[str, tuple[str, ...]] = {
    "rental_reviews": ("review_id", "user_id", "item_id", "rating", "rented_for", "body_type",
                       "category", "height", "bust_size", "size", "fit", "review_text",
                       "review_date", "loaded_at"),
    "fit_reviews": ("review_id", "user_id", "item_id", "quality", "category", "height",
                    "bra_size", "cup_size", "size", "review_date", "loaded_at"),
    "articles": ("article_id", "product_code", "prod_name", "product_type_name", "detail_desc"),
    "rating_overrides": ("user_id", "item_id", "rating"),
    "label_seeds": ("position", "label", "seed_text"),
    "item_products": ("link_id", "item_id", "product_code"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, name: str, required: Iterable[str] | None = None) -> None:
    """Raise when a required column is missing from ``df``."""
    needed = tuple(required) if required is not None else REQUIRED.get(name, ())
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required column(s): {', '.join(missing)}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast declared columns to their declared types; keep only declared columns present."""
    schema = SCHEMAS[name]
    check_columns(df, name)
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            col = F.when(F.isnan(col), F.lit(None).cast(D)).otherwise(col)  # NaN becomes NULL
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read an input table with its declared types; optionally only some columns."""
    df = conform(spark.read.parquet(table_path(base_dir, name)), name)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table exactly as stored (for audits)."""
    return spark.read.parquet(table_path(base_dir, name))


def has_column(spark: SparkSession, base_dir: str, name: str, column: str) -> bool:
    return column in spark.read.parquet(table_path(base_dir, name)).columns
