"""Review views shared by the scoring and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occasio.functions.keys import context_key
from occasio.functions.measures import fit_score

# Reviews written before this instant train the models; the rest test them.
TRAIN_CUTOFF = "2017-01-01 00:00:00"


def one_per_review(df: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per review id.

    Re-sent deliveries are exact copies, so any copy may stand for the record.
    The shuffle is keyed by the unique review id and cannot be skewed.
    """
    return df.dropDuplicates([key])


# The short columns the review view carries: every scoring, ranking and
# evaluation job works from these.
VIEW_COLUMNS = ("review_id", "user_id", "item_id", "rating", "rented_for", "body_type", "fit", "height", "review_date")


def distinct_reviews(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per review id over the given columns, as a hash aggregation.

    Re-sent rows are exact copies, so the distinct rows of any column subset
    that includes ``review_id`` are one per review.  Hashing a few short
    columns avoids the sort that a keep-one-row aggregate over strings needs.
    """
    return df.select(*columns).distinct()


def review_view(rental: DataFrame) -> DataFrame:
    """Rental reviews, one per review id, with ``product_code`` and ``context``.

    ``context`` is the stand-in segment key ``<body type>_<occasion>``, NULL
    when either is missing.
    """
    return (distinct_reviews(rental, VIEW_COLUMNS)
            .withColumn("product_code", F.col("item_id"))
            .withColumn("context", context_key(F.col("body_type"), F.col("rented_for")))
            .withColumn("fit_score", fit_score(F.col("fit"))))


def is_train(review_date: Column | None = None) -> Column:
    date = review_date if review_date is not None else F.col("review_date")
    return date < F.lit(TRAIN_CUTOFF).cast("timestamp_ntz")


def split_by_date(view: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train (reviews before the cutoff) and test (the rest, NULL dates included)."""
    train = view.where(is_train())
    test = view.where(~F.coalesce(is_train(), F.lit(False)))
    return train, test


def rated_with_context(view: DataFrame) -> DataFrame:
    """Rows that can score a cell: a rating, a context and a product."""
    return view.where(F.col("rating").isNotNull() & F.col("context").isNotNull()
                      & F.col("product_code").isNotNull())
