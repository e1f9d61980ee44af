"""Laws of the prepared interactions, the dress master draws and the body prototypes."""

import math
import os

import pytest

from occasio.plans import catalog
from tests.conftest import DATA_DIR

BASE = os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="module")
def master(spark):
    return {r["product_code"]: r for r in catalog.build_item_master(spark, BASE).collect()}


def positive_labels(row):
    return {row[f"rf11_top{i}"] for i in (1, 2, 3) if (row[f"rf11_s{i}"] or 0) > 0}


def test_occasion_draws_follow_labels(spark, master):
    drawn = catalog.assign_occasion_label(spark, BASE).collect()
    assert all(r["rented_for"] in positive_labels(master[r["product_code"]]) for r in drawn)
    n_reviews = spark.read.parquet(f"{BASE}/rental_reviews.parquet").select("review_id").distinct().count()
    assert len(drawn) == n_reviews
