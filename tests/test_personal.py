"""Lists of unseen items, named lists for segments, and the merged review table."""

import os
from datetime import datetime

import numpy as np
import pytest

from occasio.operators import ranking
from occasio.plans import personal, review_sources
from tests.oracle import compare, duck

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (personal.recommend_unreviewed_items, personal.RECOMMEND_UNREVIEWED_ITEMS_SQL),
    (review_sources.merge_review_sources, review_sources.MERGE_REVIEW_SOURCES_SQL),
])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ok, message = compare(job(spark, base), duck(base), sql)
    assert ok, message


def test_reviewed_items_make_room_for_the_next(spark):
    scores = spark.createDataFrame([("c", f"p{i}", 10.0 - i, 0.0, 1) for i in range(5)],
                                   "context string, product_code string, cf_rating_score double, cf_fit_score double, n_users long")
    day = datetime(2016, 1, 1)
    reviews = spark.createDataFrame(
        [(1, "a", "p0", "c", day), (2, "a", "p1", None, None), (3, "b", "p9", None, day), (4, None, "p0", "c", day)],
        "review_id long, user_id string, product_code string, context string, review_date timestamp")
    got = [(r["user_id"], r["rank"], r["product_code"]) for r in ranking.recommend_unseen(reviews, scores, 2).collect()]
    assert sorted(got) == [("a", 1, "p2"), ("a", 2, "p3")]


def test_segmented_lists_with_a_supplied_encoder(spark):
    def make_encoder():
        return lambda texts: np.array([[len(t), t.count("e"), 1] for t in texts.ravel()], np.float32)

    for frame in (personal.recommend_for_segmented_users(spark, BASE),
                  personal.recommend_for_segmented_users(spark, BASE, make_encoder, 3)):
        rows = frame.collect()
        assert rows and any(r["style_score"] != 0 for r in rows)
        places = {}
        for r in rows:
            blend = 0.5 * r["cf_rating_score"] + 0.3 * r["cf_fit_score"] + 0.2 * r["style_score"]
            assert r["final_score"] == pytest.approx(blend) and r["n_users"] > 0 and r["prod_name"] is not None
            places.setdefault(r["review_id"], []).append(r["rank"])
        assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())


def test_column_names_of_a_source_may_vary(spark):
    rental = review_sources.read_raw(spark, BASE, "rental_reviews")
    fit = review_sources.read_raw(spark, BASE, "fit_reviews")
    renamed = fit.select(*[fit[c].alias(f" {c.replace('_', '-').title()} ") for c in reversed(fit.columns)])
    expected, got = review_sources.merge_reviews(rental, fit), review_sources.merge_reviews(rental, renamed)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    with pytest.raises(ValueError):
        review_sources.merge_reviews(rental.drop("height"), fit)
