"""Approximate summaries stay within their stated error bounds of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from occasio.functions.measures import size_numeric
from occasio.operators.views import one_per_review
from occasio.plans import reports
from tests.conftest import DATA_DIR


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(DATA_DIR, request.param)


def rentals(spark, base):
    return one_per_review(spark.read.parquet(f"{base}/rental_reviews.parquet"))


def test_reviewers_per_item_within_bounds(spark, base):
    exact = {r[0]: (r[1], r[2]) for r in rentals(spark, base).groupBy("item_id").agg(
        F.countDistinct("user_id"), F.count(F.lit(1))).collect()}
    got = reports.approx_reviewers_per_item(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        users, reviews = exact[r["item_id"]]
        assert r["n_reviews"] == reviews
        if users < 100:
            assert r["n_reviewers_est"] == users
        else:
            assert abs(r["n_reviewers_est"] - users) <= 0.05 * users


def test_size_quantiles_rank_bounds(spark, base):
    rows = rentals(spark, base).select(F.lower(F.trim("body_type")).alias("b"), size_numeric(F.col("size")).alias("s")).collect()
    groups = {}
    for b, s in rows:
        groups.setdefault(b, []).append(s)
    got = {r["body_type"]: r for r in reports.approx_size_quantiles(spark, base).collect()}
    assert set(got) == set(groups)
    for b, values in groups.items():
        vals = sorted(v for v in values if v is not None)
        r = got[b]
        assert r["n_values"] == len(vals)
        if not vals:
            assert r["p50"] is None and r["p90"] is None
            continue
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i for i, v in enumerate(vals) if v == r[col]]
            assert ranks, "quantile must be a value of the group"
            target = q * len(vals)
            assert min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * len(vals) + 1


def test_top_items_bounds(spark, base):
    counts = sorted(((r[1], r[0]) for r in rentals(spark, base).groupBy("item_id").count().collect()), key=lambda t: (-t[0], t[1]))
    n = sum(c for c, _ in counts)
    got = reports.approx_top_items(spark, base).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    exact = {i: c for c, i in counts}
    for r in got:
        assert abs(r["n_reviews_est"] - exact[r["item_id"]]) <= 0.001 * n
    twentieth = counts[min(19, len(counts) - 1)][0]
    listed = {r["item_id"] for r in got}
    assert all(i in listed for c, i in counts if c > twentieth + 0.002 * n)
    if counts[0][0] >= 0.1 * n:
        assert got[0]["item_id"] == counts[0][1]
