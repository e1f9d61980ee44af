"""Hand-derived cases for scores, lists and metrics."""

import pytest
from pyspark.sql import functions as F

from occasio.operators import ranking, scoring
from occasio.functions.measures import fit_score


def test_bayesian_scores_fixture(spark):
    rows = [("u1", "a", 10.0, "fit"), ("u1", "a", 8.0, "fit"), ("u2", "a", 6.0, "small"),
            ("u3", "b", 4.0, None), ("u4", "b", None, "fit")]
    df = spark.createDataFrame(rows, "user_id string, product_code string, rating double, fit string")
    df = df.withColumn("context", F.lit("c")).withColumn("fit_score", fit_score(F.col("fit"))).where(F.col("rating").isNotNull())
    got = {r["product_code"]: r for r in scoring.bayesian_scores(df).collect()}
    assert got["a"]["n_users"] == 2 and got["b"]["n_users"] == 1
    assert got["a"]["cf_rating_score"] == pytest.approx(51 / 7)
    assert got["a"]["cf_fit_score"] == pytest.approx(23 / 84)
    assert got["b"]["cf_rating_score"] == pytest.approx(6.5)
    assert got["b"]["cf_fit_score"] == pytest.approx(5 / 24)


def test_smoothed_between_cell_and_global(spark):
    rows = [(f"u{i % 7}", f"p{i % 5}", float(i % 11), "fit" if i % 3 else "small") for i in range(200)]
    df = spark.createDataFrame(rows, "user_id string, product_code string, rating double, fit string")
    df = df.withColumn("context", F.lit("c")).withColumn("fit_score", fit_score(F.col("fit")))
    m = df.agg(F.avg("rating")).first()[0]
    cells = {r[0]: r[1] for r in df.groupBy("product_code").agg(F.avg("rating")).collect()}
    for r in scoring.bayesian_scores(df).collect():
        lo, hi = sorted([m, cells[r["product_code"]]])
        assert lo - 1e-9 <= r["cf_rating_score"] <= hi + 1e-9


def test_hybrid_blend(spark):
    scores = spark.createDataFrame([("c", "a", 8.0, 0.5, 2)], "context string, product_code string, cf_rating_score double, cf_fit_score double, n_users long")
    style = spark.createDataFrame([("c", "a", 0.5)], "context string, product_code string, style_score double")
    row = ranking.recommend_hybrid(scores, style, 10).first()
    assert row["final_score"] == pytest.approx(4.25) and row["rank"] == 1


def test_modal_value_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "context string")
    r = scoring.modal_value(df, "context").first()
    assert (r["context"], r["n_rows"]) == ("a", 2)
