"""Embeddings, centroids, sentiment and the boosted ranker."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from occasio.operators import audit, embeddings, sentiment
from occasio.operators.catalog import tfidf


def test_centroid_and_cosine_fixture(spark):
    hist = spark.createDataFrame([("c", "s", "a", 2), ("c", "s", "b", 1), ("d", "s", "nothing", 1), ("e", "t", "nothing", 1)],
                                 "context string, segment string, product_code string, n_interactions long")
    vecs = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "product_code string, embedding array<float>")
    cents = {r["context"]: r for r in embeddings.context_centroids(hist, vecs, 2).collect()}
    assert cents["c"]["centroid"] == pytest.approx([2 / 3, 1 / 3]) and cents["c"]["level"] == "context"
    assert cents["d"]["level"] == "segment" and cents["e"]["level"] == "zero"
    pairs = spark.createDataFrame([("c", "a"), ("e", "a"), ("c", "missing")], "context string, product_code string")
    got = {(r[0], r[1]): r[2] for r in embeddings.style_scores(pairs, embeddings.context_centroids(hist, vecs, 2), vecs).collect()}
    assert got[("c", "a")] == pytest.approx(0.894427, abs=1e-6)
    assert got[("e", "a")] == 0.0 and got[("c", "missing")] == 0.0


def test_hashed_vectors_unit_norm(spark):
    df = spark.createDataFrame([(0, "Red lace gown",), (1, "",), (2, None,)], "k int, t string")
    rows = sorted(embeddings.hashed_vectors(df, "t", dim=16, key="k").collect())
    assert math.isclose(sum(x * x for x in rows[0]["embedding"]), 1.0, rel_tol=1e-5)
    assert all(x == 0 for x in rows[1]["embedding"]) and all(x == 0 for x in rows[2]["embedding"])


def test_learned_vectors_relate_words_that_share_company(spark):
    texts = ["gown", "satin", "boots", "", None] + ["gown evening party", "satin evening party", "boots hiking trail", "trail hiking"] * 5
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "k string, t string")
    rows = {int(r["k"]): np.array(r["embedding"]) for r in embeddings.learned_vectors(df, "t", dim=2, key="k").collect()}
    assert len(rows) == len(texts) and not rows[3].any() and not rows[4].any()
    assert rows[0] @ rows[1] > 0.9 and abs(rows[0] @ rows[2]) < 0.1


def test_learned_vectors_equal_singular_vectors(spark):
    rnd = random.Random(3)
    topics = [[f"word{t}x{i}" for i in range(8)] for t in range(3)]
    texts = [" ".join(rnd.choices(topics[i % 3], k=6) + rnd.choices(sum(topics, []), k=1)) for i in range(60)]
    df = spark.createDataFrame([(f"{i:02}", t) for i, t in enumerate(texts)], "k string, t string")
    got = np.array([r["embedding"] for r in embeddings.learned_vectors(df, "t", dim=3, key="k", rounds=6).orderBy("k").collect()])
    weights = tfidf(df.select(df.k.alias("doc_id"), df.t.alias("text")), ngram_sizes=(1,)).toPandas()
    matrix = weights.pivot(index="doc_id", columns="term", values="weight").fillna(0).sort_index().to_numpy()
    u, s, _ = np.linalg.svd(matrix, full_matrices=False)
    want = u[:, :3] * s[:3]
    want /= np.linalg.norm(want, axis=1)[:, None]
    assert np.abs(got @ got.T - want @ want.T).max() < 1e-3


def test_audit_counts_and_failures(spark):
    rows = [("a" * 40, 1.0, b"x", [1]), ("a" * 41, -0.0, None, [1, 2]), ("", 0.0, b"x", None), (None, None, b"y", [1])]
    df = spark.createDataFrame(rows, "`text.raw` string, x double, b binary, l array<int>")
    got = {r.column_name: (r.n_rows, r.n_nulls, r.n_distinct) for r in audit.audit_table(df, "t").collect()}
    assert got == {"text.raw": (4, 1, 3), "x": (4, 1, 2), "b": (4, 1, 2), "l": (4, 1, 2)}
    with pytest.raises(ValueError, match="lacks required"):
        audit.audit_table(df, "t", ["missing"])
    with pytest.raises(Exception, match="table t is empty"):
        audit.audit_table(df.limit(0), "t").collect()


def test_sentiment_rating_from_probabilities(spark):
    logits = [math.log(0.1), math.log(0.2), math.log(0.7)]
    df = spark.createDataFrame([(logits,)], "l array<double>")
    assert df.select(sentiment.rating_from_logits(F.col("l"))).first()[0] == pytest.approx(8.0)


def test_fill_ratings_keeps_existing_and_skips_blank(spark):
    # Made-up review texts for the test.
    df = spark.createDataFrame([(1, 6.0, "awful"), (2, None, "stunning and gorgeous"), (3, None, "   "), (4, None, None)],
                               "review_id long, rating double, review_text string")
    got = {r["review_id"]: r for r in sentiment.fill_ratings(df).collect()}
    assert got[1]["rating_filled"] == 6.0 and got[1]["predicted_rating"] is None
    assert got[2]["predicted_rating"] > 5.0 and got[2]["rating_filled"] == got[2]["predicted_rating"]
    assert got[3]["rating_filled"] is None and got[4]["rating_filled"] is None


def test_fill_ratings_with_supplied_model(spark):
    def make_model():
        def predict(texts: np.ndarray) -> np.ndarray:
            return np.tile(np.log(np.array([0.1, 0.2, 0.7])), (len(texts), 1))
        return predict

    df = spark.createDataFrame([(1, None, "anything")], "review_id long, rating double, review_text string")
    assert sentiment.fill_ratings(df, make_model=make_model).first()["rating_filled"] == pytest.approx(8.0)


def test_learned_sentiment_beats_word_list_and_mean(spark, odd_dir):
    from occasio.plans.reports_eval import train_sentiment_model
    from occasio.plans.common import train_test, rental
    rows = train_sentiment_model(spark, odd_dir).where("rating is not null").join(
        sentiment.score_text(rental(spark, odd_dir).dropDuplicates(["review_id"]).select("review_id", "review_text"), "review_text"), "review_id").collect()
    mean = train_test(spark, odd_dir)[0].agg(F.avg("rating")).first()[0]

    def rmse(predict):
        return math.sqrt(sum((r.rating - predict(r)) ** 2 for r in rows) / len(rows))

    learned = rmse(lambda r: r.predicted_rating)
    assert learned < 0.75 * rmse(lambda r: mean) and learned < rmse(lambda r: r.sentiment_rating)
    assert all(abs(r.negative + r.neutral + r.positive - 1) < 1e-9 for r in rows)


def test_sentiment_rows_are_dealt_by_number(spark, monkeypatch):
    monkeypatch.setattr(sentiment, "TEXTS_PER_TASK", 10)
    # Made-up review texts for the test.
    rated = spark.createDataFrame([(f"{'lovely' if i % 2 else 'awful'} dress {i}", 10.0 if i % 2 else 0.0) for i in range(40)],
                                  "review_text string, rating double").coalesce(1)
    sizes = [len(part) for part in sentiment._dealt(rated).rdd.glom().collect()]
    assert len(sizes) == 4 and max(sizes) <= 11
    got = [r.predicted_rating for r in sentiment.predict(sentiment.fit(rated), rated.limit(2)).orderBy("rating").collect()]
    assert got[0] < 4 and got[1] > 6
