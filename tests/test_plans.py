"""Physical plan checks: native expressions, partial top-k, pruned scans."""

import os

import pytest

from occasio.llm import mixing, near_duplicates
from occasio.operators import catalog as operators, embeddings
from occasio.plans import analytics, style
from tests.conftest import DATA_DIR

BASE = os.path.join(DATA_DIR, "sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_partial_before_shuffle(spark):
    text = plan_text(analytics.top_rated_items_per_context(spark, BASE))
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark):
    df = analytics.item_popularity(spark, BASE)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line]
    assert scans and all("review_text" not in s and "review_summary" not in s for s in scans)


def stored(spark, path, rows, schema):
    """Rows in a small file, from whose size Spark guesses that of everything made from them."""
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return spark.read.parquet(str(path))


def joins(df) -> list[str]:
    return [line for line in plan_text(df).split("== Initial Plan ==")[0].splitlines() if "Join" in line]


def test_term_weights_are_not_broadcast(spark, tmp_path):
    docs = stored(spark, tmp_path / "docs", [("a", "red silk"), ("b", "blue silk")], "doc_id string, text string")
    found = joins(operators.tfidf(docs, ()))
    assert found and not any("Broadcast" in line for line in found)


def test_label_scores_are_not_broadcast(spark, tmp_path):
    items = stored(spark, tmp_path / "items", [("1", "p", "red silk")], "article_id string, product_code string, _desc_all string")
    seeds = stored(spark, tmp_path / "seeds", [(1, "party", "silk")], "position int, label string, seed_text string")
    weights = stored(spark, tmp_path / "weights", [("item:p", "silk", 1.0), ("seed:party", "silk", 1.0)], "doc_id string, term string, weight double")
    outer = [line for line in joins(operators.label_items(items, seeds, weights)) if "LeftOuter" in line]
    assert outer and not any("Broadcast" in line for line in outer)


def test_dress_labels_are_not_broadcast(spark, tmp_path):
    articles = stored(spark, tmp_path / "articles", [("1", "Ann", "Dress")], "product_code string, prod_name string, product_type_name string")
    labels = stored(spark, tmp_path / "labels", [("1", "party", 0.5, "work", 0.0, "date", 0.0)], "product_code string, rf11_top1 string, "
                    "rf11_s1 double, rf11_top2 string, rf11_s2 double, rf11_top3 string, rf11_s3 double")
    master = operators.build_item_master(operators.with_load_order(articles), operators.with_load_order(labels))
    assert joins(master) and not any("Broadcast" in line for line in joins(master))
    assert [r.prod_name for r in master.collect()] == ["Ann"]


def test_style_vectors_are_not_broadcast(spark, tmp_path):
    vectors = stored(spark, tmp_path / "vectors", [("p", [1.0, 0.0])], "product_code string, embedding array<float>")
    history = stored(spark, tmp_path / "history", [("c", "s", "p", 2)], "context string, segment string, product_code string, n_interactions long")
    centroids = embeddings.context_centroids(history, vectors, 2)
    for df in (centroids, embeddings.style_scores(history, centroids, vectors)):
        on_products = [line for line in joins(df) if "product_code" in line]
        assert on_products and not any("Broadcast" in line for line in on_products)
    assert [r.style_score for r in embeddings.style_scores(history, centroids, vectors).collect()] == [1.0]


def test_history_counts_products_and_segments_without_a_join(spark, tmp_path):
    rows = stored(spark, tmp_path / "rows", [("c", "p", "s"), ("c", "p", "s"), ("c", None, "s"), (None, "p", "s")], "context string, product_code string, body string")
    history = style.history_of(rows, rows.body)
    assert not joins(history)
    assert [r.asDict() for r in history.collect()] == [{"context": "c", "product_code": "p", "segment": "s", "n_interactions": 2}]


def test_texts_are_not_shuffled_to_pick_documents(spark, tmp_path):
    docs = stored(spark, tmp_path / "docs", [(i, "s", f"red silk number {i // 2}") for i in range(6)], "doc_id long, source string, text string")
    for df in (mixing.mixed_documents(docs), near_duplicates.deduplicate(docs)):
        found = plan_text(df)
        assert "BroadcastHashJoin" in found and "hashpartitioning" not in found
    assert sorted(r.doc_id for r in near_duplicates.deduplicate(docs).collect()) == [0, 2, 4]
