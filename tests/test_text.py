"""Tokens, n-grams, TF-IDF and occasion labels."""

import pytest
from pyspark.sql import functions as F

from occasio.functions.text import ngram_range, ngrams, tokens
from occasio.operators import catalog, phrases


def test_ngrams(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"],), (["a"],), ([],)], "t array<string>")
    got = df.select(ngrams(F.col("t"), 2), ngrams(F.col("t"), 3), ngram_range(F.col("t"), (1, 2))).collect()
    assert got[0][0] == ["a b", "b c", "c d"] and got[0][1] == ["a b c", "b c d"]
    assert got[1][0] == [] and got[2][1] == []
    assert got[0][2] == ["a", "b", "c", "d", "a b", "b c", "c d"]


def test_tokens_unicode_and_stop_words(spark):
    df = spark.createDataFrame([("The café_bar a x ÉTÉ 42 платье",)], "s string")
    got = df.select(tokens(F.lower(F.col("s")), ["the"])).first()[0]
    assert got == ["café_bar", "été", "42", "платье"]


def docs(spark):
    rows = [("seed:party", "party night sequins"), ("seed:work", "office work blazer"),
            ("item:1", "sequins party dress for night"), ("item:2", "office dress"), ("item:3", "")]
    return spark.createDataFrame(rows, "doc_id string, text string")


def test_tfidf_rows_are_unit_vectors(spark):
    w = catalog.tfidf(docs(spark), ["for"])
    sums = {r[0]: r[1] for r in w.groupBy("doc_id").agg(F.sum(F.col("weight") ** 2)).collect()}
    assert set(sums) == {"seed:party", "seed:work", "item:1", "item:2"}
    assert all(v == pytest.approx(1.0) for v in sums.values())


def test_tfidf_drops_common_terms(spark):
    rows = [(f"d{i}", "dress common" if i < 99 else "dress") for i in range(100)]
    w = catalog.tfidf(spark.createDataFrame(rows, "doc_id string, text string"), [], (1,), 0.98)
    terms = {r[0] for r in w.select("term").distinct().collect()}
    assert "dress" not in terms and "common" not in terms


def test_label_items_ties_by_position(spark):
    items = spark.createDataFrame([("a1", "1", "sequins party dress for night"), ("a3", "3", "")],
                                  "article_id string, product_code string, _desc_all string")
    seeds = spark.createDataFrame([(1, "party", "party night sequins"), (2, "work", "office work blazer"), (3, "date", "dinner")],
                                  "position int, label string, seed_text string")
    w = catalog.tfidf(catalog.label_documents(items, seeds), ["for"])
    got = {r["product_code"]: r for r in catalog.label_items(items, seeds, w, 3).collect()}
    assert got["1"]["rf11_top1"] == "party" and got["1"]["rf11_s1"] > 0
    assert (got["1"]["rf11_top2"], got["1"]["rf11_top3"]) == ("work", "date")
    assert (got["3"]["rf11_top1"], got["3"]["rf11_top2"], got["3"]["rf11_top3"]) == ("party", "work", "date")
    assert got["3"]["rf11_s1"] == 0.0


def test_top_ngrams_ranks(spark):
    # Made-up review texts for the test.
    rows = [(1, "party", "Loved the red lace, red lace again!"), (2, "party", "red lace red"),
            (3, "work", None), (4, None, "red lace")]
    df = spark.createDataFrame(rows, "review_id long, rented_for string, review_text string")
    got = phrases.top_ngrams(df, "rented_for", "review_text", (2, 3), 2, ["the", "again"]).collect()
    assert [(r["rented_for"], r["rank"], r["ngram"], r["occurrences"]) for r in got] == [
        ("party", 1, "red lace", 3), ("party", 2, "lace red", 2)]


def test_restrict_catalog(spark):
    arts = spark.createDataFrame([("1", "108775", "Dress"), ("2", "0108775", "Dress"), ("3", "200", "Top")],
                                 "article_id string, product_code string, product_type_name string")
    arts = catalog.with_load_order(arts)
    seen = spark.createDataFrame([("0000108775",), ("0000000200",)], "product_code string")
    assert [tuple(r) for r in catalog.restrict_catalog(arts, seen).select("product_code", "article_id").collect()] == [("0000108775", "1")]
    only_tops = spark.createDataFrame([("0000000200",)], "product_code string")
    assert [r[0] for r in catalog.restrict_catalog(arts, only_tops).select("article_id").collect()] == ["3"]
