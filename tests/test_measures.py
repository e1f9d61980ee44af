"""Literal cases for the standardization expressions, odd values included."""

import pytest
from pyspark.sql import functions as F

from occasio.functions import measures as M
from occasio.functions.keys import context_key, pad_code
from occasio.functions.text import clean_review_text, item_text, style_text


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_height(spark):
    got = one_col(spark, ["5' 8\"", "5ft 6in", "5ft", "5'6", "5' 8.5\"", "5FT 6IN", "5FT", "170", None, "", " 5 ' 2 "], M.height_cm)
    assert got[:4] == pytest.approx([172.72, 167.64, 152.4, 167.64])
    assert got[4:10] == [None] * 6
    assert got[10] == pytest.approx(157.48)


def test_weight(spark):
    got = one_col(spark, ["130lbs", "130 LBS", "130", "60kg", "", None, "130.", "\t130lbs "], M.weight_kg)
    assert got[:3] == pytest.approx([58.96696] * 3)
    assert got[3:7] == [None] * 4
    assert got[7] == pytest.approx(58.96696)


def test_bust(spark):
    values = ["34d", "34D+", "34dd/e", "34+", "34", "d", "34 d", None, "36ddd/e", "34\\b"]
    bands = one_col(spark, values, M.bust_band)
    cups = one_col(spark, values, M.bust_cup)
    assert list(zip(bands, cups)) == [("34", "d"), ("34", "d"), ("34", "dd/e"), ("34", ""), ("unknown", "unknown"),
                                      ("unknown", "unknown"), ("unknown", "unknown"), ("unknown", "unknown"),
                                      ("36", "ddd/e"), ("34", "\\b")]


def test_band_cup(spark):
    df = spark.createDataFrame([(34.0, "D+"), (None, None), (36.9, "dd/e")], "b double, c string")
    got = df.select(M.band_text(F.col("b")), M.cup_text(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [("34", "d"), ("unknown", "unknown"), ("36", "dd/e")]


def test_size(spark):
    got = one_col(spark, ["8", "10.5w", "8p", "size 8", "1.2.3", ".", "-4", None, ".5", "5."], M.size_numeric)
    assert got == [8.0, 10.5, 8.0, None, None, None, None, None, 0.5, 5.0]


def test_rescale_and_fit(spark):
    assert one_col(spark, [4.0, 6.0, -1.0, 0.0, None], M.rescale_quality, "double") == [8.0, 10.0, 0.0, 0.0, None]
    assert one_col(spark, ["fit", "small", "large", "Fit", "LARGE", None], M.fit_score) == [1, -1, -1, 0, 0, 0]


def test_keys(spark):
    assert one_col(spark, ["108775", "0108775", "12345678901", " 42 "], pad_code) == [
        "0000108775", "0000108775", "12345678901", "0000000042"]
    df = spark.createDataFrame([(" Hourglass", "Party "), (None, "party"), ("pear", None)], "b string, o string")
    assert [r[0] for r in df.select(context_key(F.col("b"), F.col("o"))).collect()] == ["hourglass_party", None, None]


def test_clean_text(spark):
    # Made-up review snippets for the test: punctuation, digits, curly quotes, emoji, other scripts.
    got = one_col(spark, ["Didn't fit 2day!", None, "Café ’nice’ \U0001F600 платье ٢"], clean_review_text)
    assert got == ["didnt fit day", "", "café nice  платье "]


def test_item_and_style_text(spark):
    df = spark.createDataFrame([("  Short DRESS ", None, " ", "Dress"), (None, None, None, None)], "a string, b string, c string, d string")
    got = df.select(item_text([F.col("a"), F.col("b"), F.col("c"), F.col("d")])).collect()
    assert [r[0] for r in got] == ["short dress dress", ""]
    got = df.select(style_text(F.col("d"), F.col("b"))).collect()
    assert [r[0] for r in got] == ["Dress no description", "no name no description"]


def test_context_spellings(spark):
    from occasio.functions.keys import canonical_context, context_cluster, rental_context, short_context
    df = spark.createDataFrame([(3, "Work ")], "c int, o string")
    spellings = df.select(short_context(F.col("c"), F.col("o")), rental_context(F.col("c"), F.col("o"))).first()
    assert tuple(spellings) == ("C3_work", "cluster_3_rent_work")
    keys = spark.createDataFrame([(s,) for s in (*spellings, "cluster_3_work", "pear_work")], "k string")
    got = [tuple(r) for r in keys.select(canonical_context(F.col("k")), context_cluster(canonical_context(F.col("k")))).collect()]
    assert got == [("cluster_3_work", 3)] * 3 + [("pear_work", None)]
