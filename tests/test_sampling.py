"""Exact sizes and repeatability of keyed random draws."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from occasio.operators import sampling


def test_global_position_is_a_permutation(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    pos = sampling.global_position(df, F.rand(7), "k")
    got = sorted(r[0] for r in pos.select("position").collect())
    assert got == list(range(1000))


@pytest.mark.parametrize("n", [0, 1, 5, 55, 56, 1001])
def test_sample_exact_counts(spark, n):
    df = spark.range(n).select(F.col("id").cast("string").alias("k"))
    got = sampling.sample_exact(df, "k", 0.6, 42)
    keys = [r[0] for r in got.collect()]
    assert len(keys) == round(0.6 * n) and len(set(keys)) == len(keys)


def test_sample_repeatable_and_partition_free(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"))
    a = {r[0] for r in sampling.sample_exact(df, "k", 0.6, 42).collect()}
    b = {r[0] for r in sampling.sample_exact(df.repartition(7), "k", 0.6, 42).collect()}
    c = {r[0] for r in sampling.sample_exact(df, "k", 0.6, 43).collect()}
    assert a == b and a != c


def test_folds_partition_and_balance(spark):
    df = spark.range(1003).withColumnRenamed("id", "review_id")
    folds = [r[0] for r in sampling.assign_folds(df, "review_id", 5, 42).select("fold").collect()]
    sizes = Counter(folds)
    assert len(folds) == 1003 and set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_split_validation_exact(spark):
    df = spark.range(101).withColumnRenamed("id", "review_id")
    marked = sampling.split_validation(df, "review_id", 0.2, 42)
    assert marked.where("is_validation").count() == math.ceil(0.2 * 101)


def test_assign_items_uniform(spark):
    catalog = spark.createDataFrame([(f"p{i}", f"name{i}") for i in range(10)], "product_code string, prod_name string")
    rows = spark.range(20000).withColumnRenamed("id", "review_id")
    got = sampling.assign_items(rows, catalog, "review_id", 42, "item")
    counts = Counter(r[0] for r in got.select("product_code").collect())
    assert sum(counts.values()) == 20000 and set(counts) == {f"p{i}" for i in range(10)}
    sd = math.sqrt(20000 * 0.1 * 0.9)
    assert all(abs(c - 2000) <= 5 * sd for c in counts.values())
    names = {(r[0], r[1]) for r in got.select("product_code", "prod_name").distinct().collect()}
    assert all(n == "name" + c[1:] for c, n in names)


def test_assign_label_only_positive(spark):
    df = spark.createDataFrame([(i, "a", 0.5, "b", 0.0, "c", 0.2) for i in range(3000)],
                               "review_id long, rf11_top1 string, rf11_s1 double, rf11_top2 string, rf11_s2 double, rf11_top3 string, rf11_s3 double")
    got = Counter(r[0] for r in sampling.assign_label(df, "review_id", 42).select("rented_for").collect())
    assert set(got) == {"a", "c"}
    assert abs(got["a"] - 1500) < 5 * math.sqrt(3000 * 0.25)
