"""Nearest dresses and linked centroids against plain computations."""

import numpy as np
import pytest

from occasio.operators import embeddings
from occasio.sources.tables import read_table


def test_nearest_items_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = {f"p{i:03}": rng.integers(-2, 3, 6).astype(float).tolist() for i in range(90)} | {"zero": [0.0] * 6}
    centroids = {f"c{i}": rng.normal(size=6).tolist() for i in range(7)} | {"none": [0.0] * 6}

    def cosine(a, b):
        norm = np.linalg.norm(a) * np.linalg.norm(b)
        return round(float(np.dot(a, b) / norm), 9) if norm else 0.0

    want = {(c, i + 1, p) for c, a in centroids.items() if any(a) for i, p in enumerate(
        sorted(vectors, key=lambda p: (-cosine(a, vectors[p]), p))[:5])}
    tables = (spark.createDataFrame(list(centroids.items()), "context string, centroid array<double>"),
              spark.createDataFrame(list(vectors.items()), "product_code string, embedding array<float>"))
    for blocks in ((4096, 1024), (20, 3)):
        got = embeddings.nearest_items(*tables, 5, *blocks).collect()
        assert {(r.context, r.rank, r.product_code) for r in got} == want
    assert embeddings.nearest_items(tables[0], tables[1].limit(3), 5).count() == 21
    assert embeddings.nearest_items(tables[0], tables[1].limit(0)).count() == 0
