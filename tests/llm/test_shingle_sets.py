"""Groups of similar documents against a comparison of all pairs, on made-up texts and the small tables."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from occasio.llm import shingle_sets
from occasio.llm.common import table


def plain_groups(docs, percent=85):
    """(doc_id, set size, smallest linked doc_id) of each row, by comparing all pairs."""
    sets = []
    for _, text in docs:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in combinations(range(len(docs)), 2):
        small, large = sorted((len(sets[i]), len(sets[j])))
        if small and 100 * small >= percent * large and root(i) != root(j):
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (small + large - both):
                group[root(i)] = root(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            lowest[root(i)] = min(doc_id, lowest.get(root(i), doc_id))
    return sorted(((d, len(s), lowest.get(root(i))) for i, ((d, _), s) in enumerate(zip(docs, sets))), key=str)


def groups(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=str)


@pytest.mark.parametrize("block", [20, 500])
def test_made_up_texts(spark, block, monkeypatch):
    monkeypatch.setattr(shingle_sets, "BLOCK_SETS", block)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [None, "", " \t", "One", "one ", "one two", "One two", "one two three", "a b c", "a b c"]
    for _ in range(150):  # Near copies, many of them just above or below the limit.
        copy = base.copy()
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(copy))
    chain = [rng.choice(words) for _ in range(60)]
    texts += [" ".join(chain[i:i + 40]) for i in range(0, 20, 2)]
    docs = [*((i * 7 % 1009, t) for i, t in enumerate(texts)), (None, "one"), (None, "alone here now"), (3, "x y z"), (3, "x y z"), (3, "other words here")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, bands string")
    assert groups(shingle_sets.similar_documents(df)) == plain_groups(docs)
    assert shingle_sets.similar_documents(df.limit(0)).count() == 0


def test_all_documents(spark, sf0001, odd_dir):
    for base in (sf0001, odd_dir):
        docs = [tuple(r) for r in table(spark, base, "documents").select("doc_id", "text").collect()]
        assert groups(shingle_sets.similar_document_groups(spark, base)) == plain_groups(docs)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    limit = shingle_sets.most_odd_bits(85)
    for size, shared, passes in ((1000, 930, True), (1000, 500, False), (50, 48, True)):
        for _ in range(20):
            common = rng.integers(0, 1 << 63, shared, np.uint64)
            sets = [np.unique(np.r_[common, rng.integers(0, 1 << 63, size - shared, np.uint64)]) for _ in range(2)]
            a, b = shingle_sets.odd_sketches(np.array([shingle_sets.minhashes(s) for s in sets]))
            assert (sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= limit) == passes
