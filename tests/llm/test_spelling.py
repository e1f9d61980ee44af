"""Spelling variants against a comparison of all pairs of words, on made-up texts."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from occasio.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(texts, min_length=6, min_count=5, ratio=5):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


@pytest.mark.parametrize("group_rows", [3, 50_000])
def test_made_up_words(spark, group_rows, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(spelling, "STATES_AT_ONCE", 500)
    rng = random.Random(5)
    long = "".join(rng.choice("abé") for _ in range(70))
    words = ["letters", "lettters", "leters", "better", "betters", "Étoile", "étoiles", "aaaaaa", "aaaaaaa", "aaaaaaaa", long, long[:40] + long[41:],
             long[:-1], "x" + long, "short", *("".join(p) for p in product("ab", repeat=7))]
    texts = [None, "", "é", "tab\tle 123-456"]
    for word in words:
        texts.append((word + rng.choice([" ", "-", "1", "日"])) * rng.choice([1, 5, 6, 30, 160, 900]))
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = [tuple(r) for r in spelling.spelling_variants(df).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(texts)
    assert any(r[1] and r[1] != r[2] for r in got)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_automaton_shares_ends():
    acceptor = spelling.Acceptor()
    acceptor.add(["bake", "cake", "lake", "make"])
    assert len(acceptor.states) == 5
    assert len(acceptor.pairs(acceptor.add(["", "a", "ab", "b"]))) == 5
