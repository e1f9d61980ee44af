"""Source divergences against a plain computation, on small made-up rows and odd ones."""

import re
from collections import Counter, defaultdict

import pytest

from occasio.llm import divergence
from occasio.llm.common import table

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_divergences(docs, min_docs, top_terms):
    """All rows of the result, from Python dictionaries and whole numbers."""
    found, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang, source].update(terms)
        found[lang].update(set(terms))
    rows = set()
    for lang in found.keys() | {lang for lang, _ in counts}:
        kept = [t for t, n in found[lang].items() if n >= min_docs]

        def shares(n):
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept}

        own = {s: shares(n) for (other, s), n in counts.items() if other == lang}
        whole = shares(sum((n for (other, _), n in counts.items() if other == lang), Counter()))
        for source, p in own.items():
            pairs = [(other, sum(abs(p[t] - q[t]) for t in kept)) for other, q in own.items() if other != source]
            terms = [(t, p[t] - whole[t]) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, items, limit in (("pair", pairs, len(pairs)), ("term", terms, top_terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                rows |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:limit])}
    return rows


def as_rows(df):
    rows = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("at_once", [5, 1_000_000])
def test_small_rows(spark, at_once, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS_AT_ONCE", at_once)
    docs = [("en", "a", "The cat, the CAT! Über-cat_1"), ("en", "b", "the dog the dog the"), ("en", "b", None), ("en", None, "the cat Éa éa"),
            ("en", "c", ""), ("de", "a", "die katze"), (None, None, "x x x"), (None, "a", "x y"), ("fr", "a", "un"), ("en", "a", "dog " * 70_000)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, term int")
    for min_docs, top in ((1, 50), (2, 2)):
        assert as_rows(divergence.source_divergences(df, min_docs, top)) == plain_divergences(docs, min_docs, top)
    assert divergence.source_divergences(df.limit(0)).count() == 0


def test_all_documents(spark, sf0001, odd_dir):
    for base in (sf0001, odd_dir):
        docs = [tuple(r) for r in table(spark, base, "documents").select("lang", "source", "text").collect()]
        assert as_rows(divergence.source_audit(spark, base)) == plain_divergences(docs, 30, 50)
