"""Documents: language model, near-duplicates, tokens, fingerprints and toxicity on small made-up rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from occasio.llm import bpe, components, fingerprints, language_model, near_duplicates, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the quick brown fox jumps over a lazy dog while seven old wizards quietly drink warm tea".split()


def words(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, repeated and very long texts; clashing and null columns."""
    rows = [(1, words(60, 1)), (2, None), (3, ""), (4, " \t\n"), (5, words(60, 1)), (6, "one"), (6, "one"), (7, words(30_000, 2)),
            (8, "Straße Ünï \U0001F600   x"), (None, "no id")]
    return spark.createDataFrame([(i, t, None, None, None, i, "x") for i, t in rows],
                                 DOCS + ", fingerprint long, component string").repartition(3)


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1040)] + [(5, None)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if b is not None:
            parent[max(find(a), find(b))] = min(find(a), find(b))
    linked = {x for a, b in edges if b is not None and a != b for x in (a, b)}
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((x, find(x)) for x in linked)


def test_components_of_nothing(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_connect_what_is_close_enough(spark, bits):
    rng = random.Random(bits)
    base = [rng.getrandbits(64) for _ in range(12)]
    prints = {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (1 << 64) - 1 for b in base for _ in range(12)}
    prints |= {0, 1 << 63, (1 << 64) - 1}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), bits)
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    group = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
                    group[a] = group[b] = min(group[a], group[b])
        if all(got.get(p, p) == group[p] for p in signed):
            break
    assert {p: got.get(p, p) for p in signed} == group


def test_simhash_counts_every_shingle():
    text = "A b c d A b c " + "x\x0by " * 50_000
    w = text.lower().encode().split()
    hashes = [xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(len(w) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.simhash(text) == want
    assert near_duplicates.simhash(" Two words ") == xxh64_intdigest(b"two words", 42)
    assert near_duplicates.simhash(None) == near_duplicates.simhash("\t") == 0


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    got = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(odd_docs).collect()}
    assert {(5, 1), (3, 2), (4, 2), (6, 6), (7, 7), (None, None)} <= got
    kept = near_duplicates.deduplicate(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 6, 7, 8]
    assert near_duplicates.deduplicate(odd_docs.limit(0)).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, odd_docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    more = ["a<|endoftext|>b", "aaaa aaaaaaa", "it's we'll  12\n\n x", "՘x \U000323b0 \x1c\x85", "x" * 3000]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "i long, t string"))
    rows = bpe.decode(bpe.encode(docs, path), path).join(docs.withColumnRenamed("text", "own").distinct(), "doc_id").collect()
    assert len(rows) >= 12
    for r in rows:
        ids = library.encode(r.own or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids) and r.text == (r.own or "")


def test_language_model_mixes_and_counts(spark):
    docs = spark.createDataFrame([(i, words(80, i)) for i in range(40)] + [(40, None), (41, ""), (41, "")], "doc_id long, text string")
    training = F.col("doc_id") % 4 != 0
    rows = language_model.score_texts(docs, training).collect()
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if i % 4 for w in t)
    ends = sum(r.doc_id % 4 != 0 for r in docs.collect())
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    assert len(rows) == 43
    for r in rows:
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in texts[r.doc_id]) + math.log10((ends + 1) / (total + distinct + 1))
        assert r.base_score == pytest.approx(base) and r.train_tokens == total and r.n_tokens == len(texts[r.doc_id]) + 1
        assert r.held_out == (r.doc_id % 4 == 0) and -1e6 < r.score < 0
    assert max(r.bits_per_byte for r in rows if r.held_out and r.n_tokens > 1) < 1.5


def test_language_model_matches_a_direct_computation(spark):
    """Against context-tree weighting written out for single decisions."""
    corpus = ["abab", "abba", "b"]
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.lit(True)).collect()}
    depth, counts = language_model.DEPTH, Counter()
    for text in corpus:
        data = bytes(depth) + text.encode() + b"\0"
        for i in range(depth, len(data)):
            for d in range(depth + 1):
                for bit in range(8):
                    node = 1 << bit | data[i] >> 8 - bit
                    counts[data[i - d:i], node, data[i] >> 7 - bit & 1] += 1

    def estimate(context, node):
        a, b = counts[context, node, 0], counts[context, node, 1]
        return math.exp(math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1)) / math.pi

    def weighted(context, node):
        if len(context) == depth:
            return estimate(context, node)
        longer = {c for c, n, _ in counts if len(c) == len(context) + 1 and c[1:] == context and n == node}
        return (estimate(context, node) + math.prod(weighted(c, node) for c in longer)) / 2

    for i, text in enumerate(corpus):
        data, total = bytes(depth) + text.encode() + b"\0", 0.0
        for at in range(depth, len(data)):
            for bit in range(8):
                node, value, p, left = 1 << bit | data[at] >> 8 - bit, data[at] >> 7 - bit & 1, 0.0, 1.0
                for d in range(depth + 1):
                    context = data[at - d:at]
                    n = counts[context, node, 0] + counts[context, node, 1]
                    share = 1.0 if d == depth else estimate(context, node) / 2 / weighted(context, node)
                    p, left = p + left * share * (counts[context, node, value] + .5) / (n + 1), left * (1 - share)
                total += math.log10(p)
        assert got[i] == pytest.approx(total, rel=1e-6)


def test_language_model_of_odd_rows(spark, odd_docs):
    assert language_model.score_texts(odd_docs, F.col("doc_id") > 3).count() == 10
    assert language_model.score_texts(odd_docs.limit(0), F.lit(True)).count() == 0


def test_very_long_texts_are_read_in_pieces(monkeypatch):
    text = words(500, 3).encode()
    whole = language_model.grams(text)
    monkeypatch.setattr(language_model, "BYTES_AT_ONCE", 100)
    pieces = [language_model._slice_grams(text, i) for i in range(0, len(text) + 1, 100)]
    assert np.array_equal(np.concatenate(pieces), whole)


def test_grams_are_counted_and_looked_up_in_parts(monkeypatch):
    monkeypatch.setattr(language_model, "BYTES_AT_ONCE", 100)
    monkeypatch.setattr(language_model, "TEXTS_AT_ONCE", 8)
    texts = ["", *(words(n, n) for n in range(1, 60)), words(300, 5), words(9, 9)]
    block, expected = language_model.BlockTerms(1), Counter()
    for i, text in enumerate(texts):
        block.add(text, i % 3 == 0)
        for gram in language_model.grams(text.encode()).tolist():
            expected[gram] += i % 3 == 0
    rows = [(r.term, r.n) for part in block.rows() for r in part.itertuples() if r.term >= 0]
    assert rows == sorted(expected.items())
    keys = np.array(sorted(expected))
    values = np.sqrt(keys.astype(float))
    sums = Counter()
    for i, value in language_model._gram_sums((t.encode() for t in texts), keys, values):
        sums[i] += value
    for i, text in enumerate(texts):
        assert sums[i] == pytest.approx(np.sqrt(language_model.grams(text.encode()).astype(float)).sum())


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = [" ".join(f"w{random.Random(i * 1000 + j).randrange(400)}" for j in range(150)) for i in range(60)]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    band = fingerprints.lexicon(docs, 0.1)
    rows = sorted(fingerprints.compare_with_next(docs, band).collect())
    assert [r.doc_id for r in rows] == [3 * i for i in range(60)]
    for i, r in enumerate(rows):
        changed = fingerprints.edited(texts[i], texts[(i + 1) % 60])
        assert r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest() and r.n_chars == len(texts[i])
        assert r.fingerprint == fingerprints.fingerprint(texts[i], band)
    assert np.mean([r.near_edited > r.near_next for r in rows]) > 0.9


def test_fingerprints_of_odd_rows(spark, odd_docs):
    rows = fingerprints.compare_with_next(odd_docs, fingerprints.lexicon(odd_docs)).collect()
    assert len(rows) == 10 and len({r.fingerprint for r in rows if r.doc_id in (1, 5)}) == 1
    assert fingerprints.compare_with_next(odd_docs.limit(0), np.array([], np.int64)).count() == 0
    alone = fingerprints.compare_with_next(odd_docs.where("doc_id = 1"), np.array([], np.int64)).first()
    assert alone.near_next == 1.0


def test_toxicity_learns_and_reads_disguises(spark, odd_docs):
    # Made-up insults stand for real ones.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text = words(40, i).split()
        if i % 5 == 0:
            text.insert(rng.randrange(40), "blorgface")
            text.insert(rng.randrange(40), "snorkwit")
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").where("doc_id < 500")
    # Columns of the documents that are named like labels don't matter.
    model = toxicity.train(docs.withColumns({"toxic": F.lit(1), "label_id": F.lit(1)}), labels)
    predicted = docs.where("doc_id >= 500").select((toxicity.toxicity(F.col("text"), model) >= 0.5).cast("int") == F.col("toxic"))
    assert all(r[0] for r in predicted.collect())
    for text in ("you bl0rgf4ce", "$norkwit!", "snooooorkwit", "s n o r k w i t", "(s-n-o-r-k-w-i-t)".strip("()")):
        assert model.score(text) >= 0.5, text
    # However long a word is, however it is parted, and whatever it ends in.
    for text in ("s" + "n" * 90 + "orkwit", "f o x b l o r g f a c e", "snor kwit", "blorg-face", "snorkwi+", "5norkw!+", "blorgfac€"):
        assert model.score(text) >= 0.5, text
    assert max(map(model.score, (None, "", "a quick brown fox", "7 dogs & 3 wizards"))) < 0.5
    kept = toxicity.reject_toxic(odd_docs, labels.limit(0))
    assert kept.count() == 10 and kept.columns == odd_docs.columns


def test_restored_spelling_ends_in_letters_or_punctuation():
    counts = toxicity.character_counts_of(["you are an idiot and a dumbass", "the cat is fat"] * 50)
    model = toxicity.ToxicityModel(toxicity.character_model(counts))
    assert [model.plain(w) for w in ("dumba$$", "idi0+", "cat!", "(cat", "i" * 60 + "diot")] == ["dumbass", "idiot", "cat", "cat", "idiot"]
    assert toxicity.restore("y o u a r e a n i d i o t", model.letters, gap=0.0) == "you are an idiot"
    assert "id iot" in model.split("an id iot") and model.plain("id iot") == "idiot"


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (words(60, seed) for seed in (11, 12, 13))
    rows = [(1, a), (1, b), (2, a), (None, a), (None, b), (None, c), (None, c.upper()), (None, c)]
    kept = near_duplicates.deduplicate(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == sorted([(1, a), (1, b), (0, c)])
