"""Toxicity scores for texts, learned from labelled documents and robust to disguised spelling.

Disguised words are restored first.  A noisy channel writes letters as look-alike
digits and symbols, repeats them or sets them apart; a character model of the
corpus says which reading is the likeliest.  Words and word beginnings that
labelled toxic documents use, and others don't, then give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from occasio.llm.common import staged, table

#: Letters that a digit or symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
DISGUISE = re.escape("".join(LOOKALIKES))

#: A word with a look-alike before or after a letter, or a letter three times in a row.
SUSPECT = re.compile(rf"(?=.*[^\W\d_])(?:.*[{DISGUISE}]|.*(.)\1\1)", re.S)
#: Separators that may stand within a word.
GAPS = " .*_-"
INNER_GAP = re.compile(r"[^\W_][.*_-]+[^\W_]")
#: Three or more single characters set apart by single separators.
SPACED = re.compile(rf"(?<![^\s])(?:[^\W_]|[{DISGUISE}])(?:([ .*_-])(?:[^\W_]|[{DISGUISE}]))(?:\1(?:[^\W_]|[{DISGUISE}]))+(?=[\s.,;:?!]|$)")
#: Punctuation around a word; look-alikes stay, as they may be its letters.
EDGES = re.compile(r"^[^\w@$!|+(€£]+|(?<![^\w@$!|+(€£])[^\w@$!|+(€£]+$")
#: Log probability that a look-alike at a word's edge is punctuation.
PUNCTUATION = {"!": -0.5, "(": -0.5, "|": -2.0, "@": -4.0, "$": -4.0, "+": -4.0, "€": -4.0, "£": -4.0}

#: Character classes of the model: 0 for a word's edge, 1-26 for a-z, 27 for other letters.
CLASSES = 28
PREFIXES = (4, 5, 6)
CACHED_WORDS = 300_000


def _letter_class(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 0 if char == " " else 27


def _class_table() -> np.ndarray:
    """Character class of each code point up to U+024F; later ones count as letters if they are in a word."""
    return np.array([_letter_class(c) if c.isalpha() else 0 for c in map(chr, range(0x250))], np.int32)


def character_counts_of(texts: Iterable[str]) -> np.ndarray:
    """How often each three character classes follow each other in ``texts``: 28 x 28 x 28 numbers."""
    classes, counts = _class_table(), np.zeros(CLASSES ** 3, np.int64)
    for text in texts:
        codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32)
        c = np.where(codes < len(classes), classes[np.minimum(codes, len(classes) - 1)], 27)
        counts += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES ** 3) if len(c) > 2 else 0
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three character classes follow each other in all texts: a table of 28 x 28 x 28."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = character_counts_of(text for batch in batches for text in batch["text"].dropna()).ravel()
        cells = np.nonzero(counts)[0]
        yield pd.DataFrame({"cell": cells, "n": counts[cells]})

    rows = docs.select("text").mapInPandas(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(CLASSES ** 3)
    for cell, n in rows:
        counts[cell] = n
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def character_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a character class after two others, smoothed by that after one."""
    after_one = counts.sum(0) + 0.1
    after_one /= after_one.sum(1, keepdims=True)
    smoothed = counts + 5 * after_one[None]
    return np.log(smoothed / smoothed.sum(2, keepdims=True))


def restore(word: str, model: np.ndarray, swap: float = -1.0, repeat: float = -1.0, gap: float = -3.0) -> str:
    """The likeliest plain spelling of a disguised word or phrase (Viterbi search of its character lattice).

    Three or more of one character may stand for one letter or two; each
    look-alike for itself or its letters, or at the edges for punctuation; each
    separator for nothing or for the end of a word.  ``swap`` is the log
    probability of writing a letter as a look-alike, ``repeat`` that of a
    letter too many, ``gap`` that of a separator within a word.
    """
    runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", word, re.S)]
    first = next((i for i, (c, _) in enumerate(runs) if c not in PUNCTUATION), len(runs))
    last = next((i for i in range(len(runs) - 1, -1, -1) if runs[i][0] not in PUNCTUATION), -1)
    # Each state has its score and the way to it: the last piece of text and the way before.
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for i, (char, length) in enumerate(runs):
        letters = ([(char, 0.0)] if char.isalpha() else []) + [(c, swap) for c in LOOKALIKES.get(char, "")]
        pieces = [(letter * n, cost * length + repeat * (length - n))
                  for letter, cost in letters for n in ((length,) if length < 3 else (1, 2))]
        if char in GAPS:
            pieces = [("", gap), (" ", 0.0)]
        elif not pieces or char in PUNCTUATION and not first <= i <= last:
            pieces.append(("", PUNCTUATION.get(char, 0.0)))
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for piece, cost in pieces:
            classes = [_letter_class(c) for c in piece]
            for (p, q), (score, way) in best.items():
                x = score + cost
                for k in classes:
                    x += model[p, q, k]
                    p, q = q, k
                if (p, q) not in step or step[p, q][0] < x:
                    step[p, q] = (x, (piece, way) if piece else way)
        best = step
    way = max(((score + model[a, b, 0], way) for (a, b), (score, way) in best.items()), key=lambda x: x[0])[1]
    out = []
    while way:
        out.append(way[0])
        way = way[1]
    return "".join(reversed(out))


@dataclass
class ToxicityModel:
    """A character model and the probability that a word or word beginning marks a toxic text."""

    letters: np.ndarray
    evidence: dict[str, float] = field(default_factory=dict)
    unmarked: float = 0.01
    words: dict[str, str] = field(default_factory=dict, repr=False)
    known: dict[str, float] = field(default_factory=dict, repr=False)
    gaps: dict[tuple[str, str], bool] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}, "known": {}, "gaps": {}}

    def plain(self, word: str) -> str:
        """A word without punctuation at its ends, restored if it looks disguised; it may turn out to be several."""
        if word.isalpha() and not SUSPECT.match(word):
            return word
        found = self.words.get(word)
        if found is None:
            found = EDGES.sub("", word)
            if SUSPECT.match(found) or INNER_GAP.search(found) or " " in found:
                found = restore(found, self.letters)
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            self.words[word] = found
        return found

    def parted(self, left: str, right: str) -> bool:
        """Whether two written words are likelier one, by the last two characters of one and the first two of the other."""
        found = self.gaps.get((left, right))
        if found is None:
            plain = [LOOKALIKES.get(c, c)[0] for c in left + right]
            found = all(c.isalpha() for c in plain) and all(any(c.isalpha() for c in side) for side in (left, right))
            if found:
                classes = [_letter_class(c) for c in plain]
                a, b = [0, 0, *classes[:len(left)]][-2:]
                after = [*classes[len(left):], *[0] * (2 - len(right))]

                def score(letters: list[int]) -> float:
                    p, q, x = a, b, 0.0
                    for k in letters:
                        x += self.letters[p, q, k]
                        p, q = q, k
                    return x

                found = score(after) - 3 > score([0, *after])
            if len(self.gaps) >= CACHED_WORDS:
                self.gaps.clear()
            self.gaps[left, right] = found
        return found

    def split(self, text: str, inside: bool = False) -> list[str]:
        """Lower-cased words, and after them those that were written in parts.

        Single characters set apart are read as words.  As their borders are
        uncertain, ``inside`` adds all their stretches of 5 to 12 letters.
        """
        more: list[str] = []

        def joined(m: re.Match) -> str:
            if not any(c.isalpha() for c in m[0]):
                return m[0]
            found = restore(m[0], self.letters, gap=0.0)
            letters = found.replace(" ", "")
            more.append(letters)
            if inside:
                more.extend(letters[i:i + n] for n in range(5, 13) for i in range(len(letters) - n + 1))
            return found

        words = SPACED.sub(joined, text.lower()).split()
        known, parted, start = self.gaps, self.parted, -1
        for i, (a, b) in enumerate(zip(words, words[1:])):
            key = a[-2:], b[:2]
            found = known.get(key)
            if parted(*key) if found is None else found:
                start = i if start < 0 else start
            elif start >= 0:
                more.append(" ".join(words[start:i + 1]))
                start = -1
        if start >= 0:
            more.append(" ".join(words[start:]))
        return words + more

    def mark(self, word: str) -> float:
        """Probability that a text with this word is toxic, by the word's strongest feature; 0 if it has none."""
        found = self.known.get(word)
        if found is None:
            found = max((self.evidence.get(f, 0.0) for f in features(self.plain(word))), default=0.0)
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def score(self, text: str | None) -> float:
        clean = 1 - self.unmarked
        for p in map(self.mark, set(self.split(text or "", inside=True))):
            if p:
                clean *= 1 - p
        return 1 - clean


def features(words: str) -> list[str]:
    """Each word itself, and its beginnings with a trailing ``*``."""
    return [f for word in words.split() if len(word) > 2 for f in (word, *(word[:n] + "*" for n in PREFIXES if len(word) > n))]


def _surprise(toxic: float, clean: float, share: float) -> float:
    """Bound on minus the log probability that a neutral feature is found so often in toxic texts."""
    n = toxic + clean
    p = toxic / n
    return n * ((p * math.log(p / share) if p else 0) + ((1 - p) * math.log((1 - p) / (1 - share)) if p < 1 else 0))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 40_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` and the rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The character model counts all texts.  Words are learned from about
    ``sample_rows`` labelled rows, chosen by a hash of their id, or from all
    if there are fewer.  A word counts for no more toxic texts than there are
    different words before it, so many copies of a text weigh like one.  Rows without an id
    or a label are left out.  Without toxic rows every text scores alike.
    """
    model = ToxicityModel(character_model(character_counts(docs)))
    usable = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < math.ceil(min(1.0, sample_rows / total) * (1 << 20)))
    # The sample's size is bounded by sample_rows, so every task can hold its ids.
    ids = chosen.select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("label_id")).select(
        "text", "toxic"), "labelled_texts")
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return model

    def in_toxic(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text in batch["text"].dropna():
                words = [model.plain(w) for w in model.split(text)]
                found.update((f, before) for before, w in zip(["", *words], words) for f in features(w))
            yield pd.DataFrame(sorted(found), columns=["feature", "before"])

    support = (sample.where("toxic = 1").select("text").mapInPandas(in_toxic, "feature string, before string").distinct()
               .groupBy("feature").agg(F.count("*").alias("n")).where("n >= 5"))
    candidates = {r.feature: r.n for r in support.collect()}

    def in_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                found = {f for w in set(model.split(text or "")) for f in features(model.plain(w)) if f in candidates}
                counts.update((f, label) for f in found)
        yield pd.DataFrame([(f, label, n) for (f, label), n in counts.items()], columns=["feature", "toxic", "n"])

    texts = defaultdict(int, {(r.feature, r.toxic): r.n for r in sample.mapInPandas(
        in_texts, "feature string, toxic int, n long").groupBy("feature", "toxic").agg(F.sum("n").alias("n")).collect()})
    share, least = toxic / (toxic + clean), math.log(len(candidates) + 1) + 4
    for feature, contexts in candidates.items():
        n, against = min(contexts, texts[feature, 1]), texts[feature, 0]
        p = n / (n + against + 1)
        if n >= 0.9 * (n + against) and share < 1 and _surprise(n, against, share) >= least:
            model.evidence[feature] = p

    def unmarked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[model.score(t) < 0.5 for t in batch["text"]]][["toxic"]]

    rest = dict(sample.mapInPandas(unmarked, "toxic int").groupBy("toxic").count().collect())
    model.unmarked = min(0.4, (rest.get(1, 0) + 0.1) / (rest.get(1, 0) + rest.get(0, 0) + 1))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text, null and empty ones included; higher is likelier toxic."""

    @pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return run(text)


def reject_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    return docs.where(toxicity(F.col("text"), train(docs, labels)) < limit)


def training_labels(labels: DataFrame, folds: int = 5) -> DataFrame:
    """All labels but those of the held-out fold, in which the id's CRC-32 is divisible by ``folds``."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % folds != 0)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents; a fifth of the labels is held out to measure the scores by."""
    docs = table(spark, base_dir, "documents")
    model = train(docs, training_labels(table(spark, base_dir, "labels")))
    scored = docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
