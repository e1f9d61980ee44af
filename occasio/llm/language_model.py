"""Log probabilities of texts under a context-tree weighting model learned from a corpus.

Each byte is eight binary decisions, and each decision has a tree of contexts:
the bytes before it, from none to ``DEPTH``.  A context's counts give a
Krichevsky-Trofimov estimate; context-tree weighting mixes the estimates of all
depths by how well they explained the corpus.

Texts are dealt into blocks.  A block lists its distinct byte strings of length
``DEPTH + 1`` (grams) once, whatever their number; the corpus counts are summed
by gram, the trees are weighted, and each block gets back the code lengths of
its own grams only.  No task holds the whole model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from occasio.llm.common import lower_bytes, staged, table, word_chunks

#: Bytes of context.
DEPTH = 5
#: Bytes of text in a block, and those whose grams are sorted at once.
BLOCK_BYTES, BYTES_AT_ONCE = 48_000_000, 1_000_000
#: Words that a task remembers while it counts or scores a block.
CACHED_WORDS = 100_000
LOG_HALF = np.log(0.5)


def grams(text: bytes) -> np.ndarray:
    """One integer for each byte of ``text`` and one for its end.

    The last byte before comes first, then those further back, then the byte
    itself, so grams in ascending order have their contexts together at every
    depth.  Zero bytes stand for what is before the text, and for its end.
    """
    data = np.frombuffer(b"\0" * DEPTH + text + b"\0", np.uint8).astype(np.int64)
    n = len(text) + 1
    out = np.zeros(n, np.int64)
    for back in range(1, DEPTH + 1):
        out = out << 8 | data[DEPTH - back:DEPTH - back + n]
    return out << 8 | data[DEPTH:]


def word_key(word: bytes) -> int:
    """A negative number for a word, apart from all grams."""
    return (xxh64_intdigest(word) >> 1) - (1 << 63)


def _merged(keys: np.ndarray, counts: np.ndarray, new: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two ascending lists of distinct keys as one, with the counts of common keys added."""
    at = np.searchsorted(keys, new)
    common = keys[np.minimum(at, len(keys) - 1)] == new if len(keys) else np.zeros(len(new), bool)
    counts[at[common]] += more[common]
    at, new, more = at[~common], new[~common], more[~common]
    return np.insert(keys, at, new), np.insert(counts, at, more)


class BlockTerms:
    """The grams and words of a block, each with its count in training texts.

    Grams are sorted some texts at a time.  The sorted runs grow from the last
    to the first, each at least twice as long as the next, so a gram is merged
    a few times only.  Words are hashed into runs of their own kind of keys.
    """

    def __init__(self, block: int):
        self.block, self.bytes = block, 0
        self.waiting: list[np.ndarray] = []
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.words: Counter = Counter()

    def add(self, text: str | None, training: bool) -> None:
        data = lower_bytes(text)
        for words in word_chunks(data):
            if training:
                self.words.update(words)
            else:
                for word in set(words):
                    self.words.setdefault(word, 0)
            if len(self.words) > CACHED_WORDS:
                self._hash_words()
        for start in range(0, len(data) + 1, BYTES_AT_ONCE):
            self.waiting.append(_slice_grams(data, start) << 1 | training)
            self.bytes += len(self.waiting[-1])
            if self.bytes > BYTES_AT_ONCE:
                self._sort()

    def _sort(self) -> None:
        own = np.sort(np.concatenate([np.zeros(0, np.int64), *self.waiting]))
        self.waiting, self.bytes = [], 0
        starts = np.nonzero(np.diff(own >> 1, prepend=-1))[0]
        self._append(own[starts] >> 1, np.add.reduceat(own & 1, starts) if len(own) else own)

    def _hash_words(self) -> None:
        keys = np.fromiter(map(word_key, self.words), np.int64, len(self.words))
        counts = np.fromiter(self.words.values(), np.int64, len(keys))
        self.words = Counter()
        order = np.argsort(keys)
        self._append(keys[order], counts[order])

    def _append(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.runs.append((keys, counts))
        while len(self.runs) > 1 and len(self.runs[-2][0]) < 2 * len(self.runs[-1][0]):
            self._merge()

    def _merge(self) -> None:
        last = self.runs.pop()
        self.runs.append(_merged(*self.runs.pop(), *last))

    def rows(self) -> Iterator[pd.DataFrame]:
        self._sort()
        self._hash_words()
        while len(self.runs) > 1:
            self._merge()
        keys, counts = self.runs.pop()
        for start in range(0, len(keys), 1 << 18):
            part = slice(start, start + (1 << 18))
            yield pd.DataFrame({"block": self.block, "term": keys[part], "n": counts[part]})


def _slice_grams(data: bytes, start: int) -> np.ndarray:
    """Grams of ``BYTES_AT_ONCE`` bytes of a very long text from ``start``, the end included if it is reached."""
    before = data[max(0, start - DEPTH):start]
    piece = data[start:start + BYTES_AT_ONCE]
    own = grams(before + piece)[len(before):]
    return own if start + BYTES_AT_ONCE > len(data) else own[:-1]


def _block_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    terms = None
    for batch in batches:
        for block, text, training in zip(batch["block"], batch["text"], batch["training"]):
            if terms is None or terms.block != block:
                if terms:
                    yield from terms.rows()
                terms = BlockTerms(block)
            terms.add(text, bool(training))
    if terms:
        yield from terms.rows()
    del terms
    pa.default_memory_pool().release_unused()


def _estimates(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series from x + 8 on, brought back to x."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


def _runs(ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value starts, and the number of each element's value among the distinct ones."""
    new = np.diff(ascending, prepend=-1) != 0
    return np.nonzero(new)[0], np.cumsum(new) - 1


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts).astype(np.float64) if len(starts) else np.zeros(0)


class Level:
    """The binary decisions in all contexts of ``depth`` bytes that a set of grams has, with their counts."""

    def __init__(self, own: np.ndarray, counts: np.ndarray, depth: int):
        self.depth = depth
        symbols = self.symbols(own)
        order = np.argsort(symbols, kind="stable")
        symbols = symbols[order]
        self.row = np.empty(len(own), np.int64)
        starts, self.row[order] = _runs(symbols)
        keys, counts = symbols[starts], _sums(counts[order], starts)
        context, byte = keys >> 8, keys & 255
        self.decisions, self.of, self.bits, self.zeros, self.ones = [], [], [], [], []
        for bit in range(8):
            # A decision is known by its context and the bits before it, behind a leading one.
            # Keys in ascending order have their decisions in ascending order.
            decision = context << 8 | 1 << bit | byte >> (8 - bit)
            starts, of = _runs(decision)
            bits = byte >> (7 - bit) & 1
            ones, total = _sums(counts * bits, starts), _sums(counts, starts)
            for into, x in ((self.decisions, decision[starts]), (self.of, of), (self.bits, bits), (self.ones, ones), (self.zeros, total - ones)):
                into.append(x)
        self.estimates = [_estimates(z, o) for z, o in zip(self.zeros, self.ones)]
        self.weighted = self.estimates

    def symbols(self, own: np.ndarray) -> np.ndarray:
        """The byte of each gram behind the nearest ``depth`` bytes of its context."""
        return own >> 8 * (DEPTH + 1 - self.depth) << 8 | own & 255

    def weigh(self, longer: list[np.ndarray]) -> None:
        """Weigh this depth's estimates, one half, against the product of those of longer contexts."""
        self.weighted = [np.logaddexp(LOG_HALF + e, LOG_HALF + w) for e, w in zip(self.estimates, longer)]

    def summed(self, shorter: Level) -> list[np.ndarray]:
        """The weighted log probabilities, summed for each decision of the level one byte shorter."""
        return [np.bincount(np.searchsorted(of, (own >> 16 << 8) | own & 255), w, len(of))
                for own, of, w in zip(self.decisions, shorter.decisions, self.weighted)]

    def shares(self, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """For each gram: the probability of its bit by this depth alone, and this depth's share in the mixture."""
        of = self.of[bit][self.row]
        count = np.where(self.bits[bit][self.row] == 1, self.ones[bit][of], self.zeros[bit][of])
        share = np.exp(np.minimum(0, LOG_HALF + self.estimates[bit][of] - self.weighted[bit][of]))
        return (count + 0.5) / (self.ones[bit][of] + self.zeros[bit][of] + 1), share if self.depth < DEPTH else np.ones(len(of))


def _weighted_levels(own: np.ndarray, counts: np.ndarray, shallowest: int) -> list[Level]:
    """Levels from ``shallowest`` to ``DEPTH``, weighted from the deepest up."""
    levels = [Level(own, counts, depth) for depth in range(shallowest, DEPTH + 1)]
    for level, longer in zip(levels[-2::-1], levels[:0:-1]):
        level.weigh(longer.summed(level))
    return levels


def _mixture(levels: list[Level]) -> np.ndarray:
    """Log probability of each gram's byte: the product of its eight decisions, each mixed over all levels."""
    total = 0.0
    for bit in range(8):
        mixed, left = 0.0, 1.0
        for level in levels:
            p, share = level.shares(bit)
            mixed, left = mixed + left * share * p, left * (1 - share)
        total = total + np.log(mixed)
    return total


#: Contexts of so many bytes are held together in one group; shorter ones are few, and known to every group.
SPLIT = 2


def code_lengths(counted: DataFrame) -> DataFrame:
    """Natural log probability (``value``) of the byte of each gram in ``counted`` (``term``, ``n``).

    Grams with the same two bytes before them make one group.  Depths zero
    and one span groups: there are at most 65,536 pairs of a byte and the one
    before it, whose counts every task can hold, and whose weights need one
    sum per group from the levels below.
    """
    group = F.shiftright("term", 8 * (DEPTH + 1 - SPLIT)).alias("context")
    grouped = counted.select(group, "term", "n")

    pairs = counted.groupBy(F.shiftright("term", 8 * DEPTH).alias("before"), F.col("term").bitwiseAND(255).alias("byte")).agg(
        F.sum("n").alias("n")).toPandas()

    def below(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("term")
        level = _weighted_levels(frame["term"].to_numpy(), frame["n"].to_numpy(), SPLIT)[0]
        return pd.DataFrame({"decision": np.concatenate([(d >> 16 << 8) | d & 255 for d in level.decisions]),
                             "w": np.concatenate(level.weighted)})

    sums = grouped.groupBy("context").applyInPandas(below, "decision long, w double").groupBy("decision").agg(
        F.sum("w").alias("w")).toPandas().sort_values("decision")
    short = pairs["before"].to_numpy(np.int64) << 8 * DEPTH | pairs["byte"].to_numpy(np.int64)
    top = [Level(short, pairs["n"].to_numpy(np.int64), depth) for depth in range(SPLIT)]
    known, values = sums["decision"].to_numpy(np.int64), sums["w"].to_numpy()
    top[1].weigh([values[np.searchsorted(known, d)] for d in top[1].decisions])
    top[0].weigh(top[1].summed(top[0]))
    order = np.argsort(short)
    table_ = short[order], [[x[order] for x in level.shares(bit)] for level in top for bit in range(8)]

    def mix(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("term")
        own = frame["term"].to_numpy()
        levels = _weighted_levels(own, frame["n"].to_numpy(), SPLIT)
        keys, shares = table_
        row = np.searchsorted(keys, own >> 8 * DEPTH << 8 * DEPTH | own & 255)
        upper = [_Known([(p[row], s[row]) for p, s in shares[8 * i:8 * i + 8]]) for i in range(SPLIT)]
        return pd.DataFrame({"term": own, "value": _mixture([*upper, *levels])})

    return grouped.groupBy("context").applyInPandas(mix, "term long, value float")


class _Known:
    """A level whose shares were computed before."""

    def __init__(self, values: list[tuple[np.ndarray, np.ndarray]]):
        self.values = values

    def shares(self, bit: int) -> tuple[np.ndarray, np.ndarray]:
        return self.values[bit]


SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, n_bytes long"
SCORED_TYPES = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())


#: Texts, or parts of very long ones, whose grams are looked up together.
TEXTS_AT_ONCE = 1 << 15


def _gram_sums(texts: Iterator[bytes], keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, float]]:
    """The number of each text, or part of one, and the sum of its grams' values.

    Grams are sorted with the number of their part behind them: ascending
    keys are found several times faster than keys in the order of the text.
    """
    waiting: list[np.ndarray] = []
    owners: list[int] = []
    size = 0

    def found() -> Iterator[tuple[int, float]]:
        own = np.sort(np.concatenate(waiting))
        sums = np.bincount(own % TEXTS_AT_ONCE, values[np.searchsorted(keys, own // TEXTS_AT_ONCE)], len(owners))
        return zip(owners, sums.tolist())

    for number, data in enumerate(texts):
        for start in range(0, len(data) + 1, BYTES_AT_ONCE):
            waiting.append(_slice_grams(data, start) * TEXTS_AT_ONCE + len(owners))
            owners.append(number)
            size += len(waiting[-1])
            if size > BYTES_AT_ONCE or len(owners) == TEXTS_AT_ONCE:
                yield from found()
                waiting, owners, size = [], [], 0
    if owners:
        yield from found()


def _score_block(texts: pa.Table, terms: pa.Table) -> pa.Table:
    """Score the texts of a block with the values of the block's own terms."""
    keys = terms["term"].to_numpy()
    order = np.argsort(keys)
    keys, values = keys[order], terms["value"].to_numpy()[order]
    at = np.searchsorted(keys, 0)
    words, of_words, keys, values = keys[:at], values[:at], keys[at:], values[at:]
    del order, terms
    cache: dict[bytes, float] = {}
    rows = []
    for doc_id, text, training in zip(texts["doc_id"], texts["text"], texts["training"]):
        data, base, n, known = lower_bytes(text.as_py()), 0.0, 0, 0
        for part in word_chunks(data):
            if len(cache) > CACHED_WORDS:
                cache.clear()
            new = [w for w in set(part) if w not in cache]
            found = np.searchsorted(words, np.fromiter(map(word_key, new), np.int64, len(new)))
            cache.update(zip(new, of_words[found].tolist()))
            counts = np.fromiter(map(cache.__getitem__, part), np.float64, len(part))
            base, n, known = base + np.log10(counts + 1).sum(), n + len(part), known + int((counts > 0).sum())
        rows.append([doc_id.as_py(), not training.as_py(), n, known, float(base), 0.0, len(data)])
    for row, value in _gram_sums((lower_bytes(text.as_py()) for text in texts["text"]), keys, values):
        rows[row][5] += value / float(np.log(10))
    del keys, values, words, of_words
    pa.default_memory_pool().release_unused()
    return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 7, SCORED_TYPES)],
                                [c.split()[0] for c in SCORED.split(", ")])


def score_texts(docs: DataFrame, training: Column, block: Column | None = None) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) by a model of those where ``training`` is true.

    A-Z are lower-cased.  Returns one row a row of ``docs``: ``doc_id``,
    ``held_out``, ``n_tokens`` (words, and one end), ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (log10 probability
    by single words, one added to each count), ``score`` (log10 probability by
    the model, the end included) and ``bits_per_byte``.  Null texts are
    empty; an empty text is its end.  Without training texts all bytes are
    equally likely.  Repeated rows are scored, and counted, each time.

    ``block`` deals the rows into blocks; rows that are stored together
    should share one.  Without it, a hash of the id deals them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"),
                       *([block.alias("block")] if block is not None else []))
    if block is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)))
    own = staged(docs.select("block", "text", "training").mapInPandas(_block_terms, "block long, term long, n long"), "block_terms")
    counted = staged(own.groupBy("term").agg(F.sum("n").alias("n")), "term_counts")
    texts = docs.agg(F.count_if("training")).first()[0]
    seen = counted.where("term < 0 and n > 0").agg(F.sum("n"), F.count("*")).first()
    total, distinct = (seen[0] or 0) + texts, seen[1] + (texts > 0)
    values = staged(counted.where("term < 0").select("term", F.col("n").cast("float").alias("value")).union(
        code_lengths(counted.where("term >= 0"))), "term_values")
    delivered = own.select("block", "term").join(values, "term")
    scored = docs.groupBy("block").cogroup(delivered.groupBy("block")).applyInArrow(_score_block, SCORED)
    tokens = F.col("n_tokens") + 1
    return scored.select(
        "doc_id", "held_out", tokens.alias("n_tokens"), (F.col("n_known") + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(texts + 1)) - tokens * float(np.log10(total + distinct + 1))).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents; a seventh is held out and not learned from."""
    docs = table(spark, base_dir, "documents")
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    rows_a_block = max(1, int(BLOCK_BYTES * rows / max(size or 0, 1)))
    block = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / rows_a_block))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2, block)
