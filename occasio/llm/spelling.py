"""Spelling variants: words of a corpus that differ by one letter, grouped under their commonest form.

The vocabulary is accepted by a minimal automaton.  Composed with a transducer
that makes one edit, and with the automaton again, it accepts just the pairs
of words that are one edit apart.  Words that agree outside a short window
reach the same state before it, so each such state is searched by itself.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occasio.llm.common import staged, word_chunks

#: For Latin-1 bytes: A-Z become a-z, other letters and U+00C0-U+00FF stay, the rest become blanks.
LETTER_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))

#: A task hands over its counts when it holds so many words.
WORDS_AT_ONCE = 100_000
#: Windows are at most so long.  Groups with more rows than this are split into windows of one letter.
WINDOW, GROUP_ROWS = 16, 50_000
#: An automaton starts anew beyond this number of states, or of pairs of states that were compared.
STATES_AT_ONCE = 20_000


def letter_runs(text: str | None) -> Iterator[list[bytes]]:
    """Lists of the text's words in Latin-1: runs of A-Z, a-z and U+00C0-U+00FF, with A-Z lower-cased."""
    return word_chunks((text or "").encode("latin-1", "replace").translate(LETTER_BYTES))


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences in the texts of ``docs``."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()),
                                           pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for words in letter_runs(text.as_py()):
                    counts.update(words)
                if len(counts) > WORDS_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """Minimal acyclic automata that share their states, and the pairs of texts one edit apart from each state."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.both: dict[tuple[int, int], list[str]] = {}
        self.near: dict[int, set[tuple[str, str]]] = {}

    def _number(self, final: bool, moves: list[tuple[str, int]]) -> int:
        """The one state with these moves, so equal ends of texts are stored once."""
        key = final, tuple(moves)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append((final, dict(moves)))
        return self.numbers[key]

    def add(self, texts: Iterable[str]) -> int:
        """The initial state of the automaton that accepts just ``texts``, which are sorted."""
        open_states: list[list] = [[False, []]]
        last = ""
        for text in [*texts, None]:
            same = 0 if text is None else next((i for i, (a, b) in enumerate(zip(text, last)) if a != b), min(len(text), len(last)))
            while len(open_states) > same + 1:
                number = self._number(*open_states.pop())
                open_states[-1][1].append((last[len(open_states) - 1], number))
            if text is not None:
                open_states += [[False, []] for _ in text[same:]]
                open_states[-1][0] = True
                last = text
        return self._number(*open_states[0])

    def shared(self, a: int, b: int) -> list[str]:
        """The texts that lead from both states to an end: after the edit, both words go on alike."""
        key = min(a, b), max(a, b)
        if key not in self.both:
            (final_a, moves_a), (final_b, moves_b) = self.states[a], self.states[b]
            found = [""] if final_a and final_b else []
            for letter in moves_a.keys() & moves_b.keys():
                found += [letter + rest for rest in self.shared(moves_a[letter], moves_b[letter])]
            self.both[key] = found
        return self.both[key]

    def pairs(self, state: int) -> set[tuple[str, str]]:
        """All pairs of texts from ``state`` that are one edit apart, each in one order.

        Before the edit both words are in the same state.  The edit replaces a
        letter, or leaves one out of the second word.
        """
        if state not in self.near:
            moves = self.states[state][1]
            found = {(a + rest, b + rest) for (a, to_a), (b, to_b) in combinations(moves.items(), 2) for rest in self.shared(to_a, to_b)}
            for letter, to in moves.items():
                found.update((letter + rest, rest) for rest in self.shared(to, state))
                found.update((letter + a, letter + b) for a, b in self.pairs(to))
            self.near[state] = found
        return self.near[state]


def _windows(words: DataFrame, min_length: int) -> DataFrame:
    """Each word with a part of it left open: ``group`` (all but the window), ``inner`` (what the window holds).

    Of two words one edit apart, let the shorter have ``m`` letters.  Cutting
    m letters into windows, the edit lies in one of them, and outside of it
    both words agree, counted from the start and from the end.
    """
    sized = words.select("word", "n", F.length("word").alias("size"), F.explode(F.expr("array(length(word) - 1, length(word))")).alias("m")).where(
        F.col("m") >= min_length)
    cut = sized.withColumn("cuts", F.greatest(F.lit(2), F.ceil(F.col("m") / WINDOW))).withColumn("i", F.explode(F.expr("sequence(0, cuts - 1)")))
    return _grouped(cut.select("word", "n", "size", "m", F.expr("i * m div cuts").alias("start"), F.expr("(i + 1) * m div cuts").alias("end")))


def _grouped(windows: DataFrame) -> DataFrame:
    return windows.select("*", F.expr("xxhash64(m, start, end, left(word, start), right(word, m - end))").alias("group"),
                          F.expr("substring(word, start + 1, size - m + end - start)").alias("inner"))


def near_words(words: DataFrame, min_length: int = 6) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` (``word``, ``n``) that are one edit apart, in both orders."""
    windows = staged(_windows(words, min_length), "windows")
    hot = windows.groupBy("group").count().where(F.col("count") > GROUP_ROWS).select("group")
    split = windows.join(hot, "group", "left_semi").select("word", "n", "size", "m", F.explode(F.expr("sequence(start, end - 1)")).alias("start"))
    windows = windows.join(hot, "group", "left_anti").unionByName(_grouped(split.withColumn("end", F.col("start") + 1)).select(windows.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor = Acceptor()
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("group", "inner", "word", "n"))))
        for _, group in groupby(rows, key=lambda row: row[0]):
            inner = defaultdict(list)
            for _, text, word, n in group:
                inner[text].append((word, n))
            if len(inner) < 2:
                continue
            if max(len(acceptor.states), len(acceptor.both)) > STATES_AT_ONCE:
                acceptor = Acceptor()
            found = [(a, b) for one, other in acceptor.pairs(acceptor.add(inner)) for a in inner[one] for b in inner[other]]
            found += [(b, a) for a, b in found]
            yield pa.RecordBatch.from_arrays([pa.array([a[0] for a, _ in found], pa.string()), pa.array([b[0] for _, b in found], pa.string()),
                                              pa.array([b[1] for _, b in found], pa.int64())], ["word", "near", "near_n"])

    # The order of the rows is that of their code points, as the automaton needs it.
    ordered = windows.select("group", "inner", "word", "n").repartition("group").sortWithinPartitions("group", "inner")
    found = ordered.mapInArrow(run, "word string, near string, near_n long").distinct()
    return found.where(F.levenshtein("word", "near", 1) == 1)  # Groups are told apart by a hash, so words outside the window are checked.


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words in the texts of ``docs`` under the form that their writers most likely meant.

    Words are runs of Latin letters up to U+00FF, with A-Z lower-cased; those
    with at least ``min_length`` letters and ``min_count`` occurrences count.
    Two are near if one letter is inserted, left out or replaced.  Returns for
    each word:

    * ``form``: its commonest near word (ties: the first in code-point order),
      if that is at least ``ratio`` times as common, else null
    * ``root``: the last word that forms lead to, itself without a form
    * ``n``, ``n_near``, ``form_n``: occurrences, near words, the form's occurrences

    Only ``text`` is read; nulls have no words, repeated rows count each time.
    """
    words = staged(word_counts(docs, min_length, min_count), "words")
    near = near_words(words, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    known = F.col("best.near_n") >= ratio * F.col("n")
    forms = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("best.near")).alias("form"),
        F.when(known, F.col("best.near_n")).alias("form_n")), "forms")
    # Each form is ratio times as common, so ways are short; every step doubles how far they are followed.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = staged(roots, "roots")
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.where("next is not null").isEmpty():
            break
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
