"""How far the sources of each language differ in their terms.

Every task folds whole documents into stripes: for each term of a language, the
number of documents that have it and its occurrences by source.  Stripes are
merged by term, and each merged stripe gives its part of all divergences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occasio.llm.common import staged, table, word_chunks

#: Maps A-Z to a-z and every other ASCII byte but a-z to a blank; bytes of other characters stay.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b > 0x7F else 0x20 for b in range(256))

#: Occurrences that a task holds before it sums them, and sums that it holds before it hands them on.
OCCURRENCES_AT_ONCE, CELLS_AT_ONCE = 2_000_000, 1_000_000

#: Shares are whole billionths, so sums of their differences are exact.
SCALE = 1_000_000_000

STRIPES = "lang string, term string, n_docs long, by_source array<struct<source: string, n: long>>"


class _Numbers(dict):
    """Numbers its keys from a counter that several such tables share."""

    def __init__(self, counter: Iterator[int]):
        self.counter = counter

    def __missing__(self, key) -> int:
        number = self[key] = next(self.counter)
        return number


def _summed(keys: list[np.ndarray], *values: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, with the sums of their values."""
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return key[starts], *(np.add.reduceat(np.concatenate(v)[order], starts) if len(key) else np.zeros(0, np.int64) for v in values)


class _Stripes:
    """Hash stripes of the documents seen so far, as flat arrays keyed by term and source number."""

    def __init__(self):
        self.counter = count()
        self.terms: dict[str, _Numbers] = {}
        self.groups = _Numbers(count())
        self.cells = [np.zeros(0, np.int64)] * 3
        self.pending: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting, self.docs = 0, []

    def add(self, lang: str, source: str, text: str | None) -> None:
        numbers = self.terms.setdefault(lang, _Numbers(self.counter))
        doc = len(self.docs) << 32
        for words in word_chunks((text or "").encode("utf-8", "replace").translate(TERM_BYTES)):
            self.pending.append((np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) + doc, np.ones(len(words), np.int64)))
            self.waiting += len(words)
            if self.waiting > OCCURRENCES_AT_ONCE:
                self._sum_pending()
        self.docs.append(self.groups[source])
        if self.waiting > OCCURRENCES_AT_ONCE // 2:
            self.fold()

    def _sum_pending(self) -> None:
        self.pending = [_summed(*map(list, zip(*self.pending)))] if self.pending else []
        self.waiting = sum(len(keys) for keys, _ in self.pending)

    def fold(self) -> None:
        """Add the whole documents that wait to the stripes."""
        self._sum_pending()
        for keys, n in self.pending:
            groups = np.array(self.docs, np.int64)[keys >> 32]
            key = (keys & 0xFFFFFFFF) << 32 | groups
            old, old_n, old_docs = self.cells
            self.cells = list(_summed([old, key], [old_n, n], [old_docs, np.ones(len(key), np.int64)]))
        self.pending, self.waiting, self.docs = [], 0, []

    def batch(self) -> pa.RecordBatch:
        """All stripes, one row for each language and term."""
        self.fold()
        keys, n, docs = self.cells
        numbers = keys >> 32
        starts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]]) if len(keys) else np.zeros(0, np.int64)
        names, langs = np.empty((2, next(self.counter)), object)
        for lang, terms in self.terms.items():
            own = np.fromiter(terms.values(), np.int64, len(terms))
            names[own], langs[own] = list(terms), lang
        sources = pa.array(list(self.groups), pa.string()).take(pa.array(keys & 0xFFFFFFFF))
        cells = pa.StructArray.from_arrays([sources, pa.array(n)], ["source", "n"])
        by_source = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(keys)], pa.int32()), cells)
        return pa.RecordBatch.from_arrays(
            [pa.array(langs[numbers[starts]], pa.string()), pa.array(names[numbers[starts]], pa.binary()).cast(pa.string()),
             pa.array(np.add.reduceat(docs, starts) if len(keys) else docs), by_source], ["lang", "term", "n_docs", "by_source"])


def stripes(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``n_docs`` and ``by_source``: each task's stripes, so a term may have several rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Stripes()
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
                held.add(*row)
                if len(held.cells[0]) > CELLS_AT_ONCE:
                    yield held.batch()
                    held = _Stripes()
        yield held.batch()

    return docs.select(_filled("lang"), _filled("source"), "text").mapInArrow(run, STRIPES)


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def merged_stripes(docs: DataFrame, min_docs: int) -> DataFrame:
    """One stripe for each term that at least ``min_docs`` documents of its language have.

    A source's counts are summed before a stripe is put together, so no row
    holds more than one entry for each source.
    """
    cells = stripes(docs).repartition("lang", "term").select(
        "lang", "term", "n_docs", F.posexplode("by_source").alias("i", "cell")).groupBy("lang", "term", "cell.source").agg(
        F.sum(F.when(F.col("i") == 0, F.col("n_docs")).otherwise(0)).alias("n_docs"), F.sum("cell.n").alias("n"))
    return cells.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("by_source")).where(
        F.col("n_docs") >= min_docs).select("lang", "term", "by_source")


def _share(n: str, total: str) -> Column:
    """A term's smoothed share in whole billionths, exact for any count; ``n_terms`` is in scope."""
    return F.expr(f"1 + ({SCALE} * (cast({n} as decimal(20, 0)) + 5)) div (cast({total} as decimal(20, 0)) + 5 * cast(n_terms as decimal(15, 0)))")


def _differences(shares: DataFrame, unseen: dict[str, np.ndarray]) -> DataFrame:
    """Sums of ``|p - q|`` over all terms, for each two sources (``i``, ``j``) of a language.

    ``shares`` has a row for each term, with the numbers of the sources that
    have it and their shares; ``unseen`` holds the share of an absent term for
    each source.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(p), len(p)), np.int64) for lang, p in unseen.items()}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            cells = batch.column("cells")
            starts = cells.offsets.to_numpy()
            numbers, values = (cells.values.field(i).to_numpy() for i in (0, 1))
            for lang, total in sums.items():
                rows = np.flatnonzero(langs == lang)
                at_once = max(1, 1_000_000 // max(1, len(total)))
                for part in np.split(rows, range(at_once, len(rows), at_once)):
                    p = np.tile(unseen[lang], (len(part), 1))
                    for row, k in zip(p, part):
                        own = slice(starts[k], starts[k + 1])
                        row[numbers[own]] = values[own]
                    for i, sums_of_i in enumerate(total):
                        sums_of_i += np.abs(p - p[:, i:i + 1]).sum(0)
        for lang, total in sums.items():
            i, j = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(i), pa.string()), pa.array(i), pa.array(j), pa.array(total[i, j])],
                                             ["lang", "i", "j", "value"])

    return shares.select("lang", "cells").mapInArrow(run, "lang string, i long, j long, value long").groupBy("lang", "i", "j").agg(
        F.sum("value").alias("value"))


def source_divergences(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the terms of each source with those of its language's other sources and of the whole language.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty, other
    columns are ignored, repeated rows count each time.  Terms are runs of
    letters and non-ASCII characters, with A-Z lower-cased; a language keeps
    those in at least ``min_docs`` of its documents.  A term's share is
    ``1 + floor(10**9 * (n + 5) / (N + 5 * terms))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair``: each other source, by the sum of all terms' differences in
    share (0 without terms).  Part ``term``: the ``top_terms`` terms whose
    share exceeds the language's by most.  Ties go by item.  No documents give
    no rows.

    The result has a row for each pair of sources, so the list of sources is
    small beside the documents; it is all that reaches the driver.
    """
    kept = staged(merged_stripes(docs, min_docs), "stripes")
    cells = kept.select("lang", "term", F.explode("by_source").alias("cell")).select("lang", "term", "cell.*")
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    n_terms = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = docs.select(_filled("lang"), _filled("source")).distinct().join(sizes, ["lang", "source"], "left").join(n_terms, "lang", "left").fillna(
        0, ["total", "n_terms"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    lang_total = F.sum("total").over(Window.partitionBy("lang"))
    groups = staged(groups.select("*", number.cast("int").alias("number"), lang_total.alias("lang_total")), "sources")

    seen = staged(cells.join(groups, ["lang", "source"]).select("lang", "term", "source", "number", "n", "lang_total", "n_terms",
                                                                _share("n", "total").alias("p")), "shares")
    unseen: dict[str, np.ndarray] = {}
    for row in groups.where("n_terms > 0").select("lang", _share("0", "total").alias("p")).orderBy("lang", "number").collect():
        unseen.setdefault(row.lang, []).append(row.p)
    by_term = seen.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p")).alias("cells"), F.sum("n").alias("n"),
                                               F.first("lang_total").alias("lang_total"), F.first("n_terms").alias("n_terms"))
    by_term = staged(by_term.select("lang", "term", "cells", _share("n", "lang_total").alias("q")), "shares_by_term")

    sums = _differences(by_term, {lang: np.array(p, np.int64) for lang, p in unseen.items()})
    one = groups.select("lang", "source", F.col("number").alias("i"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("j"))
    pairs = one.join(other, "lang").where("i <> j").join(sums, ["lang", "i", "j"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    terms = seen.join(by_term.select("lang", "term", "q"), ["lang", "term"]).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int").alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergences between the sources of all documents, for each language."""
    return source_divergences(table(spark, base_dir, "documents"), min_docs=30, top_terms=50)
