"""Document fingerprints from mid-frequency terms (I-Match with randomised lexicons)."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh32_intdigest, xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from occasio.llm.common import lower_bytes, staged, table, word_chunks

#: Randomised lexicon subsets of each density, and terms a subset should find in a text.
SUBSETS, TERMS_EACH = 24, 1.5
#: A task hands over its counts when it holds so many terms.
TERMS_AT_ONCE = 1_000_000


def terms(text: str | None) -> set[bytes]:
    found: set[bytes] = set()
    for words in word_chunks(lower_bytes(text)):
        found.update(words)
    return found


def lexicon(docs: DataFrame, lowest_idf: float = 1.5, highest_idf: float = 7.0) -> np.ndarray:
    """Sorted hashes of the terms whose inverse document frequency is within the band.

    Frequencies count all documents.  A term in the band is in at least
    exp(-highest_idf) of the documents, so there are at most exp(highest_idf)
    times as many as a mean document has terms: the lexicon's size doesn't
    grow with the table, and every task can hold it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(terms(text))
                if len(counts) > TERMS_AT_ONCE:
                    yield _hashed(counts)
                    counts = Counter()
        yield _hashed(counts)

    total = max(1, docs.count())
    low, high = total * math.exp(-highest_idf), total * math.exp(-lowest_idf)
    found = (docs.select("text").mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= max(2.0, low)) & (F.col("n") <= high)).select("term").toPandas())
    return np.sort(found["term"].to_numpy(np.int64))


def _hashed(counts: Counter) -> pd.DataFrame:
    hashes = np.fromiter(map(xxh64_intdigest, counts), np.uint64, len(counts))
    return pd.DataFrame({"term": hashes.view(np.int64), "n": np.fromiter(counts.values(), np.int64, len(counts))})


def _mixed(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """An independent hash of each term for each seed."""
    x = hashes.view(np.uint64)[None, :] ^ seeds[:, None]
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def fingerprint(text: str | None, band: np.ndarray) -> str:
    """The text's fingerprint: ``level:hashes`` for two neighbouring densities of lexicon subsets.

    The text's distinct terms in the band are sorted.  Each randomised subset
    of the lexicon keeps a share of 2**-level of the terms, and the hash of
    those it finds is four hex digits; ``----`` where it finds none.  The
    level follows from the number of terms, so that a subset finds about one
    or two.  A text without terms in the band uses all its terms.
    """
    own = np.sort(np.fromiter(map(xxh64_intdigest, terms(text)), np.uint64).view(np.int64))
    if len(band):
        at = np.minimum(np.searchsorted(band, own), len(band) - 1)
        inside = own[band[at] == own]
        own = inside if len(inside) else own
    level = max(0, round(math.log2(max(1, len(own)) / TERMS_EACH)))
    mixed = _mixed(own, np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
    parts = []
    for density in (level, level + 1):
        chosen = mixed < np.uint64((1 << 64) - 1 >> density) if density else np.ones(mixed.shape, bool)
        hashes = [f"{xxh32_intdigest(own[c].tobytes(), i) & 0xFFFF:04x}" if c.any() else "----" for i, c in enumerate(chosen)]
        parts.append(f"{density:02d}:" + "".join(hashes))
    return "/".join(parts)


def likeness(a: str, b: str) -> float:
    """Share of subsets with equal hashes, among those that found a term in either text.

    Compared at the highest density that both fingerprints have; 0 if they
    share none, which means that one text has several times the other's terms.
    """
    first, second = (dict(part.split(":") for part in x.split("/")) for x in (a, b))
    common = sorted(first.keys() & second.keys())
    if a == b:
        return 1.0
    if not common:
        return 0.0
    x, y = first[common[0]], second[common[0]]
    pairs = [(x[i:i + 4], y[i:i + 4]) for i in range(0, len(x), 4)]
    seen = [p == q for p, q in pairs if p != "----" or q != "----"]
    return sum(seen) / len(seen) if seen else 0.0


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, edge string")


def packed(text: Column) -> Column:
    """Compressed texts, null as empty; a shuffle moves about half as much."""

    @pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        pack = ZstdCompressor(level=3).compress
        return texts.map(lambda t: pack((t or "").encode("utf-8", "replace")))

    return run(text)


def _compared(doc_id: int, text: str, own: str, following: str, other: str, band: np.ndarray) -> tuple:
    changed = edited(text, following)
    print_ = own if changed == text else fingerprint(changed, band)
    return (doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(), own, print_,
            likeness(own, print_), likeness(own, other), None)


def compare_with_next(docs: DataFrame, band: np.ndarray) -> DataFrame:
    """Fingerprint each document, an edited version of it and the next document, and compare them.

    The next document follows by ``doc_id``; after the last comes the first.
    Repeated ids follow each other in a fixed order of their texts, null ids come
    first, and null texts are empty.  A single document follows itself.

    Documents are sorted in ranges of ids.  Each task compares its rows, and
    hands over its first and last text, which meet in one small second step.
    """
    columns = [c.split()[0] for c in RESULT.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, unpack = None, ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch["doc_id"], batch["data"]):
                text = unpack(bytes(data)).decode()
                now = (None if pd.isna(doc_id) else int(doc_id), text, fingerprint(text, band))
                if last is None:
                    rows.append((now[0], None, None, text, None, None, None, "first"))
                else:
                    rows.append(_compared(*last, text, now[2], band))
                last = now
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "n_chars": "Int64"})
        if last:
            yield pd.DataFrame([(last[0], None, None, last[1], None, None, None, "last")], columns=columns).astype(
                {"doc_id": "Int64", "n_chars": "Int64"})

    def join_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_compared(None if pd.isna(i) else int(i), text, fingerprint(text, band), other, fingerprint(other, band), band)
                    for i, text, other in zip(batch["doc_id"], batch["text"], batch["following"])]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "n_chars": "Int64"})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), packed(F.col("text")).alias("data"))
    done = staged(ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "data").mapInPandas(run, RESULT)
                  .withColumn("task", F.spark_partition_id()), "compared")
    # Two rows a task: the first text of a task follows the last of the one before.
    order = Window.orderBy("task", "edge")
    edges = done.where("edge is not null").select("doc_id", F.col("fingerprint").alias("text"), "edge", "task")
    following = F.coalesce(F.lead("text").over(order), F.first("text").over(order))
    pairs = edges.withColumn("following", following).where("edge = 'last'").select("doc_id", "text", "following")
    return done.where("edge is null").drop("edge", "task").union(pairs.mapInPandas(join_edges, RESULT).drop("edge"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how close they stay to an edited version and to the next document."""
    docs = table(spark, base_dir, "documents")
    return compare_with_next(docs, lexicon(docs))
