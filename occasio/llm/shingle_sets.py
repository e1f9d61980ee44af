"""Documents that share most of their word shingles: MinHash bands, odd sketches and an exact check.

Bands of MinHash samples bring likely pairs together.  An odd sketch folds the
same samples into a bitmap that holds the parity of each position; how many
bits two sketches differ in tells how many samples do, precisely where texts
are very alike.  Pairs that pass are compared by their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from occasio.llm.common import lower_bytes, staged, table, word_chunks
from occasio.llm.components import connected_components

#: MinHash samples are grouped in bands; two sets of similarity s share none with probability (1 - s**5)**28,
#: which is below one in ten million for s = 0.85.
BANDS, SAMPLES_EACH = 28, 5
SAMPLES = BANDS * SAMPLES_EACH
SKETCH_LONGS = 16
SKETCH_BITS = 64 * SKETCH_LONGS

_RANDOM = np.random.default_rng(42)
FACTORS = _RANDOM.integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = _RANDOM.integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
WORD_HASHES = 200_000
#: Sets of a large group that are compared at once with as many others.
BLOCK_SETS = 500


class _WordHashes(dict):
    """Hashes of words, each computed when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxh64_intdigest(word)
        return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, hashes: _WordHashes, shingle_words: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    if len(hashes) > WORD_HASHES:
        hashes.clear()
    words = [np.fromiter(map(hashes.__getitem__, some), np.uint64, len(some)) for some in word_chunks(lower_bytes(text))]
    if not words:
        return np.zeros(0, np.uint64)
    words = np.concatenate(words)
    n = min(shingle_words, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total += words[i:i + len(total)] * MIX[i]
    return np.unique(_mixed(total))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the random orders among ``shingles``."""
    smallest = np.full(SAMPLES, ~np.uint64(0))
    for start in range(0, len(shingles), 1024):
        np.minimum(smallest, np.multiply.outer(FACTORS, shingles[start:start + 1024]).min(1), out=smallest)
    return smallest


def bands(samples: np.ndarray) -> np.ndarray:
    """A key for each band of each row of ``samples``; keys of different bands differ."""
    grouped = (samples * MIX).reshape(len(samples), BANDS, SAMPLES_EACH)
    return _mixed(grouped.sum(2, dtype=np.uint64) + MIX[:BANDS]).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """For each row, a bitmap of the positions that an odd number of its samples fall on."""
    places = _mixed(samples + MIX) % np.uint64(SKETCH_BITS)
    places = places.astype(np.int64) + SKETCH_BITS * np.arange(len(samples))[:, None]
    odd = np.bincount(places.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(samples), SKETCH_LONGS)


def most_odd_bits(percent: int, chance: float = 1e-9) -> int:
    """Bits that sketches of sets with at least this similarity differ in, but for a tiny ``chance``.

    Each differing sample changes two bits at most, and the number of them is binomial.
    """
    p, left = 1 - percent / 100, 1.0
    for differing in range(SAMPLES + 1):
        left -= math.comb(SAMPLES, differing) * p ** differing * (1 - p) ** (SAMPLES - differing)
        if left < chance:
            return 2 * differing
    return 2 * SAMPLES


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def set_sketches(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, ``content`` (a digest of the shingle set), ``sketch`` and ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            samples, sizes, digests = np.zeros((batch.num_rows, SAMPLES), np.uint64), [], []
            for i, text in enumerate(batch.column("text")):
                shingles = shingle_set(text.as_py(), hashes, shingle_words)
                samples[i] = minhashes(shingles)
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(odd_sketches(samples)),
                 _lists(bands(samples))], ["doc_id", "n_shingles", "content", "sketch", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, content binary, sketch array<long>, bands array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``set_id`` and ``shingles`` for each set in ``wanted``, which names a document and the content of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes, shingle_words) for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, sets)])
            shingles = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), shingles],
                                             ["content", "shingles"])

    ids = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").cast("long").eqNullSafe(F.col("wanted_id")), "left_semi")
    found = texts.select("text").mapInArrow(run, "content binary, shingles array<long>")
    return found.join(wanted.select("content", "set_id"), "content").dropDuplicates(["set_id"]).select("set_id", "shingles")


def _alike(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are alike enough; sizes and sketches rule out most others."""
    differing = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH_LONGS))

    def side(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    likely = staged(pairs.join(side(sets, "a", "n_shingles", "sketch"), "a").join(side(sets, "b", "n_shingles", "sketch"), "b").where(
        f"100 * least(n_shingles_a, n_shingles_b) >= {percent} * greatest(n_shingles_a, n_shingles_b)").where(
        f"{differing} <= {most_odd_bits(percent)}").select("a", "b", (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("n")), "likely")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return likely.join(side(full, "a", "shingles"), "a").join(side(full, "b", "shingles"), "b").where(
        100 * both >= percent * (F.col("n") - both)).select("a", "b")


def links_within(shingles: list[np.ndarray], far: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that it is connected with, by links that have a set of ``far`` at one end."""
    sizes = np.array([len(s) for s in shingles])
    _, element, times = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(times > 1) - 1
    owner, element = owner[times[element] > 1], common[element[times[element] > 1]]
    rows, both = np.flatnonzero(far), np.zeros((int(far.sum()), len(sizes)), np.float32)
    width = max(1, 4_000_000 // len(sizes))
    for start in range(0, int(common[-1]) + 1, width):
        has = np.zeros((len(sizes), width), np.float32)
        part = (element >= start) & (element < start + width)
        has[owner[part], element[part] - start] = 1
        both += has[rows] @ has.T
    linked = 100 * both >= percent * (sizes[rows][:, None] + sizes[None, :] - both)
    first, before = np.arange(len(sizes)), None
    while before is None or (first != before).any():
        before = first.copy()
        for row, others in zip(rows, linked):
            first[others] = first[row] = first[others].min(initial=first[row])
    return first


def _links_of_far(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each hub's group, if one of both isn't linked with the hub.

    ``members`` has ``hub``, ``set_id``, ``far`` and the group's size ``n``.
    Large groups are cut into blocks, and every two blocks meet in one task,
    which returns no more links than it has sets.
    """
    blocks = F.ceil(F.col("n") / BLOCK_SETS)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    dealt = members.select("hub", "set_id", "far", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).where(
        F.col("own") != F.col("other")).unionByName(members.where(blocks == 1).select("hub", "set_id", "far", F.lit(0).alias("own"), F.lit(0).alias("other")))
    dealt = dealt.select(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "set_id", "far")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                shingles = batch.column("shingles")
                ends, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
                for i, (block, set_id, far) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("block", "set_id", "far")))):
                    yield block, set_id, far, values[ends[i]:ends[i + 1]]

        for _, block in groupby(rows(), key=lambda row: row[0]):
            _, ids, far, sets = zip(*block)
            ids, far = np.array(ids), np.array(far)
            if far.any() and len(ids) > 1:
                first = ids[links_within(list(sets), far, percent)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[first != ids]), pa.array(first[first != ids])], ["a", "b"])

    return dealt.join(full, "set_id").select("block", "set_id", "far", "shingles").repartition("block").sortWithinPartitions(
        "block").mapInArrow(run, "a long, b long")


def set_components(docs: DataFrame, sets: DataFrame, percent: int = 85, shingle_words: int = 3) -> DataFrame:
    """``node`` and ``component`` of each set that is linked with another.

    Sets that share a band form a group, and its hub is the set that shares
    most bands with others: of a text and its edited copies, mostly the text.
    Every set is compared with its hubs.  Two sets of a group that are both
    linked with the hub are connected; all others are compared in blocks.
    """
    members = sets.select("set_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(members.join(shared, "band"), "band_members")
    degree = members.groupBy("set_id").agg(F.sum("n").alias("degree"))
    hubs = members.join(degree, "set_id").groupBy("band").agg(F.max_by("set_id", F.struct("degree", "set_id")).alias("b"))
    pairs = staged(members.join(hubs, "band").where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct(), "pairs")
    wanted = sets.select("set_id", "doc_id", "content").join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id", "left_semi")
    full = staged(full_sets(docs, staged(wanted, "wanted_sets"), shingle_words), "full_sets")
    links = staged(_alike(pairs, sets, full, percent), "links")

    near = pairs.join(links.withColumn("near", F.lit(True)), ["a", "b"], "left").select(
        F.col("a").alias("set_id"), F.col("b").alias("hub"), F.col("near").isNull().alias("far"))
    groups = near.groupBy("hub").agg(F.count("*").alias("n"), F.count_if("far").alias("n_far")).where("n > 1 and n_far > 0").select("hub", "n")
    others = staged(_links_of_far(staged(near.join(groups, "hub"), "group_members"), full, percent), "links_of_far")
    return connected_components(links.union(others))


def similar_documents(docs: DataFrame, percent: int = 85, shingle_words: int = 3) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns per row
    ``doc_id``, ``n_shingles``, ``component_id``, the smallest ``doc_id``
    linked with it directly or through others, and ``kept``, true where both
    are equal.  Null texts and those without words have no shingles and no
    links.  Repeated rows stay repeated.  A null ``doc_id`` is its group's id
    only if the group has no other.  Shingles are compared by 64-bit hashes.
    """
    rows = staged(set_sketches(docs, shingle_words), "set_sketches")
    # Equal sets stand together from here on; their number is given once and stored.
    distinct = rows.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    sets = staged(distinct.withColumn("set_id", F.monotonically_increasing_id()), "distinct_sets")
    components = set_components(docs, sets, percent, shingle_words).withColumnRenamed("node", "set_id")
    member = staged(sets.select("set_id", "content", "doc_id").join(components, "set_id", "left").select(
        "content", "doc_id", F.coalesce("component", "set_id").alias("component")), "set_members")
    first = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = staged(member.join(first, "component").select("content", "component_id"), "set_groups")
    component_id = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", "content").join(ids, "content", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their three-word shingles."""
    return similar_documents(table(spark, base_dir, "documents"), percent=85, shingle_words=3)
