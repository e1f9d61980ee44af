"""Near-duplicate documents by 64-bit SimHash fingerprints and ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from occasio.llm.common import lower_bytes, staged, table, word_chunks
from occasio.llm.components import connected_components

HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint: a bit is set if over half of the shingle hashes have it set.

    Repeated shingles count each time.  A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    counts, total, tail = np.zeros(64, np.int64), 0, []
    for words in word_chunks(lower_bytes(text)):
        words = tail + words
        if len(words) < shingle_words:
            tail = words
            continue
        tail = words[len(words) - shingle_words + 1:]
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    if not total and tail:
        return xxh64_intdigest(b" ".join(tail), HASH_SEED)
    bits = np.packbits(2 * counts > total, bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.fromiter((simhash(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": values.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, fp long")


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` bits apart.

    ``distinct`` holds each fingerprint once in column ``fp``.  Every one
    emits all its variants within half the distance (rounded up); two that
    are close enough share a variant that lies within the rounded-down half
    of one of them.  At each variant the smallest such fingerprint is linked
    to all others, which connects the same sets as all pairs would.  A
    variant can collect no more rows than a ball has points, whatever the
    number of documents.  The distance of each colliding pair is verified.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = [(sum(1 << i for i in bits), size) for size in range(far + 1) for bits in combinations(range(64), size)]
    signed = [(m - (1 << 64) if m >> 63 else m, size) for m, size in masks]
    ball = F.expr("array(" + ",".join(f"named_struct('m', {_literal(m)}, 'd', {d})" for m, d in signed) + ")")
    variants = distinct.select("fp", F.explode(ball).alias("x")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("x.m")).alias("variant"), F.col("x.d").alias("d"))
    center = F.min(F.when(F.col("d") <= near, F.col("fp"))).over(Window.partitionBy("variant"))
    return (variants.select("fp", center.alias("center")).where("fp <> center")
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("center"))) <= max_bits)
            .select(F.col("fp").alias("a"), F.col("center").alias("b")))


def _literal(value: int) -> str:
    """A long literal; the smallest long has no plain spelling."""
    return "(-9223372036854775807L - 1L)" if value == -(1 << 63) else f"{value}L"


def _members(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once, with its smallest ``doc_id`` (``first_id``) and its ``component``."""
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    components = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    member = distinct.join(components, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    return staged(member, "members")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns per
    row ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group.  Null and empty texts have fingerprint
    0 and are linked like any other.  Repeated rows stay repeated.  A null
    ``doc_id`` is kept, and is the group's id only if the group has no other.
    Copies share one fingerprint and are linked once for all of them.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    member = _members(prints, max_bits)
    first = staged(member.groupBy("component").agg(F.min("first_id").alias("component_id")), "groups")
    ids = staged(member.join(first, "component").select("fp", "component_id"), "group_ids")
    return prints.join(ids, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def deduplicate(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, with all columns of ``docs``.

    The one with the smallest ``doc_id`` stays, and one without an id only if
    the group has no other.  Rows are told apart by a number of their own, so
    different texts may share an id or have none.
    """
    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))

    # Rows are stored once, with a number of their own; which of them stay is decided without their texts.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = staged(docs.select(row, F.col("doc_id").cast("long").alias("doc_id"), fingerprint("text").alias("fp"),
                              F.monotonically_increasing_id().alias("number")), "numbered_rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fp", "number")
    firsts = rows.groupBy("fp").agg(F.min(order).alias("first"))
    keep = firsts.join(_members(rows.select("doc_id", "fp"), max_bits), "fp").groupBy("component").agg(F.min("first").alias("first"))
    # One bit a row says whether it stays.  So short a list meets the texts where they are; they needn't be shuffled.
    bucket, place = F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number")
    kept = staged(keep.select("first.number").groupBy(bucket).agg(F.bitmap_construct_agg(place).alias("bits")), "kept")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.select("row", "number", bucket).join(kept, "bucket").where(F.getbit(byte, (place % 8).cast("int")) == 1).select("row.*")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
