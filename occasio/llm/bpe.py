"""Byte-level BPE encoding and decoding with a published vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from occasio.llm.common import columns, table

#: How byte-level vocabularies cut a text into pieces; no token spans two.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose class doesn't depend on the Unicode version; texts with others are cut by the library's own splitter.
SETTLED = (r"\u0000-\u052F\u2010-\u2027\u2030-\u205E\u20A0-\u20BF\u2190-\u23FF\u2500-\u27BF\u3000-\u3029"
           r"\u3041-\u3096\u30A0-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3\U0001F300-\U0001F64F")
UNSETTLED = regex.compile(f"[^{SETTLED}]")

#: Encoded pieces kept in a worker's memory, and characters of new text looked at together.
CACHED_PIECES, TEXT_AT_ONCE = 250_000, 1_000_000


class Vocabulary:
    """Token ids, merge ranks and token bytes of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ids = spec["model"]["vocab"]
        self.size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            self.bytes[i] = bytes(byte_of[c] for c in token)
        self.byte_ids = [ids[c] for _, c in sorted((b, c) for c, b in byte_of.items())]
        #: pair of ids -> (rank, merged id); a pair is one integer
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[ids[left] * self.size + ids[right]] = (rank, ids[left + right])
        self.pairs = [pair for pair in self.merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.special.items():
            self.bytes[i] = content.encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.pieces: dict[str, bytes] = {}


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def merge_pieces(pieces: list[str], vocab: Vocabulary) -> list[bytes]:
    """Token ids of each piece, as little-endian unsigned 32-bit integers.

    All pieces are merged together.  An index maps each adjacent pair of
    tokens to all positions where it occurs; a heap holds the ranks of pairs
    that occur.  The lowest rank is applied at all its positions, from left
    to right, and the pairs around each merge are entered in the index.  A
    merge only makes pairs of higher rank, so ranks are met in ascending order.
    """
    size, merges, pairs, byte_ids = vocab.size, vocab.merges, vocab.pairs, vocab.byte_ids
    tokens: list[int] = []
    ends = []
    for piece in pieces:
        tokens.append(-1)
        tokens.extend([byte_ids[b] for b in piece.encode()])
        ends.append(len(tokens))
    tokens.append(-1)
    after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))

    where: dict[int, list[int]] = {}  # rank -> positions of its pair
    codes = np.array(tokens, np.int64)
    inside = np.nonzero((codes[:-1] >= 0) & (codes[1:] >= 0))[0]
    keys = codes[inside] * size + codes[inside + 1]
    order = np.argsort(keys, kind="stable")
    keys, inside = keys[order], inside[order]
    starts = np.nonzero(np.diff(keys, prepend=-1))[0].tolist()
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        found = merges.get(int(keys[start]))
        if found:
            where[found[0]] = inside[start:end].tolist()
    active = sorted(where)

    while active:
        rank = heappop(active)
        left, right = divmod(pairs[rank], size)
        merged = merges[pairs[rank]][1]
        positions = where.pop(rank)
        positions.sort()
        for i in positions:
            j = after[i]
            if tokens[i] != left or tokens[j] != right:
                continue  # an earlier merge took one of the two
            tokens[i], tokens[j] = merged, -2
            k = after[i] = after[j]
            before[k] = i
            h = before[i]
            if tokens[k] >= 0:
                found = merges.get(merged * size + tokens[k])
                if found:
                    if found[0] in where:
                        where[found[0]].append(i)
                    else:
                        where[found[0]] = [i]
                        heappush(active, found[0])
            if tokens[h] >= 0:
                found = merges.get(tokens[h] * size + merged)
                if found:
                    if found[0] in where:
                        where[found[0]].append(h)
                    else:
                        where[found[0]] = [h]
                        heappush(active, found[0])

    codes = np.array(tokens, np.int64)
    kept = np.concatenate([[0], np.cumsum(codes >= 0)])
    packed = codes[codes >= 0].astype("<u4").tobytes()
    out, start = [], 1
    for end in ends:
        out.append(packed[4 * kept[start]:4 * kept[end]])
        start = end + 1
    return out


def cut(text: str) -> list[str]:
    """The pieces of a text without special tokens."""
    if not text.isascii() and UNSETTLED.search(text):
        splitter = ByteLevel(add_prefix_space=False)
        return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]
    return PIECE.findall(text)


def encode_texts(texts: Iterable[str | None], vocab: Vocabulary) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
    cache, parts = vocab.pieces, []
    for text in texts:
        segments = vocab.special_pattern.split(text or "") if vocab.special_pattern else [text or ""]
        pieces: list[str] = []
        for i, segment in enumerate(segments):
            if i % 2:
                cache.setdefault(segment, int(vocab.special[segment]).to_bytes(4, "little"))
                pieces.append(segment)
            else:
                pieces += cut(segment)
        parts.append(pieces)
    new = list(set().union(*parts).difference(cache))
    if len(cache) + len(new) > CACHED_PIECES:
        cache.clear()
        cache.update((s, int(i).to_bytes(4, "little")) for s, i in vocab.special.items())
        new = list(set().union(*parts).difference(cache))
    cache.update(zip(new, merge_pieces(new, vocab)))
    return [b"".join(map(cache.__getitem__, pieces)) for pieces in parts]


def encode(docs: DataFrame, vocabulary_file: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode the whole ``text`` of every row.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` (binary: little-endian
    unsigned 32-bit integers), and the columns named in ``keep``.  Null and empty texts have no tokens.  A
    special token's own string in a text becomes that token.  Rows stay in
    their partitions; nothing is shuffled.  ``vocabulary_file`` must be
    readable on every executor.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(vocabulary_file)
        for batch in batches:
            length = batch["text"].str.len().fillna(0).cumsum()
            for _, part in batch.groupby((length // TEXT_AT_ONCE).astype("int64"), sort=False):
                ids = encode_texts(part["text"], vocab)
                yield part.drop(columns="text").assign(n_tokens=[len(x) // 4 for x in ids], ids=ids)

    kept = docs.select("doc_id", *keep)
    return docs.select("doc_id", *keep, "text").mapInPandas(run, f"{columns(kept)}, n_tokens long, ids binary")


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """The text of each row's ``ids``, special tokens included, beside the other columns.

    Bytes that aren't valid UTF-8 become replacement characters.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = vocabulary(vocabulary_file).bytes.__getitem__
        for batch in batches:
            yield batch.assign(text=[b"".join(map(token, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                                     for ids in batch["ids"]])

    return encoded.mapInPandas(run, f"{columns(encoded)}, text string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return encoding_digests(table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoding_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of the token ids and of the text they decode to."""
    return decode(encode(docs, vocabulary_file), vocabulary_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
