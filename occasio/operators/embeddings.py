"""Style vectors, context centroids and cosine style scores.

The default vectors are learned from the catalog's own texts, so products are
near each other when their words occur in the same company.  A caller may pass
a pretrained sentence encoder instead; it runs in Arrow batches through
``predict_batch_udf`` and only on the catalog's distinct products.  Signed
feature hashing is there for texts that have no corpus to learn from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occasio.functions.text import tokens
from occasio.operators.catalog import tfidf
from occasio.operators.ranking import broadcast_if_small, top_k

EMBED_DIM = 128
HASH_SEED = 42

# Term weights of the texts that one task handles while vectors are learned.
WEIGHTS_PER_BLOCK = 500_000

# Centroids are attached per context; up to this many (about 16 MB of vectors)
# are broadcast, more are joined with a shuffle.
BROADCAST_CONTEXTS = 10_000


def hashed_vectors(df: DataFrame, text_col: str, out: str = "embedding", dim: int = EMBED_DIM,
                   key: str = "product_code") -> DataFrame:
    """Signed feature-hashing vectors of ``text_col`` per ``key``, L2-normalised (zero for empty text).

    Tokens are exploded and summed per (key, slot) in a compiled grouped
    aggregation; only the final per-key assembly of ``dim`` slots is an array
    function.  ``key`` must be unique in ``df``.
    """
    toks = df.select(key, F.explode_outer(tokens(F.lower(F.col(text_col)))).alias("_t"))
    h = F.xxhash64(F.col("_t"), F.lit(HASH_SEED))
    sign = F.when(F.shiftright(h, 32).bitwiseAND(F.lit(1)) == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    slots = (toks.where(F.col("_t").isNotNull())
             .select(key, F.pmod(h, F.lit(dim)).cast("int").alias("_slot"), sign.alias("_sign"))
             .groupBy(key, "_slot").agg(F.sum("_sign").alias("_v")))
    per_key = slots.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_slot", "_v"))).alias("_m"),
                                     F.sqrt(F.sum(F.col("_v") * F.col("_v"))).alias("_n"))
    keys = df.select(key)
    joined = keys.join(per_key, key, "left")
    zero = F.array_repeat(F.lit(0.0), dim).cast("array<float>")
    vec = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                      lambda d: F.coalesce(F.col("_m")[d], F.lit(0.0)) / F.col("_n"))
    return joined.select(key, F.when(F.col("_n") > 0, vec.cast("array<float>")).otherwise(zero).alias(out))


def _turned(vectors: DataFrame, key: str, width: int, strongest: int | None = None) -> DataFrame:
    """The rows of ``vector`` on new axes: an orthonormal basis of the columns, or their ``strongest`` directions unscaled.

    Tasks add up their products of columns with columns; the sum has ``width`` rows, whatever the size of the table.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                block = np.stack(batch["vector"].to_numpy())
                total += block.T @ block
        yield pd.DataFrame({"i": range(width), "products": list(total)})

    sums = vectors.select("vector").mapInPandas(products, "i int, products array<double>").select(
        "i", F.posexplode("products").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    gram = np.zeros((width, width))
    gram[sums["i"], sums["j"]] = sums["x"]
    values, axes = np.linalg.eigh(gram)
    if strongest:
        turn = axes[:, ::-1][:, :strongest]
    else:  # directions that the table doesn't have become zero
        usable = values > 1e-10 * max(values[-1], 1e-300)
        turn = axes * np.where(usable, 1 / np.sqrt(np.where(usable, values, 1)), 0)

    def turned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({key: batch[key], "vector": list(np.stack(batch["vector"].to_numpy()) @ turn)})

    return vectors.select(key, "vector").mapInPandas(turned, f"{key} string, vector array<double>")


def learned_vectors(df: DataFrame, text_col: str, out: str = "embedding", dim: int = EMBED_DIM,
                    key: str = "product_code", rounds: int = 3) -> DataFrame:
    """Vectors from a low-rank factorisation of the texts' term weights, L2-normalised (zero for texts without terms).

    Texts are projected on the ``dim`` strongest directions of their TF-IDF
    matrix.  Words that occur with the same other words lie close there, so
    texts can be alike without sharing a word.  ``key`` must be unique.

    The directions come from subspace iteration: vectors of terms and of texts
    are in turn the weighted sums of each other.  Texts are dealt into blocks.
    A task gets one block with the vectors of the terms in it, and passes on one
    sum for each of them, so no task holds the vocabulary and nothing is broadcast.
    A few spare directions on the way make few ``rounds`` enough.
    """
    width = dim + 8
    weights = tfidf(df.select(F.col(key).cast("string").alias("doc_id"), F.col(text_col).alias("text")), ngram_sizes=(1,)).checkpoint()
    blocks = max(1, -(-weights.count() // WEIGHTS_PER_BLOCK))
    weights = weights.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    needed = weights.select(F.col("block").alias("needed_in"), F.col("term").alias("term")).distinct().checkpoint()

    def summed(terms: DataFrame, to: str) -> DataFrame:
        def sums(found: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
            terms = terms.sort_values("term")
            text, names = pd.factorize(found["doc_id"])
            term = pd.Index(terms["term"]).get_indexer(found["term"])
            # In the order of the terms, so that equal texts get equal sums.
            order = np.lexsort((term, text))
            text, term, weight = text[order], term[order], found["weight"].to_numpy()[order]
            vectors = [np.bincount(text, weight * x[term], len(names)) for x in np.stack(terms["vector"].to_numpy()).T]
            if to == "term":
                names, vectors = terms["term"], [np.bincount(term, weight * x[text], len(terms)) for x in vectors]
            return pd.DataFrame({to: names, "vector": list(np.stack(vectors, axis=1))})

        return weights.groupBy("block").cogroup(needed.join(terms.hint("merge"), "term").groupBy("needed_in")).applyInPandas(
            sums, f"{to} string, vector array<double>")

    sign = lambda d: F.when(F.xxhash64("term", d).bitwiseAND(1) == 1, 1.0).otherwise(-1.0)
    terms = needed.select("term").distinct().select("term", F.transform(F.sequence(F.lit(0), F.lit(width - 1)), sign).alias("vector"))
    for _ in range(rounds):
        totals = summed(terms, "term").groupBy("term").agg(Summarizer.sum(array_to_vector("vector")).alias("total"))
        terms = _turned(totals.select("term", vector_to_array("total").alias("vector")).checkpoint(), "term", width).checkpoint()
    texts = _turned(summed(terms, "doc_id").checkpoint(), "doc_id", width, dim).withColumn("norm", F.sqrt(dot(F.col("vector"), F.col("vector"))))
    unit = F.when(F.col("norm") > 0, F.transform("vector", lambda x: x / F.col("norm")))
    return df.select(key).join(texts.hint("merge"), F.col(key).cast("string") == F.col("doc_id"), "left").select(
        key, F.coalesce(unit, F.array_repeat(F.lit(0.0), dim)).cast("array<float>").alias(out))


Encoder = Callable[[np.ndarray], np.ndarray]


def model_vectors(df: DataFrame, text_col: str, make_encoder: Callable[[], Encoder], dim: int,
                  out: str = "embedding", batch_size: int = 256) -> DataFrame:
    """Vectors from a caller-supplied encoder, run in Arrow batches on the executors.

    ``make_encoder`` is called once per Python worker and returns a function
    mapping an array of texts to an ``(n, dim)`` array.
    """
    encode = predict_batch_udf(make_encoder, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                               input_tensor_shapes=None)
    return df.withColumn(out, encode(F.coalesce(F.col(text_col), F.lit(""))))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; 0 when either vector is zero or missing."""
    na = F.sqrt(dot(a, a))
    nb = F.sqrt(dot(b, b))
    return F.coalesce(F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb)), F.lit(0.0))


def _weighted_mean(df: DataFrame, key: str, weight: str = "n_interactions") -> DataFrame:
    vec = df.select(key, array_to_vector(F.col("embedding")).alias("_v"), F.col(weight).cast("double").alias("_w"))
    means = vec.groupBy(key).agg(Summarizer.mean(F.col("_v"), F.col("_w")).alias("_m"))
    return means.select(key, vector_to_array(F.col("_m"), "float32").alias("centroid"))


def context_centroids(history: DataFrame, embeddings: DataFrame, dim: int = EMBED_DIM) -> DataFrame:
    """Mean style vector per context over its interactions (repeats weigh more).

    ``history`` holds ``(context, segment, product_code, n_interactions)``.
    A context with no embedded product takes its segment's centroid, and a
    segment with none the zero vector.  ``level`` says which applied.  The
    means are vector aggregates with map-side partials, so a busy context is
    summed across many tasks.
    """
    # Stored vectors are packed, so Spark takes them for small: the hint keeps them from being broadcast.
    joined = history.join(embeddings.select("product_code", "embedding").hint("merge"), "product_code", "inner")
    by_context = _weighted_mean(joined, "context")
    by_segment = _weighted_mean(joined, "segment").withColumnRenamed("centroid", "segment_centroid")
    contexts = history.select("context", "segment").distinct()
    out = (contexts.join(by_context, "context", "left").join(by_segment, "segment", "left"))
    zero = F.array_repeat(F.lit(0.0), dim).cast("array<float>")
    level = (F.when(F.col("centroid").isNotNull(), F.lit("context"))
             .when(F.col("segment_centroid").isNotNull(), F.lit("segment")).otherwise(F.lit("zero")))
    return out.select("context", "segment", level.alias("level"),
                      F.coalesce(F.col("centroid"), F.col("segment_centroid"), zero).alias("centroid"))


def nearest_items(centroids: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = 4096, block_contexts: int = 1024) -> DataFrame:
    """For each context the ``k`` products whose vectors have the highest cosine to its centroid, among all.

    ``centroids`` has ``context`` and ``centroid``, ``vectors`` has
    ``product_code`` and ``embedding``, all equally long.  Ties go by product
    code; a zero vector scores 0, a context with a zero centroid gets no rows.

    Both sides are dealt into blocks.  Two blocks meet in one task, which
    passes on ``k`` products for each of its contexts, so no pairs are stored.
    """
    centroids = centroids.where(F.exists("centroid", lambda x: x != 0))
    n, m = (max(1, -(-table.count() // rows)) for table, rows in ((vectors, block_rows), (centroids, block_contexts)))

    def deal(table: DataFrame, key: str, blocks: int, own: str, others: int, other: str) -> DataFrame:
        return table.select("*", F.pmod(F.xxhash64(key), F.lit(blocks)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def best(contexts: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(contexts) and len(products):
            a, b = (np.stack(column.to_numpy()).astype(float) for column in (contexts["centroid"], products["embedding"]))
            norms = np.linalg.norm(b, axis=1)
            # Rounded, so that equal vectors tie whatever the order of the additions.
            scores = np.round((a / np.linalg.norm(a, axis=1)[:, None]) @ (b / np.where(norms > 0, norms, 1)[:, None]).T, 12)
            codes = products["product_code"].to_numpy()
            for context, row in zip(contexts["context"], scores):
                top = np.flatnonzero(row >= np.partition(row, -min(k, len(row)))[-min(k, len(row))])
                top = sorted(top, key=lambda i: (-row[i], codes[i]))[:k]
                found += [(context, codes[i], row[i]) for i in top]
        return pd.DataFrame(found, columns=["context", "product_code", "style_score"])

    met = deal(centroids.select("context", "centroid"), "context", m, "c", n, "p").groupBy("c", "p").cogroup(
        deal(vectors.select("product_code", "embedding"), "product_code", n, "p", m, "c").groupBy("c", "p"))
    found = met.applyInPandas(best, "context string, product_code string, style_score double")
    return top_k(found, ["context"], F.desc("style_score"), k)


def style_scores(pairs: DataFrame, centroids: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Cosine of each candidate (context, product) to its context centroid; 0 without vectors."""
    cents = centroids.select("context", "centroid")
    joined = (pairs.select("context", "product_code")
              .join(broadcast_if_small(cents, BROADCAST_CONTEXTS), "context", "left")
              .join(embeddings.select("product_code", "embedding").hint("merge"), "product_code", "left"))
    return joined.select("context", "product_code", cosine(F.col("centroid"), F.col("embedding")).alias("style_score"))

