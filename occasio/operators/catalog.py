"""Catalog jobs: product texts, TF-IDF occasion labels and the dress master.

Documents become a long ``(doc_id, term, weight)`` table; document frequency
is a grouped count with map-side combine, and item-to-seed cosine is an
equi-join on term against the eleven seed vectors (a fixed, bounded
broadcast).  No item-by-seed cross product is materialised: each item's top
three labels come from an array over the seed list, attached as a one-row
scalar subquery.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occasio.functions.keys import pad_code
from occasio.functions.text import ENGLISH_STOP_WORDS, ITEM_TEXT_FIELDS, item_text, ngram_range, style_text, tokens
from occasio.operators.ranking import SCORE_DECIMALS

LOAD_ORDER = "_load_order"


def with_load_order(df: DataFrame) -> DataFrame:
    """Tag rows with their position in the table, taken right at the scan.

    For stored tables that is the file's name and the row's place in it, since
    Spark doesn't read files in the order of their names.
    """
    try:
        return df.withColumn(LOAD_ORDER, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:  # rows that don't come from files have no such place
        return df.withColumn(LOAD_ORDER, F.monotonically_increasing_id())


def first_per_key(df: DataFrame, key: Sequence[str] | str, order: str = LOAD_ORDER) -> DataFrame:
    """Keep the first row per key by ``order``.

    An aggregation (``min_by`` of the whole row) rather than a window, so a
    key with many rows is merged from map-side partials, not sorted in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def normalize_product_codes(articles: DataFrame, width: int = 10) -> DataFrame:
    """Each distinct raw product code with its zero-padded form."""
    return (articles.select("product_code").where(F.col("product_code").isNotNull()).distinct()
            .withColumn("product_code_padded", pad_code(F.col("product_code"), width)))


def item_texts(articles: DataFrame, key: str = "article_id", out: str = "desc_all") -> DataFrame:
    """First row per ``key``; one lower-cased descriptive text from the catalog fields."""
    fields = [F.col(c) if c in articles.columns else F.lit(None).cast("string") for c in ITEM_TEXT_FIELDS]
    firsts = first_per_key(articles, key)
    return firsts.select("article_id", "product_code", item_text(fields).alias(out))


def style_texts(articles: DataFrame) -> DataFrame:
    """First row per article: ``name + ' ' + description`` for the style encoder."""
    firsts = first_per_key(articles, "article_id")
    return firsts.select("article_id", "product_code", style_text(F.col("prod_name"), F.col("detail_desc")).alias("style_text"))


def tfidf(docs: DataFrame, stop_words: Iterable[str] = ENGLISH_STOP_WORDS, ngram_sizes: Sequence[int] = (1, 2),
          max_df: float = 0.98) -> DataFrame:
    """TF-IDF weights of ``(doc_id, text)`` documents, L2-normalised per document.

    Terms are word tokens minus stop words, then adjacent n-grams; terms in
    more than ``max_df*N`` documents are dropped; weight is
    ``count * (ln((1+N)/(1+df)) + 1)``.
    """
    toks = docs.select("doc_id", tokens(F.lower(F.col("text")), stop_words).alias("_toks"))
    terms = toks.select("doc_id", F.explode(ngram_range(F.col("_toks"), ngram_sizes)).alias("term"))
    tf = terms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = docs.select(F.count(F.lit(1)).cast("double")).scalar()
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = (df_.where(F.col("df") <= F.lit(max_df) * n_docs)
           .select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf")))
    # Spark guesses the size of the terms from that of the stored texts, which is far
    # too low: without the hint it would send them whole to the driver and every executor.
    raw = tf.join(idf.hint("merge"), "term").select("doc_id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc_id")))
    return raw.select("doc_id", "term", (F.col("w") / norm).alias("weight")).where(F.col("weight") > 0)


def catalog_documents(articles: DataFrame) -> DataFrame:
    """First row per raw product code with its ``_desc_all`` text."""
    fields = [F.col(c) if c in articles.columns else F.lit(None).cast("string") for c in ITEM_TEXT_FIELDS]
    firsts = first_per_key(articles.where(F.col("product_code").isNotNull()), "product_code")
    return firsts.select("article_id", "product_code", item_text(fields).alias("_desc_all"), LOAD_ORDER)


def label_documents(items: DataFrame, seeds: DataFrame) -> DataFrame:
    """The labelling corpus: the seed texts plus one text per product."""
    seed_docs = seeds.select(F.concat(F.lit("seed:"), F.col("label")).alias("doc_id"), F.col("seed_text").alias("text"))
    item_docs = items.select(F.concat(F.lit("item:"), F.col("product_code")).alias("doc_id"), F.col("_desc_all").alias("text"))
    return seed_docs.unionByName(item_docs)


def label_items(items: DataFrame, seeds: DataFrame, weights: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` occasion labels per product by cosine to the seed vectors.

    Scores are dot products of L2-normalised vectors; labels with no shared
    term score 0 and still fill slots, ordered by seed position on ties.
    """
    seed_vecs = (weights.where(F.col("doc_id").startswith("seed:"))
                 .select(F.expr("substring(doc_id, 6)").alias("label"), "term", F.col("weight").alias("sw")))
    item_vecs = (weights.where(F.col("doc_id").startswith("item:"))
                 .select(F.expr("substring(doc_id, 6)").alias("product_code"), "term", "weight"))
    # The seed side is eleven short texts: a fixed, small broadcast.
    dots = (item_vecs.join(F.broadcast(seed_vecs), "term")
            .groupBy("product_code", "label").agg(F.sum(F.col("weight") * F.col("sw")).alias("score")))
    per_item = dots.groupBy("product_code").agg(F.map_from_entries(F.collect_list(F.struct("label", "score"))).alias("scores"))
    all_labels = seeds.select(F.sort_array(F.collect_list(F.struct("position", "label"))).alias("l")).scalar()
    # The subquery is attached as a column first: higher-order functions cannot hold subqueries.
    # The scores are as many as the products, whatever Spark guesses from the stored texts: both sides are shuffled.
    with_scores = items.join(per_item.hint("merge"), "product_code", "left").withColumn("_labels", all_labels)
    scored = F.transform(F.col("_labels"), lambda s: F.struct(
        F.coalesce(F.col("scores")[s["label"]], F.lit(0.0)).alias("score"),
        s["position"].alias("position"), s["label"].alias("label")))
    ranked = F.array_sort(scored, lambda a, b: F.when(F.round(a["score"], SCORE_DECIMALS) > F.round(b["score"], SCORE_DECIMALS), F.lit(-1))
                          .when(F.round(a["score"], SCORE_DECIMALS) < F.round(b["score"], SCORE_DECIMALS), F.lit(1))
                          .otherwise(a["position"] - b["position"]))
    out = with_scores.withColumn("_top", F.slice(ranked, 1, k))
    cols = ["article_id", "product_code", "_desc_all"] + ([LOAD_ORDER] if LOAD_ORDER in items.columns else [])
    for i in range(1, k + 1):
        out = out.withColumn(f"rf11_top{i}", F.col("_top")[i - 1]["label"]).withColumn(f"rf11_s{i}", F.col("_top")[i - 1]["score"])
        cols += [f"rf11_top{i}", f"rf11_s{i}"]
    return out.select(*cols)


def label_presence(labelled: DataFrame, seeds: DataFrame, k: int = 3) -> DataFrame:
    """Products carrying each label anywhere in their top ``k``; every seed label listed."""
    present = labelled.select("product_code", F.explode(F.array_distinct(
        F.array(*[F.col(f"rf11_top{i}") for i in range(1, k + 1)]))).alias("rent_for"))
    counts = present.groupBy("rent_for").agg(F.count(F.lit(1)).alias("item_count_top3_presence"))
    return (seeds.select(F.col("label").alias("rent_for")).join(counts, "rent_for", "left")
            .select("rent_for", F.coalesce("item_count_top3_presence", F.lit(0)).cast("bigint").alias("item_count_top3_presence"))
            .orderBy("rent_for"))


LABEL_COLUMNS = ("rf11_top1", "rf11_s1", "rf11_top2", "rf11_s2", "rf11_top3", "rf11_s3")


def build_item_master(articles: DataFrame, labels: DataFrame, dress_type: str = "Dress", width: int = 10) -> DataFrame:
    """Dresses with their occasion labels, keeping products with a positive label score.

    Both sides are keyed by the padded code and reduced to their first row
    per code (load order) before an inner join.  ``labels`` carries its own
    load order column.  Callers check the result is non-empty once written.
    """
    dresses = first_per_key(
        articles.where(F.col("product_type_name") == dress_type)
        .select(pad_code(F.col("product_code"), width).alias("product_code"), "prod_name", LOAD_ORDER), "product_code")
    labs = first_per_key(
        labels.select(pad_code(F.col("product_code"), width).alias("product_code"), *LABEL_COLUMNS, LOAD_ORDER), "product_code")
    joined = dresses.join(labs.hint("merge"), "product_code", "inner").drop(LOAD_ORDER)
    total = F.coalesce(F.col("rf11_s1"), F.lit(0.0)) + F.coalesce(F.col("rf11_s2"), F.lit(0.0)) + F.coalesce(F.col("rf11_s3"), F.lit(0.0))
    return joined.where(total > 0).select("product_code", "prod_name", *LABEL_COLUMNS)


def restrict_catalog(articles: DataFrame, seen: DataFrame, dress_type: str = "Dress", width: int = 10) -> DataFrame:
    """Catalog articles whose padded code occurs in ``seen`` (``product_code``), one per code.

    Keeps dresses, or every type when none of the seen articles is a dress.
    The dress check is a one-row aggregate attached as a scalar subquery.
    """
    padded = articles.withColumn("product_code", pad_code(F.col("product_code"), width))
    kept = padded.join(seen.select("product_code").distinct(), "product_code", "left_semi")
    has_dress = kept.select(F.max(F.col("product_type_name") == dress_type)).scalar()
    chosen = kept.where(~F.coalesce(has_dress, F.lit(False)) | (F.col("product_type_name") == dress_type))
    return first_per_key(chosen, "product_code")


def attach_item_attributes(df: DataFrame, items: DataFrame, cols: Sequence[str] = ("prod_name",),
                           key: str = "product_code") -> DataFrame:
    """Attach item attributes (names, labels) to rows by product code (left join)."""
    return df.join(items.select(key, *cols).hint("merge"), key, "left")
