"""Frequent review phrases per occasion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occasio.functions.text import ENGLISH_STOP_WORDS, REVIEW_STOP_WORDS, clean_review_text, ngram_range, tokens
from occasio.operators.ranking import top_k

DEFAULT_PHRASE_STOP_WORDS = tuple(ENGLISH_STOP_WORDS) + tuple(REVIEW_STOP_WORDS)


def top_ngrams(df: DataFrame, group: str, text: str, sizes: tuple[int, ...] = (2, 3), top_n: int = 30,
               stop_words: Iterable[str] = DEFAULT_PHRASE_STOP_WORDS) -> DataFrame:
    """The ``top_n`` most frequent n-grams per group, ties by n-gram.

    Tokens come from the cleaned text minus stop words; n-grams are counted
    with a grouped aggregation on (group, n-gram), which spreads a large group
    over many tasks.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(text).isNotNull())
    # Tokens get their own projection: the n-gram expression refers to them
    # several times, and Spark keeps a projection apart rather than re-run it.
    toks = rows.select(group, tokens(clean_review_text(F.col(text)), stop_words).alias("_toks"))
    grams = toks.select(group, F.explode(ngram_range(F.col("_toks"), sizes)).alias("ngram"))
    counts = grams.groupBy(group, "ngram").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, [group], F.desc("occurrences"), top_n, tie=("ngram",)).select(
        group, F.col("rank").cast("int"), "ngram", "occurrences")
