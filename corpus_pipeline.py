"""Prepare documents for language-model training: filter, deduplicate, mix and encode them.

``STAGES`` lists the steps in order.  Each takes the rows that the one before
kept, and its result is written as Parquet before the next step reads it, so a
lost executor never costs more than a part of one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from occasio.llm.bpe import encode
from occasio.llm.common import staged, table
from occasio.llm.mixing import mixed_documents
from occasio.llm.near_duplicates import deduplicate
from occasio.llm.toxicity import reject_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones finds toxic."""
    return reject_toxic(docs, table(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return deduplicate(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, with its language and source.

    The vocabulary is in the folder that ``TOKENIZER_DIR`` names.
    """
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=("lang", "source"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
