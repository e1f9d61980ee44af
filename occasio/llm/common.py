"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from occasio.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs at most the tasks of one
    stage, and joins with the stored table are planned from its real size.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def columns(df: DataFrame) -> str:
    """The names and types of ``df``, as a schema in words."""
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased; null counts as empty."""
    return (text or "").encode("utf-8", "replace").lower()


def word_chunks(data: bytes, size: int = 1 << 16) -> Iterator[list[bytes]]:
    """The words of ``data`` (separated by blanks and control white space), ``size`` at a time.

    ``bytes.split`` knows exactly the separators 0x20 and 0x09-0x0D.  Very
    long texts are cut into lists of bounded length.
    """
    while data:
        words = data.split(None, size)
        data = words.pop() if len(words) > size else b""
        if words:
            yield words
