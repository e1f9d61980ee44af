"""CSV records of any length and shape, each with all its fields.

A quoted field may hold line breaks, so where a record starts depends on all
quotes before it.  One pass counts the quotes of every block of the input;
then each task knows whether its first line begins inside a field, and cuts
its own lines into records.  A file is never read by one task alone, and no
field is changed on the way.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = ("file", "block")


def read_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """``file``, ``header`` (true for the first record of a file) and ``fields`` of every record under ``path``.

    Fields are separated by commas and quoted by ``"``, which is doubled
    within them.  An empty line is a record without fields.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))
    quotes = F.length(F.regexp_replace(F.decode("line", "ISO-8859-1"), '[^"]', ""))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = lines.groupBy(*BLOCK).agg(F.sum(quotes).alias("n")).select(*BLOCK, (before % 2 == 1).alias("inside")).where("inside")
    # At most one row for each block of the input, 128 MB by default; a shuffle would lose the order of the lines.
    known = lines.join(F.broadcast(starts), list(BLOCK), "left").select(*BLOCK, F.coalesce("inside", F.lit(False)).alias("inside"), "line")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, inside, kind, n, out = None, [], False, "whole", 0, []

        def piece(kind: str) -> tuple:
            text = b"\n".join(held).decode(encoding)
            return (*block, kind, text, None, n) if kind != "whole" else (*block, kind, None, _fields(text), n)

        for batch in batches:
            for file, start, begins_inside, line in batch.itertuples(index=False):
                if (file, start) != block:
                    if held:
                        out.append(piece("rest" if kind == "end" else "begin"))
                    block, held, inside, n = (file, start), [], begins_inside, 0
                    kind = "end" if inside else "whole"
                held.append(line)
                inside ^= line.count(b'"') % 2 == 1
                if not inside:
                    out.append(piece(kind))
                    held, kind, n = [], "whole", n + 1
            yield _frame(out)
            out = []
        if held:
            yield _frame([piece("rest" if kind == "end" else "begin")])

    pieces = known.mapInPandas(run, "file string, block long, kind string, text string, fields array<string>, n long")
    # A block gives two cut pieces at most: the end of a record from before, and the beginning of one that goes on.
    cut = Window.partitionBy("file").orderBy("block", F.col("kind") == "begin")
    joined = pieces.where("kind <> 'whole'").withColumn("record", F.count_if(F.col("kind") == "begin").over(cut)).groupBy("file", "record").agg(
        F.min("block").alias("block"), F.min(F.when(F.col("kind") == "begin", F.col("n"))).alias("n"),
        F.array_sort(F.collect_list(F.struct("block", (F.col("kind") == "begin").alias("begin"), "text"))).alias("parts"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(fields=[_fields(text) for text in batch["text"]])[["file", "block", "n", "fields"]]

    joined = joined.select("file", "block", "n", F.array_join("parts.text", "\n").alias("text")).mapInPandas(
        parse, "file string, block long, n long, fields array<string>")
    both = pieces.where("kind = 'whole'").select("file", "block", "n", "fields").unionByName(joined)
    return both.select("file", ((F.col("block") == 0) & (F.col("n") == 0)).alias("header"), "fields")


def _fields(text: str) -> list[str]:
    csv.field_size_limit(sys.maxsize)
    return next(csv.reader([text]), [])


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["file", "block", "kind", "text", "fields", "n"])
