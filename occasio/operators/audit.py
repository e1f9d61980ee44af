"""Table audits: row, null and distinct counts per column, with hard checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occasio.operators.evaluation import require
from occasio.sources.tables import check_columns


def short_form(value: Column, kind: T.DataType) -> Column:
    """Text of under 33 characters that differs where values differ: the value itself if short, else its digest."""
    if isinstance(kind, T.TimestampType):
        value = F.unix_micros(value)
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)  # -0.0 equals 0.0
    elif not isinstance(kind, T.AtomicType):
        value = F.when(value.isNotNull(), F.to_json(F.struct(value)))
    text = value.cast("string")
    return F.when(F.octet_length(text) < 32, text).otherwise(F.md5(text))


def audit_table(df: DataFrame, table_name: str, required: Iterable[str] = ()) -> DataFrame:
    """One row per column: rows, NULLs and exact distinct non-null values.

    Fails at plan time when a required column is missing and at run time when
    the table is empty.  Values are counted by their short form, so neither
    long texts nor whole rows are shuffled, and each task passes on one row
    for each value that it meets.
    """
    check_columns(df, table_name, required)
    cells = df.select(F.posexplode(F.array(*[short_form(F.col(f"`{f.name}`"), f.dataType) for f in df.schema])).alias("position", "value"))
    counts = cells.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("position").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_nulls"),
        F.count("value").alias("n_distinct"))
    names = df.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(c) for c in df.columns])).alias("position", "column_name"))
    return (names.join(counts, "position", "left")
            .where(require(F.col("n_rows").isNotNull(), f"table {table_name} is empty"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_nulls", "n_distinct"))
