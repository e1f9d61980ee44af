"""Header CSV sources and sinks for exchanging stage tables with other tools.

Parquet is the format between this library's own stages; CSV is read and
written where a stage table must be handed to, or taken from, a tool that
only speaks CSV.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occasio.sources.records import read_records

# Tokens that stand for a missing value in exported CSV files.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "<NA>")

# Spark's CSV writer strips the ends of values unless told otherwise.
KEEP_WHITESPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
                   columns: Iterable[str] | None = None, tolerant: bool = False, null_tokens: Iterable[str] = ("",)) -> DataFrame:
    """Read header CSV files with a declared schema, whose names the headers must have.

    Quoted fields may span lines.  Fields that equal one of ``null_tokens``
    become NULL; all other text stays as it is.  With ``tolerant``, records
    with more fields than the schema are skipped, short ones are padded with
    NULL and values of another type become NULL; otherwise each fails the read.
    """
    names = F.array(*[F.lit(name) for name in schema.names])
    size = F.size("fields")
    checked = F.when(F.col("header"), F.when(F.col("fields") == names, False).otherwise(_failure("unexpected header in ", F.col("file"))))
    if tolerant:
        checked = checked.otherwise(size <= len(schema))
    else:
        checked = checked.when(size == len(schema), True).otherwise(_failure("record with missing or additional fields in ", F.col("file")))
    records = read_records(spark, path, encoding).where(checked)
    kept = list(columns) if columns is not None else schema.names

    def value(name: str) -> Column:
        field = F.get("fields", F.lit(schema.names.index(name)))
        field = F.when(~field.isin(*null_tokens), field)
        kind = schema[name].dataType
        return (field.try_cast(kind) if tolerant else field.cast(kind)).alias(name)

    return records.select(*map(value, kept))


def _failure(message: str, detail: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), detail)).cast("boolean")


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as header CSV (one folder of part files).

    Blanks at the ends of a value and line breaks in it are kept.
    """
    df.write.mode("overwrite").options(**KEEP_WHITESPACE).option("header", True).option("escape", '"').csv(path)
