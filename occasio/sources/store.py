"""Named results that later runs find again, under the session's shared folder.

A published table is written to a folder of its own; then a small pointer file
is replaced by one that names it.  Readers follow the pointer, so they see the
old table or the new one, never a part.  Merged tables are cut into buckets by
key, and only buckets with changed rows are written anew.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.session import path_exists, shared_dir

# Buckets of a merged table; each is replaced as a whole.
BUCKETS = 64


def input_name(base_dir: str, name: str) -> str:
    """The name of a result for the input tables in ``base_dir``."""
    return f"{name}-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"


def publish(df: DataFrame, name: str, made_from: str = "") -> DataFrame:
    """Store ``df`` as the current version of ``name``; ``made_from`` describes its input."""
    spark = df.sparkSession
    folder = shared_dir(spark, "store", name)
    version = uuid.uuid4().hex
    df.write.parquet(f"{folder}/{version}")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    new, current = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{file}") for file in (f"{version}.pointer", "current"))
    out = new.getFileSystem(conf).create(new)
    out.write(f"{version}\n{made_from}".encode())
    out.close()
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(current.toUri(), conf).rename(new, current, replace)
    return spark.read.parquet(f"{folder}/{version}")


def current(spark: SparkSession, name: str, made_from: str | None = None) -> DataFrame | None:
    """The current version of ``name``; None if there is none, or none made from ``made_from`` where that is given."""
    folder = shared_dir(spark, "store", name)
    if not path_exists(spark, f"{folder}/current"):
        return None
    version, _, source = "\n".join(r.value for r in spark.read.text(f"{folder}/current", wholetext=True).collect()).partition("\n")
    if made_from is not None and source != made_from:
        return None
    return spark.read.parquet(f"{folder}/{version}")


def merge(rows: DataFrame, name: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Insert ``rows`` into the stored table ``name``, in place of those with the same ``key``; return the table.

    ``key`` is unique in ``rows``.  Only the buckets of rows that
    are new or differ are written, so the same merge again writes nothing.
    """
    spark = rows.sparkSession
    path = shared_dir(spark, "store", name, "rows")
    columns = rows.columns
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        return spark.read.parquet(path).select(columns)
    stored = spark.read.schema(rows.schema).parquet(path)
    digest = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in columns]).alias("digest")
    # Digests tell which buckets change, so unchanged ones are neither joined nor written.
    differing = rows.select("bucket", digest).join(stored.select("bucket", digest), ["bucket", "digest"], "left_anti")
    touched = [r.bucket for r in differing.select("bucket").distinct().collect()]
    if touched:
        new = rows.where(F.col("bucket").isin(touched))
        kept = stored.where(F.col("bucket").isin(touched)).join(
            new.select(F.col(key).alias("new_key")), F.col(key).eqNullSafe(F.col("new_key")), "left_anti")
        # Written aside first: a folder can't be read and replaced at once.
        aside = shared_dir(spark, "store", name, "merges", uuid.uuid4().hex)
        kept.unionByName(new).write.parquet(aside)
        spark.read.parquet(aside).repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(columns)
