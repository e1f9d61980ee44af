"""Exactly-once ingestion of review deliveries into clean tables.

A delivery stream is validated row by row; invalid rows go to a quarantine
table with a reason, valid rows to the clean table.  Re-sent copies are
dropped with streaming deduplication on the review id, whose state is
checkpointed with every micro-batch.  Each micro-batch is written to its own
``batch_id=<n>`` folder in overwrite mode, so a batch replayed after a failure
replaces its earlier partial output instead of adding to it: a restart from
the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from occasio.functions.measures import strip_ws

REASON = "_reason"


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_ws(F.col(c)) == "")


def rental_invalid_reason() -> Column:
    """Why a rental review row is rejected, or NULL when it is valid."""
    return (F.when(_blank("user_id"), F.lit("blank user_id"))
            .when(_blank("item_id"), F.lit("blank item_id"))
            .when(F.col("rating").isNotNull() & ((F.col("rating") < 0) | (F.col("rating") > 10)), F.lit("rating outside 0..10"))
            .when(F.col("loaded_at") < F.col("review_date"), F.lit("loaded before written")))


def fit_invalid_reason() -> Column:
    """Why a second-source review row is rejected, or NULL when it is valid."""
    return (F.when(_blank("user_id"), F.lit("blank user_id"))
            .when(_blank("item_id"), F.lit("blank item_id"))
            .when(F.col("loaded_at") < F.col("review_date"), F.lit("loaded before written")))


def delivery_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet deliveries arriving in ``landing_dir``, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(landing_dir))


def start_ingest(stream: DataFrame, reason: Column, table_path: str, quarantine_path: str, checkpoint_path: str,
                 key: str = "review_id", available_now: bool = True) -> StreamingQuery:
    """Start ingestion: dedup by ``key``, split valid and quarantined rows, write per batch."""
    columns = stream.columns

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col(REASON).isNull()).select(*columns).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        (batch.where(F.col(REASON).isNotNull()).select(*columns, F.col(REASON).alias("reason"))
         .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        batch.unpersist()

    deduped = stream.withColumn(REASON, reason).dropDuplicates([key])
    writer = deduped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The ingested table with its declared columns (the batch folder is bookkeeping)."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(
        table_path).select(*[f.name for f in schema.fields])
