"""Continuously updated aggregates over review streams.

Both jobs deduplicate review ids in stream state, keep exact running sums per
group in stream state (no watermark, so late rows still update their group),
and emit changed groups in update mode.  Each micro-batch's changes are
written to a ``batch_id=<n>`` folder (overwrite, so replays are idempotent);
the current table is the latest version of every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from occasio.functions.keys import context_key, occasion_key
from occasio.functions.measures import fit_score
from occasio.operators.scoring import CELL, scores_from_user_cells


def _write_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _start(df: DataFrame, path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(_write_changes(path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest emitted version of every group (highest batch id)."""
    changes = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def start_context_scores(stream: DataFrame, path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Running per-(context, product, user) rating and fit sums of rated reviews with a context."""
    rows = (stream.dropDuplicates(["review_id"])
            .withColumn("product_code", F.col("item_id"))
            .withColumn("context", context_key(F.col("body_type"), F.col("rented_for")))
            .withColumn("fit_score", fit_score(F.col("fit")))
            .where(F.col("rating").isNotNull() & F.col("context").isNotNull() & F.col("product_code").isNotNull()))
    sums = rows.groupBy(*CELL, "user_id").agg(F.sum("rating").alias("sum_rating"), F.sum("fit_score").alias("sum_fit"),
                                              F.count(F.lit(1)).alias("n_rows"))
    return _start(sums, path, checkpoint_path, available_now)


def current_context_scores(spark: SparkSession, path: str, weight: float = 5.0) -> DataFrame:
    """Smoothed context scores from the latest running sums."""
    return scores_from_user_cells(latest(spark, path, [*CELL, "user_id"]), weight)


def start_daily_occasion_volume(stream: DataFrame, path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Running review counts and rating sums per (review day, occasion)."""
    rows = (stream.dropDuplicates(["review_id"])
            .withColumn("review_day", F.to_date(F.col("review_date")))
            .withColumn("occasion", occasion_key(F.col("rented_for"))))
    sums = rows.groupBy("review_day", "occasion").agg(F.count(F.lit(1)).alias("n_reviews"), F.count("rating").alias("n_rated"),
                                                      F.sum("rating").alias("sum_rating"))
    return _start(sums, path, checkpoint_path, available_now)


def current_daily_occasion_volume(spark: SparkSession, path: str) -> DataFrame:
    """Daily volume per occasion from the latest running sums."""
    cur = latest(spark, path, ["review_day", "occasion"])
    return cur.select("review_day", "occasion", F.col("n_reviews").cast("bigint"), F.col("n_rated").cast("bigint"),
                      F.when(F.col("n_rated") > 0, F.col("sum_rating") / F.col("n_rated")).alias("mean_rating"))
