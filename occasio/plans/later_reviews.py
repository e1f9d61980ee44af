"""Later review deliveries in the body clusters of an earlier run.

One run fits the size range, the body scale and the prototypes on what had
been delivered by then and stores them as one table.  Every later run places
its reviews by the stored values, so clusters keep their meaning and lists
made for them stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.functions.keys import cluster_context
from occasio.operators import clustering, transforms
from occasio.operators.views import distinct_reviews
from occasio.plans.common import rental, write_table
from occasio.plans.pipeline import (CATEGORICAL, GAMMA, K, MAX_ROUNDS, NUMERIC, RESTARTS, SEED, fit_body_scale,
                                    rental_body_columns, scale_body)
from occasio.sources import store

# Reviews delivered before this instant are fitted on; the rest are placed.
DELIVERY_CUTOFF = "2017-01-01 00:00:00"
BODY_COLUMNS = ("review_id", "rented_for", "height", "size", "bust_size")


def fit_body_model(rows: DataFrame) -> DataFrame:
    """One row with all that placing a review needs: ``range``, ``scale`` and ``prototypes``.

    ``rows`` are body measures as ``rental_body_columns`` returns them; at
    least one must have a height, a size and a band somewhere in the table.
    """
    scale = fit_body_scale(rows)
    protos, _ = clustering.fit(scale_body(rows, scale), NUMERIC, CATEGORICAL, K, RESTARTS, GAMMA, MAX_ROUNDS, SEED)
    table = clustering.prototype_table(rows.sparkSession, protos, NUMERIC, CATEGORICAL)
    size_range = transforms.fit_minmax(rows, "size_numeric")
    return table.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("prototypes")).select(
        size_range.select(F.struct("*")).scalar().alias("range"), scale.select(F.struct("*")).scalar().alias("scale"), "prototypes")


def place(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Size on the stored range, z-scores, and the cheapest stored prototype of every row, ties to the lowest id.

    Each row depends on the model and itself alone.  Gaps are filled with the
    stored medians, but ``size_scaled`` of a missing size stays null; sizes
    outside the range count as its ends.
    """
    size_range, scale = (transforms.as_constants(model.select(f"{part}.*")) for part in ("range", "scale"))
    prototypes = model.select(F.inline("prototypes"))
    sized = rows.withColumn("size_scaled", transforms.apply_minmax(F.col("size_numeric"), size_range, clip=True))
    placed = clustering.assign(scale_body(sized, scale), clustering.read_prototypes(prototypes, NUMERIC, CATEGORICAL),
                               NUMERIC, CATEGORICAL, GAMMA, restart_col=None)
    centres = prototypes.select("cluster_id", *[F.col(c).alias(f"centre_{c}") for c in (*NUMERIC, *CATEGORICAL)])
    return placed.join(F.broadcast(centres), "cluster_id").select(  # K rows
        "review_id", "size_scaled", *NUMERIC, *CATEGORICAL, F.col("cluster_id").cast("int"), "cost",
        *[c for c in centres.columns if c != "cluster_id"], cluster_context(F.col("cluster_id"), F.col("rented_for")).alias("context"))


def earlier_body_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored model of the reviews delivered before the cutoff; fitted anew only if one of those reviews has changed."""
    earlier = rental(spark, base_dir).where(F.col("loaded_at") < F.lit(DELIVERY_CUTOFF).cast("timestamp_ntz"))
    reviews = distinct_reviews(earlier, BODY_COLUMNS)
    digest = reviews.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*BODY_COLUMNS).cast("decimal(38,0)")).alias("hashes")).first()
    name, made_from = store.input_name(base_dir, "body_model"), f"{DELIVERY_CUTOFF} {digest.n} {digest.hashes}"
    found = store.current(spark, name, made_from)
    if found is None:
        # Written once: medians, deviations and clusters all read it.
        found = store.publish(fit_body_model(write_table(spark, rental_body_columns(reviews), "earlier_body_rows")), name, made_from)
    return found


def place_later_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review delivered since the cutoff, placed by the stored model of the earlier ones."""
    later = rental(spark, base_dir).where(F.col("loaded_at") >= F.lit(DELIVERY_CUTOFF).cast("timestamp_ntz"))
    return place(rental_body_columns(distinct_reviews(later, BODY_COLUMNS)), earlier_body_model(spark, base_dir))
