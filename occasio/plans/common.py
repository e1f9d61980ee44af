"""Loading and writing helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from occasio.operators.views import review_view, split_by_date
from occasio.session import fresh_dir, path_exists
from occasio.sources import store
from occasio.sources.tables import SCHEMAS, read_table, table_path


def rental(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rental_reviews")


def fit_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fit_reviews")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rental review view: one row per review, ``product_code``, ``context``, ``fit_score``."""
    return review_view(rental(spark, base_dir))


def train_test(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_by_date(reviews(spark, base_dir))


def write_table(spark: SparkSession, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared location; return the written table.

    Reading the written table back cuts the lineage, so later stages (and a
    retry after an executor loss) start from the stored result.
    """
    path = fresh_dir(spark, name)
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def ensure_nonempty(df: DataFrame, message: str) -> DataFrame:
    if df.limit(1).count() == 0:
        raise ValueError(message)
    return df


_STAGES: dict[tuple, str] = {}


def _input_signature(spark: SparkSession, base_dir: str) -> tuple:
    """Modification time and length of every input table file, to detect changed inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for name in sorted(SCHEMAS):
        path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            sig.append((name, int(fs.getFileStatus(path).getModificationTime()), int(summary.getLength())))
    return tuple(sig)


def stage_tables(spark: SparkSession, base_dir: str, name: str, build: Callable[[], tuple[DataFrame, ...]]) -> tuple[DataFrame, ...]:
    """Like :func:`stage_table` for a job that produces several tables at once."""
    key = (spark.sparkContext.applicationId, name, base_dir, _input_signature(spark, base_dir))
    paths = _STAGES.get(key)
    if paths is None or not all(path_exists(spark, p) for p in paths):
        frames = build()
        paths = tuple(fresh_dir(spark, f"{name}_{i}") for i in range(len(frames)))
        for frame, path in zip(frames, paths):
            frame.write.parquet(path)
        _STAGES[key] = paths
    return tuple(spark.read.parquet(p) for p in paths)


def stage_table(spark: SparkSession, base_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write a stage table once per session and input state; later calls read the written table.

    The key is the application, the stage name, the base folder and the
    input files' modification times and sizes, so changed inputs rebuild it.
    """
    key = (spark.sparkContext.applicationId, name, base_dir, _input_signature(spark, base_dir))
    path = _STAGES.get(key)
    if path is None or not path_exists(spark, path):
        path = fresh_dir(spark, name)
        build().write.parquet(path)
        _STAGES[key] = path
    return spark.read.parquet(path)


def fitted_table(spark: SparkSession, base_dir: str, name: str, fit: Callable[[], DataFrame]) -> DataFrame:
    """Fitted parameters, stored by name: later runs and other sessions load them as long as the input tables are the same."""
    stored_name, made_from = store.input_name(base_dir, name), repr(_input_signature(spark, base_dir))
    found = store.current(spark, stored_name, made_from)
    return store.publish(fit(), stored_name, made_from) if found is None else found


def stage_model(spark: SparkSession, base_dir: str, name: str, fit: Callable[[], object], loader: Callable[[str], object]):
    """Fit and save a model once per session and input state; later calls load the saved model."""
    key = (spark.sparkContext.applicationId, "model:" + name, base_dir, _input_signature(spark, base_dir))
    path = _STAGES.get(key)
    if path is not None and path_exists(spark, path):
        return loader(path)
    model = fit()
    path = fresh_dir(spark, "models", name)
    model.write().save(path)
    _STAGES[key] = path
    return model
