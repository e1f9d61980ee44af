"""The context-by-product matrix as wide CSV, one column per product, and reading it back.

A row is put together from its filled cells, in the order of the products, with
a comma for each column between them.  So Spark plans the same few columns
whatever the number of products, and only the header lists them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.sources.records import read_records

# Contexts in one file; each file has the header.
CONTEXTS_PER_FILE = 1_000


def _quoted(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[",\r\n]'), quoted).otherwise(value)


def write_matrix(means: DataFrame, path: str) -> DataFrame:
    """Write ``(context, product_code, mean_rating)`` as wide CSV; return ``path``, ``n_contexts`` and ``n_products``."""
    means = means.where("context is not null and product_code is not null and mean_rating is not null")
    header = means.agg(F.sort_array(F.collect_set("product_code")).alias("codes"))
    place = header.select(F.posexplode("codes").alias("i", "product_code"))
    n_contexts, n_products = means.agg(F.count_distinct("context"), F.count_distinct("product_code")).first()
    files = max(1, -(-n_contexts // CONTEXTS_PER_FILE))

    cell = F.struct("i", F.col("mean_rating").cast("string").alias("text"))
    rows = means.join(place, "product_code").groupBy("context").agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    # The commas from the cell before (or the context) up to this one, then its value.
    pieces = F.expr("transform(cells, (c, k) -> concat(repeat(',', c.i - if(k = 0, -1, cells[greatest(k - 1, 0)].i)), c.text))")
    line = F.concat(_quoted(F.col("context")), F.array_join(pieces, ""), F.expr(f"repeat(',', {n_products} - 1 - element_at(cells, -1).i)"))
    rows = rows.select(F.pmod(F.xxhash64("context"), F.lit(files)).alias("file"), F.lit(1).alias("place"), line.alias("value"))
    headers = header.select(F.explode(F.expr(f"sequence(0L, {files - 1}L)")).alias("file"), F.lit(0).alias("place"),
                            F.array_join(F.concat(F.array(F.lit("context")), F.transform("codes", _quoted)), ",").alias("value"))
    headers.unionByName(rows).repartition("file").sortWithinPartitions("file", "place").drop("place").write.mode("overwrite").partitionBy(
        "file").text(path)
    return means.sparkSession.createDataFrame([(path, n_contexts, n_products)], "path string, n_contexts long, n_products long")


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """A wide CSV matrix back as ``(context, product_code, mean_rating)``, empty cells dropped.

    Header names are trimmed; every column after the context is a product.
    """
    records = read_records(spark, path)
    names = records.where("header").select("file", F.transform("fields", lambda name: F.trim(name)).alias("names"))
    cells = records.where("not header").join(names, "file").select(
        F.get("fields", F.lit(0)).alias("context"), "names", F.posexplode("fields").alias("i", "cell"))
    return cells.where((F.col("i") > 0) & (F.trim("cell") != "")).select(
        "context", F.get("names", F.col("i")).alias("product_code"), F.col("cell").cast("double").alias("mean_rating"))
