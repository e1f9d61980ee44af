"""Named jobs over the input tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one Parquet file per input table.  Jobs that must leave a
table behind write it under the session's shared checkpoint folder and return
the written table.
"""
