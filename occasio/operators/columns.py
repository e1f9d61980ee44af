"""Column naming: normalised names and canonical names from aliases."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def normalize_name(name: str) -> str:
    """Lower-case; runs of characters outside ``[a-z0-9]`` become one ``_``; trim ``_``."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def normalize_columns(df: DataFrame, mode: str = "snake") -> DataFrame:
    """Rename every column by :func:`normalize_name` (``mode='snake'``) or by trimming (``'trim'``).

    Fails when two columns would get the same name.
    """
    names = [normalize_name(c) if mode == "snake" else c.strip() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def harmonize_schema(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each canonical name, rename the first alias present; fail when none is."""
    renames = {}
    for canonical, candidates in aliases.items():
        found = next((c for c in candidates if c in df.columns), None)
        if found is None:
            raise ValueError(f"none of {list(candidates)} present for {canonical}")
        if found != canonical:
            renames[found] = canonical
    return df.withColumnsRenamed(renames)


def arrange_columns(df: DataFrame, first: Sequence[str] = (), rename: Mapping[str, str] | None = None,
                    drop: Sequence[str] = ()) -> DataFrame:
    """Rename, drop, and move ``first`` columns to the front (others keep their order)."""
    out = df.withColumnsRenamed(dict(rename or {})).drop(*drop)
    lead = [c for c in first if c in out.columns]
    return out.select(*lead, *[c for c in out.columns if c not in lead])


def coerce_numeric(df: DataFrame, cols: Sequence[str], default: float | None = None, integer: bool = False) -> DataFrame:
    """Parse columns as numbers: unparseable text and NaN become NULL, then ``default`` if given."""
    from pyspark.sql import functions as F

    for c in cols:
        value = F.col(c).cast("string").try_cast("double")
        value = F.when(~F.isnan(value), value)
        if default is not None:
            value = F.coalesce(value, F.lit(float(default)))
        df = df.withColumn(c, value.try_cast("bigint") if integer else value)
    return df
