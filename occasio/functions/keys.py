"""Key building: padded product codes and context keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from occasio.functions.measures import strip_ws


def pad_code(code: Column, width: int = 10) -> Column:
    """Trim, then left-pad with zeros to ``width``; never truncate longer codes."""
    trimmed = strip_ws(code)
    return F.when(F.length(trimmed) < width, F.lpad(trimmed, width, "0")).otherwise(trimmed)


def occasion_key(rented_for: Column) -> Column:
    """Occasion as used in context keys: trimmed and lower-cased."""
    return F.lower(F.trim(rented_for))


def context_key(segment: Column, rented_for: Column) -> Column:
    """``<segment>_<occasion>``, NULL when either part is NULL."""
    return F.concat(F.lower(F.trim(segment)), F.lit("_"), occasion_key(rented_for))


def cluster_context(cluster_id: Column, rented_for: Column) -> Column:
    """``cluster_<id>_<occasion>``, NULL when either part is NULL."""
    return F.concat(F.lit("cluster_"), cluster_id.cast("string"), F.lit("_"), occasion_key(rented_for))


def short_context(cluster_id: Column, rented_for: Column) -> Column:
    """``C<id>_<occasion>``: the compact spelling of a cluster context."""
    return F.concat(F.lit("C"), cluster_id.cast("string"), F.lit("_"), occasion_key(rented_for))


def rental_context(cluster_id: Column, rented_for: Column) -> Column:
    """``cluster_<id>_rent_<occasion>``: the spelling that keeps the source's field name."""
    return F.concat(F.lit("cluster_"), cluster_id.cast("string"), F.lit("_rent_"), occasion_key(rented_for))


def canonical_context(context: Column) -> Column:
    """Any cluster-context spelling as ``cluster_<id>_<occasion>``; other keys unchanged.

    ``_rent_`` becomes ``_``, and ``C<id>_`` becomes ``cluster_<id>_``.
    """
    no_rent = F.regexp_replace(context, "^(cluster_[0-9]+)_rent_", "$1_")
    return F.regexp_replace(no_rent, "^C([0-9]+)_", "cluster_$1_")


def context_cluster(context: Column) -> Column:
    """The cluster id of a canonical ``cluster_<id>_<occasion>`` key, else NULL."""
    return F.regexp_extract(context, "^cluster_([0-9]+)_", 1).try_cast("int")
