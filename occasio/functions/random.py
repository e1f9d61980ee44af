"""Keyed, repeatable randomness.

A draw is ``u = first 8 hex digits of md5(seed|purpose|key) / 2**32`` in
[0, 1).  It depends only on the seed, the purpose and the row's key, so it is
the same on every run, under any partitioning, and after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 32)


def unit_hash(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) keyed by ``seed``, ``purpose`` and the key columns."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(_SCALE)


def unit_hash_sql(seed: int, purpose: str, key_sql: str) -> str:
    """The same draw written as DuckDB SQL over a key expression."""
    return (f"(('0x' || substr(md5(concat_ws('|', '{seed}', '{purpose}', CAST({key_sql} AS VARCHAR))), 1, 8))"
            f"::BIGINT::DOUBLE / {_SCALE})")
