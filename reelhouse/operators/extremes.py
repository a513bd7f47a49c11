"""Global extremes and top-k with a deterministic tie-break.

All three compile to ``TakeOrderedAndProject``: every partition keeps its own
best ``k`` rows and only those reach the final merge, so no partition or key is
routed to a single task (unlike a constant-key reducer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows under ``order``; include a unique tie-break to be repeatable."""
    return df.orderBy(*order).limit(k)


def arg_min(df: DataFrame, value: Column | str, key: Column | str) -> DataFrame:
    """The one row with the smallest ``value``; equal values go to the smallest ``key``."""
    return df.orderBy(_as_col(value).asc(), _as_col(key).asc()).limit(1)


def arg_max(df: DataFrame, value: Column | str, key: Column | str) -> DataFrame:
    """The one row with the largest ``value``; equal values go to the smallest ``key``."""
    return df.orderBy(_as_col(value).desc(), _as_col(key).asc()).limit(1)
