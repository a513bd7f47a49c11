"""Join forms that Spark has no single operator for.

* ``not_in``: SQL ``x NOT IN (subquery)`` with its three-valued rules.  A plain
  ``left_anti`` join keeps rows that ``NOT IN`` drops when the subquery holds a
  NULL, and drops NULL keys that ``NOT IN`` keeps against an empty subquery.
  Spark's own null-aware plan broadcasts the subquery whatever its size, so the
  guard is computed separately as one aggregated row and the anti join itself
  stays an ordinary shuffle (or AQE-chosen broadcast) join.
* ``explode_id_list``: the XML export links elements
  through whitespace-separated id lists in attributes.  Matching whole tokens
  after ``explode`` turns the substring theta join into an equi join, which
  Spark can hash-partition instead of running a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import whitespace_tokens


def not_in(left: DataFrame, key: str, sub: DataFrame, sub_key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is ``NOT IN`` the values of ``sub[sub_key]``."""
    guard = sub.agg(
        F.count(F.lit(1)).alias("_sub_rows"),
        F.max(F.col(sub_key).isNull().cast("int")).alias("_sub_has_null"),
    )
    sub_rows = guard.select("_sub_rows").scalar()
    sub_has_null = guard.select("_sub_has_null").scalar()
    probe = sub.select(F.col(sub_key).alias("_nin_key")).where(F.col("_nin_key").isNotNull())
    kept = left.join(probe, left[key] == probe["_nin_key"], "left_anti")
    # Empty subquery: everything survives, NULL keys included.  A NULL in the
    # subquery: nothing survives.  Otherwise a NULL key is unknown, so dropped.
    keep = (sub_rows == 0) | ((F.coalesce(sub_has_null, F.lit(0)) == 0) & F.col(key).isNotNull())
    return kept.where(keep)


def explode_id_list(df: DataFrame, owner_cols: list[str], list_col: str, token_alias: str = "token",
                    distinct: bool = True) -> DataFrame:
    """One row per (owner, token) of a whitespace-separated id list."""
    tokens = whitespace_tokens(F.col(list_col))
    if distinct:
        tokens = F.array_distinct(tokens)
    return df.select(*owner_cols, F.explode(tokens).alias(token_alias))

