"""Evaluate an expensive expression once per row.

After a plain projection, the optimizer pushes a later filter below it and
substitutes the projected expression into every reference, and collapsing
projections does the same for every field read from a projected struct.  A
split line, a parsed JSON document or a parsed XML fragment would then be
computed again for each check and each field.  A one-element ``explode`` is a
generator, which filters are not pushed through and projections are not
collapsed into, so the expression is computed once and later steps read the
resulting column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` holding ``expr``, computed once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
