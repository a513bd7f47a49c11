"""Render result rows as XML elements.

Each row becomes one element named ``row_tag``; scalar columns become child
elements, array columns become repeated children named after the array's
element name, and null values are left out.  Text is escaped by Spark's XML
writer, so ``A & B`` is written as ``A &amp; B``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def xml_element(df: DataFrame, row_tag: str, repeated: Mapping[str, str] | None = None) -> DataFrame:
    """A one-column ``xml`` DataFrame: each row rendered as ``<row_tag>...</row_tag>``.

    ``repeated`` maps an array column to the tag of its repeated children.
    """
    repeated = dict(repeated or {})
    fields = [F.col(c).alias(repeated.get(c, c)) for c in df.columns]
    return df.select(F.to_xml(F.struct(*fields), {"rowTag": row_tag, "indent": ""}).alias("xml"))


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str = "results",
              repeated: Mapping[str, str] | None = None) -> None:
    """Write rows as one XML document per output file, under ``root_tag``."""
    repeated = dict(repeated or {})
    renamed = df.select(*[F.col(c).alias(repeated.get(c, c)) for c in df.columns])
    renamed.write.mode("errorifexists").option("rowTag", row_tag).option("rootTag", root_tag).xml(path)
