"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import written

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: every fifth by the CRC-32 of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == 0


def spread(doc_id: Column) -> Column:
    """A number below 2**32 for each id, evenly spread."""
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << 32))


def first_of_each_label(rows: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of each label, those with the smallest hashes of their ids."""
    order = Window.partitionBy("label").orderBy(spread(F.col("doc_id")), "doc_id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place")


def training_sample(rows: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of each label in ``rows``, which has ``doc_id``, ``label`` and any other columns.

    Rows without a label or an id, and those held out, are not taken.  The labels are
    counted first, so that each task passes on only the rows whose hash is small enough
    for their label's share: about twice the sample in all, however many tasks there are.
    """
    known = rows.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = written(known.groupBy("label").agg(F.count("*").alias("label_rows")), "training-labels")
    small = spread(F.col("doc_id")) * F.col("label_rows").cast("double") < F.lit(float((2 * per_label + 100) << 32))
    return first_of_each_label(known.join(counts, "label").where(small).select(*rows.columns), per_label)
