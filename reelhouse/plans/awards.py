"""Add awards of the document export to the relational award table.

The table has no key: two equal rows are two awards, so nothing can be looked up to
see whether an export was already added.  Instead each export is added as a batch
with a number.  A batch's rows appear in the table at once, as the folder
``batch_id=<number>``, or not at all, and a batch that is there is never added again.
A load that stopped at any point can therefore simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.once import with_once
from reelhouse.sources.documents import is_object, parsed_line, text_at, type_at
from reelhouse.sources.tables import TABLE_SCHEMAS
from reelhouse.streaming.sinks import write_batch_once

AWARD_COLUMNS = ["movie_id", "person_id", "type", "year"]


def integer_at(value: Column, path: str) -> Column:
    """The integer at ``path`` if it fits an int column, else null."""
    return F.when(type_at(value, path) == "BIGINT", F.try_variant_get(value, path, "int"))


def award_requests(lines: DataFrame) -> DataFrame:
    """``(doc, valid, movie_id, person_id, type, year)`` for each exported line.

    A line is valid when it is one JSON object whose ``movie.id`` and ``type`` are
    texts and whose ``year`` is an integer.  A ``person.id`` that is no text is null.
    """
    parsed = with_once(lines.select("doc"), "_v", parsed_line(F.col("doc")))
    award = parsed.select(
        "doc",
        is_object(F.col("_v"), F.col("doc")).alias("object"),
        text_at(F.col("_v"), "$[0].movie.id").alias("movie_id"),
        text_at(F.col("_v"), "$[0].person.id").alias("person_id"),
        text_at(F.col("_v"), "$[0].type").alias("type"),
        integer_at(F.col("_v"), "$[0].year").alias("year"),
    )
    valid = F.col("object") & F.col("movie_id").isNotNull() & F.col("type").isNotNull() & F.col("year").isNotNull()
    return award.select("doc", valid.alias("valid"), *AWARD_COLUMNS)


def read_awards(spark: SparkSession, table: str) -> DataFrame:
    """All rows of an award table that is kept in batches."""
    return spark.read.schema(TABLE_SCHEMAS["oscar"]).parquet(table).select(*AWARD_COLUMNS)


def append_award_documents(lines: DataFrame, table: str, work: str, batch_id: int) -> DataFrame:
    """Add the valid lines to the award table at ``table`` as batch ``batch_id``; return the table after it.

    What is done with each line is first decided in ``<work>/decided``, and rejected
    lines go to ``<work>/quarantine``.  A repeated load with the same folder and
    number keeps to the first decision.
    """
    spark, root = lines.sparkSession, work.rstrip("/")
    write_batch_once(award_requests(lines), f"{root}/decided", batch_id)
    decided = spark.read.parquet(f"{root}/decided/batch_id={batch_id}")
    write_batch_once(decided.where(~F.col("valid")).select("doc"), f"{root}/quarantine", batch_id)
    write_batch_once(decided.where("valid").select(*AWARD_COLUMNS), table, batch_id)
    return read_awards(spark, table)


# The table after all lines of award_json were added to oscar.
APPEND_AWARD_DOCUMENTS_SQL = """
WITH d AS (SELECT CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS d FROM award_json)
SELECT movie_id, person_id, type, year FROM oscar
UNION ALL
SELECT json_extract_string(d, '$.movie.id'),
       CASE WHEN json_type(d, '$.person.id') = 'VARCHAR' THEN json_extract_string(d, '$.person.id') END,
       json_extract_string(d, '$.type'), TRY_CAST(json_extract_string(d, '$.year') AS INTEGER)
FROM d
WHERE json_type(d) = 'OBJECT' AND json_type(d, '$.movie.id') = 'VARCHAR' AND json_type(d, '$.type') = 'VARCHAR'
  AND json_type(d, '$.year') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(d, '$.year') AS INTEGER) IS NOT NULL
"""
