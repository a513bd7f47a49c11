"""Jobs on the keyed table ``stored_rows`` (id INTEGER PRIMARY KEY, code CHAR(3), label VARCHAR(10), score REAL).

* ``select_stored_rows``: all columns, optionally restricted by one equality
  predicate; the number of rows returned is counted during the write with an
  ``Observation`` and reported, so no second pass over the data is needed.
* ``validate_insert_batch``: type and width checks of a batch of positional
  insert requests, without writing.
* ``insert_unique_batch``: append the batch to a stored table, never
  overwriting a key; see ``reelhouse.operators.table_writes``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.table_writes import STORED_ROWS_SPEC, TableSpec, insert_unique, validate_requests
from reelhouse.session import new_run_folder
from reelhouse.sources.tables import read_table

log = logging.getLogger(__name__)


def select_rows(table: DataFrame, column: str | None = None, value=None, where: Column | None = None) -> DataFrame:
    """All rows, those whose ``column`` equals ``value`` (stored text compares as stored), or ``where``.

    A NULL column value never matches.  The predicate is a column expression,
    so it reaches the Parquet scan as a pushed filter.
    """
    out = table
    if column is not None:
        out = out.where(F.col(column) == F.lit(value))
    if where is not None:
        out = out.where(where)
    return out


def select_and_count(spark: SparkSession, table: DataFrame, target: str, column: str | None = None,
                     value=None) -> tuple[DataFrame, int]:
    """Write the selection to ``target`` and return it with its row count, counted during the write."""
    seen = Observation("selected_rows")
    selected = select_rows(table, column, value).observe(seen, F.count(F.lit(1)).alias("rows"))
    selected.write.mode("errorifexists").parquet(target)
    n = int(seen.get["rows"])
    log.info("selected %d rows into %s", n, target)
    return spark.read.schema(table.schema).parquet(target), n


def select_stored_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``stored_rows`` whose code is 'AB ' (CHAR(3), so padded); the count goes to a report file."""
    run = new_run_folder(spark, "select_stored_rows")
    rows, n = select_and_count(spark, read_table(spark, folder, "stored_rows"), f"{run}/rows", "code", "AB ")
    spark.createDataFrame([(f"rows_selected\t{n}",)], "value string").coalesce(1).write.text(f"{run}/report")
    return rows


SELECT_STORED_ROWS_SQL = "SELECT id, code, label, score FROM stored_rows WHERE code = 'AB '"


def validate_insert_batch(batch: DataFrame, spec: TableSpec = STORED_ROWS_SPEC) -> DataFrame:
    """One row per request: seq, converted id/code/label/score, and the reject reason (null if valid)."""
    return validate_requests(batch, spec, "vals", keep=("seq",))


def validate_insert_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_insert_batch(read_table(spark, folder, "insert_batch"))


VALIDATED_REQUESTS_CTE = r"""
WITH v AS (
  SELECT seq, vals,
    CASE WHEN len(vals) <> 4 THEN 'wrong_arity'
         WHEN vals[1] IS NULL THEN 'null_key'
         WHEN NOT regexp_full_match(vals[1], '-?[0-9]{1,18}') THEN 'invalid_value'
         WHEN vals[4] IS NOT NULL AND NOT regexp_full_match(vals[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'invalid_value'
    END AS reason
  FROM insert_batch),
c AS (
  SELECT seq,
    CASE WHEN reason IS NULL THEN CAST(vals[1] AS BIGINT) END AS id,
    CASE WHEN reason IS NULL THEN rpad(substr(vals[2], 1, 3), 3, ' ') END AS code,
    CASE WHEN reason IS NULL THEN substr(vals[3], 1, 10) END AS label,
    CASE WHEN reason IS NULL THEN CAST(vals[4] AS DOUBLE) END AS score,
    reason
  FROM v)
"""

VALIDATE_INSERT_BATCH_SQL = VALIDATED_REQUESTS_CTE + "SELECT seq, id, code, label, score, reason FROM c"

def insert_unique_batch(spark: SparkSession, table_path: str, batch: DataFrame, run_folder: str,
                        spec: TableSpec = STORED_ROWS_SPEC) -> DataFrame:
    """Insert ``batch`` into the Parquet table at ``table_path``; return the table after the insert.

    Rejects go to ``<run_folder>/quarantine`` and accepted rows are staged in
    ``<run_folder>/staging`` before the append.
    """
    counts = insert_unique(spark, table_path, batch, f"{run_folder}/staging", f"{run_folder}/quarantine", spec)
    log.info("insert batch: %s", counts)
    return spark.read.schema(spec.ddl).parquet(table_path)
