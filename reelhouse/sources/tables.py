"""Parquet tables of the movie database, the user records and the keyed table.

Every table is read with an explicit schema, so a file whose columns drift is
caught at read time instead of silently re-typed by inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    "person": "id string, name string, dob date, pob string",
    "movie": "id string, name string, year int, rating string, runtime int, genre string, earnings_rank int",
    "actor": "actor_id string, movie_id string",
    "director": "director_id string, movie_id string",
    "oscar": "movie_id string, person_id string, type string, year int",
    "movie_json": "doc string",
    "people_json": "doc string",
    "award_json": "doc string",
    "xml_nodes": "tag string, fragment string",
    "user_lines": "value string",
    "stored_rows": "id bigint, code string, label string, score double",
    "insert_batch": "seq bigint, submitted_at timestamp, vals array<string>",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
