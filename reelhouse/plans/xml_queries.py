"""Questions over the XML export, where movies, people and awards link through id-list attributes.

``movie/@actors`` lists person ids and ``person/@oscars`` lists award ids.  The
links are resolved by exploding each list into whole tokens and joining on
equality, so ``P1`` never matches inside ``P12`` and Spark can hash-partition
the join; a substring test would force a nested-loop join over all pairs.

Nested results (a person's awards, an actor's movies) are gathered per person
with ``collect_list`` after a shuffle on the person id; a list is bounded by
that person's own links.  Where a threshold applies, links are counted first
(partial aggregation) and lists are built only for the people that pass.

Jobs write the typed rows as Parquet, render them as XML elements from the
written copy, and return the rows.  The XML cannot be restated in DuckDB, so
the tests check these queries against the relational tables and hand-made
fragments instead of SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.xml_render import write_xml
from reelhouse.operators.joins import explode_id_list
from reelhouse.session import new_run_folder
from reelhouse.sources.tables import read_table
from reelhouse.sources.xml import (
    XML_TABLE_SCHEMA,
    malformed,
    movie_elements,
    oscar_elements,
    person_elements,
    typed_elements,
)


def _nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "xml_nodes")


def _label(text: Column, year_text: Column) -> Column:
    """``'TEXT - YEAR'`` with absent parts as ''."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit(" - "), F.coalesce(year_text, F.lit("")))


def _ordered_labels(entries: Column) -> Column:
    """Labels of ``struct(year, label)`` entries, ordered by year then label."""
    return F.transform(F.array_sort(entries), lambda e: e["label"])


def _write_and_render(spark: SparkSession, rows: DataFrame, job: str, row_tag: str,
                      repeated: Mapping[str, str] | None = None, order: Sequence[Column] = (),
                      left_out: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a table and as XML elements without the columns ``left_out``; return the rows."""
    run = new_run_folder(spark, job)
    rows.write.mode("errorifexists").parquet(f"{run}/rows")
    written = spark.read.schema(rows.schema).parquet(f"{run}/rows")
    write_xml((written.orderBy(*order) if order else written).drop(*left_out), f"{run}/xml", row_tag, repeated=repeated)
    return written.orderBy(*order) if order else written


# ---------------------------------------------------------------------------
# Parsing into tables


def xml_to_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write movie, person and oscar tables plus a quarantine of malformed fragments; return all rows."""
    nodes = _nodes(spark, folder)
    run = new_run_folder(spark, "xml_to_tables")
    typed = typed_elements(nodes)
    typed.write.mode("errorifexists").partitionBy("tag").parquet(f"{run}/elements")
    malformed(nodes).write.mode("errorifexists").parquet(f"{run}/quarantine")
    written = spark.read.schema(XML_TABLE_SCHEMA).parquet(f"{run}/elements")
    return written.select(*typed.columns)


# ---------------------------------------------------------------------------
# Queries


def movies_by_year(nodes: DataFrame, year: int = 1990) -> DataFrame:
    """Names of movie elements whose year, read as a number, equals ``year``."""
    movies = movie_elements(nodes)
    return movies.where(F.col("year_text").try_cast("double") == float(year)).select("name")


def movies_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return movies_by_year(_nodes(spark, folder))


def movie_ids(nodes: DataFrame, titles: Sequence[str] = ("Echo", "The Echo")) -> DataFrame:
    """Id attributes of movie elements whose decoded name is exactly one of ``titles``."""
    return movie_elements(nodes).where(F.col("name").isin(list(titles))).select("id")


def movie_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_ids(_nodes(spark, folder))


def filmography(nodes: DataFrame, person: str = "Corvin Aldermoor") -> DataFrame:
    """Movie elements whose actor list names a person called ``person`` (namesakes included)."""
    ids = person_elements(nodes).where(F.col("name") == F.lit(person)).select(F.col("id").alias("token"))
    movies = movie_elements(nodes)
    linked = explode_id_list(movies, ["id"], "actors").join(ids, "token", "left_semi").select("id").distinct()
    return movies.join(linked, "id", "left_semi").select("id", "name", "year", "runtime")


def filmography_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = filmography(_nodes(spark, folder))
    return _write_and_render(spark, rows, "xml_filmography", "movie", left_out=["id"])


def top_grossers_by_rating(nodes: DataFrame) -> DataFrame:
    """Per rating text, movies carrying an ``earnings_rank`` child (even empty), without a rank limit."""
    movies = movie_elements(nodes).where(F.col("earnings_rank_text").isNotNull() & F.col("rating").isNotNull())
    return movies.groupBy("rating").agg(
        F.count(F.lit(1)).alias("num_top_grossers"), F.min("earnings_rank").alias("best_rank")
    )


def top_grossers_by_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = top_grossers_by_rating(_nodes(spark, folder))
    return _write_and_render(spark, rows, "xml_top_grossers_by_rating", "profitable_rating", order=[F.col("rating")])


def winners_with_awards(nodes: DataFrame, place: str = ", Valdoria") -> DataFrame:
    """People born in ``place`` (substring, case-sensitive) with an oscars list, and their awards by year."""
    people = person_elements(nodes).where(F.col("pob").contains(place) & F.col("oscars").isNotNull())
    links = explode_id_list(people, ["id"], "oscars", token_alias="oscar_id")
    oscars = oscar_elements(nodes).select(
        F.col("id").alias("oscar_id"), F.struct(F.col("year").alias("year"), _label(F.col("type"), F.col("year_text")).alias("label")).alias("entry")
    )
    lists = links.join(oscars, "oscar_id").groupBy("id").agg(F.collect_list("entry").alias("entries"))
    return people.join(lists, "id", "left").select(
        "name", "pob", F.coalesce(_ordered_labels(F.col("entries")), F.array().cast("array<string>")).alias("oscars")
    )


def winners_with_awards_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = winners_with_awards(_nodes(spark, folder))
    return _write_and_render(spark, rows, "xml_winners_with_awards", "mass_oscar_winner",
                             repeated={"oscars": "oscar"}, order=[F.col("name")])


def prolific_actors(nodes: DataFrame, min_movies: int = 10) -> DataFrame:
    """People listed in at least ``min_movies`` movie elements, with year span and movies by year."""
    movies = movie_elements(nodes)
    links = explode_id_list(movies, ["name", "year", "year_text"], "actors", token_alias="id")
    spans = (
        links.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("first_appeared"), F.max("year").alias("last_appeared"))
        .where(F.col("n") >= min_movies)
    )
    entries = (
        links.join(spans.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(F.collect_list(F.struct(F.col("year").alias("year"), _label(F.col("name"), F.col("year_text")).alias("label"))).alias("entries"))
    )
    people = person_elements(nodes).select("id", "name")
    return people.join(spans, "id").join(entries, "id").select(
        "name", "first_appeared", "last_appeared", _ordered_labels(F.col("entries")).alias("movies")
    )


def prolific_actors_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = prolific_actors(_nodes(spark, folder))
    return _write_and_render(spark, rows, "xml_prolific_actors", "prolific_actor",
                             repeated={"movies": "movie"}, order=[F.col("name")])
