"""Questions over the relational movie database (person, movie, actor, director, oscar).

Each query is a function of DataFrames plus parameters, followed by a
``*_job(spark, folder)`` runner that reads the tables from ``folder``.  The
``*_SQL`` constants state each result in DuckDB SQL over the same tables and
are used by the tests as an independent oracle.

Scale notes, common to the file:

* Aggregations run partial-then-final, so a person or movie holding a third of
  all credits or awards costs one partial row per task, not one hot task.
* Counts over award and credit rows are taken *before* joining to the
  dimension table, which shrinks the join input to one row per key.
* Joins are declared plainly; Catalyst and AQE choose broadcast (by measured
  size at runtime) or sort-merge.  Nothing is broadcast by hint.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import ascii_ci_contains, ascii_ci_endswith
from reelhouse.operators.table_writes import update_where, write_new_version
from reelhouse.session import new_run_folder
from reelhouse.sources.tables import read_table, table_path

# ---------------------------------------------------------------------------
# Simple selections


def movies_by_rating(movie: DataFrame, rating: str = "R") -> DataFrame:
    """Name and year of every movie with the given rating (null never matches)."""
    return movie.where(F.col("rating") == F.lit(rating)).select("name", "year")


def movies_by_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return movies_by_rating(read_table(spark, folder, "movie"))


MOVIES_BY_RATING_SQL = "SELECT name, year FROM movie WHERE rating = 'R'"


def people_by_name(person: DataFrame, pattern: str = "Joy") -> DataFrame:
    """People whose name contains ``pattern``, ASCII letters compared without case."""
    return person.where(ascii_ci_contains("name", pattern)).select("name", "dob")


def people_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return people_by_name(read_table(spark, folder, "person"))


PEOPLE_BY_NAME_SQL = """
SELECT name, dob FROM person
WHERE contains(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'joy')
"""


def movie_runtimes(movie: DataFrame, titles: Sequence[str] = ("Echo", "The Echo")) -> DataFrame:
    """Name and runtime of every movie whose name is exactly one of ``titles``."""
    return movie.where(F.col("name").isin(list(titles))).select("name", "runtime")


def movie_runtimes_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_runtimes(read_table(spark, folder, "movie"))


MOVIE_RUNTIMES_SQL = "SELECT name, runtime FROM movie WHERE name IN ('Echo', 'The Echo')"


# ---------------------------------------------------------------------------
# Joins


def filmography(person: DataFrame, actor: DataFrame, movie: DataFrame, name: str = "Corvin Aldermoor") -> DataFrame:
    """Movie names credited to people called ``name``, one row per (person, credit row, movie)."""
    p = person.where(F.col("name") == F.lit(name)).select(F.col("id").alias("actor_id"))
    credits = actor.join(p, "actor_id").select(F.col("movie_id").alias("id"))
    return credits.join(movie.select("id", "name"), "id").select("name")


def filmography_job(spark: SparkSession, folder: str) -> DataFrame:
    person, actor, movie = (read_table(spark, folder, t) for t in ("person", "actor", "movie"))
    return filmography(person, actor, movie)


def winners_born_in(person: DataFrame, oscar: DataFrame, place: str = ", Valdoria") -> DataFrame:
    """Number of distinct award winners whose birthplace ends with ``place`` (one row)."""
    born = person.where(ascii_ci_endswith("pob", place)).select("id")
    winners = oscar.where(F.col("person_id").isNotNull()).select(F.col("person_id").alias("id"))
    return born.join(winners, "id", "left_semi").agg(F.count_distinct("id").alias("num_winners"))


def winners_born_in_job(spark: SparkSession, folder: str) -> DataFrame:
    return winners_born_in(read_table(spark, folder, "person"), read_table(spark, folder, "oscar"))


def top_grossers_by_rating(movie: DataFrame, max_rank: int = 200) -> DataFrame:
    """Per rating, ranked movies within ``max_rank``; the NULL rating group counts 0 (``COUNT(rating)``)."""
    ranked = movie.where(F.col("earnings_rank").isNotNull() & (F.col("earnings_rank") <= max_rank))
    return ranked.groupBy("rating").agg(
        F.count("rating").alias("num_top_grossers"),
        F.min("earnings_rank").alias("best_rank"),
    )


def top_grossers_by_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_grossers_by_rating(read_table(spark, folder, "movie"))


TOP_GROSSERS_BY_RATING_SQL = """
SELECT rating, count(rating) AS num_top_grossers, min(earnings_rank) AS best_rank
FROM movie WHERE earnings_rank <= 200 GROUP BY rating
"""


def earliest_in_genre(movie: DataFrame, code: str = "N") -> DataFrame:
    """Movies of a genre released in that genre's earliest year, all ties kept.

    The earliest year is a one-row aggregate used as a scalar subquery, so the
    final step is a filter on the scan rather than a join or a global window.
    """
    in_genre = movie.where(ascii_ci_contains("genre", code))
    first_year = in_genre.select(F.min("year")).scalar()
    return in_genre.where(F.col("year") == first_year).select("name", "year")


def earliest_in_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return earliest_in_genre(read_table(spark, folder, "movie"))


EARLIEST_IN_GENRE_SQL = """
WITH g AS (SELECT * FROM movie
           WHERE contains(translate(genre, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'n'))
SELECT name, year FROM g WHERE year = (SELECT min(year) FROM g)
"""


def frequent_winners(person: DataFrame, oscar: DataFrame, min_awards: int = 3) -> DataFrame:
    """People (by id) with at least ``min_awards`` award rows, most awarded first."""
    counts = (
        oscar.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("num_awards"))
        .where(F.col("num_awards") >= min_awards)
    )
    joined = counts.join(person.select(F.col("id").alias("person_id"), "name"), "person_id")
    return joined.select("name", "num_awards").orderBy(F.col("num_awards").desc(), F.col("name").asc())


def frequent_winners_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_winners(read_table(spark, folder, "person"), read_table(spark, folder, "oscar"))


def awards_per_movie(movie: DataFrame, oscar: DataFrame, year: int = 2023) -> DataFrame:
    """Award rows per movie name for one release year; movies without awards show 0."""
    per_movie = oscar.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    films = movie.where(F.col("year") == year).select("id", "name")
    joined = films.join(per_movie, films["id"] == per_movie["movie_id"], "left")
    return joined.groupBy("name").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_awards"))


def awards_per_movie_job(spark: SparkSession, folder: str) -> DataFrame:
    return awards_per_movie(read_table(spark, folder, "movie"), read_table(spark, folder, "oscar"))


def inactive_actors(actor: DataFrame, movie: DataFrame, since: int = 2014) -> DataFrame:
    """Distinct actors with no credit in a movie released in or after ``since`` (``NOT IN`` rules).

    Written as one aggregation per actor instead of join + anti join + distinct:
    every credit is tagged recent or not with a join to movie, then each actor
    is kept when none of their credits is recent.  A NULL actor among the recent
    ones makes ``NOT IN`` false for everyone, so the count becomes 0.
    """
    recent_films = movie.where(F.col("year") >= since).select(F.col("id").alias("movie_id"), F.lit(True).alias("recent"))
    tagged = actor.select("actor_id", "movie_id").join(recent_films, "movie_id", "left")
    per_actor = tagged.groupBy("actor_id").agg(F.max(F.coalesce("recent", F.lit(False))).alias("recent"))
    summary = per_actor.agg(
        F.count(F.when(F.col("actor_id").isNotNull() & ~F.col("recent"), True)).alias("quiet"),
        F.max(F.col("actor_id").isNull() & F.col("recent")).alias("null_recent"),
    )
    return summary.select(
        F.when(F.coalesce("null_recent", F.lit(False)), F.lit(0).cast("bigint")).otherwise(F.col("quiet")).alias("num_actors")
    )


def inactive_actors_job(spark: SparkSession, folder: str) -> DataFrame:
    return inactive_actors(read_table(spark, folder, "actor"), read_table(spark, folder, "movie"))


def runtime_by_award(oscar: DataFrame, movie: DataFrame) -> DataFrame:
    """Mean runtime of awarded movies per award type, weighted by award rows.

    Award rows are first counted per (movie, type); the weighted mean
    ``sum(runtime * n) / sum(n)`` over non-null runtimes equals the mean over
    the joined rows, computed exactly in integers before the final division.
    """
    per_movie = oscar.groupBy("movie_id", "type").agg(F.count(F.lit(1)).alias("n"))
    joined = per_movie.join(movie.select(F.col("id").alias("movie_id"), "runtime"), "movie_id")
    known = F.col("runtime").isNotNull()
    return joined.groupBy("type").agg(
        (
            F.sum(F.when(known, F.col("runtime").cast("bigint") * F.col("n")))
            / F.sum(F.when(known, F.col("n")))
        ).cast("double").alias("avg_runtime")
    )


def runtime_by_award_job(spark: SparkSession, folder: str) -> DataFrame:
    return runtime_by_award(read_table(spark, folder, "oscar"), read_table(spark, folder, "movie"))


def oldest_youngest(person: DataFrame) -> DataFrame:
    """People born on the earliest or the latest known date, all ties kept.

    Both extremes come from one aggregate evaluated as scalar subqueries, so
    the plan is a filtered scan with no join and no single-partition window.
    """
    bounds = person.agg(F.min("dob").alias("lo"), F.max("dob").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    return person.where((F.col("dob") == lo) | (F.col("dob") == hi)).select("name", "dob")


def oldest_youngest_job(spark: SparkSession, folder: str) -> DataFrame:
    return oldest_youngest(read_table(spark, folder, "person"))


# ---------------------------------------------------------------------------
# Update


def update_person(
    person: DataFrame,
    name: str = "Ilsa Quenbrook",
    new_dob: _dt.date = _dt.date(1995, 12, 27),
    new_pob: str = "Harbor Point, Navenvel, Valdoria",
) -> DataFrame:
    """``UPDATE person SET dob = new_dob, pob = new_pob WHERE name = name`` as a new table version."""
    return update_where(
        person,
        F.col("name") == F.lit(name),
        {"dob": F.lit(new_dob), "pob": F.lit(new_pob)},
    )


def update_person_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the updated person table to a new folder and return it read back from there."""
    updated = update_person(read_table(spark, folder, "person"))
    target = new_run_folder(spark, "update_person") + "/person"
    return write_new_version(spark, updated, target, sources=[table_path(folder, "person")])


UPDATE_PERSON_SQL = """
SELECT id, name,
       CASE WHEN name = 'Ilsa Quenbrook' THEN DATE '1995-12-27' ELSE dob END AS dob,
       CASE WHEN name = 'Ilsa Quenbrook' THEN 'Harbor Point, Navenvel, Valdoria' ELSE pob END AS pob
FROM person
"""
