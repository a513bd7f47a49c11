"""Summaries and consistency reports over the relational movie database.

These complement the fixed questions in ``relational``: per-actor and
per-director career spans, genre-code counts, people sharing a name,
per-person award summaries, award counts per year and type, and credits or
awards that point at ids missing from the database.

Every aggregate is keyed by an id or a code and runs partial-then-final.
Lists in the results (ids of a shared name, award types of a person) are
de-duplicated before they are collected, so each holds only distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table, read_tables


def actor_career_span(actor: DataFrame, movie: DataFrame) -> DataFrame:
    """Distinct movies and first/last release year per credited actor (unknown movies drop out)."""
    credits = actor.select("actor_id", "movie_id").distinct()
    joined = credits.join(movie.select(F.col("id").alias("movie_id"), "year"), "movie_id")
    return joined.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("num_movies"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def actor_career_span_job(spark: SparkSession, folder: str) -> DataFrame:
    return actor_career_span(read_table(spark, folder, "actor"), read_table(spark, folder, "movie"))


ACTOR_CAREER_SPAN_SQL = """
SELECT a.actor_id, count(DISTINCT a.movie_id) AS num_movies, min(m.year) AS first_year, max(m.year) AS last_year
FROM actor a JOIN movie m ON a.movie_id = m.id GROUP BY a.actor_id
"""


def genre_letter_counts(movie: DataFrame) -> DataFrame:
    """Movies and mean known runtime per one-letter genre code; a code repeated in one string counts once."""
    codes = movie.where(F.col("genre").isNotNull() & (F.col("genre") != "")).select(
        F.explode(F.array_distinct(F.split("genre", ""))).alias("code"), "runtime"
    )
    return codes.groupBy("code").agg(F.count(F.lit(1)).alias("num_movies"), F.avg("runtime").alias("avg_runtime"))


def genre_letter_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_letter_counts(read_table(spark, folder, "movie"))


GENRE_LETTER_COUNTS_SQL = """
SELECT code, count(*) AS num_movies, avg(runtime) AS avg_runtime FROM (
  SELECT DISTINCT id, unnest(string_split(genre, '')) AS code, runtime FROM movie WHERE genre <> '')
GROUP BY code
"""


def namesake_people(person: DataFrame) -> DataFrame:
    """Names held by two or more distinct ids, with those ids sorted."""
    pairs = person.select("name", "id").where(F.col("id").isNotNull()).distinct()
    grouped = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("num_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("num_ids") >= 2)


def namesake_people_job(spark: SparkSession, folder: str) -> DataFrame:
    return namesake_people(read_table(spark, folder, "person"))


NAMESAKE_PEOPLE_SQL = """
SELECT name, count(DISTINCT id) AS num_ids, list_sort(list(DISTINCT id)) AS ids
FROM person GROUP BY name HAVING count(DISTINCT id) >= 2
"""


def person_award_summary(oscar: DataFrame, person: DataFrame) -> DataFrame:
    """Per awarded person id: award rows, sorted distinct types, first/last award year, and the name."""
    per_person = (
        oscar.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("num_awards"),
            F.array_sort(F.collect_set("type")).alias("types"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    names = person.select(F.col("id").alias("person_id"), "name")
    return per_person.join(names, "person_id", "left").select(
        "person_id", "name", "num_awards", "types", "first_year", "last_year"
    )


def person_award_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return person_award_summary(read_table(spark, folder, "oscar"), read_table(spark, folder, "person"))


PERSON_AWARD_SUMMARY_SQL = """
SELECT o.person_id, any_value(p.name) AS name, count(*) AS num_awards, list_sort(list(DISTINCT o.type)) AS types,
       min(o.year) AS first_year, max(o.year) AS last_year
FROM oscar o LEFT JOIN person p ON p.id = o.person_id
WHERE o.person_id IS NOT NULL GROUP BY o.person_id
"""


def _orphans(source: DataFrame, source_name: str, column: str, keys: DataFrame) -> DataFrame:
    counted = source.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )
    missing = counted.join(keys.select(F.col("id").alias("missing_id")), "missing_id", "left_anti")
    return missing.select(
        F.lit(source_name).alias("source"), F.lit(column).alias("column"), "missing_id", "num_rows"
    )


def orphan_credits(actor: DataFrame, director: DataFrame, oscar: DataFrame, movie: DataFrame,
                   person: DataFrame) -> DataFrame:
    """Ids in credits and awards that match no movie or person, with how many rows carry them.

    Each source column is first counted per id, so the anti join against the
    movie or person ids sees one row per distinct id rather than every credit.
    """
    movies = movie.select("id")
    people = person.select("id")
    checks = [
        _orphans(actor, "actor", "movie_id", movies),
        _orphans(actor, "actor", "actor_id", people),
        _orphans(director, "director", "movie_id", movies),
        _orphans(director, "director", "director_id", people),
        _orphans(oscar, "oscar", "movie_id", movies),
        _orphans(oscar, "oscar", "person_id", people),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orphan_credits_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = [read_table(spark, folder, t) for t in ("actor", "director", "oscar", "movie", "person")]
    return orphan_credits(*tables)


ORPHAN_CREDITS_SQL = """
SELECT 'actor' AS source, 'movie_id' AS "column", movie_id AS missing_id, count(*) AS num_rows FROM actor
WHERE movie_id NOT IN (SELECT id FROM movie) GROUP BY movie_id
UNION ALL
SELECT 'actor', 'actor_id', actor_id, count(*) FROM actor WHERE actor_id NOT IN (SELECT id FROM person) GROUP BY actor_id
UNION ALL
SELECT 'director', 'movie_id', movie_id, count(*) FROM director WHERE movie_id NOT IN (SELECT id FROM movie) GROUP BY movie_id
UNION ALL
SELECT 'director', 'director_id', director_id, count(*) FROM director
WHERE director_id NOT IN (SELECT id FROM person) GROUP BY director_id
UNION ALL
SELECT 'oscar', 'movie_id', movie_id, count(*) FROM oscar WHERE movie_id NOT IN (SELECT id FROM movie) GROUP BY movie_id
UNION ALL
SELECT 'oscar', 'person_id', person_id, count(*) FROM oscar
WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT id FROM person) GROUP BY person_id
"""


def director_career_span(director: DataFrame, movie: DataFrame) -> DataFrame:
    """Distinct movies and first/last release year per credited director (unknown movies drop out)."""
    credits = director.select("director_id", "movie_id").distinct()
    joined = credits.join(movie.select(F.col("id").alias("movie_id"), "year"), "movie_id")
    return joined.groupBy("director_id").agg(
        F.count(F.lit(1)).alias("num_movies"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def director_career_span_job(spark: SparkSession, folder: str) -> DataFrame:
    return director_career_span(read_table(spark, folder, "director"), read_table(spark, folder, "movie"))


DIRECTOR_CAREER_SPAN_SQL = """
SELECT d.director_id, count(DISTINCT d.movie_id) AS num_movies, min(m.year) AS first_year, max(m.year) AS last_year
FROM director d JOIN movie m ON d.movie_id = m.id GROUP BY d.director_id
"""


def award_counts_by_year(oscar: DataFrame) -> DataFrame:
    """Award rows per award year and type, with the distinct movies and people honoured."""
    return oscar.groupBy("year", "type").agg(
        F.count(F.lit(1)).alias("num_awards"),
        F.count_distinct("movie_id").alias("num_movies"),
        F.count_distinct("person_id").alias("num_people"),
    )


def award_counts_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return award_counts_by_year(read_table(spark, folder, "oscar"))


AWARD_COUNTS_BY_YEAR_SQL = """
SELECT year, type, count(*) AS num_awards, count(DISTINCT movie_id) AS num_movies,
       count(DISTINCT person_id) AS num_people
FROM oscar GROUP BY year, type
"""


def person_filmography_summary(actor: DataFrame, director: DataFrame, movie: DataFrame, oscar: DataFrame) -> DataFrame:
    """``(person_id, num_acted, num_directed, num_movies, award_share)`` for everyone credited in a known movie.

    A person's roles in one movie are merged before they are counted, so a movie
    both acted in and directed is one movie.  ``award_share`` is the share of the
    person's movies that have an award of any kind.
    """
    acted = actor.select(F.col("actor_id").alias("person_id"), "movie_id", F.lit(1).alias("acted"), F.lit(0).alias("directed"))
    directed = director.select(F.col("director_id").alias("person_id"), "movie_id", F.lit(0).alias("acted"), F.lit(1).alias("directed"))
    credits = acted.unionByName(directed).where(F.col("person_id").isNotNull())
    roles = credits.groupBy("movie_id", "person_id").agg(F.max("acted").alias("acted"), F.max("directed").alias("directed"))
    awarded = oscar.select("movie_id", F.lit(1).alias("awarded")).distinct()
    movies = movie.select(F.col("id").alias("movie_id")).distinct().join(awarded, "movie_id", "left")
    return (
        roles.join(movies, "movie_id")
        .groupBy("person_id")
        .agg(
            F.sum("acted").alias("num_acted"),
            F.sum("directed").alias("num_directed"),
            F.count(F.lit(1)).alias("num_movies"),
            (F.count("awarded") / F.count(F.lit(1))).alias("award_share"),
        )
    )


def person_filmography_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return person_filmography_summary(*read_tables(spark, folder, "actor", "director", "movie", "oscar"))


PERSON_FILMOGRAPHY_SUMMARY_SQL = """
WITH c AS (
  SELECT actor_id AS person_id, movie_id, 'acted' AS role FROM actor
  UNION ALL SELECT director_id, movie_id, 'directed' FROM director),
k AS (SELECT * FROM c WHERE movie_id IN (SELECT id FROM movie))
SELECT person_id, count(DISTINCT movie_id) FILTER (WHERE role = 'acted') AS num_acted,
       count(DISTINCT movie_id) FILTER (WHERE role = 'directed') AS num_directed, count(DISTINCT movie_id) AS num_movies,
       count(DISTINCT movie_id) FILTER (WHERE movie_id IN (SELECT movie_id FROM oscar)) / count(DISTINCT movie_id) AS award_share
FROM k GROUP BY person_id
"""
