"""Questions over the document export (movies, people and awards as nested documents).

Documents are parsed with the rules in ``reelhouse.sources.documents``.  The
queries follow the document store's semantics, which differ from the
relational ones on purpose: regexes are case-sensitive and unanchored,
grouping is by *name* (namesakes merge), a missing rating forms its own group
and counts its documents, and key presence is tested even for a null value.

``*_job(spark, folder)`` runners read the JSON-line tables from ``folder``.
The ``*_SQL`` constants restate the results with DuckDB's JSON functions, as an
independent test oracle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import matches
from reelhouse.operators.extremes import top_k
from reelhouse.session import new_run_folder
from reelhouse.sources.documents import (
    not_documents,
    parse_award_documents,
    parse_movie_documents,
    parse_people_documents,
)
from reelhouse.sources.tables import read_table


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return parse_movie_documents(read_table(spark, folder, "movie_json"))


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return parse_people_documents(read_table(spark, folder, "people_json"))


def _awards(spark: SparkSession, folder: str) -> DataFrame:
    return parse_award_documents(read_table(spark, folder, "award_json"))


# ---------------------------------------------------------------------------
# Parse jobs: typed table plus quarantine of lines that are not documents


def _parse_job(spark: SparkSession, folder: str, table: str, parser, job: str) -> DataFrame:
    lines = read_table(spark, folder, table)
    run = new_run_folder(spark, job)
    typed = parser(lines)
    typed.write.mode("errorifexists").parquet(f"{run}/table")
    not_documents(lines).write.mode("errorifexists").text(f"{run}/quarantine")
    return spark.read.schema(typed.schema).parquet(f"{run}/table")


def parse_movie_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed movie documents with rank presence and credit lists; unreadable lines quarantined."""
    return _parse_job(spark, folder, "movie_json", parse_movie_documents, "parse_movie_documents")


def parse_people_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed people documents with dates and dob presence; unreadable lines quarantined."""
    return _parse_job(spark, folder, "people_json", parse_people_documents, "parse_people_documents")


def parse_award_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed award documents with nested movie and person; unreadable lines quarantined."""
    return _parse_job(spark, folder, "award_json", parse_award_documents, "parse_award_documents")


# ---------------------------------------------------------------------------
# Queries


def movies_by_year(movies: DataFrame, year: int = 1990) -> DataFrame:
    """Names of movie documents whose year is the integer ``year`` (a year written as text never matches)."""
    return movies.where(F.col("year") == year).select("name")


def movies_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return movies_by_year(_movies(spark, folder))


def people_by_name(people: DataFrame, regex: str = "Joy") -> DataFrame:
    """Name and birth date of people documents whose name matches ``regex`` (case-sensitive)."""
    return people.where(matches("name", regex)).select("name", "dob")


def people_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return people_by_name(_people(spark, folder))


def movie_runtimes(movies: DataFrame, titles: Sequence[str] = ("Echo", "The Echo")) -> DataFrame:
    """Name and runtime of movie documents named exactly one of ``titles``."""
    return movies.where(F.col("name").isin(list(titles))).select("name", "runtime")


def movie_runtimes_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_runtimes(_movies(spark, folder))


def actor_top_grossers(movies: DataFrame, regex: str = "Corvin Aldermoor") -> DataFrame:
    """Documents with an ``earnings_rank`` key and an actor whose name matches ``regex`` (one row)."""
    hit = F.exists("actors", lambda a: F.coalesce(matches(a["name"], regex), F.lit(False)))
    return movies.where(F.col("has_earnings_rank") & hit).agg(F.count(F.lit(1)).alias("num_movies"))


def actor_top_grossers_job(spark: SparkSession, folder: str) -> DataFrame:
    return actor_top_grossers(_movies(spark, folder))


def top_grossers_by_rating(movies: DataFrame, max_rank: int = 200, min_count: int = 1) -> DataFrame:
    """Per rating (missing rating is one group), documents ranked within ``max_rank``."""
    return (
        movies.where(F.col("earnings_rank") <= max_rank)
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("num_top_grossers"), F.min("earnings_rank").alias("best_rank"))
        .where(F.col("num_top_grossers") >= min_count)
    )


def top_grossers_by_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_grossers_by_rating(_movies(spark, folder))


def awarded_movies(awards: DataFrame, first: int = 2010, last: int = 2019) -> DataFrame:
    """Distinct names of movies with an award dated ``first``..``last``."""
    return (
        awards.where(F.col("year").between(first, last))
        .select(F.col("movie.name").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def awarded_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return awarded_movies(_awards(spark, folder))


def youngest_born_in(people: DataFrame, regex: str = ", Valdoria$", k: int = 3) -> DataFrame:
    """The ``k`` most recently born people whose birthplace matches; unknown dates last."""
    matched = people.where(matches("pob", regex))
    return top_k(matched, k, F.col("dob").desc_nulls_last(), F.col("name").asc(), F.col("_id").asc()).select(
        "name", "dob", "pob"
    )


def youngest_born_in_job(spark: SparkSession, folder: str) -> DataFrame:
    return youngest_born_in(_people(spark, folder))


def genre_rank_summary(movies: DataFrame, regex: str = "A", lo: int = 1, hi: int = 15) -> DataFrame:
    """Count, mean and best rank of genre-matching documents ranked ``lo``..``hi``; no row if none."""
    picked = movies.where(matches("genre", regex) & F.col("earnings_rank").between(lo, hi))
    return picked.agg(
        F.count(F.lit(1)).alias("num_action_in_top_15"),
        F.avg("earnings_rank").alias("avg_ranking"),
        F.min("earnings_rank").alias("best_rank"),
    ).where(F.col("num_action_in_top_15") > 0)


def genre_rank_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_rank_summary(_movies(spark, folder))


def top_directors(movies: DataFrame, regex: str = "A", k: int = 3) -> DataFrame:
    """The ``k`` director names with the most genre-matching documents."""
    credits = movies.where(matches("genre", regex)).select(F.explode("directors").alias("d"))
    counts = credits.groupBy(F.col("d.name").alias("director")).agg(F.count(F.lit(1)).alias("num_action"))
    return top_k(counts, k, F.col("num_action").desc(), F.col("director").asc_nulls_first())


def top_directors_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_directors(_movies(spark, folder))


def frequent_winners(awards: DataFrame, min_awards: int = 3) -> DataFrame:
    """Winners grouped by name with at least ``min_awards`` awards and their sorted award types."""
    return (
        awards.where(F.col("person").isNotNull())
        .groupBy(F.col("person.name").alias("oscar_winner"))
        .agg(F.count(F.lit(1)).alias("num_awards"), F.array_sort(F.collect_set("type")).alias("types"))
        .where(F.col("num_awards") >= min_awards)
        .select("num_awards", "oscar_winner", "types")
        .orderBy(F.col("num_awards").desc(), F.col("oscar_winner").asc())
    )


def frequent_winners_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_winners(_awards(spark, folder))


def prolific_actors(movies: DataFrame, min_movies: int = 10) -> DataFrame:
    """Actor names credited at least ``min_movies`` times, with year span and sorted distinct titles.

    Counting runs first with partial aggregation; titles are gathered only for
    the names that pass, and de-duplicated before they are collected, so each
    list holds one entry per distinct title.
    """
    credits = movies.select(F.explode("actors").alias("a"), "year", "name").select(
        F.col("a.name").alias("actor"), "year", F.col("name").alias("title")
    )
    spans = (
        credits.groupBy("actor")
        .agg(F.count(F.lit(1)).alias("num"), F.max("year").alias("last_appeared"), F.min("year").alias("first_appeared"))
        .where(F.col("num") >= min_movies)
    )
    titles = (
        credits.where(F.col("title").isNotNull())
        .join(spans.select("actor"), credits["actor"].eqNullSafe(spans["actor"]), "left_semi")
        .select("actor", "title")
        .distinct()
        .groupBy("actor")
        .agg(F.array_sort(F.collect_list("title")).alias("movies"))
    )
    joined = spans.join(titles, spans["actor"].eqNullSafe(titles["actor"]), "left").select(
        spans["actor"], "last_appeared", "first_appeared",
        F.coalesce(titles["movies"], F.array().cast("array<string>")).alias("movies"),
    )
    return joined.orderBy("actor")


def prolific_actors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Actors credited in at least ten movie documents, with first and last year and their titles."""
    # The query reads the credits several times, so the documents are parsed into a table first.
    parsed = _movies(spark, folder).select("name", "year", "actors")
    path = f"{new_run_folder(spark, 'doc_prolific_actors')}/movies"
    parsed.write.mode("errorifexists").parquet(path)
    return prolific_actors(spark.read.schema(parsed.schema).parquet(path))


# ---------------------------------------------------------------------------
# Building documents from the relational tables


def _credit_lists(credits: DataFrame, person_col: str, person: DataFrame) -> DataFrame:
    pairs = credits.select("movie_id", F.col(person_col).alias("id")).distinct()
    named = pairs.join(person.select("id", "name"), "id", "left")
    return named.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("id", "name"))).alias("credits"))


def build_movie_documents(movie: DataFrame, actor: DataFrame, director: DataFrame, person: DataFrame) -> DataFrame:
    """One document row per movie with its distinct acting and directing credits, sorted by id."""
    empty = F.array().cast("array<struct<id:string,name:string>>")
    acts = _credit_lists(actor, "actor_id", person).withColumnRenamed("credits", "actors")
    dirs = _credit_lists(director, "director_id", person).withColumnRenamed("credits", "directors")
    docs = (
        movie.join(acts, movie["id"] == acts["movie_id"], "left")
        .drop("movie_id")
        .join(dirs, movie["id"] == dirs["movie_id"], "left")
        .drop("movie_id")
    )
    return docs.select(
        "id", "name", "year", "rating", "runtime", "genre", "earnings_rank",
        F.coalesce("actors", empty).alias("actors"),
        F.coalesce("directors", empty).alias("directors"),
    )


def build_movie_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nested documents as Parquet and return them read back."""
    movie, actor, director, person = (read_table(spark, folder, t) for t in ("movie", "actor", "director", "person"))
    docs = build_movie_documents(movie, actor, director, person)
    out = new_run_folder(spark, "build_movie_documents") + "/documents"
    docs.write.mode("errorifexists").parquet(out)
    return spark.read.schema(docs.schema).parquet(out)


# ---------------------------------------------------------------------------
# DuckDB statements (JSON functions) of the exact results

_MOVIE_DOCS = """
WITH d AS (SELECT doc FROM movie_json WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
m AS (SELECT doc,
  CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
  CASE WHEN json_type(doc, '$.year') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(doc, '$.year') AS INTEGER) END AS year,
  CASE WHEN json_type(doc, '$.runtime') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(doc, '$.runtime') AS INTEGER) END AS runtime,
  CASE WHEN json_type(doc, '$.rating') = 'VARCHAR' THEN json_extract_string(doc, '$.rating') END AS rating,
  CASE WHEN json_type(doc, '$.genre') = 'VARCHAR' THEN json_extract_string(doc, '$.genre') END AS genre,
  CASE WHEN json_type(doc, '$.earnings_rank') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(doc, '$.earnings_rank') AS INTEGER) END AS earnings_rank,
  list_contains(json_keys(doc), 'earnings_rank') AS has_earnings_rank,
  CASE json_type(doc, '$.actors') WHEN 'ARRAY' THEN json_extract(doc, '$.actors[*]')
       WHEN 'OBJECT' THEN [json_extract(doc, '$.actors')] ELSE [] END AS actors,
  CASE json_type(doc, '$.directors') WHEN 'ARRAY' THEN json_extract(doc, '$.directors[*]')
       WHEN 'OBJECT' THEN [json_extract(doc, '$.directors')] ELSE [] END AS directors
FROM d)
"""

_PEOPLE_DOCS = """
WITH d AS (SELECT doc FROM people_json WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
p AS (SELECT
  CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id') END AS _id,
  CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
  CASE WHEN json_type(doc, '$.dob') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(doc, '$.dob'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(json_extract_string(doc, '$.dob') AS DATE) END AS dob,
  list_contains(json_keys(doc), 'dob') AS has_dob,
  CASE WHEN json_type(doc, '$.pob') = 'VARCHAR' THEN json_extract_string(doc, '$.pob') END AS pob
FROM d)
"""

_AWARD_DOCS = """
WITH d AS (SELECT doc FROM award_json WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
a AS (SELECT
  CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id') END AS _id,
  CASE WHEN json_type(doc, '$.year') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(doc, '$.year') AS INTEGER) END AS year,
  CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type') END AS type,
  CASE WHEN json_type(doc, '$.movie.name') = 'VARCHAR' THEN json_extract_string(doc, '$.movie.name') END AS movie_name,
  CASE WHEN json_type(doc, '$.movie') = 'OBJECT' THEN struct_pack(
    id := CASE WHEN json_type(doc, '$.movie.id') = 'VARCHAR' THEN json_extract_string(doc, '$.movie.id') END,
    name := CASE WHEN json_type(doc, '$.movie.name') = 'VARCHAR' THEN json_extract_string(doc, '$.movie.name') END) END AS movie,
  CASE WHEN json_type(doc, '$.person') = 'OBJECT' THEN struct_pack(
    id := CASE WHEN json_type(doc, '$.person.id') = 'VARCHAR' THEN json_extract_string(doc, '$.person.id') END,
    name := CASE WHEN json_type(doc, '$.person.name') = 'VARCHAR' THEN json_extract_string(doc, '$.person.name') END) END AS person,
  json_type(doc, '$.person') = 'OBJECT' AS has_person,
  CASE WHEN json_type(doc, '$.person.name') = 'VARCHAR' THEN json_extract_string(doc, '$.person.name') END AS person_name
FROM d)
"""

MOVIES_BY_YEAR_SQL = _MOVIE_DOCS + "SELECT name FROM m WHERE year = 1990"

PEOPLE_BY_NAME_SQL = _PEOPLE_DOCS + "SELECT name, dob FROM p WHERE regexp_matches(name, 'Joy')"

MOVIE_RUNTIMES_SQL = _MOVIE_DOCS + "SELECT name, runtime FROM m WHERE name IN ('Echo', 'The Echo')"

ACTOR_TOP_GROSSERS_SQL = _MOVIE_DOCS + """
SELECT count(*) AS num_movies FROM m
WHERE has_earnings_rank
  AND len(list_filter(actors, lambda a: json_type(a, '$.name') = 'VARCHAR'
                                  AND regexp_matches(json_extract_string(a, '$.name'), 'Corvin Aldermoor'))) > 0
"""

TOP_GROSSERS_BY_RATING_SQL = _MOVIE_DOCS + """
SELECT rating, count(*) AS num_top_grossers, min(earnings_rank) AS best_rank
FROM m WHERE earnings_rank <= 200 GROUP BY rating HAVING count(*) >= 1
"""

AWARDED_MOVIES_SQL = _AWARD_DOCS + """
SELECT DISTINCT movie_name AS name FROM a WHERE year BETWEEN 2010 AND 2019 AND movie_name IS NOT NULL
"""

YOUNGEST_BORN_IN_SQL = _PEOPLE_DOCS + """
SELECT name, dob, pob FROM p WHERE regexp_matches(pob, ', Valdoria$')
ORDER BY dob DESC NULLS LAST, name, _id LIMIT 3
"""

GENRE_RANK_SUMMARY_SQL = _MOVIE_DOCS + """
SELECT count(*) AS num_action_in_top_15, avg(earnings_rank) AS avg_ranking, min(earnings_rank) AS best_rank
FROM m WHERE regexp_matches(genre, 'A') AND earnings_rank BETWEEN 1 AND 15 HAVING count(*) > 0
"""

TOP_DIRECTORS_SQL = _MOVIE_DOCS + """
SELECT director, count(*) AS num_action FROM (
  SELECT CASE WHEN json_type(d, '$.name') = 'VARCHAR' THEN json_extract_string(d, '$.name') END AS director
  FROM (SELECT unnest(directors) AS d FROM m WHERE regexp_matches(genre, 'A')))
GROUP BY director ORDER BY num_action DESC, director ASC NULLS FIRST LIMIT 3
"""

FREQUENT_WINNERS_SQL = _AWARD_DOCS + """
SELECT count(*) AS num_awards, person_name AS oscar_winner,
       list_sort(list_distinct(list(type))) AS types
FROM a WHERE has_person GROUP BY person_name HAVING count(*) >= 3
ORDER BY num_awards DESC, oscar_winner
"""

PROLIFIC_ACTORS_SQL = _MOVIE_DOCS + """
, c AS (SELECT CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END AS actor,
               year, name AS title
        FROM (SELECT unnest(actors) AS x, year, name FROM m))
SELECT actor, max(year) AS last_appeared, min(year) AS first_appeared,
       coalesce(list_sort(list_distinct(list(title) FILTER (WHERE title IS NOT NULL))), []) AS movies
FROM c GROUP BY actor HAVING count(*) >= 10 ORDER BY actor
"""

PARSE_PEOPLE_DOCUMENTS_SQL = _PEOPLE_DOCS + "SELECT _id, name, dob, has_dob, pob FROM p"

PARSE_AWARD_DOCUMENTS_SQL = _AWARD_DOCS + "SELECT _id, year, type, movie, person FROM a"

_CREDIT_STRUCTS = """list_transform({c}, lambda x: struct_pack(
    id := CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN json_extract_string(x, '$.id') END,
    name := CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END))"""

PARSE_MOVIE_DOCUMENTS_SQL = _MOVIE_DOCS + f"""
SELECT CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id') END AS _id,
       name, year, rating, runtime, genre, earnings_rank, has_earnings_rank,
       {_CREDIT_STRUCTS.format(c='actors')} AS actors,
       {_CREDIT_STRUCTS.format(c='directors')} AS directors
FROM m
"""

_CREDIT_LIST = """
SELECT c.movie_id, list(struct_pack(id := c.id, name := p.name) ORDER BY c.id) AS credits
FROM (SELECT DISTINCT movie_id, {col} AS id FROM {table}) c LEFT JOIN person p ON p.id = c.id
GROUP BY c.movie_id
"""

BUILD_MOVIE_DOCUMENTS_SQL = f"""
WITH a AS ({_CREDIT_LIST.format(col='actor_id', table='actor')}),
d AS ({_CREDIT_LIST.format(col='director_id', table='director')})
SELECT m.id, m.name, m.year, m.rating, m.runtime, m.genre, m.earnings_rank,
       coalesce(a.credits, []::STRUCT(id VARCHAR, name VARCHAR)[]) AS actors,
       coalesce(d.credits, []::STRUCT(id VARCHAR, name VARCHAR)[]) AS directors
FROM movie m LEFT JOIN a ON a.movie_id = m.id LEFT JOIN d ON d.movie_id = m.id
"""
