"""Relational queries against their DuckDB statements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.joins import not_in
from reelhouse.plans import relational as R
from tests.conftest import assert_same_bag, duck_rows, rows_of

CASES = [
    (R.movies_by_rating_job, R.MOVIES_BY_RATING_SQL),
    (R.people_by_name_job, R.PEOPLE_BY_NAME_SQL),
    (R.movie_runtimes_job, R.MOVIE_RUNTIMES_SQL),
    (R.top_grossers_by_rating_job, R.TOP_GROSSERS_BY_RATING_SQL),
    (R.earliest_in_genre_job, R.EARLIEST_IN_GENRE_SQL),
    (R.update_person_job, R.UPDATE_PERSON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_bag(rows_of(job(spark, folder)), duck_rows(folder, sql))


def test_frequent_winners_order(spark, sf001):
    rows = rows_of(R.frequent_winners_job(spark, sf001))
    keys = [(-n, name) for name, n in rows]
    assert keys == sorted(keys) and rows


def test_people_by_name_folds_ascii_only(spark):
    person = spark.createDataFrame(
        [("1", "Joyel Ka", None), ("2", "Ka Marjoy", None), ("3", "KA JOYEL", None), ("4", "Jöy", None), ("5", None, None)],
        "id string, name string, dob date",
    )
    got = sorted(r.name for r in R.people_by_name(person, "Joy").collect())
    assert got == ["Joyel Ka", "KA JOYEL", "Ka Marjoy"]


def test_not_in_three_valued(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert sorted(r.k for r in not_in(left, "k", spark.createDataFrame([(1,)], "v int"), "v").collect()) == [2]
    assert not_in(left, "k", spark.createDataFrame([(1,), (None,)], "v int"), "v").count() == 0
    assert not_in(left, "k", spark.createDataFrame([], "v int"), "v").count() == 3


def test_inactive_actors_null_recent_gives_zero(spark):
    actor = spark.createDataFrame([("a", "m1"), (None, "m1"), ("b", "m0")], "actor_id string, movie_id string")
    movie = spark.createDataFrame([("m1", 2020), ("m0", 1990)], "id string, year int")
    assert R.inactive_actors(actor, movie).collect()[0].num_actors == 0
    actor2 = spark.createDataFrame([("a", "m1"), ("b", "m0"), ("c", "zz")], "actor_id string, movie_id string")
    assert R.inactive_actors(actor2, movie).collect()[0].num_actors == 2


def test_awards_per_movie_merges_names_and_keeps_zero(spark):
    movie = spark.createDataFrame([("1", "Twin", 2023), ("2", "Twin", 2023), ("3", "Solo", 2023)], "id string, name string, year int")
    oscar = spark.createDataFrame([("1", None, "BEST-PICTURE", 2024), ("2", None, "BEST-PICTURE", 2024)],
                                  "movie_id string, person_id string, type string, year int")
    assert sorted(rows_of(R.awards_per_movie(movie, oscar))) == [("Solo", 0), ("Twin", 2)]


def test_top_grossers_null_rating_counts_zero(spark):
    movie = spark.createDataFrame([("1", None, 5), ("2", None, 9), ("3", "R", 300)], "id string, rating string, earnings_rank int")
    assert rows_of(R.top_grossers_by_rating(movie)) == [(None, 0, 5)]


def test_update_never_overwrites_source(spark, scratch):
    person = spark.createDataFrame(
        [("1", "A", dt.date(1990, 1, 1), "x"), ("2", "A", None, None), ("3", None, None, "y"), ("4", "B", None, "z")],
        "id string, name string, dob date, pob string",
    )
    src = f"{scratch}/person"
    person.write.parquet(src)
    table = spark.read.parquet(src)
    out = R.update_person(table, "A", dt.date(2000, 2, 2), "P")
    changed = out.where(F.col("pob") == "P").count()
    assert changed == 2
    with pytest.raises(ValueError):
        R.write_new_version(spark, out, src, sources=[src])
    with pytest.raises(ValueError):
        R.write_new_version(spark, out, f"file:{src}/inner", sources=[src])
    assert spark.read.parquet(src).where(F.col("pob") == "P").count() == 0


@pytest.fixture
def small(spark):
    """Made-up tables: namesakes, repeated credits and awards, missing values and unknown ids."""
    day = dt.date
    return {
        "person": spark.createDataFrame(
            [
                ("P1", "Ann", day(1950, 1, 1), "Port, VALDORIA"), ("P12", "Ann", day(1990, 5, 5), "Port, Valdoria "),
                ("P3", "Bo", day(1950, 1, 1), "X, Valdoria"), ("P4", "ann", None, None),
            ],
            "id string, name string, dob date, pob string",
        ),
        "movie": spark.createDataFrame([("M1", "One", 100), ("M2", "Two", 50), ("M3", "One", None)], "id string, name string, runtime int"),
        "actor": spark.createDataFrame(
            [("P1", "M1"), ("P1", "M1"), ("P12", "M2"), ("P12", "M3"), ("P3", "M2"), ("P4", "M1"), ("P1", "none")], "actor_id string, movie_id string"
        ),
        "oscar": spark.createDataFrame(
            [("M1", "P1", "A"), ("M1", "P1", "A"), ("M2", "P3", "A"), ("M3", "P12", "A"), ("M3", None, "B"), ("none", "P9", "C")],
            "movie_id string, person_id string, type string",
        ),
    }


def test_filmography_lists_each_credit_of_all_namesakes(small):
    found = R.filmography(small["person"], small["actor"], small["movie"], "Ann")
    assert_same_bag(rows_of(found), [("One",), ("One",), ("Two",), ("One",)])


def test_winners_born_in_a_place_count_once(small):
    assert rows_of(R.winners_born_in(small["person"], small["oscar"])) == [(2,)]


def test_runtime_by_award_counts_a_movie_for_each_award(small):
    assert_same_bag(rows_of(R.runtime_by_award(small["oscar"], small["movie"])), [("A", 250 / 3), ("B", None)])


def test_oldest_and_youngest_keep_ties(small):
    day = dt.date
    assert_same_bag(rows_of(R.oldest_youngest(small["person"])), [("Ann", day(1950, 1, 1)), ("Bo", day(1950, 1, 1)), ("Ann", day(1990, 5, 5))])
