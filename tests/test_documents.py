"""Document export: parsing rules on hand-made lines, queries against DuckDB JSON statements."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.plans import documents as D
from reelhouse.sources.documents import not_documents, parse_award_documents, parse_movie_documents, parse_people_documents
from tests.conftest import assert_same_bag, duck_rows, rows_of

CASES = [
    (D.movies_by_year_job, D.MOVIES_BY_YEAR_SQL),
    (D.people_by_name_job, D.PEOPLE_BY_NAME_SQL),
    (D.movie_runtimes_job, D.MOVIE_RUNTIMES_SQL),
    (D.actor_top_grossers_job, D.ACTOR_TOP_GROSSERS_SQL),
    (D.top_grossers_by_rating_job, D.TOP_GROSSERS_BY_RATING_SQL),
    (D.awarded_movies_job, D.AWARDED_MOVIES_SQL),
    (D.youngest_born_in_job, D.YOUNGEST_BORN_IN_SQL),
    (D.genre_rank_summary_job, D.GENRE_RANK_SUMMARY_SQL),
    (D.top_directors_job, D.TOP_DIRECTORS_SQL),
    (D.frequent_winners_job, D.FREQUENT_WINNERS_SQL),
    (D.prolific_actors_job, D.PROLIFIC_ACTORS_SQL),
    (D.parse_people_documents_job, D.PARSE_PEOPLE_DOCUMENTS_SQL),
    (D.parse_award_documents_job, D.PARSE_AWARD_DOCUMENTS_SQL),
    (D.parse_movie_documents_job, D.PARSE_MOVIE_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_bag(rows_of(job(spark, folder)), duck_rows(folder, sql))


# Made-up documents; the fourth line is deliberately truncated and the fifth is not an object.
MOVIE_LINES = [
    '{"_id": "a", "name": "X", "year": 1990, "earnings_rank": null, "actors": {"id": "P1", "name": "Né"}}',
    '{"_id": "b", "name": "Y", "year": "1990", "runtime": 5, "actors": [{"id": "P2", "name": "M"}], "directors": []}',
    '{"_id": "c", "name": "Z", "earnings_rank": 3, "extra": [1, 2]}',
    '{"_id": "d", "name": "W", "yea',
    "[1, 2]",
]


def test_parse_movie_documents(spark):
    lines = spark.createDataFrame([(x,) for x in MOVIE_LINES], "doc string")
    rows = {r._id: r for r in parse_movie_documents(lines).collect()}
    assert sorted(rows) == ["a", "b", "c"]
    assert (rows["a"].year, rows["a"].earnings_rank, rows["a"].has_earnings_rank) == (1990, None, True)
    assert [tuple(x) for x in rows["a"].actors] == [("P1", "Né")]
    assert (rows["b"].year, rows["b"].runtime, rows["b"].has_earnings_rank, rows["b"].directors) == (None, 5, False, [])
    assert (rows["c"].earnings_rank, rows["c"].actors, rows["c"].directors) == (3, [], [])
    assert sorted(r.doc for r in not_documents(lines).collect()) == ['[1, 2]', '{"_id": "d", "name": "W", "yea']


def test_parse_people_and_awards(spark):
    # Made-up people and award documents, including an impossible date and a non-object movie.
    people = spark.createDataFrame([
        ('{"_id": "1", "name": "A", "dob": "2001-02-03", "pob": "x "}',),
        ('{"_id": "2", "name": "B", "dob": null}',),
        ('{"_id": "3", "name": "C", "dob": "2001-02-30"}',),
        ('{"_id": "4", "name": "D"}',),
    ], "doc string")
    got = {r._id: (r.dob, r.has_dob, r.pob) for r in parse_people_documents(people).collect()}
    assert got == {"1": (dt.date(2001, 2, 3), True, "x "), "2": (None, True, None), "3": (None, True, None), "4": (None, False, None)}
    awards = spark.createDataFrame([
        ('{"_id": "1", "year": 2011, "type": "T", "movie": {"id": "M1", "name": "A"}, "person": null}',),
        ('{"_id": "2", "year": 2012, "type": "T", "movie": "oops", "person": {"id": "P1", "name": "Q"}}',),
    ], "doc string")
    got = {r._id: (r.movie, r.person) for r in parse_award_documents(awards).collect()}
    assert got["1"][1] is None and tuple(got["1"][0]) == ("M1", "A")
    assert got["2"][0] is None and tuple(got["2"][1]) == ("P1", "Q")


def test_document_semantics(spark):
    lines = spark.createDataFrame([
        ('{"_id": "1", "name": "A", "genre": "AN", "earnings_rank": 5, "directors": [{"id": "D1", "name": "Dee"}]}',),
        ('{"_id": "2", "name": "B", "genre": "A", "earnings_rank": 9, "directors": {"id": "D2", "name": "Dee"}}',),
        ('{"_id": "3", "name": "C", "genre": "N", "earnings_rank": 2, "directors": [{"id": "D3"}]}',),
    ], "doc string")
    movies = parse_movie_documents(lines)
    assert rows_of(D.top_grossers_by_rating(movies)) == [(None, 3, 2)]
    assert rows_of(D.top_directors(movies)) == [("Dee", 2)]
    assert rows_of(D.genre_rank_summary(movies, "Q")) == []
    assert rows_of(D.actor_top_grossers(movies, "x")) == [(0,)]
    assert rows_of(D.genre_rank_summary(movies)) == [(2, 7.0, 5)]


def test_people_regex_is_case_sensitive(spark):
    people = spark.createDataFrame([('{"name": "KA JOYEL"}',), ('{"name": "Joyel Ka"}',)], "doc string")
    assert [r.name for r in D.people_by_name(parse_people_documents(people)).collect()] == ["Joyel Ka"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_build_movie_documents(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_bag(rows_of(D.build_movie_documents_job(spark, folder)), duck_rows(folder, D.BUILD_MOVIE_DOCUMENTS_SQL))


def test_json_lines_file_source(spark, sf0001, scratch):
    from reelhouse.sources.documents import read_document_lines

    docs = [r[0] for r in duck_rows(sf0001, "SELECT doc FROM movie_json")]
    path = f"{scratch}/movies.jsonl"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(docs) + "\n")
    from_file = parse_movie_documents(read_document_lines(spark, path))
    from_table = parse_movie_documents(spark.read.parquet(f"{sf0001}/movie_json.parquet"))
    assert_same_bag(rows_of(from_file), rows_of(from_table))


def test_only_values_of_their_type_in_whole_objects(spark):
    from reelhouse.sources.documents import not_documents, parse_award_documents, parse_movie_documents

    # Made-up lines, several of them deliberately broken.
    good = [
        '{"_id":"1","name":12,"rating":{"x":1},"genre":true,"year":"1990","runtime":90}',
        '{"_id":"2","name":"A","actors":["x",{"id":"P1","name":"B"},7,{"id":3,"name":"C"}],"directors":{"id":"P2","name":"D"}} ',
    ]
    bad = ['{"_id":"6"} junk', "{'_id':'7'}", '{"_id":"8"},{"_id":"9"}', "[1]", "3", "", '{"_id":']
    lines = spark.createDataFrame([(text,) for text in good + bad], "doc string")
    found = {row._id: row for row in parse_movie_documents(lines).collect()}
    assert set(found) == {"1", "2"}
    assert (found["1"].name, found["1"].rating, found["1"].genre, found["1"].year, found["1"].runtime) == (None, None, None, None, 90)
    assert [tuple(c) for c in found["2"].actors] == [("P1", "B"), (None, "C")] and [tuple(c) for c in found["2"].directors] == [("P2", "D")]
    assert sorted(row.doc for row in not_documents(lines).collect()) == sorted(bad)
    award = spark.createDataFrame([('{"_id":"1","year":2000,"type":"T","movie":{"id":"M1","name":"N"},"person":"x"}',)], "doc string")
    row = parse_award_documents(award).first()
    assert (row.year, row.type, tuple(row.movie), row.person) == (2000, "T", ("M1", "N"), None)


@pytest.mark.parametrize("line, count", [('{"_id":"x"}', 1), (' {"_id":"x"} ', 1), ('{"_id":"x"}]', 0), ('{"_id":"x"},7]', 0), ('{"_id":"x"}],{}', 0), ('{},{}', 0)])
def test_only_a_whole_object_is_a_document(spark, line, count):
    lines = spark.createDataFrame([(line,)], "doc string")
    assert parse_people_documents(lines).count() == count and not_documents(lines).count() == 1 - count


def test_a_dot_matches_a_line_break(spark):
    lines = spark.createDataFrame([('{"name":"A\\nB","pob":"x\\ny"}',)], "doc string")
    people = parse_people_documents(lines)
    assert D.people_by_name(people, "A.B").count() == 1 and D.youngest_born_in(people, "^x.y$").count() == 1
