"""Profiles of groups and conflicting records against SQL and hand-made lines."""

from __future__ import annotations

import os

import pytest

from reelhouse.plans import catalog, user_profiles
from reelhouse.sources.text import read_lines
from tests.conftest import assert_same_bag, duck_rows, rows_of

JOBS = {
    "group_profiles": (user_profiles.group_profiles_job, user_profiles.GROUP_PROFILES_SQL),
    "conflicting_user_records": (user_profiles.conflicting_user_records_job, user_profiles.CONFLICTING_USER_RECORDS_SQL),
    "person_filmography_summary": (catalog.person_filmography_summary_job, catalog.PERSON_FILMOGRAPHY_SUMMARY_SQL),
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, job, folder):
    run, sql = JOBS[job]
    path = os.path.join(data_root, folder)
    assert_same_bag(rows_of(run(spark, path)), duck_rows(path, sql))


def test_profiles_from_text_files(spark, scratch):
    # Made-up lines: a repeated one, a tie between domains, a bad year, a group without a name.
    lines = ["1,A,B,2000-1,a@x.y,g1,g1", "1,A,B,2000-1,a@x.y,g1,g1", "2,A,B,1990,b@a.b@c,g1", "2,A,B,19x0,@,g1,,g2;g9", "3,A,B", ""]
    with open(f"{scratch}/lines.txt", "w") as file:
        file.write("\n".join(lines))
    found = user_profiles.profile_groups(read_lines(spark, f"{scratch}/lines.txt", fmt="text"), f"{scratch}/out")
    expected = [("g1", 2, 29.0, "a.b"), ("", 1, None, None), ("g2", 1, None, None)]
    assert_same_bag(rows_of(found), expected)
    text = [row.value for row in spark.read.text(f"{scratch}/out/text").collect()]
    assert sorted(text) == ["\t1\t\t", "g1\t2\t29.0\ta.b", "g2\t1\t\t"]


def test_versions_of_a_record(spark):
    lines = [
        "1,A,B,2000,a@x,g1,g2", "1,A,B,2000,a@x,g2,g1,g1", "2,A,B", "2,A,B;", "3,A", "3,A,", "3,A,,x", "4,A,B,1,g1,a@x", "4,A,B,1,a@x,b@x,g1",
        "4,A,B,1,a@x,b@x,g1", ",A", "",
    ]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    expected = [("2", 2, 2, ["tail"]), ("3", 3, 2, ["dob", "first_name"]), ("4", 3, 2, ["emails"])]
    assert_same_bag(rows_of(user_profiles.conflicting_user_records(df)), expected)


def test_a_movie_acted_in_and_directed_counts_once(spark):
    def table(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    found = catalog.person_filmography_summary(
        table([("P", "M1"), ("P", "M1"), ("P", "M2"), ("Q", "none")], "actor_id string, movie_id string"),
        table([("P", "M1"), ("D", "M2")], "director_id string, movie_id string"),
        table([("M1",), ("M2",)], "id string"),
        table([("M1",), ("M1",), ("x",)], "movie_id string"),
    )
    assert_same_bag(rows_of(found), [("P", 2, 1, 2, 0.5), ("D", 0, 1, 1, 0.0)])
