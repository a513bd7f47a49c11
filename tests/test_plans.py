"""Plan shapes: filters and columns reach the scan, top-k stays a bounded merge, and nothing
falls back to nested loops or Python evaluation."""

from __future__ import annotations

import re

from reelhouse.plans import documents as D
from reelhouse.plans import relational as R
from reelhouse.plans import users as U
from reelhouse.plans import xml_queries as X
from reelhouse.sources.tables import read_table

BAD = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(R.movies_by_rating(read_table(spark, sf001, "movie")))
    assert "PushedFilters: [IsNotNull(rating), EqualTo(rating,R)]" in p
    assert "ReadSchema: struct<name:string,year:int,rating:string>" in p


def test_top_k_and_extremes_are_bounded_merges(spark, sf001):
    movies = D._movies(spark, sf001)
    people = D._people(spark, sf001)
    lines = U._lines(spark, sf001)
    for df in (D.top_directors(movies), D.youngest_born_in(people), U.most_groups(lines),
               U.largest_group(U.users_per_group(lines)), U.youngest_domain(U.avg_age_by_domain(lines))):
        p = plan(df)
        assert "TakeOrderedAndProject" in p and "Window" not in p


def test_no_nested_loops_or_python(spark, sf001):
    nodes = X._nodes(spark, sf001)
    person, actor, movie, oscar = (read_table(spark, sf001, t) for t in ("person", "actor", "movie", "oscar"))
    frames = [
        X.filmography(nodes), X.prolific_actors(nodes), X.winners_with_awards(nodes),
        R.oldest_youngest(person), R.inactive_actors(actor, movie), R.earliest_in_genre(movie),
        R.frequent_winners(person, oscar), U.line_rejects(U._lines(spark, sf001)),
    ]
    for df in frames:
        assert not BAD.search(plan(df))


def test_scalar_extremes_need_no_join(spark, sf001):
    p = plan(R.oldest_youngest(read_table(spark, sf001, "person")))
    assert "Join" not in p and "Subquery" in p
