"""The same questions asked of the relational tables, the document export and the XML export.

The three shapes hold the same films, people and credits, so answers agree
except where the query semantics differ on purpose (how a missing rating is
counted, repeated credit rows) or where a document field is dirty (a year
written as text is missing), which can only drop document rows.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import documents as D
from reelhouse.plans import relational as R
from reelhouse.plans import xml_queries as X
from reelhouse.sources.tables import read_table


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def shapes(spark, sf001):
    return sf001, read_table(spark, sf001, "movie")


def test_movies_of_a_year(spark, shapes):
    folder, movie = shapes
    rel = bag(movie.where(F.col("year") == 1990).select("name"))
    assert bag(X.movies_by_year_job(spark, folder)) == rel
    assert not bag(D.movies_by_year_job(spark, folder)) - rel


def test_titles_and_ids(spark, shapes):
    folder, movie = shapes
    rel = bag(R.movie_runtimes_job(spark, folder))
    assert rel and not bag(D.movie_runtimes_job(spark, folder)) - rel
    ids = bag(movie.where(F.col("name").isin("Echo", "The Echo")).select("id"))
    assert bag(X.movie_ids_job(spark, folder)) == ids


def test_filmography_names(spark, shapes):
    folder, _ = shapes
    rel = bag(R.filmography_job(spark, folder))
    xml = bag(X.filmography_job(spark, folder).select("name"))
    assert set(rel) == set(xml)
    assert sum(rel.values()) >= sum(xml.values())


def test_top_grossers_differ_only_in_the_null_group(spark, shapes):
    folder, _ = shapes
    rel = {r.rating: (r.num_top_grossers, r.best_rank) for r in R.top_grossers_by_rating_job(spark, folder).collect()}
    doc = {r.rating: (r.num_top_grossers, r.best_rank) for r in D.top_grossers_by_rating_job(spark, folder).collect()}
    assert {k: v for k, v in rel.items() if k is not None} == {k: v for k, v in doc.items() if k is not None}
    if None in rel:
        assert rel[None][0] == 0 and doc[None][0] > 0 and rel[None][1] == doc[None][1]
