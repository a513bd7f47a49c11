"""The movie table renewed from an export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.xml_database import apply_xml_export
from reelhouse.sources.tables import TABLE_SCHEMAS, read_tables
from tests.conftest import assert_same_bag, rows_of


def test_usable_elements_add_and_renew(spark, scratch):
    """Made-up movies and elements, most of them unusable for one reason each."""
    stored = [("M1", "Old", 1990, "PG", 100, "A", 3), ("M2", "Kept", 1950, "", 90, "", 0), ("M3", "Kept too", None, None, None, None, None)]
    good = [
        '<movie id="M1"><name> A &amp; B </name><year>1991</year><rating/><runtime>0101</runtime></movie>',
        '<movie id="m1"><name>New</name><year>2024</year><earnings_rank>7</earnings_rank></movie>',
    ]
    bad = {
        '<movie id="M2"><name>x</name>': "not_well_formed",
        "<movie><name>x</name><year>1</year></movie>": "no_id",
        '<movie id="M3"><name>x</name><year>1</year></movie>': "shared_id",
        '<movie id="M3"/>': "shared_id",
        '<movie id="M4"><name></name><year>1</year></movie>': "no_name",
        '<movie id="M5"><name>x</name><year/></movie>': "no_year",
        '<movie id="M6"><name>x</name><year>99999999999</year></movie>': "bad_number",
        '<movie id="M7"><name>x</name><year>1</year><runtime>-5</runtime></movie>': "bad_number",
    }
    other = ("person", '<person id="M2"><name>x</name><year>1</year></person>')
    nodes = spark.createDataFrame([("movie", text) for text in [*good, *bad]] + [other], TABLE_SCHEMAS["xml_nodes"])
    movie = spark.createDataFrame(stored, TABLE_SCHEMAS["movie"])
    updated = apply_xml_export(nodes, movie, f"{scratch}/first")
    assert updated.columns == movie.columns
    expected = [("M1", " A & B ", 1991, None, 101, "A", None), ("m1", "New", 2024, None, None, None, 7), *stored[1:]]
    assert_same_bag(rows_of(updated), expected)
    rejected = spark.read.parquet(f"{scratch}/first/rejected")
    assert {row.fragment: row.reason for row in rejected.collect()} == bad
    assert_same_bag(rows_of(apply_xml_export(nodes.repartition(3), updated, f"{scratch}/second")), expected)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_an_older_table_catches_up(spark, data_root, scratch, folder):
    nodes, movie = read_tables(spark, os.path.join(data_root, folder), "xml_nodes", "movie")
    older = movie.where("year < 2020").withColumn("earnings_rank", F.lit(None).cast("int"))
    updated = apply_xml_export(nodes, older, f"{scratch}/new")
    expected = movie.withColumn("genre", F.when(F.col("year") < 2020, F.col("genre")))
    assert_same_bag(rows_of(updated), rows_of(expected))
