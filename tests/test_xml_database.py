"""Whole XML files read and written back, and exports compared with the tables."""

from __future__ import annotations

import datetime as dt
import os
from xml.etree import ElementTree

import pytest

from reelhouse.plans.xml_database import build_xml_database, load_xml_database, reconcile_xml_export
from reelhouse.sources.tables import TABLE_SCHEMAS, read_tables
from tests.conftest import assert_same_bag, rows_of

MOVIES = [("M1", " A & B ", 1990, "PG", 100, "A", 3), ("M12", "<Ö>\nx", 2001, None, None, None, None), ("M2", "", 1950, "", 90, "", 0)]
PEOPLE = [("P1", "Ann", dt.date(1970, 1, 2), "Here"), ("P12", "Bö", None, None)]
ACTORS = [("P1", "M1"), ("P12", "M1"), ("P1", "M1"), ("P7", "M2")]
OSCARS = [("M1", "P1", "BEST-ACTOR", 1991), ("M1", "P1", "BEST-ACTOR", 1991), ("M2", None, "BEST-PICTURE", 1951)]


def tables(spark, movies=MOVIES, people=PEOPLE, actors=ACTORS, oscars=OSCARS):
    rows = {"movie": movies, "person": people, "actor": actors, "oscar": oscars}
    return [spark.createDataFrame(some, TABLE_SCHEMAS[name]).repartition(2) for name, some in rows.items()]


def test_written_files_read_back_to_the_same_tables(spark, scratch):
    movie, person, actor, oscar = tables(spark)
    rows = build_xml_database(movie, person, actor, oscar, f"{scratch}/xml")
    assert sorted((r.tag, r.id, r.num_refs) for r in rows.collect()) == [
        ("movie", "M1", 2), ("movie", "M12", 0), ("movie", "M2", 1), ("person", "P1", 2), ("person", "P12", 0),
    ]
    loaded = load_xml_database(spark, f"{scratch}/xml/*/*.xml", f"{scratch}/tables")
    for name, expected in {"movie": movie.drop("genre"), "person": person, "actor": actor.distinct(), "oscar": oscar}.items():
        assert_same_bag(rows_of(loaded[name].select(expected.columns)), rows_of(expected))
        assert os.path.exists(f"{scratch}/tables/{name}.parquet/_SUCCESS")


def test_oscar_lists_name_written_elements(spark, scratch):
    rows = build_xml_database(*tables(spark), f"{scratch}/xml").collect()
    files = [f"{scratch}/xml/oscar/{name}" for name in os.listdir(f"{scratch}/xml/oscar") if name.endswith(".xml")]
    roots = [ElementTree.parse(file).getroot() for file in files]
    assert {root.tag for root in roots} == {"database"}
    ids = [element.get("id") for root in roots for element in root]
    listed = [token for row in rows if row.tag == "person" for token in ElementTree.fromstring(row.fragment).get("oscars", "").split()]
    assert len(ids) == len(set(ids)) == len(OSCARS) and len(listed) == 2 and set(listed) < set(ids)


def test_elements_at_any_depth_and_odd_lists(spark, scratch):
    document = """<?xml version="1.0"?><db><set><movie id="M1" actors=" P1
      P12  P1 "><name>A</name><year>x</year></movie></set>
      <movie actors="P5"/><movie id="M3"/><deep><er><oscar movie_id="M1"><type>T</type></oscar></er></deep></db>"""
    for i in range(2):
        with open(f"{scratch}/{i}.xml", "w") as file:
            file.write(document.replace("M1", f"M1{i}"))
    loaded = load_xml_database(spark, scratch, f"{scratch}-tables")
    assert_same_bag(rows_of(loaded["actor"]), [(p, m) for p in ("P1", "P12") for m in ("M10", "M11")])
    assert loaded["movie"].count() == 6 and loaded["movie"].where("year IS NOT NULL").count() == 0
    assert_same_bag(rows_of(loaded["oscar"]), [("M10", None, "T", None), ("M11", None, "T", None)])


# Made-up exports of the movie M1 above, and the fields in which they differ from it.
EXPORTS = {
    '<movie id="M1" actors="P12  P1"><name> A &amp; B </name><year>1990.0</year><rating>PG</rating><runtime>0100</runtime><earnings_rank>3</earnings_rank></movie>': [],
    '<movie id="M1" actors="P1"><name>A &amp; B</name><year>199O</year><runtime>100</runtime><earnings_rank/></movie>': [
        "actors", "earnings_rank", "name", "rating", "year",
    ],
    '<movie id="M1" actors="P1 P12 P13"><name> a &amp; B </name><year>1990</year><rating>PG</rating><runtime>100</runtime><earnings_rank>3</earnings_rank></movie>': [
        "actors", "name",
    ],
}


@pytest.mark.parametrize("fragment", EXPORTS)
def test_fields_that_differ(spark, fragment):
    movie, person, actor, _ = tables(spark)
    nodes = spark.createDataFrame([("movie", fragment), ("person", '<person id="P12"><name>Bö</name><dob/></person>'), ("person", '<person id="X"/>')], TABLE_SCHEMAS["xml_nodes"])
    found = {(r.entity, r.id): (r.status, r.fields) for r in reconcile_xml_export(nodes, movie, person, actor).collect()}
    assert found == {
        ("movie", "M1"): ("different" if EXPORTS[fragment] else "same", EXPORTS[fragment]),
        ("movie", "M12"): ("only_table", []), ("movie", "M2"): ("only_table", []),
        ("person", "P1"): ("only_table", []), ("person", "P12"): ("same", []), ("person", "X"): ("only_export", []),
    }


def test_a_shared_id_differs_when_any_element_does(spark):
    movie, person, actor, _ = tables(spark)
    nodes = spark.createDataFrame([("movie", fragment) for fragment in EXPORTS] + [("movie", "<movie id='M1'")], TABLE_SCHEMAS["xml_nodes"])
    found = reconcile_xml_export(nodes, movie, person, actor).where("id = 'M1'").collect()
    assert [(r.status, r.fields) for r in found] == [("different", ["actors", "earnings_rank", "name", "rating", "year"])]


def test_the_shared_export_equals_its_tables(spark, sf001):
    found = reconcile_xml_export(*read_tables(spark, sf001, "xml_nodes", "movie", "person", "actor"))
    assert {r.status for r in found.collect()} == {"same"}
