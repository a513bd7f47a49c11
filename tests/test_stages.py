"""Two-stage analyses that were stopped, and XML results as files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelhouse.plans import users as U
from reelhouse.plans import xml_queries as X
from reelhouse.sources.text import finished_text
from reelhouse.sources.xml import malformed


def test_chain_resumes_from_text_and_keeps_carriage_returns(spark, scratch):
    # Made-up lines; the first domain ends in a carriage return, as in a file from another system.
    lines = spark.createDataFrame([("1,a,b,2000-01-01,u@x.org\r",), ("2,a,b,1950-01-01,u@y.org",)], "value string")
    want = U.youngest_domain_chain(spark, lines, f"{scratch}/i", f"{scratch}/o").collect()
    assert [row.domain for row in want] == ["x.org\r"]
    os.makedirs(f"{scratch}/o2")  # a stopped second stage
    os.makedirs(f"{scratch}/i2")  # a stopped first stage
    nothing = lines.limit(0)
    assert U.youngest_domain_chain(spark, nothing, f"{scratch}/i", f"{scratch}/o2").collect() == want
    assert U.youngest_domain_chain(spark, lines, f"{scratch}/i2", f"{scratch}/o3").collect() == want
    assert finished_text(spark, f"{scratch}/i2").startswith(f"file:{scratch}/i2/attempt-")
    assert U.youngest_domain_chain(spark, nothing, f"{scratch}/i2", f"{scratch}/o3").collect() == want


def test_only_single_elements_are_well_formed(spark):
    good = ['<movie id="M1"><name>A</name></movie>', '\n<movie id="M1">\n  <name>A &amp; B</name>\n</movie> ', '<movie id="M2"/>']
    bad = ['<movie id="M1"/>junk', '<movie id="M1"/><movie id="M2"/>', "<movie", "text", "", '<movie id="M1"><name></movie>']
    nodes = spark.createDataFrame([("movie", text) for text in good + bad], "tag string, fragment string")
    assert sorted(row.fragment for row in malformed(nodes).collect()) == sorted(bad)


def test_filmography_elements(spark, sf001, monkeypatch, scratch):
    monkeypatch.setattr(X, "new_run_folder", lambda spark, job: f"{scratch}/{job}")
    rows = X.filmography_job(spark, sf001)
    text = "\n".join(row.value for row in spark.read.text(f"{scratch}/xml_filmography/xml").collect())
    assert rows.count() == text.count("<name>") > 0 and "<id>" not in text and "<year>" in text


def test_relational_answers_by_hand(spark):
    from reelhouse.plans import relational as R

    person = spark.createDataFrame(
        [("P1", "Ann", "1950-01-01", "Rome, Italy"), ("P2", "Bo", "1990-05-05", "Oslo, Norway"), ("P3", "Cy", None, None)],
        "id string, name string, dob string, pob string",
    ).withColumn("dob", F.col("dob").cast("date"))
    oscar = spark.createDataFrame(
        [("M1", "P1", "BEST-ACTOR", 2001), ("M2", "P1", "BEST-ACTOR", 2002), ("M3", "P1", "BEST-DIRECTOR", 2003), ("M1", "P2", "BEST-ACTOR", 2001), ("M1", None, "BEST-PICTURE", 2001)],
        "movie_id string, person_id string, type string, year int",
    )
    assert [tuple(row) for row in R.frequent_winners(person, oscar, min_awards=3).collect()] == [("Ann", 3)]
