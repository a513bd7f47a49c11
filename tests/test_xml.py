"""XML export queries against a brute-force ElementTree reading of the same fragments."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from reelhouse.plans import xml_queries as X
from reelhouse.sources.xml import malformed, typed_elements
from tests.conftest import assert_same_bag, duck_rows, rows_of


def _elements(folder):
    out = []
    for tag, frag in duck_rows(folder, "SELECT tag, fragment FROM xml_nodes"):
        try:
            out.append((tag, ET.fromstring(frag)))
        except ET.ParseError:
            pass
    return out


def _text(e, child):
    c = e.find(child)
    return None if c is None else (c.text or "")


def _int(s):
    try:
        return int(s.strip()) if s is not None else None
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parsed(request, data_root):
    folder = f"{data_root}/{request.param}"
    els = _elements(folder)
    return folder, [e for t, e in els if t == "movie"], [e for t, e in els if t == "person"], [e for t, e in els if t == "oscar"]


def test_movies_by_year(spark, parsed):
    folder, movies, _, _ = parsed
    def num(s):
        try:
            return float(s)
        except (TypeError, ValueError):
            return None
    want = [(_text(m, "name"),) for m in movies if num(_text(m, "year")) == 1990.0]
    assert_same_bag(rows_of(X.movies_by_year_job(spark, folder)), want)


def test_movie_ids(spark, parsed):
    folder, movies, _, _ = parsed
    want = [(m.get("id"),) for m in movies if _text(m, "name") in ("Echo", "The Echo")]
    assert_same_bag(rows_of(X.movie_ids_job(spark, folder)), want)


def test_filmography(spark, parsed):
    folder, movies, people, _ = parsed
    ids = {p.get("id") for p in people if _text(p, "name") == "Corvin Aldermoor"}
    want = [(m.get("id"), _text(m, "name"), _int(_text(m, "year")), _int(_text(m, "runtime")))
            for m in movies if ids & set((m.get("actors") or "").split())]
    assert want
    assert_same_bag(rows_of(X.filmography_job(spark, folder)), want)


def test_top_grossers_by_rating(spark, parsed):
    folder, movies, _, _ = parsed
    groups = defaultdict(list)
    for m in movies:
        if m.find("earnings_rank") is not None and m.find("rating") is not None:
            groups[_text(m, "rating")].append(_int(_text(m, "earnings_rank")))
    want = [(r, len(v), min([x for x in v if x is not None], default=None)) for r, v in groups.items()]
    got = rows_of(X.top_grossers_by_rating_job(spark, folder))
    assert_same_bag(got, want)
    assert [r[0] for r in got] == sorted(r[0] for r in got)


def test_winners_with_awards(spark, parsed):
    folder, _, people, oscars = parsed
    by_id = defaultdict(list)
    for o in oscars:
        by_id[o.get("id")].append(o)
    want = []
    for p in people:
        if p.get("oscars") is None or ", Valdoria" not in (_text(p, "pob") or "\0"):
            continue
        entries = []
        for tok in set(p.get("oscars").split()):
            for o in by_id.get(tok, []):
                label = f"{_text(o, 'type') or ''} - {_text(o, 'year') or ''}"
                entries.append((_int(_text(o, "year")), label))
        want.append((_text(p, "name"), _text(p, "pob"), [lab for _, lab in sorted(entries)]))
    assert want
    got = rows_of(X.winners_with_awards_job(spark, folder))
    assert_same_bag(got, want)
    assert [r[0] for r in got] == sorted(r[0] for r in got)


def test_prolific_actors(spark, parsed):
    folder, movies, people, _ = parsed
    linked = defaultdict(list)
    for m in movies:
        for tok in set((m.get("actors") or "").split()):
            linked[tok].append(m)
    want = []
    for p in people:
        ms = linked.get(p.get("id"), [])
        if len(ms) >= 10:
            years = [_int(_text(m, "year")) for m in ms]
            entries = sorted((_int(_text(m, "year")), f"{_text(m, 'name') or ''} - {_text(m, 'year') or ''}") for m in ms)
            want.append((_text(p, "name"), min(y for y in years if y is not None), max(y for y in years if y is not None),
                         [lab for _, lab in entries]))
    assert want
    got = rows_of(X.prolific_actors_job(spark, folder))
    assert_same_bag(got, want)


def test_xml_to_tables(spark, parsed):
    folder, movies, people, oscars = parsed
    got = X.xml_to_tables_job(spark, folder)
    assert got.count() == len(movies) + len(people) + len(oscars)
    rows = {(r.tag, r.id): r for r in got.collect()}
    for m in movies:
        r = rows[("movie", m.get("id"))]
        assert r.name == _text(m, "name") and r.ref_ids == (m.get("actors") or "").split()
        assert r.has_earnings_rank == (m.find("earnings_rank") is not None)
        assert r.earnings_rank == _int(_text(m, "earnings_rank"))
    for o in oscars:
        r = rows[("oscar", o.get("id"))]
        assert (r.movie_id, r.person_id, r.type, r.ref_ids, r.name) == (o.get("movie_id"), o.get("person_id"), _text(o, "type"), [], None)


def test_fragments_edge_cases(spark):
    # Made-up fragments; the second is deliberately left unclosed.
    nodes = spark.createDataFrame([
        ("movie", '<movie id="M1" actors=" P1\n  P12 P1 "><name>A &amp; B </name><year>1999</year><earnings_rank/></movie>'),
        ("movie", '<movie id="M2"><name>C</name><year>1990</year>'),
        ("person", '<person id="P1" oscars=""><name>Joy</name><dob>2001-02-03</dob></person>'),
    ], "tag string, fragment string")
    rows = {r.id: r for r in typed_elements(nodes).collect()}
    assert sorted(rows) == ["M1", "P1"]
    m = rows["M1"]
    assert (m.name, m.year, m.earnings_rank, m.has_earnings_rank, m.ref_ids) == ("A & B ", 1999, None, True, ["P1", "P12", "P1"])
    assert rows["P1"].ref_ids == [] and str(rows["P1"].dob) == "2001-02-03" and rows["P1"].has_earnings_rank is None
    assert [r.fragment for r in malformed(nodes).collect()] == ['<movie id="M2"><name>C</name><year>1990</year>']


def test_xml_file_source_matches_fragments(spark, sf0001, scratch):
    # The file is assembled here from the fragments that parse, under one root element.
    frags = [(t, f) for t, f in duck_rows(sf0001, "SELECT tag, fragment FROM xml_nodes")]
    good = []
    for t, f in frags:
        try:
            ET.fromstring(f)
            good.append((t, f))
        except ET.ParseError:
            pass
    path = f"{scratch}/export.xml"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<db>\n" + "\n".join(f for _, f in good) + "\n</db>\n")
    from reelhouse.sources.xml import read_xml_file

    from_file = typed_elements(read_xml_file(spark, path))
    nodes = spark.createDataFrame(good, "tag string, fragment string")
    assert_same_bag(rows_of(from_file), rows_of(typed_elements(nodes)))
    assert_same_bag(rows_of(X.prolific_actors(read_xml_file(spark, path), 3)), rows_of(X.prolific_actors(nodes, 3)))


def test_render_escapes_and_repeats(spark):
    from reelhouse.functions.xml_render import xml_element

    rows = spark.createDataFrame([("A & B", ["C - 1990", "A & B - 1999"], None)], "name string, movies array<string>, pob string")
    xml = xml_element(rows, "prolific_actor", repeated={"movies": "movie"}).collect()[0].xml
    root = ET.fromstring(xml)
    assert root.tag == "prolific_actor"
    assert "A &amp; B" in xml and root.find("name").text == "A & B"
    assert [m.text for m in root.findall("movie")] == ["C - 1990", "A & B - 1999"]
    assert root.find("pob") is None


def test_id_lists_match_whole_tokens(spark):
    # Made-up elements: ids chosen so that P1 is a prefix of P12.
    nodes = spark.createDataFrame([
        ("movie", '<movie id="M1" actors="P12"><name>Twelve</name><year>2001</year></movie>'),
        ("movie", '<movie id="M2" actors="P1  P3"><name>One</name><year>2002</year><runtime>90</runtime></movie>'),
        ("movie", '<movie id="M3" actors="P3"><name>Three</name><year>2003</year></movie>'),
        ("person", '<person id="P1" oscars="O1 O11"><name>Ann</name><pob>Rome, Valdoria</pob></person>'),
        ("person", '<person id="P3"><name>Ann</name><pob>Oslo, Valdoria</pob></person>'),
        ("person", '<person id="P12" oscars="O2"><name>Bob</name><pob>Kyiv, Valdoria</pob></person>'),
        ("oscar", '<oscar id="O1"><type>BEST-ACTOR</type><year>2003</year></oscar>'),
        ("oscar", '<oscar id="O11"><type>BEST-PICTURE</type><year>1999</year></oscar>'),
        ("oscar", '<oscar id="O2"><year>2004</year></oscar>'),
    ], "tag string, fragment string")
    assert sorted(rows_of(X.filmography(nodes, "Ann"))) == [("M2", "One", 2002, 90), ("M3", "Three", 2003, None)]
    assert rows_of(X.filmography(nodes, "Nobody")) == []
    assert sorted(rows_of(X.winners_with_awards(nodes))) == [
        ("Ann", "Rome, Valdoria", ["BEST-PICTURE - 1999", "BEST-ACTOR - 2003"]),
        ("Bob", "Kyiv, Valdoria", [" - 2004"]),
    ]
    assert rows_of(X.prolific_actors(nodes, 2)) == [("Ann", 2002, 2003, ["One - 2002", "Three - 2003"])]
