"""Property tests: the Spark user-line analyses agree with a plain-Python reading of the rules,
whatever the lines look like and however they are partitioned."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.plans import users as U
from reelhouse.sources.user_lines import parse_user_lines
from tests.conftest import rows_of

# Pieces of made-up lines, including deliberately broken fields.
PIECES = ["1", "19", "1990", "2001-02-03", "abcd", ",", ",", ",", ";", "@", "a@x.org", "X.org", "g1", "g2", "",
          " ", "ø", "mail@y.org;7", "@@", "12a"]
line = st.lists(st.sampled_from(PIECES), max_size=14).map("".join)
lines_strategy = st.lists(line, min_size=1, max_size=25)


def fields(text: str) -> list[str]:
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_domains(lines):
    out = Counter()
    for s in lines:
        if s.count("@") == 1:
            d = re.split("[,;]", s.split("@", 1)[1])[0]
            if d:
                out[d] += 1
    return out


def py_ages(lines):
    out = defaultdict(list)
    for s in lines:
        if "@" not in s:
            continue
        f = fields(s)
        if len(f) < 5 or not re.match(r"[0-9]{4}", f[3]) or "@" not in f[4]:
            continue
        d = f[4].split("@")[1]
        if d:
            out[d].append(2024.0 - int(f[3][:4]))
    return {d: sum(v) / len(v) for d, v in out.items()}


def py_groups(lines):
    per_line = []
    for s in lines:
        f = fields(s.split(";", 1)[0])
        if len(f) < 5 or (len(f) == 5 and "@" in f[4]):
            continue
        per_line.append((f[0], [x for x in f[4:] if "@" not in x]))
    return per_line


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines_strategy, st.integers(1, 4))
def test_domain_and_age_rules(spark, lines, parts):
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(parts)
    assert dict(rows_of(U.users_per_domain(df))) == dict(py_domains(lines))
    got = dict(rows_of(U.avg_age_by_domain(df)))
    want = py_ages(lines)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


@SETTINGS
@given(lines_strategy, st.integers(1, 4))
def test_group_rules(spark, lines, parts):
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(parts)
    per_line = py_groups(lines)
    want = Counter(g for _, gs in per_line for g in gs)
    assert dict(rows_of(U.users_per_group(df))) == dict(want)
    best = sorted(((-len(gs), uid) for uid, gs in per_line if gs))
    assert rows_of(U.most_groups(df)) == ([(best[0][1], -best[0][0])] if best else [])
    rejected = U.line_rejects(df).where("analysis = 'groups'").count()
    assert rejected + len(per_line) == len(lines)


@SETTINGS
@given(lines_strategy)
def test_parse_matches_rules(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    for r in parse_user_lines(df).collect():
        head, _, tail = r.line.partition(";")
        f = fields(head)
        assert r.num_fields == len(f)
        assert r.user_id == (f[0] if f else None)
        assert r.groups == [x for x in f[4:] if "@" not in x]
        assert r.tail == (tail if ";" in r.line else None)
        assert r.email == (f[4] if len(f) > 4 and "@" in f[4] else None)
