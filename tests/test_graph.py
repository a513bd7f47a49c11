"""Co-star graph traversals against a brute-force union-find and breadth-first search."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from reelhouse.operators.overlap import pairs_sharing_at_least, prefix_counts
from reelhouse.plans import catalog as C
from reelhouse.plans import costars as G
from tests.conftest import assert_same_bag, duck_rows, rows_of


def _graph(folder):
    credits = duck_rows(folder, "SELECT DISTINCT actor_id, movie_id FROM actor WHERE movie_id IN (SELECT id FROM movie)")
    by_movie = defaultdict(set)
    for a, m in credits:
        by_movie[m].add(a)
    nbrs = defaultdict(set)
    for actors in by_movie.values():
        for a in actors:
            nbrs[a] |= actors
    return nbrs


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_components(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    nbrs = _graph(folder)
    comp = {}
    for start in sorted(nbrs):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            for b in nbrs[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        root = min(seen)
        for a in seen:
            comp[a] = root
    assert_same_bag(rows_of(G.costar_components_job(spark, folder)), list(comp.items()))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_distance(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    nbrs = _graph(folder)
    dist = {"P0": 0} if "P0" in nbrs else {}
    q = deque(dist)
    while q:
        a = q.popleft()
        for b in nbrs[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                q.append(b)
    assert_same_bag(rows_of(G.costar_distance_job(spark, folder)), list(dist.items()))


def test_distance_unknown_source(spark):
    actor = spark.createDataFrame([("a", "m1"), ("b", "m1"), ("c", "m2")], "actor_id string, movie_id string")
    movie = spark.createDataFrame([("m1",), ("m2",)], "id string")
    assert rows_of(G.costar_distance(actor, movie, "zz")) == []
    assert sorted(rows_of(G.costar_distance(actor, movie, "a"))) == [("a", 0), ("b", 1)]
    assert sorted(rows_of(G.costar_components(actor, movie))) == [("a", "a"), ("b", "a"), ("c", "c")]


CATALOG = [
    (C.actor_career_span_job, C.ACTOR_CAREER_SPAN_SQL),
    (C.genre_letter_counts_job, C.GENRE_LETTER_COUNTS_SQL),
    (C.namesake_people_job, C.NAMESAKE_PEOPLE_SQL),
    (C.person_award_summary_job, C.PERSON_AWARD_SUMMARY_SQL),
    (C.orphan_credits_job, C.ORPHAN_CREDITS_SQL),
    (C.director_career_span_job, C.DIRECTOR_CAREER_SPAN_SQL),
    (C.award_counts_by_year_job, C.AWARD_COUNTS_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CATALOG, ids=[c[0].__name__ for c in CATALOG])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_catalog_matches_sql(spark, data_root, job, sql, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_bag(rows_of(job(spark, folder)), duck_rows(folder, sql))


def test_genre_codes_counted_once_per_movie(spark):
    movie = spark.createDataFrame([("1", "AAN", 100), ("2", "", 50), ("3", None, 70), ("4", "a", None)],
                                  "id string, genre string, runtime int")
    assert sorted(rows_of(C.genre_letter_counts(movie))) == [("A", 1, 100.0), ("N", 1, 100.0), ("a", 1, None)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_frequent_pairs_match_self_join(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_bag(rows_of(G.frequent_costar_pairs_job(spark, folder)), duck_rows(folder, G.FREQUENT_COSTAR_PAIRS_SQL))


@pytest.mark.parametrize("k", [1, 2, 3, 4])
def test_frequent_pairs_brute_force_with_a_hot_movie(spark, k):
    import itertools
    import random

    rng = random.Random(k)
    credits = {(f"a{rng.randrange(30)}", f"m{rng.randrange(12)}") for _ in range(150)}
    credits |= {(f"a{i}", "hot") for i in range(30)}
    credits |= {("a1", "m1"), ("a1", "m1")}
    actor = spark.createDataFrame(sorted(credits) + [("a1", "m1"), ("a2", "gone")], "actor_id string, movie_id string")
    movie = spark.createDataFrame([(f"m{i}",) for i in range(12)] + [("hot",)], "id string")
    by_actor = {}
    for a, m in credits:
        by_actor.setdefault(a, set()).add(m)
    want = []
    for a, b in itertools.combinations(sorted(by_actor), 2):
        n = len(by_actor[a] & by_actor[b])
        if n >= k:
            want.append((a, b, n))
    assert_same_bag(rows_of(G.frequent_costar_pairs(actor, movie, k)), want)


@pytest.mark.parametrize("common", [2, 6, 12, 100])
@pytest.mark.parametrize("k", [1, 2, 3, 4])
def test_shared_groups_whatever_counts_as_common(spark, k, common):
    import itertools
    import random

    rng = random.Random(100 * k + common)
    groups = {n: {f"g{min(rng.randrange(14), rng.randrange(14))}" for _ in range(rng.randrange(9))} for n in range(40)}
    members = spark.createDataFrame([(n, g) for n, some in groups.items() for g in some], "n int, g string")
    want = [(a, b, len(groups[a] & groups[b])) for a, b in itertools.combinations(groups, 2)]
    got = rows_of(pairs_sharing_at_least(members, "n", "g", k, common))
    assert sorted(got) == [row for row in want if row[2] >= k]


def test_pairs_that_meet_too_seldom_are_not_looked_up(spark):
    # 30 actors in one movie, and each in two of their own.
    prefix = [(f"a{i}", "all", 0) for i in range(30)] + [(f"a{i}", f"m{i}-{j}", 0) for i in range(30) for j in range(2)]
    prefix += [("b", f"m1-{j}", 0) for j in range(2)] + [("b", "all", 0)]
    counts = prefix_counts(spark.createDataFrame(prefix, "n string, g string, tail int"), 3, 2)
    assert rows_of(counts) == [("a1", "b", 3, 0)]


def test_components_on_a_long_chain(spark):
    n = 64
    rows = [(f"a{i:03d}", f"m{i}") for i in range(n)] + [(f"a{i + 1:03d}", f"m{i}") for i in range(n - 1)]
    actor = spark.createDataFrame(rows, "actor_id string, movie_id string")
    movie = spark.createDataFrame([(f"m{i}",) for i in range(n)], "id string")
    got = rows_of(G.costar_components(actor, movie))
    assert sorted(got) == [(f"a{i:03d}", "a000") for i in range(n)]
