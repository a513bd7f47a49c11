"""Caller code as a table function in SQL, and as a reducer over an iterator."""

from __future__ import annotations

import tracemalloc
from itertools import islice

from pyspark.sql import functions as F

from reelhouse.operators.hooks import reduce_values, register_flat_map
from reelhouse.plans.users import domain_pairs, users_per_domain
from reelhouse.sources.tables import table_path
from reelhouse.sources.text import read_lines
from tests.conftest import assert_same_bag, rows_of


def test_table_function_beside_other_columns(spark):
    # Made-up lines: one with a domain, one without, and a null.
    lines = spark.createDataFrame([(1, "1,A,B,1990,a@x.org"), (2, "2,A,B"), (3, None)], "id int, value string")
    register_flat_map(spark, "domain_pairs", domain_pairs, "domain string, n bigint")
    inner = spark.sql("SELECT id, domain, n FROM {t} t, LATERAL domain_pairs(t.value)", t=lines)
    assert rows_of(inner) == [(1, "x.org", 1)]


def test_table_function_and_reducer_match_built_in_counts(spark, sf001):
    lines = read_lines(spark, table_path(sf001, "user_lines"))
    register_flat_map(spark, "domain_pairs", domain_pairs, "domain string, n bigint")
    pairs = spark.sql("SELECT domain AS key, n AS value FROM {t} t, LATERAL domain_pairs(t.value)", t=lines)
    found = reduce_values(pairs, lambda key, values: [(key, sum(values))], "key string, value bigint")
    assert_same_bag(rows_of(found), rows_of(users_per_domain(lines)))


def test_reducer_gets_sorted_values_and_gives_any_number_of_rows(spark):
    rows = [("a", 3), ("a", None), ("a", 1), ("a", 3), (None, 5), (None, 4), ("none", 0), ("b", 9)]
    pairs = spark.createDataFrame(rows, "k string, v int").repartition(3)

    def first_two(key, values):
        return [] if key == "none" else [(v, key) for v in islice(values, 2)]

    found = reduce_values(pairs, first_two, "v int, k string", "k", "v")
    assert_same_bag(rows_of(found), [(None, "a"), (1, "a"), (4, None), (5, None), (9, "b")])
    assert rows_of(reduce_values(pairs.limit(0), first_two, "v int, k string", "k", "v")) == []


def test_a_large_group_is_never_held_as_a_whole(spark):
    pairs = spark.range(100_000).select(F.lit("hot").alias("key"), F.concat(F.repeat(F.lit("x"), 2000), "id").alias("value"))

    def measure(key, values):
        tracemalloc.start()
        count = sum(1 for _ in values)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        yield count, peak

    [(count, peak)] = rows_of(reduce_values(pairs, measure, "n bigint, peak bigint"))
    assert count == 100_000 and peak < 80_000_000  # all values take 200 MB
