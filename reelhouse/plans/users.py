"""Analyses of raw user record lines: mail domains, ages and group memberships.

Every analysis reads the lines as text, applies its own rule for which lines
count (see ``reelhouse.functions.user_fields``), and aggregates with Spark's
partial-then-final aggregation: a domain held by a tenth of all lines, or a
group named on a third of them, is pre-counted inside every task before the
shuffle.  The global winners (youngest domain, largest group, line with most
groups) are ``orderBy(...).limit(1)`` plans, which keep one candidate per
partition rather than routing every candidate to one reducer.

Every stage publishes its result twice: exactly, as Parquet, and rendered as
``key<TAB>value`` text.  The chained analyses run their second stage from the
first stage's text folder alone, so a complete intermediate folder can be
reused after a stop; results are returned from the exact Parquet copies.

The ``*_SQL`` constants state the exact results in DuckDB SQL over a
``user_lines`` table and serve as test oracles.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.once import with_once
from reelhouse.functions.user_fields import (
    AS_OF_YEAR,
    age_fields,
    age_from_dob,
    age_reject_reason,
    at_count,
    domain_reject_reason,
    field_domain,
    group_fields,
    group_reject_reason,
    groups_of,
    line_domain,
)
from reelhouse.operators.extremes import arg_max, arg_min
from reelhouse.operators.hooks import flat_map, group_reduce
from reelhouse.session import new_run_folder
from reelhouse.sources.tables import table_path
from reelhouse.sources.text import finished_text, read_kv_text, read_lines, write_kv_text
from reelhouse.sources.user_lines import USER_TABLE_SCHEMA, parse_user_lines

# ---------------------------------------------------------------------------
# Line-level projections


def domain_lines(lines: DataFrame) -> DataFrame:
    """``(domain, value)`` for every line the per-domain count accepts."""
    v = F.col("value")
    staged = with_once(lines.select("value"), "domain", line_domain(v))
    return staged.where((at_count(v) == 1) & (F.col("domain") != "")).select("domain", "value")


def age_rows(lines: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """``(domain, age)`` for every line the age analysis accepts."""
    staged = with_once(lines.select("value"), "f", age_fields(F.col("value")))
    ok = age_reject_reason(F.col("value"), F.col("f")).isNull()
    return staged.where(ok).select(
        field_domain(F.get(F.col("f"), 4)).alias("domain"),
        age_from_dob(F.get(F.col("f"), 3), as_of_year).alias("age"),
    )


def group_occurrences(lines: DataFrame) -> DataFrame:
    """One ``group_id`` row per group occurrence on an accepted line."""
    staged = with_once(lines.select("value"), "f", group_fields(F.col("value")))
    accepted = staged.where(group_reject_reason(F.col("f")).isNull())
    fields = accepted.select(F.posexplode("f").alias("pos", "group_id"))
    return fields.where((F.col("pos") >= 4) & ~F.col("group_id").contains("@")).select("group_id")


def groups_per_line(lines: DataFrame) -> DataFrame:
    """``(user_id, num_groups)`` per accepted line; lines are not merged by user id."""
    staged = with_once(lines.select("value"), "f", group_fields(F.col("value")))
    return staged.where(group_reject_reason(F.col("f")).isNull()).select(
        F.get(F.col("f"), 0).alias("user_id"), F.size(groups_of(F.col("f"))).alias("num_groups")
    )


# ---------------------------------------------------------------------------
# Aggregates


def users_per_domain(lines: DataFrame) -> DataFrame:
    """Accepted lines per mail domain (repeated lines and ids each count)."""
    return domain_lines(lines).groupBy("domain").agg(F.count(F.lit(1)).alias("num_users"))


def avg_age_by_domain(lines: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Mean age per mail domain over accepted lines; nothing is clipped."""
    return age_rows(lines, as_of_year).groupBy("domain").agg(F.avg("age").alias("avg_age"))


def users_per_group(lines: DataFrame) -> DataFrame:
    """Group occurrences per group id ('' is a group when a field is empty)."""
    return group_occurrences(lines).groupBy("group_id").agg(F.count(F.lit(1)).alias("num_members"))


def youngest_domain(averages: DataFrame, ceiling: float = 120.0) -> DataFrame:
    """The domain with the lowest average strictly below ``ceiling``; ties to the first domain."""
    return arg_min(averages.where(F.col("avg_age") < ceiling), "avg_age", "domain")


def largest_group(counts: DataFrame) -> DataFrame:
    """The group with the most members (above 0); ties to the first group id."""
    return arg_max(counts.where(F.col("num_members") > 0), "num_members", "group_id")


def most_groups(lines: DataFrame) -> DataFrame:
    """The accepted line listing the most groups (above 0); ties to the first user id."""
    return arg_max(groups_per_line(lines).where(F.col("num_groups") > 0), "num_groups", "user_id")


def distinct_users_per_domain_approx(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct user ids (text before the first ',') per domain.

    Apache DataSketches HLL keeps an exact list of hashed coupons while a group
    is small and switches to 2^lg_config_k registers when it grows; with
    ``lg_config_k=14`` the relative standard error is about 0.8%, so every
    domain, small or large, stays well inside a 5% bound.  (Spark's HLL++
    ``approx_count_distinct`` can already be off by one at six ids.)  Sketches
    merge partially in every task, so memory per domain is fixed.
    """
    rows = domain_lines(lines).select("domain", F.substring_index("value", ",", 1).alias("user_id"))
    return rows.groupBy("domain").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_users")
    )


def median_age_by_domain_approx(lines: DataFrame, accuracy: int = 1000, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Approximate median age per domain; rank error at most ``1/accuracy`` of the group size."""
    return age_rows(lines, as_of_year).groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_ages"),
        F.percentile_approx("age", 0.5, accuracy).cast("double").alias("median_age"),
    )


def line_rejects(lines: DataFrame) -> DataFrame:
    """``(value, analysis, reason)`` for every line an analysis skips."""
    v = F.col("value")
    staged = with_once(with_once(lines.select("value"), "af", age_fields(v)), "gf", group_fields(v))
    reasons = F.array(
        F.struct(F.lit("domain").alias("analysis"), domain_reject_reason(v).alias("reason")),
        F.struct(F.lit("age").alias("analysis"), age_reject_reason(v, F.col("af")).alias("reason")),
        F.struct(F.lit("groups").alias("analysis"), group_reject_reason(F.col("gf")).alias("reason")),
    )
    return (
        staged.select("value", F.explode(reasons).alias("r"))
        .select("value", F.col("r.analysis").alias("analysis"), F.col("r.reason").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------------------
# Jobs: read raw lines, publish exact rows and their text form, return the rows


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "user_lines"))


def publish_stage(spark: SparkSession, df: DataFrame, key: str, value: str, text_folder: str) -> DataFrame:
    """Write a stage's result as ``key<TAB>value`` text and return its exact rows.

    The rows are first written as Parquet to a new folder beside the text and the
    text is rendered from them, so the stage is computed once.  The exact rows
    keep keys that the text form cannot carry (a tab or a line break in a key).
    """
    rows_folder = f"{text_folder.rstrip('/')}_rows-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(rows_folder)
    rows = spark.read.schema(df.schema).parquet(rows_folder)
    write_kv_text(rows, key, value, text_folder)
    return rows


def _stage_rows(spark: SparkSession, df: DataFrame, key: str, value: str, text_folder: str) -> DataFrame:
    """The stage's rows, from its finished text alone when there is one, else computed and published."""
    finished = finished_text(spark, text_folder)
    if finished:
        stored = read_kv_text(spark, finished, key, value, df.schema[value].dataType.simpleString())
        return stored.select(F.col(key).cast(df.schema[key].dataType).alias(key), value)
    return publish_stage(spark, df, key, value, text_folder)


def users_per_domain_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "users_per_domain") + "/output"
    return publish_stage(spark, users_per_domain(_lines(spark, folder)), "domain", "num_users", out)


def users_avg_age_by_domain_job(spark: SparkSession, folder: str) -> DataFrame:
    inter = new_run_folder(spark, "users_avg_age_by_domain") + "/intermediate"
    return _stage_rows(spark, avg_age_by_domain(_lines(spark, folder)), "domain", "avg_age", inter)


def youngest_domain_chain(spark: SparkSession, lines: DataFrame, intermediate: str, output: str,
                          ceiling: float = 120.0) -> DataFrame:
    """Two stages: averages to the ``intermediate`` text folder, then the winner from that folder alone.

    A complete intermediate (or output) folder from an earlier, stopped run is
    reused as it is.
    """
    _stage_rows(spark, avg_age_by_domain(lines), "domain", "avg_age", intermediate)
    averages = read_kv_text(spark, finished_text(spark, intermediate), "domain", "avg_age", "double")
    return _stage_rows(spark, youngest_domain(averages, ceiling), "domain", "avg_age", output)


def users_youngest_domain_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "users_youngest_domain")
    return youngest_domain_chain(spark, _lines(spark, folder), f"{run}/intermediate", f"{run}/output")


def users_per_group_job(spark: SparkSession, folder: str) -> DataFrame:
    inter = new_run_folder(spark, "users_per_group") + "/intermediate"
    return _stage_rows(spark, users_per_group(_lines(spark, folder)), "group_id", "num_members", inter)


def largest_group_chain(spark: SparkSession, lines: DataFrame, intermediate: str, output: str) -> DataFrame:
    """Two stages: group counts to the ``intermediate`` text folder, then the winner from that folder alone."""
    _stage_rows(spark, users_per_group(lines), "group_id", "num_members", intermediate)
    counts = read_kv_text(spark, finished_text(spark, intermediate), "group_id", "num_members", "bigint")
    return _stage_rows(spark, largest_group(counts), "group_id", "num_members", output)


def users_largest_group_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "users_largest_group")
    return largest_group_chain(spark, _lines(spark, folder), f"{run}/intermediate", f"{run}/output")


def users_most_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "users_most_groups") + "/output"
    return publish_stage(spark, most_groups(_lines(spark, folder)), "user_id", "num_groups", out)


def parse_user_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "parse_user_lines") + "/users"
    parsed = parse_user_lines(_lines(spark, folder))
    parsed.write.mode("errorifexists").parquet(out)
    return spark.read.schema(USER_TABLE_SCHEMA).parquet(out)


def user_line_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "user_line_rejects") + "/quarantine"
    rejects = line_rejects(_lines(spark, folder))
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.schema(rejects.schema).parquet(out)


def distinct_users_per_domain_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_users_per_domain_approx(_lines(spark, folder))


def median_age_by_domain_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return median_age_by_domain_approx(_lines(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements of the exact results

_DUCK_FIELDS = "CASE WHEN regexp_replace({t}, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace({t}, ',+$', ''), ',') END"

USERS_PER_DOMAIN_SQL = """
WITH d AS (SELECT regexp_extract(value, '@([^,;]*)', 1) AS domain FROM user_lines
           WHERE length(value) - length(replace(value, '@', '')) = 1)
SELECT domain, count(*) AS num_users FROM d WHERE domain <> '' GROUP BY domain
"""

_AGE_CTE = f"""
WITH f AS (SELECT value, {_DUCK_FIELDS.format(t='value')} AS f FROM user_lines WHERE contains(value, '@')),
a AS (SELECT regexp_extract(f[5], '^[^@]*@([^@]*)', 1) AS domain,
             2024.0 - CAST(substr(f[4], 1, 4) AS INTEGER) AS age
      FROM f WHERE len(f) >= 5 AND regexp_matches(f[4], '^[0-9]{{4}}'))
"""

USERS_AVG_AGE_BY_DOMAIN_SQL = _AGE_CTE + "SELECT domain, avg(age) AS avg_age FROM a WHERE domain <> '' GROUP BY domain"

USERS_YOUNGEST_DOMAIN_SQL = _AGE_CTE + """,
g AS (SELECT domain, avg(age) AS avg_age FROM a WHERE domain <> '' GROUP BY domain)
SELECT domain, avg_age FROM g WHERE avg_age < 120 ORDER BY avg_age, domain LIMIT 1
"""

_GROUP_CTE = f"""
WITH f AS (SELECT {_DUCK_FIELDS.format(t="split_part(value, ';', 1)")} AS f FROM user_lines),
k AS (SELECT f FROM f WHERE len(f) >= 5 AND NOT (len(f) = 5 AND contains(f[5], '@'))),
g AS (SELECT f[1] AS user_id, list_filter(f[5:], lambda x: NOT contains(x, '@')) AS groups FROM k)
"""

USERS_PER_GROUP_SQL = _GROUP_CTE + """
SELECT group_id, count(*) AS num_members FROM (SELECT unnest(groups) AS group_id FROM g) GROUP BY group_id
"""

USERS_LARGEST_GROUP_SQL = _GROUP_CTE + """
SELECT group_id, count(*) AS num_members FROM (SELECT unnest(groups) AS group_id FROM g)
GROUP BY group_id ORDER BY num_members DESC, group_id LIMIT 1
"""

USERS_MOST_GROUPS_SQL = _GROUP_CTE + """
SELECT user_id, CAST(len(groups) AS INTEGER) AS num_groups FROM g WHERE len(groups) > 0
ORDER BY num_groups DESC, user_id LIMIT 1
"""


# ---------------------------------------------------------------------------
# Caller-code hooks, shown with the per-domain count written as Python


def domain_pairs(line: str | None) -> list[tuple[str, int]]:
    """Example caller mapper: ``(domain, 1)`` for a line with exactly one '@' and a domain."""
    if line is None or line.count("@") != 1:
        return []
    rest = line.split("@", 1)[1]
    domain = re.split(r"[,;]", rest, maxsplit=1)[0]
    return [(domain, 1)] if domain else []


def sum_reducer(key: str, values: list) -> tuple[str, int]:
    """Example caller reducer: the key and the sum of its values."""
    return (key, int(sum(values)))


def sum_combiner(key: str, values: list) -> int:
    return int(sum(values))


def flat_map_user_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the example mapper over every raw user line: one ``(key, value)`` row per emitted pair."""
    return flat_map(_lines(spark, folder), domain_pairs, "key string, value bigint")


def group_reduce_user_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the example mapper's pairs per key with a summing reducer and combiner."""
    pairs = flat_map(_lines(spark, folder), domain_pairs, "key string, value bigint")
    return group_reduce(pairs, sum_reducer, "key string, value bigint", combiner=sum_combiner)

PARSE_USER_LINES_SQL = f"""
WITH s AS (SELECT value, {_DUCK_FIELDS.format(t="split_part(value, ';', 1)")} AS f FROM user_lines)
SELECT value AS line, f[1] AS user_id, f[2] AS last_name, f[3] AS first_name, f[4] AS dob,
       CASE WHEN regexp_matches(f[4], '^[0-9]{{4}}') THEN CAST(substr(f[4], 1, 4) AS INTEGER) END AS birth_year,
       CASE WHEN contains(f[5], '@') THEN f[5] END AS email,
       list_filter(f[5:], lambda x: NOT contains(x, '@')) AS groups,
       CASE WHEN contains(value, ';') THEN substr(value, strpos(value, ';') + 1) END AS tail,
       CAST(len(f) AS INTEGER) AS num_fields
FROM s
"""

USER_LINE_REJECTS_SQL = f"""
WITH s AS (SELECT value,
                  {_DUCK_FIELDS.format(t='value')} AS af,
                  {_DUCK_FIELDS.format(t="split_part(value, ';', 1)")} AS gf
           FROM user_lines),
r AS (
  SELECT value, 'domain' AS analysis,
         CASE WHEN NOT contains(value, '@') THEN 'no_email'
              WHEN length(value) - length(replace(value, '@', '')) <> 1
                   OR regexp_extract(value, '@([^,;]*)', 1) = '' THEN 'bad_email' END AS reason
  FROM s
  UNION ALL
  SELECT value, 'age',
         CASE WHEN NOT contains(value, '@') THEN 'no_email'
              WHEN len(af) < 5 THEN 'too_few_fields'
              WHEN NOT regexp_matches(af[4], '^[0-9]{{4}}') THEN 'bad_year'
              WHEN coalesce(regexp_extract(af[5], '^[^@]*@([^@]*)', 1), '') = '' THEN 'bad_email' END
  FROM s
  UNION ALL
  SELECT value, 'groups',
         CASE WHEN len(gf) < 5 THEN 'too_few_fields'
              WHEN len(gf) = 5 AND contains(gf[5], '@') THEN 'no_groups' END
  FROM s)
SELECT value, analysis, reason FROM r WHERE reason IS NOT NULL
"""
