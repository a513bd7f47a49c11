"""Profiles of groups, and ids used for different people, from raw user record lines.

Lines are cut into fields once, with the rules of ``reelhouse.functions.user_fields``,
and the cut lines are written before they are aggregated in several ways.  Every
aggregate first combines rows that agree in all it needs, such as a group's lines of
one domain, so that a group named on a third of all lines stays spread over the tasks.

The ``*_SQL`` constants state the results in DuckDB SQL over a ``user_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.once import with_once
from reelhouse.functions.user_fields import AS_OF_YEAR, age_from_dob, birth_year_ok, field_domain, group_fields, groups_of
from reelhouse.session import new_run_folder
from reelhouse.sources.tables import table_path
from reelhouse.sources.text import read_lines, write_fields_text


def group_profiles(lines: DataFrame, work: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """``(group_id, num_users, avg_age, top_domain)`` for each group named on a line.

    Identical lines count once.  Ages come from lines whose birth year has four
    digits, and domains from the field after the birth date.  Of several commonest
    domains the first by code point wins.  ``work`` is a new folder for the cut lines.
    """
    spark = lines.sparkSession
    cut = with_once(lines.select("value").distinct(), "f", group_fields(F.col("value")))
    dob = F.get("f", F.lit(3))
    members = cut.select(
        F.explode(F.array_distinct(groups_of(F.col("f")))).alias("group_id"),
        F.get("f", F.lit(0)).alias("user_id"),
        F.when(birth_year_ok(dob), age_from_dob(dob, as_of_year)).alias("age"),
        F.nullif(field_domain(F.get("f", F.lit(4))), F.lit("")).alias("domain"),
    )
    members.write.mode("errorifexists").parquet(work)
    members = spark.read.schema(members.schema).parquet(work)
    by_user = members.groupBy("group_id", "user_id").agg(F.sum("age").alias("ages"), F.count("age").alias("n"))
    profiles = by_user.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("num_users"), F.try_divide(F.sum("ages"), F.sum("n")).alias("avg_age")
    )
    by_domain = members.where(F.col("domain").isNotNull()).groupBy("group_id", "domain").count()
    commonest = by_domain.groupBy("group_id").agg(F.min(F.struct(-F.col("count"), "domain"))["domain"].alias("top_domain"))
    return profiles.join(commonest, "group_id", "left")


def profile_groups(lines: DataFrame, target: str) -> DataFrame:
    """Write the profiles of all groups below ``target``, as a table and as tab-separated text; return them."""
    root = target.rstrip("/")
    profiles = group_profiles(lines, f"{root}/members")
    profiles.write.mode("errorifexists").parquet(f"{root}/profiles")
    written = lines.sparkSession.read.schema(profiles.schema).parquet(f"{root}/profiles")
    write_fields_text(written, f"{root}/text")
    return written


def group_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's number of users, their mean age and their commonest mail domain."""
    return profile_groups(read_lines(spark, table_path(folder, "user_lines")), new_run_folder(spark, "group_profiles"))


PARTS = ["dob", "emails", "first_name", "groups", "last_name", "tail"]


def conflicting_user_records(lines: DataFrame) -> DataFrame:
    """``(user_id, num_lines, num_versions, fields)`` for ids whose lines disagree in at least one part.

    Emails and groups are sets: neither order nor repeats make a difference.  A
    missing part differs from an empty one.
    """
    line = F.col("value")
    cut = with_once(lines.select("value"), "f", group_fields(line))
    emails = F.filter("f", lambda field, i: (i >= 4) & field.contains("@"))
    records = cut.where(F.get("f", F.lit(0)) != "").select(
        F.get("f", F.lit(0)).alias("user_id"),
        F.get("f", F.lit(1)).alias("last_name"),
        F.get("f", F.lit(2)).alias("first_name"),
        F.get("f", F.lit(3)).alias("dob"),
        F.array_sort(F.array_distinct(emails)).alias("emails"),
        F.array_sort(F.array_distinct(groups_of(F.col("f")))).alias("groups"),
        F.when(line.contains(";"), F.substr(line, F.instr(line, ";") + 1)).alias("tail"),
    )
    versions = records.groupBy("user_id", *PARTS).count()
    # A part differs between versions when its extremes do, or when only some versions have it.
    differs = [
        F.when((F.min(part) != F.max(part)) | (F.count(part) > 0) & (F.count(part) < F.count(F.lit(1))), part) for part in PARTS
    ]
    return (
        versions.groupBy("user_id")
        .agg(
            F.sum("count").alias("num_lines"),
            F.count(F.lit(1)).alias("num_versions"),
            F.array_compact(F.array(*differs)).alias("fields"),
        )
        .where(F.col("num_versions") > 1)
    )


def conflicting_user_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return conflicting_user_records(read_lines(spark, table_path(folder, "user_lines")))


_CUT_LINES = """
WITH s AS (SELECT value, regexp_replace(split_part(value, ';', 1), ',+$', '') AS line FROM user_lines),
c AS (SELECT value, CASE WHEN line = '' THEN []::VARCHAR[] ELSE string_split(line, ',') END AS f FROM s)
"""

GROUP_PROFILES_SQL = _CUT_LINES + """,
m AS (
  SELECT unnest(list_distinct(list_filter(f[5:], lambda x: NOT contains(x, '@')))) AS group_id, f[1] AS user_id,
         CASE WHEN regexp_matches(f[4], '^[0-9]{4}') THEN 2024.0 - CAST(substr(f[4], 1, 4) AS INTEGER) END AS age,
         nullif(regexp_extract(f[5], '^[^@]*@([^@]*)', 1), '') AS domain
  FROM (SELECT DISTINCT value, f FROM c)),
d AS (SELECT group_id, domain, count(*) AS n FROM m WHERE domain IS NOT NULL GROUP BY ALL),
t AS (SELECT group_id, domain FROM d QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY n DESC, domain) = 1)
SELECT m.group_id, count(DISTINCT user_id) AS num_users, CAST(avg(age) AS DOUBLE) AS avg_age, any_value(t.domain) AS top_domain
FROM m LEFT JOIN t ON m.group_id = t.group_id GROUP BY m.group_id
"""

CONFLICTING_USER_RECORDS_SQL = _CUT_LINES + """,
r AS (
  SELECT f[1] AS user_id, f[4] AS dob, list_sort(list_distinct(list_filter(f[5:], lambda x: contains(x, '@')))) AS emails,
         f[3] AS first_name, list_sort(list_distinct(list_filter(f[5:], lambda x: NOT contains(x, '@')))) AS groups,
         f[2] AS last_name, CASE WHEN contains(value, ';') THEN substr(value, strpos(value, ';') + 1) END AS tail
  FROM c WHERE f[1] <> ''),
v AS (SELECT user_id, dob, emails, first_name, groups, last_name, tail, count(*) AS n FROM r GROUP BY ALL),
p AS (SELECT user_id, n, unnest([
        {'part': 'dob', 'text': coalesce('=' || dob, '')}, {'part': 'emails', 'text': CAST(to_json(emails) AS VARCHAR)},
        {'part': 'first_name', 'text': coalesce('=' || first_name, '')}, {'part': 'groups', 'text': CAST(to_json(groups) AS VARCHAR)},
        {'part': 'last_name', 'text': coalesce('=' || last_name, '')}, {'part': 'tail', 'text': coalesce('=' || tail, '')}]) AS x FROM v),
q AS (SELECT user_id, x.part AS part, count(DISTINCT x.text) AS texts, sum(n) AS num_lines, count(*) AS num_versions FROM p GROUP BY ALL)
SELECT user_id, CAST(any_value(num_lines) AS BIGINT) AS num_lines, any_value(num_versions) AS num_versions,
       coalesce(list(part ORDER BY part) FILTER (WHERE texts > 1), []) AS fields
FROM q GROUP BY user_id HAVING any_value(num_versions) > 1
"""
