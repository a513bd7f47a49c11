"""Typed user table parsed from raw user record lines.

Later analyses can read this table instead of re-splitting text.  One row per
input line, repeats included; nothing is trimmed or re-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.once import with_once
from reelhouse.functions.user_fields import birth_year_ok, comma_fields, groups_of

USER_TABLE_SCHEMA = (
    "line string, user_id string, last_name string, first_name string, dob string, birth_year int, "
    "email string, groups array<string>, tail string, num_fields int"
)


def parse_user_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Split each line into id, names, dob, birth year, email, groups and tail."""
    line = F.col(column)
    has_tail = F.instr(line, ";") > 0
    staged = with_once(lines.select(column), "_fields", comma_fields(F.substring_index(line, ";", 1)))
    fields = F.col("_fields")
    dob = F.get(fields, 3)
    email = F.get(fields, 4)
    return staged.select(
        line.alias("line"),
        F.get(fields, 0).alias("user_id"),
        F.get(fields, 1).alias("last_name"),
        F.get(fields, 2).alias("first_name"),
        dob.alias("dob"),
        F.when(birth_year_ok(dob), F.substring(dob, 1, 4).cast("int")).alias("birth_year"),
        F.when(email.contains("@"), email).alias("email"),
        groups_of(fields).alias("groups"),
        F.when(has_tail, F.substr(line, F.instr(line, ";") + 1)).alias("tail"),
        F.size(fields).alias("num_fields"),
    )
