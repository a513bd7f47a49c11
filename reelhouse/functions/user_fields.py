"""Column expressions that read a raw user record line.

A line looks like ``id,last,first,dob[,email][,group]...[;tail]``.  Each
analysis has its own rule for which lines count, so the rules are kept apart
and spelled out here as JVM-side expressions (no Python per line):

* domain count: the line holds exactly one ``@``; the domain runs from it to
  the first ``,`` or ``;`` or the end of the line, and must not be empty;
* age: the whole line (tail included) split on ``,`` with trailing empty
  fields dropped needs 5 fields, a four-digit year at the start of field 3, and
  a non-empty domain in field 4 between its first ``@`` and the next ``@``;
* groups: the line is cut at its first ``;``, split on ``,`` with trailing
  empty fields dropped; it needs 5 fields and, with exactly 5, a field 4
  without ``@``; the groups are the fields from index 4 on without ``@``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


AS_OF_YEAR = 2024


def comma_fields(text: Column) -> Column:
    """Split on ``,`` and drop trailing empty fields (a line of commas has no field)."""
    stripped = F.rtrim(text, F.lit(","))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def at_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("@"), F.lit("")))


# -- domain count ------------------------------------------------------------


def line_domain(line: Column) -> Column:
    """Domain for the per-domain count: text after ``@`` up to ``,`` / ``;`` / end."""
    return F.regexp_extract(line, r"@([^,;]*)", 1)


def counts_for_domain(line: Column) -> Column:
    return (at_count(line) == 1) & (line_domain(line) != "")


def domain_reject_reason(line: Column) -> Column:
    return F.when(~line.contains("@"), F.lit("no_email")).when(~counts_for_domain(line), F.lit("bad_email"))


# -- age ---------------------------------------------------------------------


def age_fields(line: Column) -> Column:
    return comma_fields(line)


def field_domain(field: Column) -> Column:
    """Text of an email field between its first ``@`` and the next ``@`` or the end."""
    return F.regexp_extract(field, r"^[^@]*@([^@]*)", 1)


def birth_year_ok(dob: Column) -> Column:
    return F.coalesce(dob.rlike(r"^[0-9]{4}"), F.lit(False))


def age_from_dob(dob: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    return (F.lit(float(as_of_year)) - F.substring(dob, 1, 4).cast("int").cast("double")).alias("age")


def age_reject_reason(line: Column, fields: Column) -> Column:
    """First failing age check, or null when the line counts."""
    dob = F.get(fields, 3)
    email = F.get(fields, 4)
    return (
        F.when(~line.contains("@"), F.lit("no_email"))
        .when(F.size(fields) < 5, F.lit("too_few_fields"))
        .when(~birth_year_ok(dob), F.lit("bad_year"))
        .when(F.coalesce(field_domain(email), F.lit("")) == "", F.lit("bad_email"))
    )


# -- groups ------------------------------------------------------------------


def group_fields(line: Column) -> Column:
    """Fields of the line before its first ``;``."""
    return comma_fields(F.substring_index(line, ";", 1))


def group_reject_reason(fields: Column) -> Column:
    n = F.size(fields)
    return F.when(n < 5, F.lit("too_few_fields")).when(
        (n == 5) & F.get(fields, 4).contains("@"), F.lit("no_groups")
    )


def groups_of(fields: Column) -> Column:
    """Fields from index 4 on that hold no ``@``, in line order, repeats and '' kept."""
    return F.filter(fields, lambda x, i: (i >= 4) & ~x.contains("@"))
