"""Typed tables from the document export: one JSON text per line, as a document store exports it.

Rules, shared by every document query:

* a line that is not exactly one JSON object (truncated, an array, a bare value,
  text after the object, single quotes) is not a document and goes to quarantine;
* a field holds a value only when present, not null and of its type: ``"1990"`` in
  an integer field and ``12`` in a text field are null, and the rest of the
  document stays;
* key presence that a typed read cannot see (``earnings_rank: null`` against an
  absent key) is taken from the object's key list;
* a credit list given as one object counts as a one-element list, and elements
  of a list that are not objects are passed over.

Every expression here runs in the JVM.  The strict check and the types of text
fields come from a variant of each line, the values from Spark's typed reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.once import with_once

CREDIT = "struct<id:string,name:string>"
CREDITS = f"array<{CREDIT}>"

MOVIE_DOCUMENT_SCHEMA = (
    "_id string, name string, year int, rating string, runtime int, genre string, earnings_rank int, "
    f"has_earnings_rank boolean, actors {CREDITS}, directors {CREDITS}"
)
PEOPLE_DOCUMENT_SCHEMA = "_id string, name string, dob date, has_dob boolean, pob string"
AWARD_DOCUMENT_SCHEMA = f"_id string, year int, type string, movie {CREDIT}, person {CREDIT}"

_MOVIE_READ = "_id string, name string, year int, rating string, runtime int, genre string, earnings_rank int"
_AWARD_READ = "_id string, year int, type string"


def parsed_line(doc: Column) -> Column:
    """A two-element variant array of the line and its hash, null when the line is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), doc, F.lit(","), F.xxhash64(doc), F.lit("]")))


def type_at(value: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def is_object(parsed: Column, doc: Column) -> Column:
    """True when a parsed line is one JSON object.

    The parser stops at the array's end, so in ``{...}]`` and the like the hash is
    not the second element.
    """
    whole = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(doc)
    return F.coalesce(type_at(parsed, "$[0]").startswith("OBJECT") & whole, F.lit(False))


def text_at(value: Column, path: str) -> Column:
    """The text at ``path``, null when the value there is of another type."""
    return F.when(type_at(value, path) == "STRING", F.try_variant_get(value, path, "string"))


def credit(value: Column) -> Column:
    """A variant that is one object as ``struct<id,name>``; null for anything else."""
    fields = F.struct(text_at(value, "$.id").alias("id"), text_at(value, "$.name").alias("name"))
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), fields)


def credit_list(value: Column, path: str) -> Column:
    """The credit list (array or single object) at ``path`` as ``array<struct<id,name>>``; never null."""
    one = F.array(credit(F.try_variant_get(value, path, "variant")))
    several = F.transform(F.try_variant_get(value, path, "array<variant>"), credit)
    return F.coalesce(F.array_compact(F.coalesce(several, one)), F.array().cast(CREDITS))


def iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; anything else (or an impossible date) is null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def read_document_lines(spark, path: str) -> DataFrame:
    """JSON Lines text files (one exported document per line) as a ``doc`` column."""
    return spark.read.text(path).select(F.col("value").alias("doc"))


def documents(lines: DataFrame, column: str = "doc") -> DataFrame:
    """Lines that are JSON objects, with the parsed line as ``_v`` and its keys as ``_keys``, each computed once."""
    parsed = with_once(lines.select(column), "_v", parsed_line(F.col(column))).where(is_object(F.col("_v"), F.col(column)))
    return with_once(parsed, "_keys", F.json_object_keys(F.col(column)))


def not_documents(lines: DataFrame, column: str = "doc") -> DataFrame:
    """Lines that are not JSON objects, for quarantine."""
    parsed = with_once(lines.select(column), "_v", parsed_line(F.col(column)))
    return parsed.where(~is_object(F.col("_v"), F.col(column))).select(F.col(column).alias("doc"))


def _texts(*names: str) -> list[Column]:
    return [text_at(F.col("_v"), f"$[0].{name}").alias(name) for name in names]


def _parsed(lines: DataFrame, schema: str, column: str) -> DataFrame:
    """Documents with the typed read as ``p`` and the key list as ``_keys``, each computed once."""
    return with_once(documents(lines, column), "p", F.from_json(F.col(column), schema))


def parse_movie_documents(lines: DataFrame, column: str = "doc") -> DataFrame:
    """One typed row per movie document; credit lists are never null."""
    parsed = _parsed(lines, _MOVIE_READ, column)
    return parsed.select(
        *_texts("_id", "name"), "p.year", *_texts("rating"), "p.runtime", *_texts("genre"), "p.earnings_rank",
        F.array_contains("_keys", "earnings_rank").alias("has_earnings_rank"),
        credit_list(F.col("_v"), "$[0].actors").alias("actors"),
        credit_list(F.col("_v"), "$[0].directors").alias("directors"),
    )


def parse_people_documents(lines: DataFrame, column: str = "doc") -> DataFrame:
    """One typed row per people document; ``dob`` only from a valid ``YYYY-MM-DD`` text."""
    parsed = documents(lines, column)
    return parsed.select(
        *_texts("_id", "name"), iso_date(text_at(F.col("_v"), "$[0].dob")).alias("dob"),
        F.array_contains("_keys", "dob").alias("has_dob"), *_texts("pob"),
    )


def parse_award_documents(lines: DataFrame, column: str = "doc") -> DataFrame:
    """One typed row per award document, with ``movie`` and ``person`` as nested structs."""
    parsed = _parsed(lines, _AWARD_READ, column)
    return parsed.select(
        *_texts("_id"), "p.year", *_texts("type"),
        *[credit(F.try_variant_get("_v", f"$[0].{name}", "variant")).alias(name) for name in ("movie", "person")],
    )
