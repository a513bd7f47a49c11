"""Typed rows from the XML export, one element (``movie``, ``person`` or ``oscar``) per input row.

Each fragment is parsed in the JVM by ``from_xml`` with an explicit all-text
schema: attributes arrive with a ``_`` prefix, entities are decoded, and the
indentation between children is ignored.  Surrounding spaces inside a child are
kept (``ignoreSurroundingSpaces=false``) because titles may end with a space.
A fragment that is not well-formed lands in the corrupt-record column and is
quarantined instead of failing the job.

Whole XML documents (the export as files) are read with ``read_xml_file``,
which finds the same elements by tag through Spark's XML source; everything
below accepts its rows as well as raw fragments.

Text is typed afterwards: an empty ``<earnings_rank/>`` reads as ``''`` and an
absent one as null, which gives ``has_earnings_rank`` directly; numbers and
dates use ``try_cast`` / ``try_to_date``.  Id-list attributes become arrays of
whole whitespace-separated tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import XMLPullParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.once import with_once
from reelhouse.functions.text import whitespace_tokens
from reelhouse.sources.documents import iso_date

_TEXT_FIELDS = [
    "_id", "_actors", "_oscars", "_movie_id", "_person_id",
    "name", "year", "rating", "runtime", "earnings_rank", "dob", "pob", "type",
]
ELEMENT_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in _TEXT_FIELDS] + [T.StructField("_corrupt_record", T.StringType())]
)
# The elements of a fragment and the text between them.
OUTER_SCHEMA = "xs_any array<string>, _VALUE string, _corrupt_record string"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# Bytes of a file parsed, and elements sent on, at a time.
CHUNK_BYTES = 1 << 20
ROWS_AT_ONCE = 10_000

XML_TABLE_SCHEMA = (
    "tag string, id string, name string, year int, rating string, runtime int, earnings_rank int, "
    "has_earnings_rank boolean, dob date, pob string, type string, movie_id string, person_id string, "
    "ref_ids array<string>"
)


def element_text(nodes: DataFrame) -> DataFrame:
    """``tag`` plus the raw text of every attribute and child, and the corrupt-record text.

    Each fragment is parsed once; filters and field reads use the parsed column.
    The parser reads the first element of a text only, so the fragment is also
    read inside an outer element: anything but one element makes it corrupt.
    """
    parsed = F.from_xml("fragment", ELEMENT_TEXT_SCHEMA, XML_OPTIONS)
    outer = F.from_xml(F.concat(F.lit("<r>"), "fragment", F.lit("</r>")), OUTER_SCHEMA, XML_OPTIONS)
    read = with_once(with_once(nodes.select("tag", "fragment"), "parsed", parsed), "outer", outer)
    single = (F.size("outer.xs_any") == 1) & (F.trim(F.coalesce("outer._VALUE", F.lit(""))) == "")
    corrupt = F.when(~F.coalesce(single, F.lit(False)), F.col("fragment")).otherwise(F.col("parsed._corrupt_record"))
    return read.select("tag", F.col("parsed").withField("_corrupt_record", corrupt).alias("x"), "fragment")


def read_xml_file(spark, path: str, tags: tuple[str, ...] = ("movie", "person", "oscar")) -> DataFrame:
    """Elements of XML documents at ``path`` as ``(tag, x)`` rows, found by tag at any depth.

    Uses Spark's XML source with the same all-text schema and options as the
    fragment parser, so the typed conversions and queries below accept either.
    One XML file is read by one task, so large exports should be many files.
    """
    parts = []
    for tag in tags:
        reader = spark.read.schema(ELEMENT_TEXT_SCHEMA).option("rowTag", tag)
        for k, v in XML_OPTIONS.items():
            reader = reader.option(k, v)
        df = reader.xml(path)
        parts.append(df.select(F.lit(tag).alias("tag"), F.struct(*[F.col(c) for c in df.columns]).alias("x")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_xml_elements(spark, path: str, tags: tuple[str, ...] = ("movie", "person", "oscar")) -> DataFrame:
    """Elements of XML documents at ``path`` as ``(tag, x)`` rows like those of ``read_xml_file``, in one pass.

    All tags are taken from a file while it is parsed once, from the root element
    down to any depth.  A file that is not one well-formed document fails the job.
    A task holds one file at a time, so large exports should be many files.
    """
    names = [name for name in ELEMENT_TEXT_SCHEMA.names if name != "_corrupt_record"]
    text = pa.struct([(name, pa.string()) for name in names])

    def elements(content: bytes) -> Iterator[tuple[str, dict[str, str]]]:
        parser = XMLPullParser(["start", "end"])
        inside = 0
        for start in range(0, len(content), CHUNK_BYTES):
            parser.feed(content[start : start + CHUNK_BYTES])
            for event, element in parser.read_events():
                known = element.tag in tags
                inside += known if event == "start" else -known
                if event == "end" and known:
                    children = {child.tag: child.text or "" for child in reversed(element)}
                    yield element.tag, children | {f"_{name}": value for name, value in element.items()}
                if event == "end" and not inside:
                    element.clear()
        parser.close()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found = elements(content.as_buffer().to_pybytes())
                while some := list(islice(found, ROWS_AT_ONCE)):
                    tag, values = zip(*some)
                    yield pa.RecordBatch.from_arrays([pa.array(tag), pa.array(values, text)], ["tag", "x"])

    fields = ", ".join(f"`{name}`: string" for name in names)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    rows = files.mapInArrow(run, f"tag string, x struct<{fields}>")
    return rows.withColumn("x", F.col("x").withField("_corrupt_record", F.lit(None).cast("string")))


def well_formed(nodes: DataFrame) -> DataFrame:
    """Parsed elements without the malformed ones; accepts raw fragments or ``read_xml_file`` rows."""
    parsed = nodes if "x" in nodes.columns else element_text(nodes)
    return parsed.where(F.col("x._corrupt_record").isNull())


def malformed(nodes: DataFrame) -> DataFrame:
    return element_text(nodes).where(F.col("x._corrupt_record").isNotNull()).select("tag", "fragment")


def _int(text_col: str):
    return F.col(text_col).try_cast("int")


def typed_elements(nodes: DataFrame) -> DataFrame:
    """One typed row per well-formed fragment; columns that do not apply to a tag are null."""
    x = well_formed(nodes)
    tag = F.col("tag")
    is_movie, is_person, is_oscar = tag == "movie", tag == "person", tag == "oscar"
    refs = (
        F.when(is_movie, whitespace_tokens(F.col("x._actors")))
        .when(is_person, whitespace_tokens(F.col("x._oscars")))
        .otherwise(F.array().cast("array<string>"))
    )
    return x.select(
        tag,
        F.col("x._id").alias("id"),
        F.when(is_movie | is_person, F.col("x.name")).alias("name"),
        F.when(is_movie | is_oscar, _int("x.year")).alias("year"),
        F.when(is_movie, F.col("x.rating")).alias("rating"),
        F.when(is_movie, _int("x.runtime")).alias("runtime"),
        F.when(is_movie, _int("x.earnings_rank")).alias("earnings_rank"),
        F.when(is_movie, F.col("x.earnings_rank").isNotNull()).alias("has_earnings_rank"),
        F.when(is_person, iso_date(F.col("x.dob"))).alias("dob"),
        F.when(is_person, F.col("x.pob")).alias("pob"),
        F.when(is_oscar, F.col("x.type")).alias("type"),
        F.when(is_oscar, F.col("x._movie_id")).alias("movie_id"),
        F.when(is_oscar, F.col("x._person_id")).alias("person_id"),
        refs.alias("ref_ids"),
    )


def movie_elements(nodes: DataFrame) -> DataFrame:
    """Movie elements with raw year text kept for labels and numeric comparisons."""
    x = well_formed(nodes.where(F.col("tag") == "movie"))
    return x.select(
        F.col("x._id").alias("id"),
        F.col("x._actors").alias("actors"),
        F.col("x.name").alias("name"),
        F.col("x.year").alias("year_text"),
        _int("x.year").alias("year"),
        F.col("x.rating").alias("rating"),
        _int("x.runtime").alias("runtime"),
        F.col("x.earnings_rank").alias("earnings_rank_text"),
        _int("x.earnings_rank").alias("earnings_rank"),
    )


def person_elements(nodes: DataFrame) -> DataFrame:
    x = well_formed(nodes.where(F.col("tag") == "person"))
    return x.select(
        F.col("x._id").alias("id"),
        F.col("x._oscars").alias("oscars"),
        F.col("x.name").alias("name"),
        F.col("x.pob").alias("pob"),
    )


def oscar_elements(nodes: DataFrame) -> DataFrame:
    x = well_formed(nodes.where(F.col("tag") == "oscar"))
    return x.select(
        F.col("x._id").alias("id"),
        F.col("x.type").alias("type"),
        F.col("x.year").alias("year_text"),
        _int("x.year").alias("year"),
    )
