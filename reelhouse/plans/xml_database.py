"""Move the movie database into and out of whole XML documents, and compare the two forms.

* ``load_xml_database`` reads XML files, each once, into movie, person, actor and
  oscar tables;
* ``build_xml_database`` writes the tables as XML files whose elements are linked by
  id lists, the form that the queries in ``xml_queries`` read;
* ``apply_xml_export`` renews the movie table from an export;
* ``reconcile_xml_export`` names the movies and people in which an export and the
  tables differ, and the fields that do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import whitespace_tokens
from reelhouse.operators.joins import explode_id_list
from reelhouse.operators.table_writes import write_new_version
from reelhouse.session import new_run_folder
from reelhouse.sources.documents import iso_date
from reelhouse.sources.tables import read_tables
from reelhouse.sources.xml import element_text, read_xml_elements, typed_elements, well_formed

# ---------------------------------------------------------------------------
# Loading


def load_xml_database(spark: SparkSession, source: str, target: str) -> dict[str, DataFrame]:
    """Tables ``movie``, ``person``, ``actor`` and ``oscar`` from the XML files at ``source``, written below ``target``.

    The files are parsed once, into a table of elements that the others are made
    from.  An id listed twice in a movie's ``actors`` gives one acting credit.
    Elements without an id keep their row, but a movie without one has no credits.
    """
    root = target.rstrip("/")
    read_xml_elements(spark, source).write.mode("errorifexists").parquet(f"{root}/elements")
    elements = spark.read.parquet(f"{root}/elements")
    typed = typed_elements(elements)
    movies = elements.where((F.col("tag") == "movie") & F.col("x._id").isNotNull())
    tables = {
        "movie": typed.where("tag = 'movie'").select("id", "name", "year", "rating", "runtime", "earnings_rank"),
        "person": typed.where("tag = 'person'").select("id", "name", "dob", "pob"),
        "actor": explode_id_list(movies, [F.col("x._id").alias("movie_id")], "x._actors", "actor_id")
        .select("actor_id", "movie_id")
        .distinct(),
        "oscar": typed.where("tag = 'oscar'").select("movie_id", "person_id", "type", "year"),
    }
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
    return {name: spark.read.schema(table.schema).parquet(f"{root}/{name}.parquet") for name, table in tables.items()}


# ---------------------------------------------------------------------------
# Writing


def id_list(ids: Column) -> Column:
    """Ids as the text of an attribute, null when there are none."""
    return F.when(F.size(ids) > 0, F.array_join(ids, " "))


def build_xml_database(
    movie: DataFrame, person: DataFrame, actor: DataFrame, oscar: DataFrame, target: str
) -> DataFrame:
    """Write the tables as XML files below ``target``; return ``(tag, id, num_refs, fragment)`` for movies and people.

    Every file has one root element, ``database``.  Each award row, repeats
    included, becomes an element with an id of its own.  The ids are written with
    the rows before anything refers to them, so a repeated task cannot change them.
    """
    spark, root = movie.sparkSession, target.rstrip("/")
    numbered = oscar.select(F.concat(F.lit("O"), F.monotonically_increasing_id()).alias("_id"), "*")
    numbered.write.mode("errorifexists").parquet(f"{root}/_awards")
    awards = spark.read.schema(numbered.schema).parquet(f"{root}/_awards")

    casts = actor.where("actor_id IS NOT NULL").groupBy("movie_id").agg(F.collect_set("actor_id").alias("refs"))
    won = awards.where("person_id IS NOT NULL").groupBy("person_id").agg(F.collect_list("_id").alias("refs"))
    elements = {
        "movie": movie.join(casts, movie["id"] == casts["movie_id"], "left").select(
            F.col("id").alias("_id"), id_list(F.col("refs")).alias("_actors"),
            "name", "year", "rating", "runtime", "earnings_rank", "refs",
        ),
        "person": person.join(won, person["id"] == won["person_id"], "left").select(
            F.col("id").alias("_id"), id_list(F.col("refs")).alias("_oscars"), "name", F.col("dob").cast("string"), "pob", "refs"
        ),
        "oscar": awards.select(
            "_id", F.col("movie_id").alias("_movie_id"), F.col("person_id").alias("_person_id"), "type", "year"
        ),
    }
    rows = []
    for tag, element in elements.items():
        fields = element.drop("refs")
        fields.write.mode("errorifexists").option("rowTag", tag).option("rootTag", "database").xml(f"{root}/{tag}")
        if tag != "oscar":
            text = F.rtrim(F.to_xml(F.struct(*fields.columns), {"rowTag": tag, "indent": ""}), F.lit("\n"))
            count = F.when(F.col("refs").isNull(), 0).otherwise(F.size("refs")).cast("bigint")
            rows.append(element.select(F.lit(tag).alias("tag"), F.col("_id").alias("id"), count.alias("num_refs"), text.alias("fragment")))
    return rows[0].unionByName(rows[1])


def build_xml_database_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the movie database as whole XML files, and return the elements of its movies and people."""
    tables = read_tables(spark, folder, "movie", "person", "actor", "oscar")
    return build_xml_database(*tables, new_run_folder(spark, "build_xml_database"))


# ---------------------------------------------------------------------------
# Updating


def checked_movies(nodes: DataFrame) -> DataFrame:
    """The fields of each movie element as text, its fragment, and ``reason``: why it cannot be used, or null.

    An empty child counts as absent.  No element of a shared id is used, since none
    of them is known to be the right one.
    """
    parsed = element_text(nodes.where(F.col("tag") == "movie"))
    names = ["name", "year", "rating", "runtime", "earnings_rank"]
    elements = parsed.select(
        F.col("x._id").alias("id"), *[F.nullif(F.col(f"x.{name}"), F.lit("")).alias(name) for name in names],
        F.col("x._corrupt_record").isNotNull().alias("corrupt"), "fragment",
    )
    shared = elements.where("NOT corrupt AND id IS NOT NULL").groupBy("id").count().where("count > 1")
    unreadable = [F.col(name).isNotNull() & ~whole_number(F.col(name)) for name in ("year", "runtime", "earnings_rank")]
    reason = (
        F.when(F.col("corrupt"), "not_well_formed")
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("count").isNotNull(), "shared_id")
        .when(F.col("name").isNull(), "no_name")
        .when(F.col("year").isNull(), "no_year")
        .when(unreadable[0] | unreadable[1] | unreadable[2], "bad_number")
    )
    return elements.join(shared, "id", "left").select("id", *names, "fragment", reason.alias("reason"))


def whole_number(text: Column) -> Column:
    """Whether a text is digits that fit an int."""
    return text.rlike(r"^[0-9]+\z") & text.try_cast("int").isNotNull()


def apply_xml_export(nodes: DataFrame, movie: DataFrame, target: str) -> DataFrame:
    """``movie`` with the export's movies added or renewed, written to ``target``/movie.parquet and read from there.

    Movies that the export does not hold stay as they are, and so does every
    ``genre``, which exports lack.  Unusable elements change nothing; they are
    written to ``target``/rejected with the reason.  ``target`` is a new folder, so
    the table being read is never written to, and a failed run leaves it whole.
    """
    spark, root = movie.sparkSession, target.rstrip("/")
    checked = checked_movies(nodes)
    checked.write.mode("errorifexists").parquet(f"{root}/_elements")
    checked = spark.read.schema(checked.schema).parquet(f"{root}/_elements")
    checked.where("reason IS NOT NULL").select("id", "reason", "fragment").write.mode("errorifexists").parquet(f"{root}/rejected")
    m, e = movie.alias("m"), checked.where("reason IS NULL").alias("e")
    renewed = F.col("e.id").isNotNull()
    updated = m.join(e, F.col("m.id") == F.col("e.id"), "full_outer").select(
        *[
            F.col("m.genre") if field.name == "genre"
            else F.when(renewed, F.col(f"e.{field.name}").cast(field.dataType)).otherwise(F.col(f"m.{field.name}")).alias(field.name)
            for field in movie.schema
        ]
    )
    return write_new_version(spark, updated, f"{root}/movie.parquet")


# ---------------------------------------------------------------------------
# Comparing

TEXTS = ["name", "rating", "pob"]
NUMBERS = ["year", "runtime", "earnings_rank"]
FIELDS = sorted([*TEXTS, *NUMBERS, "dob", "actors"])


def differs(field: str) -> Column:
    """Whether a field of an exported element ``e`` differs from the table's row ``t``.

    A null, an empty text and an absent child are equal.  A number or date that
    cannot be read differs from everything.
    """
    ours, text = F.col(f"t.{field}"), F.col(f"e.{field}")
    if field == "actors":
        return F.array_sort(F.coalesce(ours, F.array().cast("array<string>"))) != F.array_sort(F.array_distinct(whitespace_tokens(text)))
    if field in TEXTS:
        return F.coalesce(ours, F.lit("")) != F.coalesce(text, F.lit(""))
    value = iso_date(text) if field == "dob" else text.try_cast("decimal(38, 10)")
    same = F.when(F.coalesce(text, F.lit("")) == "", ours.isNull()).otherwise(value == ours)
    return ~F.coalesce(same, F.lit(False))


def reconcile_xml_export(nodes: DataFrame, movie: DataFrame, person: DataFrame, actor: DataFrame) -> DataFrame:
    """``(entity, id, status, fields)``: how each movie and person of the export and of the tables compare.

    ``status`` is ``only_table``, ``only_export``, ``same`` or ``different``, and
    ``fields`` names what differs in any element with the id.  Elements without an
    id are left out.
    """
    elements = well_formed(nodes.where(F.col("tag").isin("movie", "person"))).where(F.col("x._id").isNotNull())
    is_movie = F.col("tag") == "movie"
    own = {"person": ["name", "dob", "pob"], "movie": ["name", "rating", *NUMBERS]}
    exported = elements.select(
        F.col("tag").alias("entity"), F.col("x._id").alias("id"), F.lit(True).alias("there"),
        F.when(is_movie, F.col("x._actors")).alias("actors"),
        *[
            F.when(F.col("tag").isin([tag for tag, names in own.items() if name in names]), F.col(f"x.{name}")).alias(name)
            for name in FIELDS if name != "actors"
        ],
    )
    casts = actor.groupBy("movie_id").agg(F.collect_set("actor_id").alias("actors"))
    movies = movie.join(casts, movie["id"] == casts["movie_id"], "left").select(F.lit("movie").alias("entity"), "id", "actors", *own["movie"])
    people = person.select(F.lit("person").alias("entity"), "id", *own["person"])
    stored = movies.unionByName(people, allowMissingColumns=True).withColumn("there", F.lit(True))
    t, e = stored.alias("t"), exported.alias("e")
    both = t.join(e, (F.col("t.entity") == F.col("e.entity")) & (F.col("t.id") == F.col("e.id")), "full_outer")
    compared = both.select(
        F.coalesce("t.entity", "e.entity").alias("entity"), F.coalesce("t.id", "e.id").alias("id"),
        F.col("t.there").alias("stored"), F.col("e.there").alias("exported"),
        *[differs(name).alias(name) for name in FIELDS],
    )
    status = (
        F.when(~F.coalesce("exported", F.lit(False)), "only_table")
        .when(~F.coalesce("stored", F.lit(False)), "only_export")
        .when(F.size("fields") > 0, "different")
        .otherwise("same")
    )
    found = compared.groupBy("entity", "id").agg(
        F.bool_or("stored").alias("stored"), F.bool_or("exported").alias("exported"),
        F.array_compact(F.array(*[F.when(F.bool_or(name), name) for name in FIELDS])).alias("fields"),
    )
    none = F.array().cast("array<string>")
    return found.withColumn("status", status).select(
        "entity", "id", "status", F.when(F.col("status") == "different", F.col("fields")).otherwise(none).alias("fields")
    )


def reconcile_xml_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the XML export holds the same movies, casts and people as the tables, and which fields differ."""
    return reconcile_xml_export(*read_tables(spark, folder, "xml_nodes", "movie", "person", "actor"))
