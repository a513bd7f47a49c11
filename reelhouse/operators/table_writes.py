"""Writes to Parquet tables: conditional update, validated inserts that never overwrite a key.

Parquet has neither ``UPDATE`` nor a primary key, so both rules are expressed as
DataFrame plans:

* ``update_where`` evaluates every assignment against the old row in one
  projection; a NULL predicate changes nothing.  ``write_new_version`` writes
  the result to a folder that must not exist yet and refuses the folders the
  plan reads, since overwriting the input mid-job loses the table.
* ``validate_requests`` turns positional text values into typed columns with
  the keyed table's widths and a reject reason.  ``insert_unique`` keeps, per
  key, the first valid request (smallest sequence number) whose key is not
  already stored; everything else is rejected.  The decisions are written to
  files before the append, so re-evaluating the plan after the append cannot
  mistake the new rows for duplicates, and a rerun of the same batch adds
  nothing because every key it carries is then stored.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.streaming.sinks import write_batch_once

# Text forms accepted for numeric columns: an integer key is an optional '-'
# and 1-18 ASCII digits (always fits a bigint); a REAL value is an optional
# sign, digits, and an optional '.' followed by digits.
INTEGER_TEXT = r"^-?[0-9]{1,18}\z"
REAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Apply ``SET col = value`` to rows where ``predicate`` is true; all values see the old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {name: F.when(hit, value.cast(df.schema[name].dataType)).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def _bare_path(path: str) -> str:
    """A path without its scheme and authority-free prefix, for comparing locations."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", path).rstrip("/")


def write_new_version(spark: SparkSession, df: DataFrame, target: str, sources: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``target`` and return it read from there.

    ``sources`` are the locations the plan reads.  Writing into or over one of
    them is refused, and so is a target that already exists.
    """
    norm = _bare_path(target)
    for src in sources:
        s = _bare_path(src)
        if norm == s or norm.startswith(s + "/") or s.startswith(norm + "/"):
            raise ValueError(f"refusing to write {target}: the plan reads from {src}")
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


# ---------------------------------------------------------------------------
# Keyed table


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str  # "INTEGER", "REAL", "CHAR" or "VARCHAR"
    length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    columns: tuple[ColumnSpec, ...]
    key: str | None

    @classmethod
    def of(cls, columns: str, key: str | None = None) -> TableSpec:
        """A layout written like ``id INTEGER, code CHAR(3), label VARCHAR(10), score REAL``."""
        specs = []
        for column in columns.split(","):
            parts = re.fullmatch(r"\s*(\w+)\s+(INTEGER|REAL|CHAR|VARCHAR)\s*(?:\(\s*([0-9]+)\s*\))?\s*", column, re.I)
            if not parts or (parts[2].upper() == "CHAR" and not parts[3]):
                raise ValueError(f"not a column: {column!r}")
            specs.append(ColumnSpec(parts[1], parts[2].upper(), int(parts[3]) if parts[3] else None))
        if key is not None and key not in [spec.name for spec in specs]:
            raise ValueError(f"no column {key!r} for the key")
        return cls(tuple(specs), key)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        """The Spark schema of the stored table, e.g. ``id bigint, code string``."""
        return ", ".join(f"{c.name} {_SPARK_TYPES[c.kind]}" for c in self.columns)


# The stored table: id INTEGER PRIMARY KEY, code CHAR(3), label VARCHAR(10), score REAL.
STORED_ROWS_SPEC = TableSpec(
    columns=(
        ColumnSpec("id", "INTEGER"),
        ColumnSpec("code", "CHAR", 3),
        ColumnSpec("label", "VARCHAR", 10),
        ColumnSpec("score", "REAL"),
    ),
    key="id",
)

_SPARK_TYPES = {"INTEGER": "bigint", "REAL": "double", "CHAR": "string", "VARCHAR": "string"}


def _converted(spec: ColumnSpec, raw: Column) -> Column:
    if spec.kind == "INTEGER":
        return raw.cast("bigint")
    if spec.kind == "REAL":
        return raw.cast("double")
    if spec.kind == "CHAR":
        return F.rpad(F.substring(raw, 1, spec.length), spec.length, " ")
    return F.substring(raw, 1, spec.length) if spec.length else raw


def _well_formed(spec: ColumnSpec, raw: Column) -> Column:
    if spec.kind == "INTEGER":
        return raw.isNull() | raw.rlike(INTEGER_TEXT)
    if spec.kind == "REAL":
        return raw.isNull() | raw.rlike(REAL_TEXT)
    return F.lit(True)


def validate_requests(batch: DataFrame, spec: TableSpec = STORED_ROWS_SPEC, values: str = "vals",
                      keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per request: ``keep`` columns, converted values, and ``reason`` (null when valid).

    Checks, first failure wins: ``wrong_arity`` (not exactly one value per
    column), ``null_key``, ``invalid_value`` (a numeric column whose text is not
    a number of its form).  Text columns are cut to their width and CHAR is
    padded with spaces.  Invalid requests carry null values.
    """
    vals = F.col(values)
    raws = {c.name: F.get(vals, i) for i, c in enumerate(spec.columns)}
    well_formed = F.lit(True)
    for c in spec.columns:
        well_formed = well_formed & _well_formed(c, raws[c.name])
    reason = F.when(F.size(vals) != len(spec.columns), F.lit("wrong_arity"))
    if spec.key is not None:
        key_raw = raws[spec.key]
        reason = reason.when(key_raw.isNull(), F.lit("null_key"))
    reason = reason.when(~well_formed, F.lit("invalid_value"))
    checked = batch.withColumn("reason", reason)
    out = [F.col(k) for k in keep]
    for c in spec.columns:
        out.append(
            F.when(F.col("reason").isNull(), _converted(c, raws[c.name]))
            .cast(_SPARK_TYPES[c.kind])
            .alias(c.name)
        )
    return checked.select(*out, "reason")


def decide_requests(stored: DataFrame, batch: DataFrame, spec: TableSpec = STORED_ROWS_SPEC, values: str = "vals",
                    order: str = "seq") -> DataFrame:
    """``batch`` as ``(order, values, converted columns, reason)``; ``reason`` is null for accepted requests.

    Per key, the valid request with the smallest ``order`` wins unless the key is
    already stored.  The winner comes from a grouped minimum, which combines
    partially before the shuffle, so a key repeated in a third of the batch still
    costs one row per task.  Without a key, every valid request is accepted.
    """
    checked = validate_requests(batch, spec, values, keep=(order, values))
    if spec.key is None:
        return checked
    firsts = checked.where(F.col("reason").isNull()).groupBy(spec.key).agg(F.min(order).alias(order))
    winners = firsts.join(stored.select(spec.key), spec.key, "left_anti").select(order, F.lit(True).alias("wins"))
    reason = F.coalesce("reason", F.when(F.col("wins").isNull(), F.lit("duplicate_key")))
    return checked.join(winners, order, "left").withColumn("reason", reason).drop("wins")


def insert_unique(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    staging: str,
    quarantine: str,
    spec: TableSpec = STORED_ROWS_SPEC,
    values: str = "vals",
    order: str = "seq",
) -> dict[str, int]:
    """Append the batch's accepted rows to the Parquet table at ``table_path``.

    The decision on every request is written to ``staging`` first, and accepted
    rows and rejects, ``(order, values, reason)`` in ``quarantine``, both follow
    from it.  A stopped insert can run again with the same folders: it keeps its
    decision and appends only keys that are not stored yet.  A table without a
    key cannot tell which rows it has, so there the rerun is refused.  Returns the
    counts of requests, accepted and rejected rows (accepted + rejected == requests).
    """
    stored = spark.read.schema(spec.ddl).parquet(table_path)
    first_run = write_batch_once(decide_requests(stored, batch, spec, values, order), staging, 0)
    if spec.key is None and not first_run:
        raise ValueError(f"{staging} holds an earlier insert, and the table has no key to show whether it was appended")
    decided = spark.read.parquet(f"{staging.rstrip('/')}/batch_id=0")
    accepted = decided.where(F.col("reason").isNull()).select(*spec.names)
    write_batch_once(decided.where(F.col("reason").isNotNull()).select(order, values, "reason"), quarantine, 0)
    missing = accepted if first_run else accepted.join(stored.select(spec.key), spec.key, "left_anti").select(*spec.names)
    missing.write.mode("append").parquet(table_path)
    requests, n_accepted = decided.agg(F.count(F.lit(1)), F.count_if(F.col("reason").isNull())).first()
    return {"requests": requests, "accepted": n_accepted, "rejected": requests - n_accepted}
