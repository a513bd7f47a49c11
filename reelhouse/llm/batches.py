"""Add columns computed in Python to a DataFrame, one bounded slice of rows at a time.

The rows stay where they are: the work is one narrow ``mapInArrow`` step, so
nothing is shuffled, and a lost task is repeated from its own input alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.session import new_run_folder

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` with about ``limit`` bytes or elements of ``column`` each (one row at least)."""
    values = batch.column(column)
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(lengths, 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and total + size > limit:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's values as UTF-8 bytes, a null as an empty text."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def add_columns(df: DataFrame, text: str, ddl: str, start: Callable[[], Callable]) -> DataFrame:
    """``df`` plus the columns that ``ddl`` declares, computed in Python from each slice of rows.

    ``start`` runs once per task and returns a function from a record batch to
    the values of the new columns, in the order of ``ddl``.  A column of ``df``
    with the name of a new column gives way to it.
    """
    new = StructType.fromDDL(ddl)
    taken = {name.lower() for name in new.names}
    kept = [field for field in df.schema.fields if field.name.lower() not in taken]
    schema = StructType(kept + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, arrow = start(), to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, text):
                old = [part.column(field.name) for field in kept]
                made = [pa.array(values, arrow.field(name).type) for name, values in zip(new.names, compute(part))]
                yield pa.RecordBatch.from_arrays(old + made, names=schema.names)
        # Workers outlive their tasks; an idle one would keep what Arrow holds ready.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_spread(rows: DataFrame, found: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """``rows`` joined to ``found``, which has each ``key`` once, without sending a hot key's rows to one task.

    Keys that hold more than one in ``share`` of the rows, which are fewer than
    ``share``, are joined by broadcast where their rows are; the others by a shuffle.
    ``rows`` is read several times, so it should be a written table.  No key is null.
    """
    least = max(rows.count() // share, share)
    hot = written(rows.groupBy(key).count().where(F.col("count") > least).select(key), "hot-keys")
    some = F.broadcast(hot)
    return (
        rows.join(some, key, "left_anti").join(found, key)
        .unionByName(rows.join(F.broadcast(found.join(some, key, "left_semi")), key))
    )


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps never repeat its work."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
