"""Caller-supplied map and reduce code, run on Spark.

``flat_map`` runs a Python function that turns one record into zero or more
output rows; it is applied with ``mapInPandas``, so records travel to Python in
Arrow batches rather than one at a time.

``group_reduce`` folds all values of one key into zero or one row with a
Python reducer.  A reducer sees a whole group in one task, so for keys that
may be hot, pass a ``combiner``: an
associative function that folds a partial list of values into one value of the
same type.  The combiner first runs inside every input partition (as a Hadoop
combiner would), so a hot key reaches the reducer with a few values per
partition, whatever its share of the data.

``reduce_values`` hands the reducer an iterator instead, in ascending order, and
takes any number of rows from it.  Values are read as the reducer asks for them, so
a group may be far larger than a worker's memory.

``register_flat_map`` gives a mapper a name in SQL, where it can be called as a
table function beside the columns of its input.

Use these only for logic that built-in expressions cannot state; the
analyses in ``reelhouse.plans`` are written with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


# A partition's combined values are passed on when they belong to so many keys, which bounds its memory.
HELD_KEYS = 100_000

# Rows of a reducer that are passed on together.
OUTPUT_ROWS = 10_000


def _schema(spec: StructType | str, df: DataFrame) -> StructType:
    if isinstance(spec, StructType):
        return spec
    return df.sparkSession.createDataFrame([], spec).schema


def flat_map(df: DataFrame, fn: Callable[[object], Iterable[tuple]], schema: StructType | str,
             column: str = "value") -> DataFrame:
    """Apply ``fn(record) -> iterable of tuples`` to every value of ``column``."""
    out_schema = _schema(schema, df)
    names = out_schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            produced = [tuple(t) for v in pdf[column] for t in fn(v)]
            yield pd.DataFrame.from_records(produced, columns=names)

    return df.select(column).mapInPandas(run, out_schema)


def register_flat_map(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]], schema: StructType | str) -> None:
    """Register ``fn(*arguments) -> iterable of tuples`` as the table function ``name``.

    In SQL it stands beside other columns as ``FROM t, LATERAL name(t.column)``.
    Spark leaves out rows for which it gives nothing, also in a left join.
    """

    class Mapper:
        def eval(self, *arguments):
            yield from fn(*arguments)

    spark.udtf.register(name, F.udtf(Mapper, returnType=schema))


def _combine_partition(key: str, value: str, combiner: Callable[[object, list], object]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial: dict = {}
        for pdf in batches:
            for k, vals in pdf.groupby(key, sort=False, dropna=False)[value]:
                seen = partial.get(k)
                batch_value = combiner(k, list(vals))
                partial[k] = batch_value if seen is None else combiner(k, [seen, batch_value])
            if len(partial) >= HELD_KEYS:
                yield pd.DataFrame({key: list(partial.keys()), value: list(partial.values())})
                partial = {}
        if partial:
            yield pd.DataFrame({key: list(partial.keys()), value: list(partial.values())})

    return run


def group_reduce(
    pairs: DataFrame,
    reducer: Callable[[object, list], tuple | None],
    schema: StructType | str,
    key: str = "key",
    value: str = "value",
    combiner: Callable[[object, list], object] | None = None,
) -> DataFrame:
    """Fold each key's values with ``reducer(key, values) -> row or None``.

    Pairs are shuffled by key and sorted within each partition, so a key's
    values arrive contiguously; one Python stream per partition folds them
    group after group, carrying a group that spans two Arrow batches over to
    the next batch.  A group is held in memory only while it is reduced.
    """
    out_schema = _schema(schema, pairs)
    names = out_schema.names
    source = pairs.select(key, value)
    if combiner is not None:
        source = source.mapInPandas(_combine_partition(key, value, combiner), source.schema)
    grouped = source.repartition(F.col(key)).sortWithinPartitions(key)

    def reduce_groups(pdf: pd.DataFrame) -> list[tuple]:
        rows = []
        for k, vals in pdf.groupby(key, sort=False, dropna=False)[value]:
            row = reducer(None if pd.isna(k) else k, list(vals))
            if row is not None:
                rows.append(tuple(row))
        return rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the parts so far of the group that the next batch may continue
        for pdf in batches:
            if pdf.empty:
                continue
            last = pdf[key].iloc[-1]
            tail = pdf[key].isna() if pd.isna(last) else pdf[key] == last
            before = held[-1][key].iloc[-1] if held else None
            if held and (before == last or (pd.isna(before) and pd.isna(last))):
                held.append(pdf)
                continue
            done = pd.concat([*held, pdf[~tail]], ignore_index=True)
            held = [pdf[tail]]
            if not done.empty:
                yield pd.DataFrame.from_records(reduce_groups(done), columns=names)
        if held:
            yield pd.DataFrame.from_records(reduce_groups(pd.concat(held, ignore_index=True)), columns=names)

    return grouped.mapInPandas(run, out_schema)


def reduce_values(
    pairs: DataFrame,
    reducer: Callable[[object, Iterator], Iterable[tuple]],
    schema: StructType | str,
    key: str = "key",
    value: str = "value",
) -> DataFrame:
    """The rows that ``reducer(key, values)`` gives for each key, where ``values`` is an iterator.

    Values arrive in ascending order, nulls first; null is a key like any other.  Spark
    sorts each partition, on disk where it must, and one Python stream reads it, so
    neither a group nor a reducer's rows are ever held as a whole.  The reducer may stop
    reading early.  One task still reads all of a key's values: combine them with
    built-in aggregates first where the reducer allows it.
    """
    out_schema = _schema(schema, pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(out_schema)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        produced = (tuple(row) for k, group in groupby(rows, itemgetter(0)) for row in reducer(k, map(itemgetter(1), group)))
        while some := list(islice(produced, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return pairs.select(key, value).repartition(F.col(key)).sortWithinPartitions(key, value).mapInArrow(run, out_schema)
