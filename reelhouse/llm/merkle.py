"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves.  Within a group, such as a source, leaves stand in order, and every
``FANOUT`` consecutive nodes become their parent until one node is left.  The nodes
that the groups end in, in the groups' order, form one more tree, whose top is the
digest of the dataset.  Whoever knows that digest can check a single row: its proof
holds the siblings that fold the row's digest up to the top.

A level is built by a pivot: conditional aggregates spread the children of each
parent over ``FANOUT`` columns.  Hashing the columns one after the other gives the
parent, and leaving out a child's own column gives its siblings.  Rows meet by parent,
never by group, so a source that holds a third of all rows is spread like the rest.

Digests are SHA-256 in lower-case hex.  A leaf hashes its fields one after the other:
``-`` for a null, else the number of UTF-8 bytes, ``:`` and the value.  Rows without
an id come first in their group, rows without a group form the first group, and rows
with one id stand in the order of their digests.  An empty dataset has an empty
manifest.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.llm.batches import written

FANOUT = 16


def leaf(fields: Sequence[str], current: Mapping[str, str] | None = None) -> Column:
    """Digest of a row's ``fields``, those in ``current`` taken from the columns that it names."""
    texts = [F.col((current or {}).get(name, name)).cast("string") for name in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def is_top() -> Column:
    """Whether a node is the only one of its tree on its level."""
    return F.col("last") & (F.col("pos") == 0)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` plus ``pos``, a row's place in its ``tree`` from 0, and ``last``, true for a tree's last row.

    The rows are sorted into ranges, which may cut a tree anywhere.  Each task
    numbers the rows of one range by tree.  Trees that reach over several ranges,
    of which there are fewer than ranges, then get their starts from a small table.
    """
    schema = StructType(rows.schema.fields + StructType.fromDDL("part int, pos bigint, last boolean").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held, tree, count = None, None, 0

        def with_places(batch: pa.RecordBatch, following: str | None) -> pa.RecordBatch:
            nonlocal tree, count
            names = batch.column("tree").to_pylist()
            places = []
            for name, some in groupby(names):
                start, size = count if name == tree else 0, len(list(some))
                places.append(np.arange(start, start + size))
                tree, count = name, start + size
            last = [a != b for a, b in zip(names, [*names[1:], following])]
            new = [pa.array([part] * len(names), pa.int32()), pa.array(np.concatenate(places)), pa.array(last)]
            return pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.names)

        for batch in batches:
            if batch.num_rows:
                if held is not None:
                    yield with_places(held, batch.column("tree")[0].as_py())
                held = batch
        if held is not None:
            yield with_places(held, None)

    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    parts = written(ranges.mapInArrow(run, schema), "manifest-order")
    by_part = Window.partitionBy("tree").orderBy("part")
    earlier = F.sum(F.col("pos") + 1).over(by_part.rowsBetween(Window.unboundedPreceding, -1))
    runs = parts.where("last").select("tree", "part", earlier.alias("start"), F.lead("part").over(by_part).alias("next"))
    cut = runs.where(F.col("start").isNotNull() | F.col("next").isNotNull())
    return parts.join(F.broadcast(cut), ["tree", "part"], "left").select(
        *rows.columns,
        (F.col("pos") + F.coalesce("start", F.lit(0))).alias("pos"),
        (F.col("last") & F.col("next").isNull()).alias("last"),
    )


def parents(nodes: DataFrame) -> DataFrame:
    """The parents of ``(tree, pos, last, node)`` in trees that have several nodes, with their ``children``."""
    slot = F.col("pos") % FANOUT
    columns = [F.max(F.when(slot == k, F.col("node"))).alias(f"slot_{k}") for k in range(FANOUT)]
    parent = F.floor(F.col("pos") / FANOUT).alias("pos")
    spread = nodes.where(~is_top()).groupBy("tree", parent).agg(F.max("last").alias("last"), *columns)
    children = F.array(*[f"slot_{k}" for k in range(FANOUT)])
    return spread.select("tree", "pos", "last", F.sha2(F.concat_ws("", children), 256).alias("node"), children.alias("children"))


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """The levels of parents over ``nodes``, lowest first, until every tree has one node."""
    levels, largest = [nodes], nodes.agg(F.max("pos")).first()[0] or 0
    while largest:
        levels.append(written(parents(levels[-1]), "manifest-level"))
        largest //= FANOUT
    return levels[1:]


def tops(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``(tree, top)``: the node that each tree ends in."""
    ends = [level.where(is_top()).select("tree", F.col("node").alias("top")) for level in [nodes, *levels]]
    return reduce(DataFrame.unionByName, ends)


def with_proofs(nodes: DataFrame, levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """``nodes`` plus their tree's ``top`` and ``proof``, the siblings before and after the node on each level.

    ``ends`` has ``(tree, top, proof)``, the proofs leading on from the tops of the trees.
    """
    found = None
    for level in [*reversed(levels), nodes]:
        own = level.where(is_top()).join(ends, "tree")
        if found is not None:
            above = found.select("tree", F.col("pos").alias("parent"), "top", F.col("proof").alias("upper"), F.col("children").alias("run"))
            slot = F.col("pos") % FANOUT
            before = F.concat_ws("", F.slice("run", F.lit(1), slot))
            after = F.concat_ws("", F.slice("run", slot + 2, F.lit(FANOUT)))
            siblings = F.array(F.struct(before.alias("before"), after.alias("after")))
            below = level.where(~is_top()).withColumn("parent", F.floor(F.col("pos") / FANOUT))
            joined = below.join(above, ["tree", "parent"]).withColumn("proof", F.concat(siblings, "upper"))
            own = own.unionByName(joined.select(own.columns))
        found = own
    return found


def fold(node: Column, proof: Column) -> Column:
    """The digest of the dataset that follows from a row's digest and its proof."""
    return F.aggregate(proof, node, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str],
    group: str,
    id_: str,
    current: Mapping[str, str] | None = None,
) -> DataFrame:
    """``(id_, leaf, current_leaf, subroot, root, proof)`` for each row.

    ``current`` maps fields to the columns that hold their values as they are now,
    for data that may have changed since it was published; ``current_leaf`` is the
    digest of the row with those.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    digests = docs.select(F.col(id_).alias("id"), tree.alias("tree"), leaf(fields).alias("node"), leaf(fields, current).alias("now"))
    # The row number tells equal rows apart, so that many of them need not share a range.
    rows = written(digests.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    leaves = numbered(rows, ["id", "node", "row"])
    levels = levels_above(leaves)
    subroots = written(tops(leaves, levels), "manifest-subroots")

    groups = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("node")), ["group"])
    above = levels_above(groups)
    root = tops(groups, above).withColumn("proof", F.array().cast("array<struct<before: string, after: string>>"))
    upper = with_proofs(groups, above, root)
    ends = upper.select(F.col("group").alias("tree"), F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")
    found = with_proofs(leaves, levels, ends)
    return found.select(F.col("id").alias(id_), F.col("node").alias("leaf"), F.col("now").alias("current_leaf"), "top.*", "proof")


def verify_rows(
    docs: DataFrame, fields: Sequence[str], group: str, id_: str, current: Mapping[str, str]
) -> DataFrame:
    """Each row's digests, and whether its values as they are now still lead to the digest of the dataset.

    Columns: ``(id_, leaf, subroot, root, proof_sha256, folded_root, verified)``.
    """
    siblings = F.transform("proof", lambda s: F.concat(s["before"], s["after"]))
    folded = build_manifest(docs, fields, group, id_, current).withColumn("folded_root", fold(F.col("current_leaf"), F.col("proof")))
    return folded.select(
        id_, "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
