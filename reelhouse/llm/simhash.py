"""Near-duplicate texts by SimHash fingerprints.

Each text gets a 64-bit fingerprint: every four-word shingle is hashed, and a
bit is set when it is set in more than half of the hashes.  Texts whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked texts
form groups.

Candidates come from the pigeonhole principle.  The 64 bits are cut into
``max_bits + 3`` blocks; two fingerprints that differ in at most ``max_bits``
bits agree on at least three whole blocks, so they meet under at least one
choice of three blocks.  Only distinct fingerprints take part, which leaves one
row of any group of exact copies.  Within a bucket, a search from member to
member verifies the bit distance and reports one link per newly reached
fingerprint, never all pairs, so a bucket of near copies gives fewer links than
it has members and still keeps every one of them connected.

Nulls and texts without words have fingerprint zero and are linked like any
others.  Rows with a null id take part; a group's id is its smallest non-null
document id, or null when it has none.  Repeated rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import add_columns, free_name, read_corpus, texts, written
from reelhouse.operators.graph import link_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, name: str = "simhash"
) -> DataFrame:
    """``docs`` plus column ``name``, the signed 64-bit fingerprint of each whole text."""

    def start():
        return lambda batch: [[fingerprint(value, shingle_words) for value in texts(batch, text)]]

    return add_columns(docs, text, f"`{name}` bigint", start)


def block_masks(max_bits: int) -> list[int]:
    """For every choice of three of ``max_bits + 3`` blocks, the signed mask of their bits."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def reach(prints: np.ndarray, max_bits: int, cells: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Links that connect exactly those fingerprints that a chain of close pairs connects."""
    rest = prints
    while len(rest) > 1:
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            some, front = front[: max(1, cells // len(rest))], front[max(1, cells // len(rest)) :]
            close = np.bitwise_count(some[:, None] ^ rest[None, :]) <= max_bits
            found = close.any(axis=0)
            if found.any():
                yield from zip(some[close[:, found].argmax(axis=0)].tolist(), rest[found].tolist())
                front, rest = np.concatenate((front, rest[found])), rest[~found]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links between the distinct fingerprints in ``simhash``; see the module text."""
    masks = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(m).alias("mask")) for i, m in enumerate(block_masks(max_bits))))
    keyed = prints.select("simhash", F.explode(masks).alias("m")).select(
        F.xxhash64("m.i", F.col("simhash").bitwiseAND(F.col("m.mask"))).alias("bucket"), "simhash"
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
            several = ends - starts > 1
            found = [
                pair
                for a, b in zip(starts[several].tolist(), ends[several].tolist())
                for pair in reach(values[a:b], max_bits)
            ]
            if found:
                yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]})

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            if held and keys[0] == keys[-1] == held[-1][0][-1]:
                held.append((keys, values))
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or held:
                held.append((keys[:last], values[:last]))
                yield from search(*map(np.concatenate, zip(*held)))
            held = [(keys[last:], values[last:])]
        if held:
            yield from search(*map(np.concatenate, zip(*held)))

    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(links, "a bigint, b bigint")


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(simhash, root)`` for every fingerprint that has a link; ``root`` names its group."""
    links = written(fingerprint_links(prints, max_bits).distinct(), "simhash-links")
    return link_components(links, "a", "b").select(F.col("node").alias("simhash"), F.col("component").alias("root"))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, simhash, component_id)`` for every document; ``component_id`` is its group's smallest id."""
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = written(with_fingerprints(ids, "text", shingle_words).select("doc_id", "simhash"), "simhash-prints")
    nodes = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = nodes.join(group_fingerprints(nodes.select("simhash"), max_bits), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    roots = written(roots, "simhash-roots")
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = roots.join(smallest, "root").select("simhash", "component_id")
    return prints.join(component, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id (nulls last), of repeated ids a single row."""
    mark, row = free_name(docs, "simhash"), free_name(docs, "simhash_row")
    marked = with_fingerprints(docs, text, shingle_words, mark).withColumn(row, F.monotonically_increasing_id())
    numbered = written(marked, "simhash-docs")
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col(row).alias("row"))
    nodes = numbered.groupBy(F.col(mark).alias("simhash")).agg(F.min(order).alias("first"))
    roots = nodes.join(group_fingerprints(nodes.select("simhash"), max_bits), "simhash", "left")
    best = roots.groupBy(F.coalesce("root", "simhash")).agg(F.min("first").alias("first"))
    survivors = best.select(F.col("first.row").alias(row))
    return numbered.join(survivors, row, "left_semi").select(*docs.columns)


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
