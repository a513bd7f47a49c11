"""Find and remove passages of benchmark items in a training corpus.

Texts are compared by their words: ASCII letters in lower case, digits and all
characters beyond ASCII; everything else separates words.  A window is
``window`` consecutive words of an item, or all words of a shorter item.  A
document's word is hit when it lies inside an occurrence of a window.

The windows of the benchmark go to every task as a set of hashes.  A task maps
the words of a document to numbers, combines those of each run of words into a
hash, and looks only at runs made wholly of benchmark words.  Each hit is then
verified against the words themselves.

The set's size is bounded: the benchmark's distinct windows are counted first,
and when there are more than ``block_windows``, they are dealt into that many
blocks by hash, and the corpus is scanned once for each block.

Null texts have no words.  Items with a null id still mark words, and are named
by an empty text.  Repeated items count once for each distinct id.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import add_columns, free_name, read_corpus, texts, written

WINDOW = 10
BLOCK_WINDOWS = 500_000

WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_FACTORS = np.random.default_rng(77).integers(1 << 62, size=1000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``(words, size, items)``: each distinct window of the benchmark with the ids of its items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, value in zip(batch.column("item").to_pylist(), texts(batch, "text")):
                words = value.translate(WORD_BYTES).split()
                size = min(window, len(words))
                if size:
                    joined = {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}
                    yield pa.RecordBatch.from_pydict(
                        {"words": pa.array(list(joined), pa.binary()), "size": pa.array([size] * len(joined), pa.int32()), "item": [item] * len(joined)}
                    )

    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    found = items.mapInArrow(run, "words binary, size int, item string")
    return found.groupBy("words", "size").agg(F.collect_set("item").alias("items"))


class WindowSet:
    """Benchmark windows as hashes by size, with their words and items for verification."""

    def __init__(self, rows: list) -> None:
        self.items = {bytes(row.words): row.items for row in rows}
        self.numbers = {word: xxhash.xxh3_64_intdigest(word) | 1 for words in self.items for word in words.split()}
        hashes = defaultdict(list)
        for row in rows:
            numbers = np.fromiter(map(self.numbers.get, bytes(row.words).split()), np.uint64)
            hashes[row.size].append(self.run_hashes(numbers, row.size)[0])
        self.hashes = {size: np.unique(np.array(values, np.uint64)) for size, values in hashes.items()}

    @staticmethod
    def run_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
        runs = len(numbers) - size + 1
        total = np.zeros(runs, np.uint64)
        for i in range(size):
            total += numbers[i : i + runs] * _FACTORS[i % len(_FACTORS)]
        return total

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """``(first word, number of words, items)`` of each occurrence of a window."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        unknown = np.concatenate(([0], np.cumsum(numbers == 0)))
        for size, hashes in self.hashes.items():
            starts = np.flatnonzero(unknown[size:] == unknown[: len(unknown) - size]) if len(words) >= size else []
            if len(starts):
                runs = self.run_hashes(numbers, size)[starts]
                near = hashes[np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)]
                for start in starts[near == runs].tolist():
                    items = self.items.get(b" ".join(words[start : start + size]))
                    if items:
                        yield start, size, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words as disjoint spans in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str = "hits",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """``docs`` plus struct column ``name``: the number of words, the spans of words hit, and the items found."""
    windows = written(benchmark_windows(benchmark, item_id, item_text, window), "benchmark-windows")
    blocks = max(1, math.ceil(windows.count() / block_windows))
    ddl = f"`{name}` struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>"
    found = docs
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(WindowSet(rows))

        def start(shared=shared, later: bool = block > 0):
            def compute(batch: pa.RecordBatch) -> list:
                before = batch.column(name).to_pylist() if later else repeat({"spans": [], "items": []})
                out = []
                for value, old in zip(texts(batch, text), before):
                    words = value.translate(WORD_BYTES).split()
                    hits = list(shared.value.hits(words))
                    spans = merge_spans([(s["first"], s["last"]) for s in old["spans"]] + [(a, a + n) for a, n, _ in hits])
                    out.append(
                        {
                            "n_words": len(words),
                            "spans": [{"first": a, "last": b} for a, b in spans],
                            "items": sorted({*old["items"], *(item for _, _, items in hits for item in items)}),
                        }
                    )
                return [out]

            return compute

        found = add_columns(found, text, ddl, start)
        if block < blocks - 1:
            found = written(found, "benchmark-hits")
    return found


def cut_words(value: bytes, spans: list[dict]) -> bytes:
    """``value`` without the text from the first to the last word of each span."""
    places = [match.span() for match in re.finditer(rb"[^ ]+", value.translate(WORD_BYTES))]
    kept, end = [], 0
    for span in spans:
        kept.append(value[end : places[span["first"]][0]])
        end = places[span["last"] - 1][1]
    return b"".join(kept) + value[end:]


def remove_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", max_share: float = 0.5, window: int = WINDOW
) -> DataFrame:
    """``docs`` without benchmark passages: they are cut from the text, and a document made mostly of them goes.

    A document goes when more than ``max_share`` of its words are hit.
    """
    mark = free_name(docs, "hits")

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            rows = zip(batch.column(text).to_pylist(), texts(batch, text), batch.column(mark).to_pylist())
            return [[cut_words(value, hits["spans"]).decode() if hits["spans"] else old for old, value, hits in rows]]

        return compute

    found = with_benchmark_hits(docs, benchmark, mark, text, window=window)
    n_hit = F.aggregate(f"{mark}.spans", F.lit(0), lambda total, span: total + span["last"] - span["first"])
    kept = found.where(n_hit <= F.col(f"{mark}.n_words") * max_share)
    return add_columns(kept, text, f"`{text}` string", start).select(*docs.columns)


def contamination_digest(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` for every document."""
    found = with_benchmark_hits(docs.select("doc_id", "text"), benchmark, window=window)
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("bigint"), lambda total, span: total + span["last"] - span["first"])
    digest = found.select("doc_id", "hits.n_words", n_hit.alias("n_hit"), "hits.items")
    return digest.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def contamination_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that repeat ten consecutive words of a benchmark item, and the items they come from."""
    return contamination_digest(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
