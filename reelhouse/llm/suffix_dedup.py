"""Remove long passages that occur more than once anywhere in a corpus.

A byte goes when it is covered by a string of ``length`` bytes that also starts
somewhere else, in the same text or in another.  Strings never cross texts, and
all are judged on the input, not on what is left of it.

Comparing every suffix of a large corpus would shuffle many times its size, so
the work is narrowed first, without losing a match:

1. Every window of ``length`` bytes is named by the 64-byte gram in it with the
   smallest hash.  Equal windows have equal names, and neighbouring windows
   mostly share theirs, so a text becomes a list of pieces, runs of windows with
   the same gram.  Only pieces whose name occurs more than once are kept.
2. Pieces of equal content are merged.  A merged piece is repeated as a whole.
3. Different pieces with the same name may still share windows.  One copy of each
   goes to the task of its name, where a suffix array over the pieces and the
   common prefixes of its neighbours show the repeated windows.
4. The repeated windows of each piece return to all of its places.

Each step's result is written to the shared work folder, so a lost executor
repeats at most one step, and both sides of each join are plain shuffles, which
adaptive execution splits where one name holds a large part of all pieces.

Nulls are empty texts.  Repeated rows are separate texts, so all of their
windows are repeated.  Texts shorter than ``length`` are kept as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import add_columns, free_name, read_corpus, slices, texts, written
from reelhouse.llm.suffixes import repeated_starts

LENGTH = 200
GRAM = 64
BLOCK_BYTES = 1 << 20
# Text cut into pieces at once; the hashes at hand take about forty times as much memory.
CUT_BYTES = 1 << 20

_random = np.random.default_rng(20240)
_BYTE_HASH = _random.integers(1 << 32, size=256, dtype=np.uint32)
_FACTORS = _random.integers(1 << 32, size=8, dtype=np.uint32) | np.uint32(1)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``GRAM`` bytes at each start, joined from hashes of half the size."""
    hashes, size = _BYTE_HASH.take(text), 1
    for factor in _FACTORS[: GRAM.bit_length() - 1]:
        hashes = hashes[:-size] * factor + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint32(15)
    hashes *= _FACTORS[-1]
    return hashes ^ hashes >> np.uint32(14)


def smallest_grams(value: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` grams, the place of its first smallest hash."""
    least, size = value.astype(np.uint64) << np.uint64(32) | np.arange(len(value), dtype=np.uint64), 1
    while size < width:
        shift = min(size, width - size)
        least = np.minimum(least[:-shift], least[shift:])
        size += shift
    return least.astype(np.uint32)


def cut_pieces(values: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The pieces of all texts: text number, start, number of windows, name, content hash."""
    data, ends = b"".join(values), np.cumsum([len(value) for value in values])
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    place = smallest_grams(gram_hashes(np.frombuffer(data, np.uint8)), length - GRAM + 1)
    breaks = np.concatenate((np.flatnonzero(place[1:] != place[:-1]) + 1, ends, np.maximum(ends - length + 1, 0), [0]))
    breaks = np.unique(np.minimum(breaks, len(place)))
    starts, windows = breaks[:-1], np.diff(breaks)
    number = np.searchsorted(ends, starts, side="right")
    whole = starts + length <= ends[number]
    starts, windows, number = starts[whole], windows[whole], number[whole]
    digest = xxhash.xxh3_64_intdigest
    spans = zip(starts.tolist(), (starts + windows + length - 1).tolist())
    content = np.fromiter((digest(data[a:b]) for a, b in spans), np.uint64, len(starts))
    name = np.fromiter((digest(data[a : a + GRAM]) for a in place[starts].tolist()), np.uint64, len(starts))
    first = np.concatenate(([0], ends[:-1]))
    return number, starts - first[number], windows, name.view(np.int64), content.view(np.int64)


def piece_table(numbered: DataFrame, length: int) -> DataFrame:
    """``(name, content, row, start, windows)`` for every piece of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", CUT_BYTES):
                number, start, windows, name, content = cut_pieces(texts(part, "text"), length)
                row = part.column("row").to_numpy()[number]
                yield pa.RecordBatch.from_pydict(
                    {"name": name, "content": content, "row": row, "start": start.astype(np.int64), "windows": windows.astype(np.int32)}
                )

    return numbered.select("row", "text").mapInArrow(
        run, "name bigint, content bigint, row bigint, start bigint, windows int"
    )


def shared_windows(pieces: DataFrame, numbered: DataFrame, length: int) -> DataFrame:
    """``(name, content, first, last)``: runs of repeated windows within each distinct piece."""
    kinds = pieces.groupBy("name", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows")).alias("one")
    )
    kinds = written(kinds, "repeats-kinds")
    several = written(kinds.groupBy("name").count().where("count > 1").select("name"), "repeats-several")
    asked = kinds.join(several, "name", "left_semi").groupBy("one.row").agg(
        F.collect_list(F.struct("name", "content", "one.start", "one.windows")).alias("asked")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [
                    (piece["name"], piece["content"], text[piece["start"] : piece["start"] + piece["windows"] + length - 1])
                    for text, wanted in zip(texts(part, "text"), part.column("asked").to_pylist())
                    for piece in wanted
                ]
                names, contents, parts = zip(*rows)
                yield pa.RecordBatch.from_pydict({"name": names, "content": contents, "piece": pa.array(parts, pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= BLOCK_BYTES and row[0] != held[-1][0]:
                    yield repeated_runs(held, length)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield repeated_runs(held, length)

    texts_asked = numbered.select("row", "text").join(asked, "row").select("text", "asked")
    cut_out = texts_asked.mapInArrow(cut, "name bigint, content bigint, piece binary")
    by_name = cut_out.repartition("name").sortWithinPartitions("name")
    partly = by_name.mapInArrow(compare, "name bigint, content bigint, first int, last int")
    whole = kinds.where("copies > 1").select(
        "name", "content", F.lit(0).alias("first"), (F.col("one.windows") - 1).alias("last")
    )
    return whole.unionByName(partly)


def repeated_runs(pieces: list[tuple[int, int, bytes]], length: int) -> pa.RecordBatch:
    """The runs of windows in ``(name, content, piece)`` rows that occur more than once among them."""
    ends = np.cumsum([len(piece) for _, _, piece in pieces])
    sizes = np.diff(ends, prepend=0)
    starts = np.arange(ends[-1])
    owner = np.repeat(np.arange(len(pieces)), sizes)
    found = repeated_starts(b"".join(piece for _, _, piece in pieces), starts[starts + length <= ends[owner]], length)
    cuts = np.flatnonzero((np.diff(found) != 1) | (np.diff(owner[found]) != 0)) + 1
    runs = [run for run in np.split(found, cuts) if len(run)]
    first, last = (np.array([run[i] for run in runs], np.int64) for i in (0, -1))
    own = owner[first]
    begin = (ends - sizes)[own]
    return pa.RecordBatch.from_pydict(
        {
            "name": pa.array([pieces[i][0] for i in own], pa.int64()),
            "content": pa.array([pieces[i][1] for i in own], pa.int64()),
            "first": (first - begin).astype(np.int32),
            "last": (last - begin).astype(np.int32),
        }
    )


def with_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, name: str = "repeats") -> DataFrame:
    """``docs`` plus column ``name``: the byte spans of each text to remove, null where there are none."""
    row = free_name(docs, "row")
    corpus = written(docs.withColumn(row, F.monotonically_increasing_id()), "repeats-corpus")
    numbered = corpus.select(F.col(row).alias("row"), F.col(text).alias("text"))
    pieces = piece_table(numbered, length)
    repeated = written(pieces.groupBy("name").count().where("count > 1").select("name"), "repeats-names")
    pieces = written(pieces.join(repeated, "name", "left_semi"), "repeats-pieces")
    windows = written(shared_windows(pieces, numbered, length), "repeats-windows")
    spans = pieces.join(windows, ["name", "content"]).groupBy(F.col("row").alias(row)).agg(
        F.collect_set(
            F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
        ).alias(name)
    )
    return corpus.drop(name).join(written(spans, "repeats-spans"), row, "left").drop(row)


def split_text(value: bytes, repeats: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text without its repeats, and the number of separate runs removed."""
    kept, runs, end = [], 0, -1
    for span in sorted(repeats or [], key=lambda span: span["start"]):
        if span["start"] > end:
            kept.append(value[max(end, 0) : span["start"]])
            runs += 1
        end = max(end, span["end"])
    return b"".join(kept) + value[max(end, 0) :], runs


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from each text.

    A character of which only some bytes go is removed whole.
    """
    mark = free_name(docs, "repeats")

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            pairs = zip(texts(batch, text), batch.column(mark).to_pylist(), batch.column(text).is_valid().to_pylist())
            return [[split_text(value, spans)[0].decode(errors="ignore") if valid else None for value, spans, valid in pairs]]

        return compute

    cleaned = add_columns(with_repeats(docs, text, length, mark), text, f"`{text}` string", start)
    return cleaned.select(*docs.columns)


def repeats_digest(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every document."""

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            values = texts(batch, "text")
            kept = [split_text(value, spans) for value, spans in zip(values, batch.column("repeats").to_pylist())]
            return [
                [len(value) for value in values],
                [len(value) - len(rest) for value, (rest, _) in zip(values, kept)],
                [runs for _, runs in kept],
                [hashlib.sha256(rest).hexdigest() for rest, _ in kept],
            ]

        return compute

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = with_repeats(own, "text", length)
    digest = add_columns(marked, "text", "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", start)
    return digest.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeats_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in passages of 200 bytes or more, and a digest of the rest."""
    return repeats_digest(read_corpus(spark, folder, "documents"))
