"""Rank documents for queries by their words, exactly, with a dual-tree search.

Terms are runs of ASCII letters (in lower case), digits and characters beyond ASCII.
A document's score for an item sums, over the item's distinct terms, the term's
weight times a value that grows with the term's count in the document and shrinks
with the document's length.  All of it is integer arithmetic, whose results doubles
hold exactly.

The corpus is read once: each document is reduced to its length and its counts of
the items' terms.  Each task then searches documents of its own, shortest first.  The
items and the documents each form a hierarchy, in which a node holds the largest
value of every term below it.  The product of two nodes bounds the scores of all
pairs below them, so both are left alone when that bound is under the weakest kth
score that the items below have so far.  A last step ranks the few candidates that
the tasks found.

Items go to the tasks in blocks of about ``BLOCK_TERMS`` terms, so that what is
broadcast has a bound, and each block has its own search.

Null texts have no terms.  Documents and items without terms have no results.  Equal
scores are ranked by ascending document id, nulls first.  Repeated documents are each
ranked on their own, and repeated items are each answered on their own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.llm.batches import add_columns, read_corpus, texts, written
from reelhouse.llm.decontaminate import WORD_BYTES

K = 10
BLOCK_TERMS = 20_000
FANOUT = 8
# Numbers in the table of documents and terms that a task holds at a time.
CELLS = 4_000_000


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def hierarchy(rows: np.ndarray) -> list[np.ndarray]:
    """``rows``, and above them level by level the maxima of every ``FANOUT`` nodes, up to one node."""
    levels = [rows]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))
    return levels


def weight(documents: int, holders: int) -> int:
    """What a term counts that ``holders`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Search:
    """The best ``k`` documents of each item among those added so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int) -> None:
        # Items that share their weightiest term stand together, which keeps the maxima low.
        self.order = sorted(range(len(items)), key=lambda i: items[i][np.argmax(weights[items[i]])])
        rows = np.zeros((len(items), len(weights)))
        for row, i in zip(rows, self.order):
            row[items[i]] = weights[items[i]]
        self.levels = hierarchy(rows)
        self.k = k
        self.best: list[list[tuple]] = [[] for _ in items]
        # A score of 0 is no result.
        self.weakest = np.ones(len(items))

    def add(self, values: np.ndarray, ids: list) -> None:
        """Search documents, given by their ``values`` of each term and their ids."""
        documents = hierarchy(values)
        pairs = [(len(documents) - 1, 0, len(self.levels) - 1, 0)]
        while pairs:
            level, node, item_level, item = pairs.pop()
            # Both nodes are opened, and one product bounds all pairs of what they hold.
            below, first = (level - 1, node * FANOUT) if level else (0, node)
            item_below, item_first = (item_level - 1, item * FANOUT) if item_level else (0, item)
            own = self.levels[item_below][item_first : item_first + (FANOUT if item_level else 1)]
            bounds = documents[below][first : first + (FANOUT if level else 1)] @ own.T
            span = FANOUT**item_below
            weakest = self.weakest[item_first * span : (item_first + len(own)) * span]
            live = bounds >= np.minimum.reduceat(weakest, np.arange(0, len(weakest), span))
            if below or item_below:
                # The most promising pair is opened first: its scores are what the others must reach.
                i, j = np.nonzero(live)
                best_last = np.argsort(bounds[i, j], kind="stable")
                pairs += [(below, first + a, item_below, item_first + b) for a, b in zip(i[best_last].tolist(), j[best_last].tolist())]
            else:
                for j in np.flatnonzero(live.any(axis=0)).tolist():
                    found = [(-int(bounds[i, j]), ids[first + i]) for i in np.flatnonzero(live[:, j]).tolist()]
                    self.keep(item_first + j, found)

    def keep(self, item: int, found: list[tuple]) -> None:
        best = sorted(self.best[item] + found, key=lambda one: (one[0], one[1] is not None, one[1]))[: self.k]
        self.best[item] = best
        if len(best) == self.k:
            self.weakest[item] = -best[-1][0]


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, counts)``: each document's number of terms, and how often it holds those of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        numbers = shared.value

        def compute(batch: pa.RecordBatch) -> list:
            sizes, terms, counts = [], [], []
            for value in texts(batch, "text"):
                words = terms_of(value)
                held = [(numbers[word], n) for word, n in Counter(words).items() if word in numbers]
                sizes.append(len(words))
                terms.append([term for term, _ in held])
                counts.append([n for _, n in held])
            return [sizes, terms, counts]

        return compute

    return add_columns(docs, "text", "n bigint, terms array<int>, counts array<int>", start).drop("text")


def search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """``(item, id, score)``: candidates for the best ``k`` documents of each item, from every task."""
    vocabulary = {word: i for i, word in enumerate(sorted({bytes(word) for item in items for word in item.terms}))}
    counted = written(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(n_docs, holders.get(i, 0)) for i in range(len(vocabulary))], np.float64)
    members = [np.array([vocabulary[bytes(word)] for word in item.terms]) for item in items]
    shared = docs.sparkSession.sparkContext.broadcast((members, weights, [item.item for item in items]))
    schema = f"item bigint, id {docs.schema['id'].dataType.simpleString()}, score bigint"
    id_type = to_arrow_schema(StructType.fromDDL(schema)).field("id").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, weights, names = shared.value
        search = Search(members, weights, k)
        at_once = max(1, CELLS // len(weights))
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                part = batch.slice(first, at_once)
                # A document's length counts by its share of the mean length, in whole percent at least 10.
                long = [8 * (10 + 90 * n * n_docs // n_terms) for n in part.column("n").to_pylist()]
                sizes = part.column("terms").value_lengths().to_numpy()
                rows, counts = np.repeat(np.arange(len(sizes)), sizes), part.column("counts").flatten().to_numpy().astype(np.int64)
                values = np.zeros((len(sizes), len(weights)))
                values[rows, part.column("terms").flatten().to_numpy()] = 10**9 * counts // (1000 * counts + np.array(long)[rows])
                search.add(values, part.column("id").to_pylist())
        for item, best in zip(search.order, search.best):
            if best:
                ids = pa.array([id_ for _, id_ in best], id_type)
                scores = pa.array([-score for score, _ in best], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([names[item]] * len(best), pa.int64()), ids, scores], ["item", "id", "score"])

    some = counted.where(F.size("terms") > 0).sortWithinPartitions("n")
    return some.mapInArrow(run, schema)


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = K, block_terms: int = BLOCK_TERMS,
    id_: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``(item_id, rank, id_, score)``: the ``k`` documents that score highest for each item."""
    given = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"), F.monotonically_increasing_id().alias("item"))

    def distinct(batch: pa.RecordBatch) -> list:
        return [[sorted(set(terms_of(value))) for value in texts(batch, "text")]]

    queries = written(add_columns(given, "text", "terms array<binary>", lambda: distinct).drop("text"), "search-items")
    queries = queries.where(F.size("terms") > 0)
    blocks = math.ceil((queries.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms)
    corpus = docs.select(F.col(id_).alias("id"), F.col(text).alias("text"))
    found = [
        search_block(corpus, some, k)
        for block in range(blocks)
        if (some := queries.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect())
    ]
    none = corpus.select(F.lit(0).cast("bigint").alias("item"), "id", F.lit(0).cast("bigint").alias("score")).limit(0)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
    best = reduce(DataFrame.unionByName, found, none).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(queries.select("item", "item_id"), "item").select(F.col("item_id").alias(item_id), "rank", F.col("id").alias(id_), "score")


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by the words they share."""
    return ranked_search(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
