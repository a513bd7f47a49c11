"""Encode texts with a byte-level BPE vocabulary, and decode token ids.

Each task merges pairs with a recursive DuckDB query.  A row holds one token at
one position of one word.  In every step, neighbouring tokens join the merge
table, and each word's pair of lowest rank is contracted, from the left, until no
pair of any word has a rank.  An ordered aggregation then gives each word's ids.
Another one decodes the ids of a text.

Where the lowest pair occurs several times in a word, one step contracts all of
its occurrences that do not overlap.  This gives the same tokens as one at a
time, except for pairs whose merged token is part of a token of lower rank; of
those, a step contracts the leftmost only.

A text is first cut into words by the split pattern.  Most words occur many
times, so a task keeps the codes of words it has met and asks DuckDB only for new
ones.  When it holds more than ``MEMORY_WORDS``, it forgets those that the rows at
hand do not use.

Null texts are empty.  No special tokens are recognised.  Repeated rows are
encoded alike.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from heapq import heapify, heappop, heappush

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.batches import add_columns, read_corpus, texts

MEMORY_WORDS = 300_000
MERGED_AT_ONCE = 20_000
# Characters of a word beyond which it is merged by itself, and not remembered.
LONG_WORD = 500

# White space as Unicode defines it, which is what the split pattern's \s means.
SPACE = r"\t-\r \x85\xa0  -     　"
# Runs of other characters with at most one space before them, and white space by the rule of the pattern below.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

# A pair's rank and place are one number, so that the smallest is the leftmost of the lowest rank.
MERGE_SQL = """
WITH RECURSIVE parts(word, pos, token, size, done) AS (
    SELECT word, pos, token, 1, false FROM letters
    UNION ALL
    (
        WITH live AS MATERIALIZED (SELECT * FROM parts WHERE NOT done),
        pairs AS MATERIALIZED (
            SELECT p.word, p.pos, q.pos AS after, q.size, m.merged, m.alone, p.token = q.token AS twins
            FROM live p
            JOIN live q ON q.pos = p.pos + p.size
            JOIN merges m ON m.pair = p.token * 4294967296 + q.token
            WHERE q.word = p.word
        ),
        lowest AS MATERIALIZED (SELECT word, min(merged * 4294967296 + pos) AS first FROM pairs GROUP BY word),
        chosen AS MATERIALIZED (
            SELECT p.* FROM pairs p JOIN lowest l ON l.word = p.word
            WHERE l.first // 4294967296 = p.merged AND (NOT alone OR p.pos = l.first % 4294967296)
        ),
        -- Only pairs of one token with itself can overlap: of each unbroken run, every other pair is contracted.
        placed AS (
            SELECT *, row_number() OVER places AS place, pos IS DISTINCT FROM lag(after) OVER places AS opens
            FROM chosen WHERE twins WINDOW places AS (ORDER BY pos)
        ),
        runs AS (SELECT *, max(CASE WHEN opens THEN place END) OVER (ORDER BY pos) AS opened FROM placed),
        contracted AS MATERIALIZED (
            SELECT pos, after, size, merged FROM chosen WHERE NOT twins
            UNION ALL
            SELECT pos, after, size, merged FROM runs WHERE (place - opened) % 2 = 0
        )
        SELECT p.word, p.pos, coalesce(c.merged, p.token), p.size + coalesce(c.size, 0), l.word IS NULL
        FROM live p
        LEFT JOIN lowest l ON l.word = p.word
        LEFT JOIN contracted c ON c.pos = p.pos
        WHERE p.pos NOT IN (SELECT after FROM contracted)
    )
)
SELECT word, unhex(string_agg(id_hex, '')) AS ids
FROM (SELECT word, id_hex FROM parts JOIN vocabulary USING (token) WHERE done ORDER BY pos)
GROUP BY word
"""

DECODE_SQL = """
SELECT doc, unhex(string_agg(text_hex, '')) AS text
FROM (SELECT doc, text_hex FROM ids JOIN vocabulary USING (token) ORDER BY pos)
GROUP BY doc
"""


class Vocabulary:
    """Tokens by rank, and the pairs of tokens that merge, as compact tables."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        # Merged tokens that can be part of a token of lower rank: contracting one may change which pair is next.
        alone = {part for *parts, rank in merges for part in parts if part > rank}
        self.merges = pa.table(
            {
                "pair": [first << 32 | second for first, second, _ in merges],
                "merged": [merged for *_, merged in merges],
                "alone": [merged in alone for *_, merged in merges],
            }
        )
        self.tokens = pa.table(
            {
                "token": list(ranks.values()),
                "id_hex": [rank.to_bytes(4, "little").hex() for rank in ranks.values()],
                "text_hex": [token.hex() for token in ranks],
            }
        )

    def database(self) -> duckdb.DuckDBPyConnection:
        """A DuckDB database in memory that holds the vocabulary."""
        # The few rows at hand never need its disk.
        database = duckdb.connect(config={"threads": 1, "memory_limit": "150MB", "temp_directory": ""})
        for name, table in (("merges", self.merges), ("vocabulary", self.tokens)):
            database.register("given", table)
            database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            database.unregister("given")
        return database


class WordCoder:
    """Ids of words, computed by DuckDB when first met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ids: dict[str, bytes] = {}
        self.vocabulary = vocabulary
        self.database = vocabulary.database()

    def merge(self, words: list[str]) -> None:
        """Keep the ids of each word, as little-endian 32-bit numbers."""
        data = [word.encode() for word in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        number = np.repeat(np.arange(len(data)), sizes)
        letters = pa.table(
            {
                "word": number,
                "pos": np.arange(len(number)),
                "token": self.vocabulary.single[np.frombuffer(b"".join(data), np.uint8)],
            }
        )
        self.database.register("letters", letters)
        rows = self.database.execute(MERGE_SQL).fetchall()
        self.database.unregister("letters")
        for word, ids in rows:
            self.ids[words[word]] = ids

    def merge_long(self, word: str) -> bytes:
        """The ids of one long word, by a queue of its pairs.

        A query contracts one rank in each round over the whole word, which takes
        too many rounds for thousands of letters.
        """
        merges = self.long_merges = getattr(self, "long_merges", None) or dict(
            zip(self.vocabulary.merges["pair"].to_pylist(), self.vocabulary.merges["merged"].to_pylist())
        )
        tokens = self.vocabulary.single[np.frombuffer(word.encode(), np.uint8)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue = [(merges[a << 32 | b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a << 32 | b in merges]
        heapify(queue)
        while queue:
            merged, i = heappop(queue)
            j = after[i]
            # A pair that has changed since it was queued has another merged token, or none.
            if tokens[i] < 0 or j >= len(tokens) or merges.get(tokens[i] << 32 | tokens[j]) != merged:
                continue
            tokens[i], tokens[j], after[i] = merged, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for first in (before[i], i):
                if first >= 0 and after[first] < len(tokens):
                    pair = tokens[first] << 32 | tokens[after[first]]
                    if pair in merges:
                        heappush(queue, (merges[pair], first))
        return np.array([token for token in tokens if token >= 0], "<u4").tobytes()

    def learn(self, chunks: set[str]) -> None:
        """Keep the ids of new chunks and of the words in them."""
        parts = {chunk: WORD.findall(chunk) for chunk in chunks}
        words = set().union(*parts.values()).difference(self.ids)
        long = {word for word in words if len(word) > LONG_WORD}
        self.ids |= {word: self.merge_long(word) for word in long}
        words = list(words - long)
        for i in range(0, len(words), MERGED_AT_ONCE):
            self.merge(words[i : i + MERGED_AT_ONCE])
        for chunk, words in parts.items():
            if len(words) > 1:
                self.ids[chunk] = b"".join([self.ids[word] for word in words])

    def code(self, values: list[str]) -> list[bytes]:
        """The ids of each text."""
        # The texts are split twice: holding their chunks meanwhile takes many times the texts' size.
        met: set[str] = set()
        for value in values:
            met.update(CHUNK.findall(value))
        if len(self.ids) > MEMORY_WORDS:
            self.ids = {chunk: self.ids[chunk] for chunk in met.intersection(self.ids)}
        new = list(met.difference(self.ids))
        del met
        for i in range(0, len(new), MERGED_AT_ONCE):
            self.learn(set(new[i : i + MERGED_AT_ONCE]))
        coded = [b"".join(map(self.ids.__getitem__, CHUNK.findall(value))) for value in values]
        for chunk in new:
            if len(chunk) > LONG_WORD:
                del self.ids[chunk]
        return coded


def decode(database: duckdb.DuckDBPyConnection, coded: list[bytes]) -> list[bytes]:
    """The bytes that each text's ids stand for."""
    sizes = [len(ids) // 4 for ids in coded]
    tokens = np.frombuffer(b"".join(coded), "<u4").astype(np.int64)
    database.register("ids", pa.table({"doc": np.repeat(np.arange(len(coded)), sizes), "pos": np.arange(len(tokens)), "token": tokens}))
    found = dict(database.execute(DECODE_SQL).fetchall())
    database.unregister("ids")
    return [found.get(i, b"") for i in range(len(coded))]


def with_tokens(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", name: str = "tokens") -> DataFrame:
    """``docs`` plus column ``name``, the token ids of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        # The coder lives as long as its task: an idle worker holds no words.
        coder = WordCoder(shared.value)
        return lambda batch: [[np.frombuffer(ids, np.int32) for ids in coder.code([t.decode() for t in texts(batch, text)])]]

    return add_columns(docs, text, f"`{name}` array<int>", start)


def with_text(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", name: str = "text") -> DataFrame:
    """``docs`` plus column ``name``, the text that the ids in ``tokens`` stand for; null ids give an empty text.

    Ids that cut a character in two decode to bytes that are no text; each such
    byte becomes U+FFFD.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        database = shared.value.database()

        def compute(batch: pa.RecordBatch) -> list:
            coded = [np.array(ids or [], "<u4").tobytes() for ids in batch.column(tokens).to_pylist()]
            return [[text.decode(errors="replace") for text in decode(database, coded)]]

        return compute

    return add_columns(docs, tokens, f"`{name}` string", start)


def token_digest(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        coder = WordCoder(shared.value)

        def compute(batch: pa.RecordBatch) -> list:
            coded = coder.code([value.decode() for value in texts(batch, "text")])
            return [
                [len(ids) // 4 for ids in coded],
                [hashlib.sha256(ids).hexdigest() for ids in coded],
                [hashlib.sha256(text).hexdigest() for text in decode(coder.database, coded)],
            ]

        return compute

    ddl = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return add_columns(docs.select("doc_id", "text"), "text", ddl, start).drop("text")


def token_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text decoded from them.

    The vocabulary is ``byte_bpe_multi_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return token_digest(read_corpus(spark, folder, "documents"), vocabulary)
