"""Count the tokens of documents, encoding each distinct text only once for each tokenizer.

Counts live in a cache: a Parquet folder with a digest of each text and its number
of tokens, below one subfolder for each tokenizer version.  A run digests all
texts, joins the digests to the cache, encodes one text for each digest that is
missing, and appends the new counts.  A later run over an overlapping corpus, or a
run repeated after a stop, encodes only what is new.

Texts are normalised before they are digested, but only where the tokenizer cannot
tell the difference: when it drops white space, each run of ASCII white space
becomes one space.  Such a tokenizer also counts each word on its own, so a task
remembers the counts of words that it has met.

Null texts count as empty.  Repeated rows, and repeated ids with other texts, each
get the count of their own text.  Special tokens are never added; their strings
inside a text are handled as the tokenizer's library does by default.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import free_name, join_spread, read_corpus, slices, written
from reelhouse.session import new_run_folder

MAX_TOKENS = 2048
MEMORY_WORDS = 400_000
MEMORY_LENGTH = 40

CACHE_SCHEMA = "digest binary, n_tokens bigint"


class Tokenizer:
    """A tokenizer file, sent to the tasks as it is: ``.model`` for sentencepiece, else for tokenizers."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.data = file.read()
        self.pieces = path.endswith(".model")
        library = sentencepiece if self.pieces else tokenizers
        name = f"{library.__name__} {library.__version__} "
        self.version = hashlib.sha256(name.encode() + self.data).hexdigest()
        self.drops_space = not self.pieces and self._drops_space()

    def _loaded(self) -> tokenizers.Tokenizer:
        loaded = tokenizers.Tokenizer.from_buffer(self.data)
        loaded.no_truncation()
        loaded.no_padding()
        return loaded

    def _drops_space(self) -> bool:
        """Whether white space only separates words: it is squeezed to one space, which then goes."""
        loaded = self._loaded()
        if loaded.normalizer is None or loaded.pre_tokenizer is None:
            return False
        squeezed = loaded.normalizer.normalize_str(" a \t\n\r\f\v b ")
        words = [word for word, _ in loaded.pre_tokenizer.pre_tokenize_str(squeezed)]
        return squeezed == " a b " and words == ["a", "b"]

    def counter(self):
        """A function from texts to their numbers of tokens."""
        if self.pieces:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.data)
            return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        # A task has one core; the library would start a thread for each core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        loaded = self._loaded()

        def encoded(texts: list[str]) -> list[int]:
            return [len(found) for found in loaded.encode_batch_fast(texts, add_special_tokens=False)]

        return WordCounts(encoded).texts if self.drops_space else encoded


class WordCounts:
    """Numbers of tokens of texts as sums over their words, for tokenizers that drop white space."""

    def __init__(self, encoded) -> None:
        self.encoded = encoded
        self.known: dict[str, int] = {"": 0}

    def texts(self, values: list[str]) -> list[int]:
        words = [value.split(" ") for value in values]
        new = list(set().union(*words).difference(self.known))
        counts = dict(zip(new, self.encoded(new)))
        if len(self.known) + len(new) > MEMORY_WORDS:
            counts |= {word: self.known[word] for word in set().union(*words).intersection(self.known)}
            self.known = {"": 0}
        counts |= self.known
        self.known = {word: n for word, n in counts.items() if len(word) <= MEMORY_LENGTH}
        return [sum(map(counts.__getitem__, some)) for some in words]


def content(text: Column, tokenizer: Tokenizer) -> Column:
    """The text as the cache knows it; texts with equal content have equal numbers of tokens."""
    text = F.coalesce(text, F.lit(""))
    # Most white space is one space already; only the rest is matched.
    return F.regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ") if tokenizer.drops_space else text


def read_cache(spark: SparkSession, cache: str, tokenizer: Tokenizer) -> DataFrame:
    """``(digest, n_tokens)`` of the texts that ``tokenizer`` has counted so far, each digest once."""
    path = f"{cache.rstrip('/')}/tokenizer={tokenizer.version}"
    # Writing no rows makes the folder, so that a new cache reads as an empty one.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(path)
    # Two runs at a time may both have stored a text.
    return spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def encode_missing(docs: DataFrame, missing: DataFrame, tokenizer: Tokenizer, id_: str, text: str) -> DataFrame:
    """``(digest, n_tokens)`` for ``missing``, which names a document that holds the text of each digest."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value.counter()
        for batch in batches:
            for part in slices(batch, "text"):
                # An id that occurs with several texts meets the digests of all of them.
                rows = [
                    (digest, text)
                    for digest, text in zip(part.column("digest").to_pylist(), part.column("text").to_pylist())
                    if hashlib.sha256(text.encode()).digest() == digest
                ]
                digests, texts = zip(*rows) if rows else ((), ())
                counts = pa.array(count(list(texts)), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), counts], ["digest", "n_tokens"])

    texts = docs.select(F.col(id_).alias("id"), F.col(text).alias("text"))
    chosen = texts.join(missing.withColumnRenamed("id", "of"), F.col("id").eqNullSafe(F.col("of")))
    return chosen.select("digest", content(F.col("text"), tokenizer).alias("text")).mapInArrow(run, CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, cache: str, id_: str = "doc_id", text: str = "text", name: str = "n_tokens"
) -> DataFrame:
    """``docs`` without its text, plus column ``name``: the number of tokens of each whole text.

    ``cache`` is a folder of counts, made when it does not exist; texts that it
    lacks are encoded and appended to it.
    """
    spark = docs.sparkSession
    digest = free_name(docs, "digest")
    rows = docs.withColumn(digest, F.unhex(F.sha2(content(F.col(text), tokenizer), 256))).drop(text, name)
    rows = written(rows, "text-digests")
    known = read_cache(spark, cache, tokenizer)
    texts = rows.groupBy(F.col(digest).alias("digest")).agg(F.min(id_).alias("id"))
    missing = written(texts.join(known, "digest", "left_anti"), "texts-to-count")
    new = encode_missing(docs, missing, tokenizer, id_, text)
    new.write.mode("append").parquet(f"{cache.rstrip('/')}/tokenizer={tokenizer.version}")
    counts = read_cache(spark, cache, tokenizer).select(F.col("digest").alias(digest), F.col("n_tokens").alias(name))
    return join_spread(rows, counts, digest).drop(digest)


def token_counts(docs: DataFrame, tokenizer: Tokenizer, cache: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every document."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return count_tokens(sized, tokenizer, cache).withColumn("over_limit", F.col("n_tokens") > max_tokens)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it is longer than a model's context, with a cache of its own.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_counts(read_corpus(spark, folder, "documents"), tokenizer, new_run_folder(spark, "token-cache"))
