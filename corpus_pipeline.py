"""Clean a text corpus and encode it for language-model training.

``run`` applies the stages to the table ``documents`` of a folder.  Each stage
takes the documents that its predecessor kept, and its result is written to the
shared work folder before the next stage reads it, so a lost executor repeats
work of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import read_corpus, written
from reelhouse.llm.byte_bpe import Vocabulary, with_tokens
from reelhouse.llm.decontaminate import remove_benchmark
from reelhouse.llm.quality_rules import keep_good_documents
from reelhouse.llm.simhash import drop_near_duplicates
from reelhouse.llm.suffix_dedup import remove_repeats


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the texts as they are now."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere in the corpus."""
    return recounted(remove_repeats(docs))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return recounted(remove_benchmark(docs, read_corpus(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return with_tokens(docs, Vocabulary(path))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned and encoded documents of folder ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
