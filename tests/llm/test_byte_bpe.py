"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from reelhouse.llm.byte_bpe import LONG_WORD, Vocabulary, WordCoder, decode, token_digest, with_text, with_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(PATH)


@pytest.fixture(scope="module")
def reference():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts() -> list[str]:
    rng = random.Random(6)
    texts = ["", "a", "  \n x\n\n  y   z ", "it's we'll 12 ½²³ x\x1c\x1dy \x85 　z <|endoftext|>", "日本語 😀😀 é", "x" * 5000 + " " * 999]
    texts += ["".join(rng.choices("ab c\n\t\x1c\x85\xa0'sé1½日-!", k=60)) for _ in range(500)]
    texts += ["".join(rng.choices("etaoinshr", k=2000))]
    return texts


def test_codes_equal_the_library(vocabulary, reference):
    texts = made_up_texts()
    coder = WordCoder(vocabulary)
    coded = coder.code(texts)
    for text, ids in zip(texts, coded):
        expected = reference.encode_ordinary(text)
        assert ids == struct.pack(f"<{len(expected)}I", *expected)
    assert decode(coder.database, coded) == [text.encode() for text in texts]


def test_new_words_are_learned_in_small_groups(vocabulary, monkeypatch):
    texts = made_up_texts()[:60]
    expected = WordCoder(vocabulary).code(texts)
    groups = []
    learn = WordCoder.learn
    monkeypatch.setattr("reelhouse.llm.byte_bpe.MERGED_AT_ONCE", 50)
    monkeypatch.setattr(WordCoder, "learn", lambda coder, chunks: groups.append(len(chunks)) or learn(coder, chunks))
    assert WordCoder(vocabulary).code(texts) == expected
    assert len(groups) > 1 and max(groups) <= 50


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ACGT", "aé漢", "a"])
def test_long_words_equal_the_library(vocabulary, reference, letters):
    rng = random.Random(8)
    words = ["".join(rng.choices(letters, k=n)) for n in (LONG_WORD, LONG_WORD + 1, 3 * LONG_WORD, 100_000)]
    coder = WordCoder(vocabulary)
    for word, ids in zip(words, coder.code(words)):
        expected = reference.encode_ordinary(word)
        assert ids == struct.pack(f"<{len(expected)}I", *expected)
    assert not [word for word in coder.ids if len(word) > LONG_WORD]


def test_ids_turn_back_into_texts(spark, vocabulary):
    texts = [None, *made_up_texts()[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    coded = with_tokens(docs, vocabulary).drop("text").withColumn("text", F.lit("old"))
    assert {row.doc_id: row.text for row in with_text(coded, vocabulary).collect()} == {i: t or "" for i, t in enumerate(texts)}
    none = spark.createDataFrame([(None,), ([],)], "tokens array<int>")
    assert [row.text for row in with_text(none, vocabulary).collect()] == ["", ""]


def test_digest_and_tokens(spark, vocabulary, reference):
    texts = [None, *made_up_texts()[:40]]
    docs = spark.createDataFrame([(i // 2, text, "old") for i, text in enumerate(texts)], "doc_id long, text string, tokens string")
    ids = [reference.encode_ordinary(text or "") for text in texts]
    expected = [
        (i // 2, len(own), hashlib.sha256(struct.pack(f"<{len(own)}I", *own)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        for i, (text, own) in enumerate(zip(texts, ids))
    ]
    assert sorted(map(tuple, token_digest(docs.repartition(3), vocabulary).collect())) == sorted(expected)
    assert [row.tokens for row in with_tokens(docs, vocabulary).orderBy("doc_id").collect()][0] in ids[:2]
    assert with_tokens(docs.limit(0), vocabulary).collect() == []
