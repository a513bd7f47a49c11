"""Counts equal those of the tokenizer libraries, and a text is encoded only once."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers

from reelhouse.llm.token_counts import Tokenizer, count_tokens, read_cache, token_counts

# Made-up texts: special strings, white space of all kinds, contractions, accents in two forms and long words.
TEXTS = [
    None, "", " ", "\n\t", "The cat's  mat.\r\n\r\nIt'll  do", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>",
    "é ́a é", "a b c\u0085d\x1ce\x0bf", "\U0001f600\U0001f600 漢字 12345 #!?",
    "word" * 5000, " lead and trail ", "ΣΑΣ Σ İ", "The cat's mat. It'll do",
]


def by_library(path: str, texts: list[str | None]) -> list[int]:
    values = [text or "" for text in texts]
    if path.endswith(".model"):
        return [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=path).encode(values)]
    return [len(found) for found in tokenizers.Tokenizer.from_file(path).encode_batch(values, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    found = token_counts(docs, Tokenizer(path), scratch, max_tokens=10).collect()
    counts = by_library(path, TEXTS)
    expected = [(i, len((t or "").encode()), n, n > 10) for i, (t, n) in enumerate(zip(TEXTS, counts))]
    assert sorted(map(tuple, found)) == expected


def test_only_new_texts_are_encoded(spark, scratch):
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(1, "one two"), (2, "one  two"), (3, None), (None, "three"), (4, "four"), (4, "five"), (4, "five")]
    docs = spark.createDataFrame(rows, "id int, text string").repartition(3)
    counts = sorted((str(r.id), r.n_tokens) for r in count_tokens(docs, tokenizer, scratch, "id").collect())
    assert counts == [("1", 2), ("2", 2), ("3", 0), ("4", 1), ("4", 1), ("4", 1), ("None", 1)]
    assert read_cache(spark, scratch, tokenizer).count() == 5

    # A wrong count planted in the cache shows that known texts come from there.
    cached = read_cache(spark, scratch, tokenizer).toPandas()
    other = f"{scratch}/other"
    path = f"{other}/tokenizer={tokenizer.version}"
    spark.createDataFrame([(d, n + 100) for d, n in zip(cached.digest, cached.n_tokens)], "digest binary, n_tokens bigint").write.parquet(path)
    more = docs.unionByName(spark.createDataFrame([(9, "six seven eight")], docs.schema))
    again = {r.id: r.n_tokens for r in count_tokens(more, tokenizer, other, "id").collect()}
    assert again[1] == 102 and again[9] == 3
    assert read_cache(spark, other, tokenizer).count() == 6


def test_an_empty_table(spark, scratch):
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_counts(spark.createDataFrame([], "doc_id int, text string"), tokenizer, scratch).collect() == []


def test_a_text_of_many_copies_and_columns_with_the_same_names(spark, scratch):
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(i, "hot text" if i % 2 else f"own text {i}", "kept") for i in range(6000)]
    docs = spark.createDataFrame(rows, "id int, text string, digest string").repartition(4)
    found = count_tokens(docs, tokenizer, scratch, "id").collect()
    counts = by_library(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), [t for _, t, _ in rows])
    assert sorted((r.id, r.digest, r.n_tokens) for r in found) == [(i, "kept", n) for i, n in enumerate(counts)]
