"""Quality measures against plain Python, and the cascade's independence of its order."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.quality_rules import further_rules, keep_good_documents, measures, passes, quality_measures, word_list


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    words = ["alpha", "bêta", "c|d", "#", "x$", "eps!", " nbsp", "longerword", "of"]
    texts: list[str | None] = [None, "", " \t\r\n", "one", "a b c a b c", "a a a a", "a b\x0bc\x0cd", "x\n\nx\nx \n x", "!" * 30]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    texts += ["\n".join(rng.choices(["one two", "three", "", "  ", "four five six"], k=rng.randint(1, 30))) for _ in range(30)]
    texts += [" ".join(f"word{rng.randrange(10**6)}" for _ in range(n)) for n in (49, 50, 51, 3000)]
    return texts


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_python(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row.doc_id: tuple(row)[1:] for row in quality_measures(docs).collect()}
    for i, text in enumerate(texts):
        assert rows[i][:6] == plain_measures(text), text
        assert not (rows[i][5] and rows[i][6])


def test_kept_is_the_verdict_of_all_rules(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string").repartition(4)
    kept = {row.doc_id for row in quality_measures(docs, sample_rows=20).collect() if row.kept}
    assert kept == {row.doc_id for row in keep_good_documents(docs, sample_rows=20).collect()} and kept


@pytest.mark.parametrize("seed", range(3))
def test_order_of_rules_changes_nothing(spark, seed):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    split = docs.withColumn("words", word_list(F.col("text")))
    rules = further_rules(measures(F.col("text"), F.col("words")))
    expected = {r.doc_id for r in split.where(passes(rules)).collect()}
    random.Random(seed).shuffle(rules)
    assert {r.doc_id for r in split.where(passes(rules)).collect()} == expected


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(4)
    prose = ". ".join(" ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(9)) for _ in range(12))
    junk = [" | ".join(prose.split()), prose.replace(" ", "!! "), "\n".join([prose[:200]] * 9), prose[:80], None]
    docs = spark.createDataFrame([(0, prose, 5)] + [(i, t, 5) for i, t in enumerate(junk, 1)], "doc_id long, text string, words int")
    assert [tuple(r) for r in keep_good_documents(docs).collect()] == [(0, prose, 5)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_measures(docs).collect() == [] and keep_good_documents(docs).collect() == []
