"""Quality scores and language predictions on held-out made-up documents."""

from __future__ import annotations

import random
import zlib

import numpy as np

from reelhouse.llm.gru import ByteTagger
from reelhouse.llm.language_id import fit_languages, predict_languages, with_language
from reelhouse.llm.labelled import training_sample
from reelhouse.llm.quality_classifier import quality_scores


def prose(rng: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(3, size=4, seed=1)
    tagger.p = {name: value.astype(np.float64) for name, value in tagger.p.items()}
    windows, labels = rng.integers(97, 105, (7, 5)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    _, grads = tagger.gradients(windows, labels)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        tagger.p[name][at] += 1e-4
        above, _ = tagger.gradients(windows, labels)
        tagger.p[name][at] -= 2e-4
        below, _ = tagger.gradients(windows, labels)
        tagger.p[name][at] += 1e-4
        assert np.isclose((above - below) / 2e-4, grad[at], rtol=1e-2)


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, ("aeioth", "ouüßkz")[i % 2], rng.randint(5, 60)), ("xx", "yy")[i % 2]) for i in range(300)]
    rows += [(1000, None, "xx"), (1001, "12 34 !", "yy"), (1002, "", None), (1003, "the oath " * 20_000, None), (None, "heat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in predict_languages(docs).collect()}
    assert len(found) == len(rows)
    tests = [(found[i], lang) for i, _, lang in rows[:300] if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(row.held_out for row, _ in tests)
    assert np.mean([row.lang_pred == lang for row, lang in tests]) > 0.9
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xx"]
    unknown = docs.withColumn("lang", docs.lang.substr(9, 1)).where("lang IS NULL")
    assert {row.lang_pred for row in predict_languages(unknown).collect()} == {"und"}


def test_quality(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, "aeiothsnr", 80) if i % 3 else " | ".join(prose(rng, "aeiothsnr", 80).split()), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9001, None), (9002, ""), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5, None), (None, 1)], "doc_id long, quality int")
    found = {row.doc_id: row for row in quality_scores(docs, labels).collect()}
    tests = [(found[i], q) for i, _, q in rows if found[i].held_out]
    assert len(tests) > 80 and np.mean([row.predicted == q for row, q in tests]) > 0.95
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in found.values())
    assert {row.score for row in quality_scores(docs.limit(5), labels.limit(0)).collect()} == {0.5}


def test_quality_is_learnt_from_whole_texts(spark):
    """Made-up texts that differ only behind 12,000 characters alike in all of them."""
    rng = random.Random(3)
    start = prose(rng, "aeiothsnr", 2200)
    assert len(start) > 12_000
    ends = ["".join(rng.choices("bcdfgjk", k=40)) for _ in range(20)], ["".join(rng.choices("lmpquvw", k=40)) for _ in range(20)]
    rows = [(i, f"{start} {' '.join(rng.choices(ends[i % 2], k=60))}", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = {row.doc_id: row for row in quality_scores(docs.select("doc_id", "text"), docs).collect()}
    assert np.mean([found[i].predicted == q for i, _, q in rows if found[i].held_out]) > 0.95


def test_training_sample(spark):
    rows = [(i, "common") for i in range(4000)] + [(i, "rare") for i in range(5000, 5020)] + [(6001, None), (None, "rare")]
    rows += [(7001, "repeated")] * 3000
    labelled = spark.createDataFrame(rows, "doc_id long, label string").repartition(7)
    found = [tuple(row) for row in training_sample(labelled, 50).collect()]
    assert set(found) <= set(rows) and not any(zlib.crc32(str(i).encode()) % 5 == 0 for i, _ in found)
    taken = {label: sum(1 for _, other in found if other == label) for label in ("common", "rare", "repeated")}
    rare = sum(zlib.crc32(str(i).encode()) % 5 > 0 for i in range(5000, 5020))
    assert taken["common"] == 50 and taken["rare"] == rare and taken["repeated"] <= 50
    assert sorted(found) == sorted(tuple(row) for row in training_sample(labelled.coalesce(1), 50).collect())


def test_language_comes_from_the_row_of_its_text(spark):
    """Made-up rows that repeat one id under two languages and without one."""
    rows = [(1, "aaaa", "xx"), (1, "zzzz", None), (1, "bbbb", "yy")] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = with_language(docs, *fit_languages(docs)).where("lang IS NOT NULL").collect()
    assert len(found) == 60 and all(row.lang_pred == row.lang for row in found)
