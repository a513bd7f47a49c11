"""Identify the language of documents with a recurrent network over bytes.

The network labels every byte of a text, reading windows of ``WINDOW`` bytes in
both directions, and a document's probabilities are the mean over all its bytes.
It is trained on the driver from the whole texts of a bounded sample, ``per_label``
documents of each language; every fifth document is held out.
Languages, sources and ids are never inputs of a prediction.

A null text, or one without a letter, is undetermined, ``und``, with score 0, and so
is every text when no document has a language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import add_columns, read_corpus, texts, written
from reelhouse.llm.gru import ByteTagger
from reelhouse.llm.labelled import held_out, training_sample

WINDOW = 64
PER_LABEL = 800
STEPS = 150
GROUP = 1024


def cut_windows(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as windows, the last of each filled up with zeros, and the number of windows of each text."""
    counts = np.array([-(-len(value) // WINDOW) for value in values], np.int64)
    filled = b"".join(value.ljust(count * WINDOW, b"\0") for value, count in zip(values, counts.tolist()))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), counts


def text_probabilities(tagger: ByteTagger, values: list[bytes]) -> np.ndarray:
    """The mean over its bytes of each text's label probabilities; zeros for an empty text."""
    windows, counts = cut_windows(values)
    totals = np.zeros((len(windows), len(tagger.p["bias"])))
    for i in range(0, len(windows), GROUP):
        part = np.ascontiguousarray(windows[i : i + GROUP].T)
        totals[i : i + GROUP] = tagger.label_totals(part)
    sums = np.zeros((len(values), totals.shape[1]))
    np.add.at(sums, np.repeat(np.arange(len(values)), counts), totals)
    return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)


def fit_languages(docs: DataFrame, per_label: int = PER_LABEL, steps: int = STEPS) -> tuple[list[str], ByteTagger]:
    """The languages of the training documents and a network that tells them apart."""
    labelled = docs.select("doc_id", F.col("lang").alias("label"), "text").where(F.length("text") > 0)
    sample = written(training_sample(labelled, per_label), "training-sample")
    rows = sample.orderBy("doc_id", "label", "text").collect()
    languages = sorted({row.label for row in rows})
    tagger = ByteTagger(len(languages))
    if rows:
        windows, counts = cut_windows([row.text.lower().encode() for row in rows])
        tagger.train(windows, counts, np.array([languages.index(row.label) for row in rows]), steps)
    return languages, tagger


def with_language(docs: DataFrame, languages: list[str], tagger: ByteTagger, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, which replace columns of these names."""
    shared = docs.sparkSession.sparkContext.broadcast((languages, tagger))

    def start():
        known, network = shared.value

        def compute(batch) -> list:
            values = [value.decode().lower() for value in texts(batch, text)]
            if not known:
                return [["und"] * len(values), [0.0] * len(values)]
            found = text_probabilities(network, [value.encode() for value in values])
            lettered = [any(map(str.isalpha, value)) for value in values]
            best = found.argmax(1)
            return [
                [known[i] if letters else "und" for i, letters in zip(best, lettered)],
                np.where(lettered, np.minimum(found.max(1), 1.0), 0.0),
            ]

        return compute

    return add_columns(docs, text, "lang_pred string, score double", start)


def predict_languages(docs: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every document."""
    predicted = with_language(docs.select("doc_id", "text"), *fit_languages(docs, per_label))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def predict_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network trained on the documents that have one."""
    return predict_languages(read_corpus(spark, folder, "documents"))
