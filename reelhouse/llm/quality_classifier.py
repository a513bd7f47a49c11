"""Score documents for quality by how well good and bad examples help to compress them.

One zstandard dictionary is trained on texts labelled good and one on texts
labelled bad.  A text is compressed with each, in pieces, so that a dictionary
helps throughout a long text.  The difference of the two sizes relative to their
sum says which examples the text resembles.  A logistic regression over this
difference, the rate of compression and the length turns it into a probability.

The dictionaries and the regression are fitted on the whole texts of a bounded
sample of labelled documents, ``per_label`` of each label.  Every fifth document is
held out.  Scoring reads every whole text and nothing else.

Null texts are empty.  Without labelled texts every score is one half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import add_columns, read_corpus, texts, written
from reelhouse.llm.labelled import first_of_each_label, held_out, training_sample

PER_LABEL = 3000
DICTIONARY_BYTES = 1 << 16
PIECE_BYTES = 2048
LEVEL = 3
THRESHOLD = 0.3


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of at most ``DICTIONARY_BYTES``; few samples are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES]


class SizeFeatures:
    """Compressed sizes of texts with the good and the bad dictionary, as regression features."""

    def __init__(self, dictionaries: tuple[bytes, bytes]) -> None:
        self.compressors = []
        for data in dictionaries:
            known = zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None
            if known:
                known.precompute_compress(level=LEVEL)
            options = {"dict_data": known} if known else {"level": LEVEL}
            self.compressors.append(zstandard.ZstdCompressor(write_content_size=False, write_dict_id=False, **options))

    def of(self, text: bytes) -> list[float]:
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text) or 1, PIECE_BYTES)]
        good, bad = (sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors)
        return [1.0, 10 * (bad - good) / (bad + good), 3 * good / (len(text) + 1), np.log(len(text) + 1) / 5]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = probability(features, weights)
        curvature = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curvature, features.T @ (labels - p) - ridge * weights)
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> QualityModel:
    """A model of ``labels.quality`` from training documents only.

    Half of the sample builds the dictionaries and the other half calibrates the
    scores.  The calibration weighs each label by its share among all training
    labels, so that scores are probabilities.
    """
    marked = labels.select("doc_id", F.col("quality").alias("label"))
    chosen = written(training_sample(marked, per_label).distinct(), "training-ids")
    found = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id")
    sample = written(first_of_each_label(found, per_label), "training-sample")
    sample = sample.withColumn("half", F.xxhash64("doc_id", F.lit("half")) % 2 == 0)
    rows = sample.where("half").select("label", "text").collect()
    dictionaries = tuple(train_dictionary([r.text.encode() for r in rows if r.label == label]) for label in (1, 0))

    def start():
        features = SizeFeatures(dictionaries)
        return lambda batch: [[features.of(text) for text in texts(batch, "text")]]

    measured = add_columns(sample.where("NOT half"), "text", "features array<double>", start).select("label", "features").collect()
    if not measured:
        return QualityModel(dictionaries, np.zeros(4))
    given = np.array([row.label for row in measured], float)
    counts = {r.label: r["count"] for r in marked.where(~held_out(F.col("doc_id"))).groupBy("label").count().collect()}
    prior = counts.get(1, 0) / max(counts.get(0, 0) + counts.get(1, 0), 1)
    weights = fit_logistic(np.array([row.features for row in measured]), given)
    share = min(max(given.mean(), 1e-3), 1 - 1e-3)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    weights[0] += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return QualityModel(dictionaries, weights)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` plus ``name``, the probability that each whole text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        features, weights = SizeFeatures(shared.value.dictionaries), shared.value.weights
        return lambda batch: [probability(np.array([features.of(value) for value in texts(batch, text)]), weights)]

    return add_columns(docs, text, f"`{name}` double", start)


def quality_scores(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document."""
    scored = with_quality(docs.select("doc_id", "text"), fit_quality(docs, labels, per_label))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model fitted on the table ``labels``."""
    return quality_scores(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
