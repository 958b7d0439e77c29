"""Text quality from compression: which of two dictionaries shortens a text more.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad. A text is compressed with each, in small chunks so that the
dictionary keeps mattering beyond the first lines. The difference of the two
sizes, divided by the length, is turned into a probability by a logistic curve
fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import held_out, read_table, sample_texts

SAMPLE_PER_CLASS = 2000
SAMPLE_MAX_BYTES = 32_768
CHUNK_BYTES = 512
DICTIONARY_BYTES = 110_000
LEVEL = 3
KEEP_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve ``1 / (1 + exp(-(slope * difference + offset)))``."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    """The compressors of a model, made once per task."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.compressors = [_compressor(d) for d in (model.good, model.bad)] if model.good and model.bad else []

    def difference(self, text: str | None) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of text."""
        data = (text or "").encode("utf-8", "replace")
        if not data or not self.compressors:
            return 0.0
        chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
        good, bad = (sum(len(c.compress(x)) for x in chunks) for c in self.compressors)
        return (bad - good) / len(data)

    def score(self, text: str | None) -> float:
        z = self.model.slope * self.difference(text) + self.model.offset
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    ready = zstandard.ZstdCompressionDict(dictionary)
    ready.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=ready, write_checksum=False, write_content_size=False,
                                    write_dict_id=False)


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    data = [t.encode("utf-8", "replace") for t in texts]
    chunks = [d[i:i + CHUNK_BYTES] for d in data for i in range(0, len(d), CHUNK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, chunks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:DICTIONARY_BYTES]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic curve, by Newton's method with a light penalty."""
    spread = float(x.std()) or 1.0
    rows = np.stack([x / spread, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        gradient = rows.T @ (weight * (y - p)) - 0.01 * beta
        curvature = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / spread), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit a model on at most ``per_class`` labelled texts of each quality.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad). Held-out rows
    are not used. Every other text of a class goes into its dictionary, the
    rest fit the curve, weighted so that both classes count by their share of
    all labels. If a class has fewer than two texts, every text gets the share
    of good labels as its score.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    counts = dict(usable.groupBy("quality").count().collect())
    texts = sample_texts(docs, usable, "quality", per_class, SAMPLE_MAX_BYTES)
    good, bad = ([t for t in texts.get(q, []) if t] for q in (1, 0))
    if min(len(good), len(bad)) < 2:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    unfitted = QualityModel(_dictionary(good[::2]), _dictionary(bad[::2]), 1.0, 0.0).scorer()
    x = np.array([unfitted.difference(t) for t in good[1::2] + bad[1::2]])
    y = np.array([1.0] * len(good[1::2]) + [0.0] * len(bad[1::2]))
    total = sum(counts.values())
    weight = np.where(y == 1, counts[1] / total / len(good[1::2]), counts[0] / total / len(bad[1::2])) * len(y)
    slope, offset = _logistic(x, y, weight)
    return QualityModel(unfitted.model.good, unfitted.model.bad, slope, offset)


def score(docs: DataFrame, model: QualityModel, text: str = "text", to: str = "quality_score") -> DataFrame:
    """``docs`` with column ``to``: the probability that the whole text is good.

    NULL counts as an empty text, which gets the score of "no difference".
    A column already named ``to`` is replaced; all other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            yield pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return docs.withColumn(to, probability(F.col(text)))


def keep_good(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``keep_from``; columns unchanged."""
    return score(docs, model, to="_quality").where(F.col("_quality") >= keep_from).drop("_quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, with a model learnt from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"))
    return score(docs, model, to="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
