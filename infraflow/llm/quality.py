"""Text quality by compression.

A zstandard dictionary made from good texts shortens good text more than one made
from bad texts does, and the other way round.  The difference of the two compressed
sizes per byte of text, calibrated on labelled texts that neither dictionary has
seen, is the score.  Text that repeats itself shrinks to little with either one, which
leaves no difference, so the calibration also weighs how far the text shrinks at all.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import class_sample, fold, table, unit_hash, written

#: Texts are compressed in pieces of this many bytes, so that the dictionary counts to the end of a long text.
PIECE = 2048
LEVEL = 3
#: From this score on a document is predicted to be good.
THRESHOLD = 0.3


class QualityModel(NamedTuple):
    """The dictionaries' content, and weights that turn a text's two measures and 1 into log-odds."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


def pieces(text: bytes) -> list[bytes]:
    return [text[at:at + PIECE] for at in range(0, len(text), PIECE)]


def dictionary(samples: list[bytes], size: int) -> bytes:
    """The content of a dictionary for texts like ``samples``; the samples themselves if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


class Comparison:
    """Compresses texts with both dictionaries of a model."""

    def __init__(self, model: QualityModel):
        plain = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
        self.compressors = []
        for content in (model.good, model.bad):
            learned = zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None
            if learned:
                learned.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=learned, **plain))

    def measures(self, text: bytes) -> tuple[float, float]:
        """Bytes that the good dictionary saves over the bad one, per byte of text, and the logarithm of the
        compressed part of the text, at most 0; both are 0 for an empty text."""
        good, bad = (sum(len(c.compress(p)) for p in pieces(text)) for c in self.compressors)
        return (bad - good) / max(len(text), 1), min(math.log((good + bad) / 2 / len(text)), 0.0) if text else 0.0


def measures(text: Column, model: QualityModel) -> Column:
    """``Comparison.measures`` of every text as an array; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        comparison = Comparison(shared.value)
        for batch in batches:
            yield pa.array([comparison.measures((t.as_py() or "").encode()) for t in batch], pa.list_(pa.float64()))

    return compare(text)


def piece_sample(rows: DataFrame, per_class: int) -> dict[int, list[bytes]]:
    """About ``per_class`` pieces of the texts of each label, from anywhere in the texts; rows are (text, label)."""
    counts = dict(rows.groupBy("label").agg(F.sum(F.ceil(F.octet_length("text") / PIECE))).collect())
    share = {label: per_class / max(n or 0, 1) for label, n in counts.items()}

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [(label.as_py(), p) for text, label in zip(*batch.columns) for p in pieces(text.as_py().encode())
                     if zlib.crc32(p) < share[label.as_py()] * 2 ** 32]
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in drawn], pa.int32()), pa.array([d[1] for d in drawn], pa.binary())],
                                             names=["label", "piece"])

    out: dict[int, list[bytes]] = {0: [], 1: []}
    for label, piece in sorted(rows.mapInArrow(draw, "label int, piece binary").distinct().collect()):
        out[label].append(bytes(piece))
    return out


def calibrate(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression on the columns of ``x`` and a constant, by Newton steps with a light pull to zero."""
    scale = np.append(np.abs(x).mean(axis=0) if len(x) else np.zeros(x.shape[1]), 1.0)
    scale[scale == 0] = 1.0
    inputs, theta = np.column_stack([x, np.ones(len(x))]) / scale, np.zeros(len(scale))
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(inputs @ theta, -30, 30)))
        gradient = inputs.T @ (weights * (p - labels)) + 0.1 * theta
        hessian = (inputs * (weights * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(theta))
        theta = theta - np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return tuple(map(float, theta / scale))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          rows_per_class: int = 8000, pieces_per_class: int = 4000, dictionary_bytes: int = 32_768) -> QualityModel:
    """Learn from up to about ``rows_per_class`` whole texts of each label, 0 or 1; rows without id, text or such a label are left out.

    The dictionaries come from about ``pieces_per_class`` pieces of each label, taken from
    anywhere in half of these texts.  The other half sets the calibration, weighted to the
    labels' true shares.  Only one label, or none, leaves a constant score.
    """
    known = labels.select(F.col(id_col).alias("known"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    known = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id")).join(
        known.groupBy("known").agg(F.min("label").alias("label")), F.col("id") == F.col("known"))
    counts = dict(known.groupBy("label").count().collect())
    # The sample is bounded, so its ids can go to where the texts are.
    sample = class_sample(known, "label", F.col("id"), rows_per_class).select("known", "label").distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = written(rows.join(F.broadcast(sample), F.col("id") == F.col("known")).select("id", "text", "label"), "labelled-texts")
    first = unit_hash(F.col("id"), F.lit("dictionary")) < 0.5
    drawn = piece_sample(rows.where(first).select("text", "label"), pieces_per_class)
    model = QualityModel(*(dictionary(drawn[label], dictionary_bytes) for label in (1, 0)))
    got = rows.where(~first).select(measures(F.col("text"), model), "label").collect()
    got = np.array([(*m, label) for m, label in got]).reshape(-1, 3)
    got = got[np.lexsort(got.T)]
    label = got[:, 2].astype(int)
    share = np.array([counts.get(0, 0), counts.get(1, 0)]) / np.maximum(np.bincount(label, minlength=2), 1)
    return model._replace(weights=calibrate(got[:, :2], label, share[label] / max(share.max(), 1)))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Probability that the text is good; null and empty texts get what the calibration says without any measure."""
    difference, shrinking, constant = model.weights
    found = measures(text, model)
    return F.transform(F.array(found), lambda m: 1 / (1 + F.exp(-(m[0] * difference + m[1] * shrinking + constant))))[0]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them.

    One row per row of the table, repeated rows and null ids included; a null id is not held out.
    """
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = train(docs.where(~held_out), table(spark, data_dir, "labels"))
    found = docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
