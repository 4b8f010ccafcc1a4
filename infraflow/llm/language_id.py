"""Language identification with a sparse linear model over character n-grams.

Texts become TF-IDF vectors over hashed character n-grams (one to three
characters, lower case).  Document frequencies come from all training
documents; the multinomial logistic regression is trained on a bounded sample
per language with follow-the-regularised-leader steps, whose L1 part keeps the
weights sparse, and a temperature fitted on rows left out of training turns its
outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import class_sample, fold, table, texts_of, unit_hash

BUCKETS = 1 << 14
CHUNK = 1 << 20
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in the whole text."""
    total = np.zeros(BUCKETS, np.int64)
    text = text.lower()
    for start in range(0, len(text), CHUNK):
        # Two characters of overlap, so that no n-gram is lost between chunks.
        lead = min(start, 2)
        c = np.frombuffer(text[start - lead:start + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = [c[lead:] * np.uint32(2654435761)]
        for n, factor in ((2, 2246822519), (3, 3266489917)):
            first = max(lead - n + 1, 0)
            if len(c) - n + 1 > first:
                h = np.uint32(n) * np.uint32(668265263) + c[first:len(c) - n + 1]
                for i in range(1, n):
                    h = h * np.uint32(factor) + c[first + i:len(c) - n + 1 + i]
                grams.append((h ^ (h >> np.uint32(15))) * np.uint32(2246822519))
        total += np.bincount(np.concatenate(grams) >> np.uint32(18), minlength=BUCKETS)
    return total


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's buckets and their weights, scaled to length one."""
    counts = ngram_counts(text)
    where = np.flatnonzero(counts)
    x = np.log1p(counts[where]) * idf[where]
    return where, x / max(float(np.sqrt(x @ x)), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        where, x = tfidf(text, self.idf)
        p = _softmax((x @ self.weights[where] + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int, epochs: int = 3,
               alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
               seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights (buckets, classes) and bias of a softmax regression, one example at a time.

    Each coordinate keeps its gradient sum ``z`` and squared sum ``n``; the weight
    is the closed-form minimum under the elastic net, exactly 0 while |z| <= l1.
    """
    z = np.zeros((BUCKETS + 1, n_classes))
    n = np.zeros((BUCKETS + 1, n_classes))

    def weights(at):
        za, na = z[at], n[at]
        return np.where(np.abs(za) <= l1, 0.0, -(za - np.sign(za) * l1) / ((beta + np.sqrt(na)) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at = np.append(rows[i][0], BUCKETS)
            x = np.append(rows[i][1], 1.0)
            w = weights(at)
            p = _softmax(x @ w)
            p[labels[i]] -= 1.0
            g = x[:, None] * p
            n_new = n[at] + g * g
            z[at] += g - (np.sqrt(n_new) - np.sqrt(n[at])) / alpha * w
            n[at] = n_new
    w = weights(slice(None))
    return w[:BUCKETS], w[BUCKETS]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log-loss on rows kept out of training."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 10, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many documents each n-gram bucket occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in texts_of(batch, 0):
                df += ngram_counts(text) > 0
                n += 1
        where = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(where, -1)), pa.array(np.append(df[where], n))],
                                         names=["bucket", "n"])

    sums = (docs.select(F.col(text_col)).mapInArrow(count, "bucket long, n long").groupBy("bucket")
            .agg(F.sum("n").alias("n")).toPandas())
    df = np.zeros(BUCKETS + 1, np.int64)
    df[sums["bucket"].to_numpy(dtype=np.int64)] = sums["n"].to_numpy(dtype=np.int64)
    return df[:BUCKETS], int(df[BUCKETS])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = 600) -> LanguageModel:
    """Learn from the labelled documents given.

    ``rows_per_language`` bounds the rows the regression is fitted on, not those
    that the document frequencies count.  Rows without text or label are left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    df, n_docs = document_frequencies(docs, "text")
    idf = np.log((1 + n_docs) / (1 + df)) + 1.0

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [tfidf(t, idf) for t in texts_of(batch, 0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1].astype(np.float32) for r in rows], pa.list_(pa.float32()))],
                names=["lang", "part", "buckets", "weights"])

    sample = class_sample(docs, "lang", F.struct("id", "lang"), rows_per_language)
    sample = sample.select("text", "lang", unit_hash(F.col("id"), F.lit("part")).alias("part"))
    got = sample.mapInArrow(vectors, "lang string, part double, buckets array<int>, weights array<float>").toPandas()
    got = got.sort_values(["part", "lang"], kind="stable")
    languages = sorted(set(got["lang"]))
    labels = np.array([languages.index(x) for x in got["lang"]], np.int64)
    rows = [(np.asarray(b, np.int64), np.asarray(w, np.float64)) for b, w in zip(got["buckets"], got["weights"])]
    cut = len(rows) if len(rows) < 20 else len(rows) * 4 // 5
    w, bias = train_ftrl(rows[:cut], labels[:cut], max(len(languages), 1))
    logits = np.array([x @ w[at] + bias for at, x in rows[cut:]]).reshape(-1, max(len(languages), 1))
    return LanguageModel(languages, idf, w, bias, fit_temperature(logits, labels[cut:]))


def language_of(text: Column, model: LanguageModel) -> Column:
    """The text's language and its probability, as a struct of ``lang_pred`` and ``score``.

    Texts that are null, empty or hold no letter get ``und`` and score 0; so do all
    texts if the model has seen no labelled row.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], names=["lang_pred", "score"])

    return predict(text)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), train(docs.where(~held_out))).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")
