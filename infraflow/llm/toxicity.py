"""Toxicity of whole documents from a bidirectional recurrent network over windows of words.

Each word enters as a vector of its own plus the mean vector of the character
groups in it, so unseen words with known parts are understood.  Two gated recurrent
layers read a window in both directions, attention weighs their states, and a
document is as toxic as its most toxic window.  Documents are labelled as a whole,
so training picks the window that counts in each document by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import class_sample, fold, table, texts_of, unit_hash
from infraflow.llm.gru import Adam, gru_backward, gru_forward, sigmoid

WINDOW, STRIDE = 32, 16
UNITS, INPUTS = 12, 12
WORD_SLOTS, CHAR_SLOTS = 1 << 14, 1 << 15
CACHED_WORDS = 400_000
LONGEST_WORD, PART_OVERLAP = 64, 16
THRESHOLD = 0.3


def plain(word: str) -> str:
    """The word without signs around it."""
    return word.strip("!#$%&*.,;:|?\"'()[]{}<>-_") or word


def words_of(text: str) -> list[str]:
    """Lower-case words; long ones, such as text written without blanks, in overlapping parts that cover them."""
    words = text.lower().split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [w[lo:lo + LONGEST_WORD] for w in words
            for lo in range(0, max(len(w) - PART_OVERLAP, 1), LONGEST_WORD - PART_OVERLAP)]


def word_slots(words: list[str]) -> np.ndarray:
    """Each word's place among the word vectors."""
    return np.array([zlib.crc32(plain(w).encode("utf-8", "surrogatepass")) % WORD_SLOTS for w in words], np.int64)


def char_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed groups of three to five characters of all words, and where each word's groups start."""
    words = [plain(w) for w in words]
    data = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(w) + 2 for w in words])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    slots, owners = [np.full(len(words), CHAR_SLOTS - 1)], [np.arange(len(words))]
    for n in (3, 4, 5):
        at = np.flatnonzero(np.arange(len(data)) + n <= ends[owner])
        h = np.full(len(at), n, np.uint32)
        for i in range(n):
            h = (h ^ data[at + i]) * np.uint32(16777619)
            h ^= h >> np.uint32(15)
        slots.append(h % (CHAR_SLOTS - 1))
        owners.append(owner[at])
    slots, owners = np.concatenate(slots), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return slots[order].astype(np.int64), np.searchsorted(owners[order], np.arange(len(words)))


class Vocabulary(dict):
    """Numbers words as they come."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return len(self) - 1

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def windows(n_words: int) -> np.ndarray:
    """First words of the overlapping windows that cover a text."""
    return np.arange(0, max(n_words - WINDOW + STRIDE, 1), STRIDE)


def cut(numbers: np.ndarray) -> np.ndarray:
    """(windows, WINDOW) word numbers, -1 after the end."""
    starts = windows(len(numbers))
    padded = np.append(numbers, np.full(starts[-1] + WINDOW - len(numbers), -1, np.int32)) if (
        starts[-1] + WINDOW > len(numbers)) else numbers
    return padded[starts[:, None] + np.arange(WINDOW)]


@dataclass
class ToxicityModel:
    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    def inputs(self, words: list[str]) -> np.ndarray:
        """Input vectors of distinct words."""
        slots, starts = char_slots(words)
        sizes = np.diff(np.append(starts, len(slots)))
        chars = np.add.reduceat(self.weights["chars"][slots], starts, axis=0) / np.sqrt(sizes)[:, None]
        return (self.weights["words"][word_slots(words)] + chars).astype(np.float32)

    def logits(self, x: np.ndarray, mask: np.ndarray, tape: dict | None = None) -> np.ndarray:
        """One number per window, for inputs (WINDOW, rows, INPUTS) and mask (WINDOW, rows)."""
        w = self.weights
        start = np.zeros((x.shape[1], UNITS), np.float32)
        tapes = ([], []) if tape is not None else (None, None)
        ahead = gru_forward(x @ w["in_ahead"] + w["bias_ahead"], start, w["recur_ahead"], None, tapes[0])
        back = gru_forward((x @ w["in_back"] + w["bias_back"])[::-1], start, w["recur_back"], None, tapes[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        weight = np.exp(np.clip(states @ w["attend"], -20, 20)) * mask
        weight /= weight.sum(axis=0) + 1e-9
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if tape is not None:
            tape.update(x=x, states=states, weight=weight, pooled=pooled, tapes=tapes)
        return pooled @ w["out"] + w["bias_out"][0]

    def gradients(self, d: np.ndarray, tape: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the layers' weights and of the inputs, for those of the logits."""
        w, x, states, weight = self.weights, tape["x"], tape["states"], tape["weight"]
        g = {"out": tape["pooled"].T @ d, "bias_out": np.array([d.sum()], np.float32)}
        d_pooled = d[:, None] * w["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
        d_x = np.zeros_like(x)
        for name, part, own in (("ahead", d_states[:, :, :UNITS], 0), ("back", d_states[::-1, :, UNITS:], 1)):
            d_gates, g[f"recur_{name}"] = gru_backward(part, w[f"recur_{name}"], tape["tapes"][own])
            d_gates = d_gates if own == 0 else d_gates[::-1]
            g[f"in_{name}"] = np.einsum("tbi,tbg->ig", x, d_gates)
            g[f"bias_{name}"] = d_gates.sum(axis=(0, 1))
            d_x += d_gates @ w[f"in_{name}"].T
        return g, d_x

    def window_logits(self, numbers: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Logits of windows of word numbers, in blocks of bounded size."""
        out = np.empty(len(numbers), np.float32)
        for lo in range(0, len(numbers), 2048):
            own = numbers[lo:lo + 2048].T
            out[lo:lo + 2048] = self.logits(vectors[own], (own >= 0).astype(np.float32))
        return out

    def probability(self, logit: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(logit, np.float64) + self.shift)


def new_model(seed: int = 5) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    shapes = {"words": (WORD_SLOTS, INPUTS), "chars": (CHAR_SLOTS, INPUTS), "attend": (2 * UNITS,), "out": (2 * UNITS,),
              "bias_out": (1,)}
    for side in ("ahead", "back"):
        shapes |= {f"in_{side}": (INPUTS, 3 * UNITS), f"recur_{side}": (UNITS, 3 * UNITS), f"bias_{side}": (3 * UNITS,)}
    scale = {"words": 0.05, "chars": 0.05}
    return ToxicityModel({k: rng.normal(0, 0 if "bias" in k else scale.get(k, 0.3), s).astype(np.float32)
                          for k, s in shapes.items()})


def summed(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``values`` added up by their place ``at``."""
    return np.stack([np.bincount(at, column, size) for column in values.T], axis=1).astype(np.float32)


def fit(texts: list[str], labels: np.ndarray, picks: int = 12_000, batch: int = 64, seed: int = 5) -> ToxicityModel:
    """Train on labelled texts: each round takes every text's most toxic window so far, then learns from those.

    The first round takes the windows with the words that toxic texts have more often than others.
    There are five to thirty rounds, more the fewer texts there are, for about ``picks`` windows in all.
    """
    model = new_model(seed)
    vocabulary = Vocabulary()
    cuts = [cut(vocabulary.numbers(words_of(t))) for t in texts]
    if not len(set(labels.tolist())) > 1:
        model.weights["out"][:] = 0
        model.shift = 5.0 if len(labels) and labels[0] else -5.0
        return model
    words = list(vocabulary)
    slots, starts = char_slots(words)
    sizes = np.diff(np.append(starts, len(slots)))
    own = word_slots(words)
    doc = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
    rows = np.concatenate(cuts)
    _start_from_counts(model, [np.unique(c[c >= 0]) for c in cuts], labels, own, slots, starts, sizes)
    w = model.weights
    adam = Adam(w, 0.01)
    rng = np.random.default_rng(seed)
    for turn in range(int(np.clip(picks / len(texts), 5, 30))):
        vectors = np.append(model.inputs(words), np.zeros((1, INPUTS), np.float32), axis=0)
        # An untrained network cannot tell which window of a long text counts, but the words' first input can.
        logits = model.window_logits(rows, vectors) if turn else vectors[:, 0][rows].max(axis=1)
        order = np.lexsort((-logits, doc))
        best = order[np.append(True, np.diff(doc[order]) > 0)]
        other = rng.permutation(np.flatnonzero(labels[doc] == 0))[:len(best) // 2]
        picked = rng.permutation(np.append(best, other))
        for lo in range(0, len(picked), batch):
            at = picked[lo:lo + batch]
            numbers = rows[at].T
            distinct, where = np.unique(numbers, return_inverse=True)
            where = where.reshape(numbers.shape)
            real = distinct >= 0
            vectors = np.zeros((len(distinct), INPUTS), np.float32)
            spans = [slots[starts[i]:starts[i] + sizes[i]] for i in distinct[real]]
            flat, lengths = np.concatenate([*spans, np.empty(0, np.int64)]), sizes[distinct[real]]
            if len(flat):
                part = np.cumsum(lengths) - lengths
                vectors[real] = w["words"][own[distinct[real]]] + (
                    np.add.reduceat(w["chars"][flat], part, axis=0) / np.sqrt(lengths)[:, None])
            tape: dict = {}
            p = sigmoid(model.logits(vectors[where], (numbers >= 0).astype(np.float32), tape))
            g, d_x = model.gradients(((p - labels[doc[at]]) / len(at)).astype(np.float32), tape)
            adam.step(g)
            d_vectors = summed(where.ravel(), d_x.reshape(-1, INPUTS), len(distinct))
            # Input vectors take plain steps: most of them are absent from a batch.
            w["words"] -= summed(own[distinct[real]], d_vectors[real], WORD_SLOTS)
            w["chars"] -= summed(flat, np.repeat(d_vectors[real] / np.sqrt(lengths)[:, None], lengths, axis=0), CHAR_SLOTS)
    return model


def _start_from_counts(model: ToxicityModel, present: list[np.ndarray], labels: np.ndarray, own: np.ndarray,
                       slots: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
    """Set the first input of words and character groups by how much more often toxic texts have them."""
    for name, size in (("words", WORD_SLOTS), ("chars", CHAR_SLOTS)):
        seen = np.zeros((2, size))
        for numbers, label in zip(present, labels):
            at = own[numbers] if name == "words" else np.concatenate(
                [slots[starts[i]:starts[i] + sizes[i]] for i in numbers] + [np.empty(0, np.int64)])
            seen[int(label), np.unique(at)] += 1
        share = (seen + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
        evidence = np.log(share[1] / share[0]) * np.minimum(seen.sum(axis=0) / 4, 1)
        model.weights[name][:, 0] = np.clip(evidence, -1, 4) * 0.5


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn documents' logits into probabilities, by Newton steps with a light pull to 1 and 0."""
    theta = np.array([1.0, 0.0])
    x = np.stack([logits, np.ones(len(logits))], axis=1).astype(np.float64)
    for _ in range(30):
        p = sigmoid(x @ theta)
        gradient = x.T @ (p - labels) + 0.1 * (theta - [1, 0])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return max(float(theta[0]), 0.05), float(theta[1])


class Scorer:
    """Scores texts with a model, keeping the input vectors of the words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.vocabulary = Vocabulary()
        self.vectors = np.zeros((0, INPUTS), np.float32)

    def logits(self, texts: list[str]) -> np.ndarray:
        if len(self.vocabulary) > CACHED_WORDS:
            self._forget()
        cuts = [cut(self.vocabulary.numbers(words_of(t))) for t in texts]
        new = list(self.vocabulary)[len(self.vectors):]
        for lo in range(0, len(new), 50_000):
            self.vectors = np.append(self.vectors, self.model.inputs(new[lo:lo + 50_000]), axis=0)
        out = self.model.window_logits(np.concatenate(cuts), np.append(self.vectors, np.zeros((1, INPUTS), np.float32), axis=0))
        return np.maximum.reduceat(out, np.cumsum([0, *map(len, cuts[:-1])]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          rows_per_class: int = 1500, usual_text: int = 6_000) -> ToxicityModel:
    """Fit on whole texts of about ``rows_per_class`` toxic and as many other documents.

    The longer a text of more than ``usual_text`` characters is, the more seldom it is drawn, so the
    sample holds about ``rows_per_class * usual_text`` characters a class at most, whatever the lengths.
    The two bounds hold for training alone; rows without id, text or label are left out.
    A fifth of the rows is kept back to turn logits into probabilities.
    """
    known = labels.select(F.col(id_col).alias("known"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # Lengths meet all labels; texts only the drawn ids, about twice ``rows_per_class`` of them.
    sizes = rows.select("id", F.length("text").alias("size")).join(known.dropDuplicates(["known"]), F.col("id") == F.col("known"))
    sample = class_sample(sizes, "label", F.col("id"), rows_per_class,
                          F.lit(float(usual_text)) / F.greatest("size", F.lit(usual_text)))
    drawn = F.broadcast(sample.select("known", "label").distinct())
    got = rows.join(drawn, F.col("id") == F.col("known")).select(
        "text", "label", unit_hash(F.col("id"), F.lit("part")).alias("part")).toPandas()
    got = got.sort_values(["part", "text"], kind="stable")
    texts, y = got["text"].tolist(), got["label"].to_numpy(np.int64)
    back = len(y) // 5 if len(y) >= 50 else 0
    model = fit(texts[back:], y[back:])
    if back and len(set(y[:back].tolist())) > 1:
        model.slope, model.shift = calibrate(Scorer(model).logits(texts[:back]), y[:back])
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability that the text is toxic; null and empty texts are scored as an empty window."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            parts = [scorer.model.probability(scorer.logits(texts[lo:lo + 256])) for lo in range(0, len(texts), 256)]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = train(docs.where(~held_out), table(spark, data_dir, "labels"))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
