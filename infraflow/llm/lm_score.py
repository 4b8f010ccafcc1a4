"""Log-likelihood of whole documents under a recurrent language model of the corpus.

A gated recurrent network reads the words and, at each step, gives the chance of the
next word's class and then of the word inside the class.  Frequent words have output
weights of their own inside their class.  All other words fall into classes by their
ending, inside which they are as likely as they are frequent in the whole corpus, so
every word has a probability.  The state runs on from window to window up to a
document's end.

The network starts on a small sample.  Then every task goes on training with all of its
texts, however long, and the tasks' weights are averaged.  The network is mixed with
counts of which word or ending follows which, taken from the same texts.
"""

from __future__ import annotations

import copy
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import fold, sliced, table, unit_hash, written
from infraflow.llm.gru import Adam, gru_backward, gru_forward

HEAD_CLASSES, CLASS_WORDS, TAIL_CLASSES = 32, 32, 64
HEAD = HEAD_CLASSES * CLASS_WORDS
CLASSES = HEAD_CLASSES + TAIL_CLASSES
#: Frequent words and endings, the units whose order is counted.
ENTRIES = HEAD + TAIL_CLASSES
#: Words whose counts every worker knows; longer words are never among them.
KNOWN_WORDS, KNOWN_BYTES = 1 << 16, 64
UNITS, INPUTS, STEPS = 24, 16, 32
#: Words whose classes are scored at once, so that the scores stay in a core's cache.
BLOCK = 1024
#: Learning rate on the executors, after the start on the sample.
LATER_RATE = 0.004
#: Weights are added up as whole numbers of this fraction, once for each so many words learned from.
WEIGHT_UNIT, WEIGHED_WORDS = 1 << 20, 4096
LOG10 = math.log(10)
#: Starts what stands for a document itself among its words; no word holds a blank.
ROW = b" "


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' words between ASCII white space, A-Z in lower case, and the number of the text each is from."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owner = parts.flatten().cast(pa.binary()), pc.list_parent_indices(parts).to_numpy()
    # White space at either end of a text leaves an empty word there.
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), owner[full.to_numpy(zero_copy_only=False)]


def tail_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % TAIL_CLASSES


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 8192):
            found = pc.value_counts(words_of(batch.column(0))[0])
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """The most frequent words: as many whole steps of frequency as hold at most ``limit`` words together.

    There are 64 steps to each factor of e, so the driver sees a short histogram and
    then at most ``limit`` words, however many tasks there are.
    """
    short = counts.where(F.length("word") <= KNOWN_BYTES)
    step = F.floor(F.log("n") * 64)
    total, lowest = 0, None
    for level, n in sorted(map(tuple, short.groupBy(step.alias("step")).count().collect()), reverse=True):
        total += n
        if total > limit:
            break
        lowest = level
    return short.where(step >= lowest) if lowest is not None else short.where(F.lit(False))


def log_softmax_at(scores: np.ndarray, chosen: np.ndarray, gradient: bool) -> np.ndarray:
    """Natural log of the chance of each column's ``chosen`` row, for ``scores`` (choices, columns).

    Works inside ``scores``, which hold the gradient of minus the result afterwards if it is asked for.
    Choices lie along the first axis, so that maxima and sums run over whole rows.
    """
    at = np.arange(scores.shape[1])
    scores -= scores.max(axis=0)
    own = scores[chosen, at]
    np.exp(scores, out=scores)
    sums = scores.sum(axis=0)
    if gradient:
        scores /= sums
        scores[chosen, at] -= 1
    return own - np.log(sums)


def with_ends(codes: np.ndarray, owner: np.ndarray, n_texts: int) -> list[np.ndarray]:
    """The codes of each text, with 0 for its end."""
    ends = np.cumsum(np.bincount(owner, minlength=n_texts))
    return np.split(np.insert(codes, ends, 0), ends[:-1] + np.arange(1, n_texts))


@dataclass
class LanguageModel:
    """Word statistics and network weights; arrays over codes are built from them."""

    words: list[bytes]
    counts: np.ndarray
    tail_totals: np.ndarray
    total: int
    distinct: int
    weights: dict[str, np.ndarray]
    #: log10 of the chance that an entry (column) follows another (row), and the network's share in the mixture.
    follows: np.ndarray | None = None
    network_share: float = 1.0
    known: pa.Array = field(init=False)

    def __post_init__(self):
        self.known = pa.array(self.words, pa.binary())
        size = KNOWN_WORDS + TAIL_CLASSES
        tails = np.zeros(size, np.int64)
        tails[HEAD:len(self.words) + 1] = [tail_class(w) for w in self.words[HEAD - 1:]]
        tails[KNOWN_WORDS:] = np.arange(TAIL_CLASSES)
        at = np.arange(size)
        self.entry = np.where(at < HEAD, at, HEAD + tails)
        self.group = np.where(at < HEAD, at // CLASS_WORDS, HEAD_CLASSES + tails).astype(np.uint8)
        # log10 of each frequent word's count; that of other words is joined to the documents later.
        self.log_count = np.zeros(size)
        self.log_count[:len(self.counts)] = np.log10(self.counts + 0.1)
        self.log_tail = np.where(at < HEAD, 0.0, self.log_count - np.log10(self.tail_totals)[tails])

    def codes_of(self, words: pa.Array) -> np.ndarray:
        """Number of each frequent word (0 is the end of a document); others get one by their ending."""
        found = pc.index_in(words, value_set=self.known)
        codes = pc.fill_null(found, -1).to_numpy() + np.int32(1)
        other = pc.binary_slice(words.filter(found.is_null()), -3).dictionary_encode()
        tails = np.array([KNOWN_WORDS + tail_class(e) for e in other.dictionary.to_pylist()], np.int32)
        codes[codes == 0] = tails[other.indices.to_numpy()]
        return codes

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Codes of each text's words and of its end."""
        words, owner = words_of(texts)
        return with_ends(self.codes_of(words), owner, len(texts))

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_all(pa.array([text], pa.string()))[0]

    def window(self, before: np.ndarray, state: np.ndarray, tape: list | None = None) -> np.ndarray:
        """States after reading ``before`` (steps, rows); the end of a document clears the state."""
        w = self.weights
        gates = np.take(w["entry"] @ w["in"] + w["bias"], self.entry[before], axis=0)
        return gru_forward(gates, state, w["recur"], (before != 0).astype(np.float32), tape)

    def log_probability(self, states: np.ndarray, target: np.ndarray, gradients: dict | None = None) -> np.ndarray:
        """log10 of each target's probability, for states (n, units); without the counts of rare words."""
        w, learning = self.weights, gradients is not None
        # Sorted by class, the frequent words come first and those of one class stand together.
        order = np.argsort(self.group[target], kind="stable")
        own, target = np.take(states, order, axis=0), target[order]
        group = self.group[target]
        likely, d_own = np.empty(len(target), np.float32), np.empty_like(own)
        if learning:
            gradients |= {k: np.zeros_like(w[k]) for k in ("class", "class_bias", "word", "word_bias")}
        for lo in range(0, len(target), BLOCK):
            at = slice(lo, lo + BLOCK)
            scores = w["class"].T @ own[at].T
            scores += w["class_bias"][:, None]
            likely[at] = log_softmax_at(scores, group[at], learning)
            if learning:
                gradients["class"] += (scores @ own[at]).T
                gradients["class_bias"] += scores.sum(axis=1)
                d_own[at] = scores.T @ w["class"].T
        edges = np.searchsorted(group, np.arange(HEAD_CLASSES + 1))
        spans = [(k, slice(edges[k], edges[k + 1])) for k in range(HEAD_CLASSES) if edges[k] < edges[k + 1]]
        scores = np.empty((CLASS_WORDS, edges[-1]), np.float32)
        for k, at in spans:
            np.add(w["word"][k].T @ own[at].T, w["word_bias"][k][:, None], out=scores[:, at])
        likely[:edges[-1]] += log_softmax_at(scores, target[:edges[-1]] % CLASS_WORDS, learning)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if learning:
            for k, at in spans:
                gradients["word"][k] = (scores[:, at] @ own[at]).T
                gradients["word_bias"][k] = scores[:, at].sum(axis=1)
                d_own[at] += scores[:, at].T @ w["word"][k].T
            gradients["states"] = np.take(d_own, back, axis=0)
        return (likely / LOG10 + self.log_tail[target])[back]

    def mixed(self, network: np.ndarray, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The network's log10 probabilities of ``target`` mixed with those by the word before."""
        if self.follows is None:
            return network
        counted = self.follows[self.entry[before], self.entry[target]] + self.log_tail[target]
        a, b = network + math.log10(self.network_share), counted + math.log10(1 - self.network_share)
        high = np.maximum(a, b)
        return high + np.log10(1 + 10 ** (np.minimum(a, b) - high))

    def score(self, documents: list[np.ndarray], lanes: int = 256, steps: int = 64) -> np.ndarray:
        """log10 probability of each encoded document, without the counts of rare words.

        Documents are read side by side in lanes, one after the other in each; every
        one starts from a clear state and keeps its state up to its end.
        """
        sizes = np.array([len(d) for d in documents])
        ends = np.zeros(min(lanes, len(documents)), np.int64)
        queue: list[list[int]] = [[] for _ in ends]
        for i in np.argsort(-sizes, kind="stable"):
            lane = int(ends.argmin())
            queue[lane].append(i)
            ends[lane] += sizes[i]
        order = np.argsort(-ends, kind="stable")
        ends = ends[order]
        result = np.zeros(len(documents))
        rows = [np.concatenate([documents[i] for i in queue[k]]) for k in order]
        owner = [np.repeat(queue[k], sizes[queue[k]]) for k in order]
        state = np.zeros((len(ends), UNITS), np.float32)
        last = np.zeros(len(ends), np.int32)
        for lo in range(0, int(ends[0]), steps):
            busy = int((ends > lo).sum())
            n = min(steps, int(ends[0]) - lo)
            target, doc = np.zeros((n, busy), np.int32), np.full((n, busy), -1)
            for k in range(busy):
                part = rows[k][lo:lo + n]
                target[:len(part), k] = part
                doc[:len(part), k] = owner[k][lo:lo + n]
            before = np.concatenate([last[None, :busy], target[:-1]])
            states = self.window(before, state[:busy])
            state, last = states[-1], target[-1]
            real = doc >= 0
            own = self.mixed(self.log_probability(states[real], target[real]), before[real], target[real])
            result += np.bincount(doc[real], own, len(documents))
        return result


def new_weights(counts: np.ndarray, tails: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Small random weights; output biases start at the words' frequencies."""
    rng = np.random.default_rng(seed)
    head = np.zeros(HEAD)
    head[:min(len(counts), HEAD)] = counts[:HEAD]
    head = (head + 0.1).reshape(HEAD_CLASSES, CLASS_WORDS)
    shapes = {"entry": (HEAD + TAIL_CLASSES, INPUTS), "in": (INPUTS, 3 * UNITS), "recur": (UNITS, 3 * UNITS),
              "class": (UNITS, CLASSES), "word": (HEAD_CLASSES, UNITS, CLASS_WORDS)}
    w = {k: rng.normal(0, 0.2 if k in ("in", "recur", "entry") else 0.02, s).astype(np.float32) for k, s in shapes.items()}
    w["bias"] = np.zeros(3 * UNITS, np.float32)
    w["class_bias"] = np.log(np.append(head.sum(axis=1), tails)).astype(np.float32)
    w["class_bias"] -= w["class_bias"].max()
    w["word_bias"] = np.log(head / head.sum(axis=1, keepdims=True)).astype(np.float32)
    return w


def fit(model: LanguageModel, documents: list[np.ndarray], lanes: int = 64, rounds: int = 2, rate: float = 0.01,
        adam: Adam | None = None) -> None:
    """Truncated backpropagation through windows of ``STEPS`` words; the state runs on between windows.

    The rate falls to a tenth of ``rate``.  An optimiser given as ``adam`` goes on at its own rate.
    """
    stream = np.concatenate([*documents, np.empty(0, np.int32)])
    length = len(stream) // lanes
    if length < 2:
        return
    grid = stream[:length * lanes].reshape(lanes, length).T
    falls, adam = adam is None, adam or Adam(model.weights, rate)
    w = model.weights
    for turn in range(rounds):
        state = np.zeros((lanes, UNITS), np.float32)
        for lo in range(0, length - 1, STEPS):
            before, target = grid[lo:lo + STEPS], grid[lo + 1:lo + STEPS + 1]
            before = before[:len(target)]
            tape: list = []
            states = model.window(before, state, tape)
            state = states[-1]
            g: dict = {}
            model.log_probability(states.reshape(-1, UNITS), target.ravel(), g)
            d_states = g.pop("states").reshape(states.shape)
            d_gates, g["recur"] = gru_backward(d_states, w["recur"], tape, (before != 0).astype(np.float32))
            entries, d_gates = model.entry[before.ravel()], d_gates.reshape(-1, 3 * UNITS)
            by_input = [np.bincount(entries, d, HEAD + TAIL_CLASSES) for d in w["in"] @ d_gates.T]
            g |= {"in": np.take(w["entry"], entries, axis=0).T @ d_gates, "bias": d_gates.sum(axis=0), "entry": np.stack(by_input, axis=1)}
            if falls:
                adam.rate = rate * (1 - (turn + lo / length) / rounds * 0.9)
            adam.step({k: (v / target.size * 10).astype(np.float32) for k, v in g.items()})


class Learner:
    """Goes on training a copy of a model on the texts of one task, in chunks of bounded size."""

    def __init__(self, model: LanguageModel, chunk: int = 500_000):
        self.model, self.chunk = copy.copy(model), chunk
        self.model.weights = {k: v.copy() for k, v in model.weights.items()}
        self.adam = Adam(self.model.weights, LATER_RATE)
        self.held: list[np.ndarray] = []
        self.n_held = self.n_learned = 0

    def add(self, documents: list[np.ndarray]) -> None:
        for document in documents:
            self.held.append(document)
            self.n_held += len(document)
            if self.n_held >= self.chunk:
                self.learn()

    def learn(self) -> None:
        """Learn from what is held; the fewer words, the fewer are read side by side."""
        fit(self.model, self.held, lanes=int(np.clip(self.n_held // (4 * STEPS), 1, 256)), rounds=1, adam=self.adam)
        self.n_learned += self.n_held
        self.held, self.n_held = [], 0


def learn_everywhere(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """What all texts teach: how often each entry follows each other one, and the network's weights.

    Every task goes on from the model's weights with all of its texts; the result is the mean
    over the tasks by the number of words.  Sums are of whole numbers, so their order does not
    matter, and they are made on the executors.  A text starts and ends with entry 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    n_pairs = ENTRIES * ENTRIES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, seen = Learner(shared.value), np.zeros(n_pairs, np.int64)
        for batch in sliced(batches, 2048):
            codes = shared.value.encode_all(batch.column(0))
            learner.add(codes)
            # Each text ends with code 0, which is also what stands before the next one.
            entries = shared.value.entry[np.concatenate([[0], *codes]).astype(np.int32)]
            pairs, n = np.unique(entries[:-1] * ENTRIES + entries[1:], return_counts=True)
            seen[pairs] += n
        learner.learn()
        at = np.flatnonzero(seen)
        weight = -(-learner.n_learned // WEIGHED_WORDS)
        flat = np.concatenate([w.ravel() for w in learner.model.weights.values()]).astype(np.float64)
        sums = np.append(np.rint(flat * WEIGHT_UNIT).astype(np.int64) * weight, weight)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, n_pairs + np.arange(len(sums))).astype(np.int32)),
                                          pa.array(np.append(seen[at], sums))], names=["at", "n"])

    found = docs.select(text_col).mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_pairs + sum(w.size for w in model.weights.values()) + 1)
    out[found.column("at").to_numpy()] = found.column("n").to_numpy()
    weights, at = model.weights, n_pairs
    if out[-1]:
        weights = {}
        for name, w in model.weights.items():
            weights[name] = (out[at:at + w.size] / out[-1] / WEIGHT_UNIT).astype(np.float32).reshape(w.shape)
            at += w.size
    return out[:n_pairs].reshape(ENTRIES, ENTRIES), weights


def mix(model: LanguageModel, followers: np.ndarray, kept_back: list[np.ndarray]) -> None:
    """Add the counts to the model, with the share that suits texts the network has not learned from.

    A pair that was seen seldom leans on how frequent the second entry is.  These texts are
    among those counted, so each pair is taken out of the counts while its own chance is judged.
    """
    alone = followers.sum(axis=0) + 0.1
    alone /= alone.sum()
    total, kinds = followers.sum(axis=1), (followers > 0).sum(axis=1) + 1.0
    model.follows = np.log10((followers + kinds[:, None] * alone) / (total + kinds)[:, None]).astype(np.float32)
    model.network_share = 0.5
    if not kept_back:
        return
    target = np.concatenate(kept_back)
    before = np.append(np.int32(0), target[:-1])
    network = np.concatenate([_network_alone(model, d) for d in kept_back])
    a, b = model.entry[before], model.entry[target]
    counted = (np.maximum(followers[a, b] - 1, 0) + kinds[a] * alone[b]) / (np.maximum(total[a] - 1, 0) + kinds[a])
    odds = 10 ** (network - model.log_tail[target])
    share = 0.5
    for _ in range(30):
        share = float(np.clip((share * odds / (share * odds + (1 - share) * counted)).mean(), 0.01, 0.99))
    model.network_share = share


def _network_alone(model: LanguageModel, codes: np.ndarray) -> np.ndarray:
    states = model.window(np.append(np.int32(0), codes[:-1])[:, None], np.zeros((1, UNITS), np.float32))
    return model.log_probability(states[:, 0], codes)


def train(docs: DataFrame, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_chars: int = 4_000_000,
          piece_chars: int = 50_000) -> LanguageModel:
    """Words, their order and a network, all learned from the whole texts of all ``docs``.

    ``counts`` are the word counts of the same documents.  The network starts on about
    ``sample_chars`` characters, drawn in pieces of at most ``piece_chars``, and then
    learns from every text on the executors.
    """
    n_docs, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()
    top = sorted(frequent_words(counts, KNOWN_WORDS - 1).collect(), key=lambda r: (-r["n"], r["word"]))
    words = [bytes(r["word"]) for r in top]
    own = np.array([n_docs, *(r["n"] for r in top)], np.float64)
    # Both parts of the tail: all words by ending, less the frequent words that have a class of their own.
    ending = F.pmod(F.crc32(F.expr("right_bytes")), F.lit(TAIL_CLASSES))
    by_ending = counts.withColumn("right_bytes", F.expr("substring(word, greatest(length(word) - 2, 1), 3)")).groupBy(
        ending.alias("k")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    tails, distinct, total = np.zeros((TAIL_CLASSES, 2)), 0, n_docs
    for k, n, v in by_ending:
        tails[k] = n, v
        distinct, total = distinct + v, total + n
    for word, n in zip(words[:HEAD - 1], own[1:HEAD]):
        tails[tail_class(word)] -= n, 1
    totals = tails[:, 0] + 0.1 * (tails[:, 1] + 1)
    model = LanguageModel(words, own, totals, int(total), distinct + (n_docs > 0), new_weights(own, totals))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.encode_all(texts), pa.list_(pa.int32()))

    share = sample_chars / max(chars, 1)
    text, last = F.col(text_col), F.floor(F.greatest(F.length(text_col) - 1, F.lit(0)) / piece_chars).cast("int")
    drawn = F.filter(F.sequence(F.lit(0), last), lambda k: unit_hash(F.col(id_col), k, F.lit("language model")) < share)
    pieces = F.transform(drawn, lambda k: F.struct(
        unit_hash(F.col(id_col), k, F.lit("order")).alias("order"), F.substring(text, k * piece_chars + 1, F.lit(piece_chars)).alias("text")))
    part = docs.where(text.isNotNull()).select(F.explode(pieces).alias("piece")).select("piece.*")
    rows = part.select("order", encode("text").alias("codes")).toPandas().sort_values("order", kind="stable")
    sample = [np.asarray(c, np.int32) for c in rows["codes"]]
    back = len(sample) // 20
    fit(model, sample[back:])
    followers, weights = learn_everywhere(docs, model, text_col)
    # The share is judged before the network has seen the texts kept back.
    mix(model, followers, sample[:back])
    model.weights = weights
    return model


def scored_parts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document, a row with what the model knows of it, and one for each different word beyond the frequent ones.

    A document's own row has a ``word`` that starts with a blank and is numbered, so no value of it is frequent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in sliced(batches, 2048):
            n = batch.num_rows
            words, owner = words_of(batch.column(2))
            flat = own.codes_of(words)
            codes = with_ends(flat, owner, n)
            rare = flat >= KNOWN_WORDS
            other = pa.table({"row": owner[rare], "word": words.filter(pa.array(rare))}).group_by(
                ["row", "word"], use_threads=False).aggregate([([], "count_all")])
            at = pa.array(np.append(np.arange(n), other["row"].to_numpy()))
            times = np.append([len(c) for c in codes], other["count_all"].to_numpy())
            keys = pa.concat_arrays([pa.array([ROW + b"%d" % i for i in range(n)], pa.binary()), *other["word"].chunks])
            known = [int((c < KNOWN_WORDS).sum()) if own.total else 0 for c in codes]
            common = [float(own.log_count[c].sum()) for c in codes]
            values = [pa.concat_arrays([pa.array(x, kind), pa.nulls(len(at) - n, kind)]) for x, kind in (
                (known, pa.int64()), (common, pa.float64()), (own.score(codes), pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), keys, pa.array(times, pa.int64()), *values],
                names=["doc_id", "version", "word", "times", "known", "common", "network"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, version long, word binary, times long, known long, common double, network double")


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per input row.

    ``training`` says which rows to learn from.  ``score`` is the model's log10
    probability of the whole text and its end, ``base_score`` that of independent words
    by their smoothed frequency.  Null and empty texts are an end alone.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("version"),
                       F.col(text_col).alias("text"), training.alias("training"))
    learned = docs.where("training")
    counts = written(count_words(learned), "word-counts")
    model = train(learned, counts)
    parts = scored_parts(docs.select("doc_id", "version", "text"), model)
    counts = counts.select(F.col("word").alias("counted"), "n")
    is_word = F.col("network").isNull()
    # Rows that agree in id and text are summed up together and then told apart again.
    copies = F.count("network")
    sums = parts.join(counts, F.col("word") == F.col("counted"), "left").groupBy("doc_id", "version").agg(
        copies.alias("copies"), F.max(F.when(~is_word, F.col("times"))).alias("n_tokens"),
        (F.coalesce(F.sum(F.when(is_word & F.col("n").isNotNull(), F.col("times"))), F.lit(0)) / copies).cast("long").alias("rare_known"),
        (F.coalesce(F.sum(F.when(is_word, F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1))), F.lit(0.0)) / copies).alias("rare"),
        F.max("known").alias("known"), F.max("common").alias("common"), F.max("network").alias("network"))
    scale = math.log10(model.total + 0.1 * (model.distinct + 1))
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select("doc_id", "n_tokens", (F.col("known") + F.col("rare_known")).alias("n_known"),
                       F.lit(model.total).cast("long").alias("train_tokens"),
                       (F.col("common") + F.col("rare") - F.col("n_tokens") * scale).alias("base_score"),
                       (F.col("network") + F.col("rare")).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from nine tenths of them."""
    held_out = fold(F.col("doc_id"), 10) == 0
    return score_documents(table(spark, data_dir, "documents"), ~held_out).withColumn("held_out", held_out)
