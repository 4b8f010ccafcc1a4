"""How five text filters act on each other: what each removes in every order of applying them.

One pass of a byte-driven transducer over the UTF-8 text takes all measures that the
filters need.  What is left is a count of documents per set of failed filters, from
which the results of all 120 orders follow without touching the texts again.

Filters, by the letter that stands for them; a document fails
A with under 200 words, B if under half of its words are distinct, C if capitals A-Z
make up over 2 % of its code points, D if it holds one of ``#$%&*|``, and E if a
document with a smaller id has the same text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import table, written

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
MIN_WORDS = 200
#: Texts are read in runs of about this many bytes.
RUN = 1 << 20

# Classes of bytes.  END stands after every text; its byte occurs in no UTF-8 text.
BLANK, CAPITAL, SYMBOL, LEAD, CONTINUED, END = range(6)
END_BYTE = 0xFF
# States between bytes.
GAP, WORD = range(2)
# Actions of a transition, as bits.
POINT, COUNT_CAPITAL, COUNT_SYMBOL, OPEN, CLOSE = (1 << i for i in range(5))


def byte_classes() -> np.ndarray:
    classes = np.full(256, LEAD, np.uint8)
    classes[[0x20, *range(0x09, 0x0E)]] = BLANK
    classes[ord("A"):ord("Z") + 1] = CAPITAL
    classes[list(SYMBOLS)] = SYMBOL
    classes[0x80:0xC0] = CONTINUED
    classes[END_BYTE] = END
    return classes


CLASS_OF = byte_classes()
#: The state after a byte of each class, whatever the state before.
NEXT = np.array([GAP, WORD, WORD, WORD, WORD, GAP], np.uint8)
#: What to do on a byte of each class, by the state before it.
ACTIONS = np.array([
    [POINT, POINT | COUNT_CAPITAL | OPEN, POINT | COUNT_SYMBOL | OPEN, POINT | OPEN, OPEN, 0],
    [POINT | CLOSE, POINT | COUNT_CAPITAL, POINT | COUNT_SYMBOL, POINT, 0, CLOSE],
], np.uint8)


class SpanTable:
    """An open-addressing hash table of byte spans; a hit counts only if all bytes agree."""

    def __init__(self, data: np.ndarray):
        self.data = data
        # Hash of a span: its bytes as the digits of a number to an odd base, modulo 2^64, whatever its position.
        base = np.uint64(0x9E3779B97F4A7C15)
        with np.errstate(over="ignore"):
            self.powers = np.full(len(data) + 1, base)
            self.powers[0] = 1
            self.powers = np.multiply.accumulate(self.powers)
            back = np.full(len(data) + 1, pow(int(base), -1, 1 << 64), np.uint64)
            back[0] = 1
            self.back = np.multiply.accumulate(back)
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + 1) * self.powers[:-1], dtype=np.uint64)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (self.sums[end] - self.sums[start]) * self.back[start]

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the spans of equal, positive lengths from ``a`` and from ``b`` hold the same bytes."""
        first = np.cumsum(length) - length
        within = np.arange(int(length.sum())) - np.repeat(first, length)
        differ = self.data[within + np.repeat(a, length)] != self.data[within + np.repeat(b, length)]
        return ~np.logical_or.reduceat(differ, first) if len(length) else np.zeros(0, bool)

    def first_uses(self, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """For each span whether its owner has it for the first time; spans of different owners never meet."""
        bits = max(int(2 * len(start)).bit_length(), 4)
        slots = np.full(1 << bits, -1)
        new = np.zeros(len(start), bool)
        with np.errstate(over="ignore"):
            mixed = (self.hashes(start, end) + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xFF51AFD7ED558CCD)
        at = (mixed >> np.uint64(64 - bits)).astype(np.int64)
        waiting = np.arange(len(start))
        while len(waiting):
            free = waiting[slots[at[waiting]] < 0]
            # Of several spans that want one free slot the earliest gets it.
            slots[at[free[::-1]]] = free[::-1]
            held = slots[at[waiting]]
            new[waiting[held == waiting]] = True
            length = end[waiting] - start[waiting]
            match = (mixed[held] == mixed[waiting]) & (owner[held] == owner[waiting]) & (end[held] - start[held] == length)
            candidates = np.flatnonzero(match & (held != waiting))
            done = held == waiting
            done[candidates] = self.same(start[held[candidates]], start[waiting[candidates]], length[candidates])
            waiting = waiting[~done]
            at[waiting] = (at[waiting] + 1) & (len(slots) - 1)
        return new


def measures(texts: list[bytes]) -> np.ndarray:
    """(words, distinct words, capitals, code points, symbols) of every UTF-8 text, in one pass over them all."""
    if not texts:
        return np.zeros((0, 5), np.int64)
    data = np.frombuffer(bytes([END_BYTE]).join([*texts, b""]), np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    classes = CLASS_OF[data]
    before = np.empty(len(data), np.uint8)
    before[0], before[1:] = GAP, NEXT[classes[:-1]]
    actions = ACTIONS[before, classes]
    points, capitals, symbols = (np.add.reduceat((actions & bit) > 0, starts, dtype=np.int64)
                                 for bit in (POINT, COUNT_CAPITAL, COUNT_SYMBOL))
    opened, closed = np.flatnonzero(actions & OPEN), np.flatnonzero(actions & CLOSE)
    owner = np.searchsorted(starts, opened, side="right") - 1
    new = SpanTable(data).first_uses(opened, closed, owner)
    words, distinct = np.bincount(owner, minlength=len(texts)), np.bincount(owner[new], minlength=len(texts))
    return np.column_stack([words, distinct, capitals, points, symbols])


def failed_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, part, text) to (id, part, digest, mask): the SHA-256 of the text and a bit for each of A to D that it fails."""
    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // RUN)) + 1 if len(size) else []
        for lo, hi in zip([0, *cuts], [*cuts, len(texts)]):
            run = [t or b"" for t in texts.slice(lo, hi - lo).to_pylist()]
            words, distinct, capitals, points, symbols = measures(run).T
            fails = [words < MIN_WORDS, 100 * distinct < 50 * words, 100 * capitals > 2 * points, symbols > 0]
            mask = sum(f.astype(np.int32) << i for i, f in enumerate(fails))
            digests = pa.array([hashlib.sha256(t).digest() for t in run], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo), digests,
                                              pa.array(mask, pa.int32())], names=["id", "part", "digest", "mask"])


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "source") -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).

    One row per part, order and step.  Null texts count as empty and null parts as ''.
    A document without an id is never the copy of another and has no labels; rows that
    repeat the smallest id of a text all stay.  Labels are 1 if any row of ``labels`` says so.
    An empty table has no parts and gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows = written(rows.mapInArrow(failed_filters, f"id {kind}, part string, digest binary, mask int"), "failed-filters")
    # The first of equal texts is looked up by digest and id, so a text with very many copies is spread over the tasks.
    first = rows.groupBy(F.col("digest").alias("same")).agg(F.min("id").alias("first"))
    marks = labels.groupBy(F.col(id_col).alias("marked")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"))
    rows = (rows.join(first, (F.col("digest") == F.col("same")) & (F.col("id") == F.col("first")), "left")
            .join(marks, F.col("id") == F.col("marked"), "left"))
    copy = F.col("first").isNull() & F.col("id").isNotNull()
    mask = F.col("mask").bitwiseOR(F.when(copy, 1 << FILTERS.index("E")).otherwise(0))
    counts = rows.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    # How many documents of a part pass all filters of a set, for each of the 32 sets.
    sets = range(1 << len(FILTERS))
    passing = counts.groupBy("part").agg(*[
        F.array(*[F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(F.lit(s)) == 0, F.col(c))), F.lit(0)) for s in sets]).alias(c)
        for c in ("n", "good", "toxic")])
    passing = passing.withColumn("removed_in_all", F.array(*[removed_in_all_orders(F.col("n"), i) for i in range(len(FILTERS))]))

    out = passing.withColumn("filter_order", F.explode(F.array(*[F.lit("".join(o)) for o in permutations(FILTERS)])))
    out = out.withColumn("step", F.explode(F.array(*[F.lit(i + 1) for i in range(len(FILTERS))])))
    out = out.withColumn("number", F.instr(F.lit(FILTERS), F.expr("substring(filter_order, step, 1)")) - 1)
    earlier = [F.when(F.instr("filter_order", letter) < F.col("step"), 1 << i).otherwise(0) for i, letter in enumerate(FILTERS)]
    out = out.withColumn("before", sum(earlier[1:], earlier[0])).withColumn("own", F.expr("shiftleft(1, number)"))
    after, everything = F.col("before") + F.col("own"), F.lit(sets[-1])

    def lost(col: str) -> Column:
        return F.get(col, F.col("before")) - F.get(col, after)

    return out.select(
        "part", "filter_order", "step", F.get("n", after).alias("kept"), lost("n").alias("removed"),
        (F.get("n", F.lit(0)) - F.get("n", F.col("own")) - lost("n")).alias("redundant"),
        (F.get("n", everything - F.col("own")) - F.get("n", everything)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.get("removed_in_all", F.col("number")).alias("shapley"))


def removed_in_all_orders(passing: Column, number: int) -> Column:
    """What a filter removes, summed over all orders: by the set of filters in front of it, times the orders that put just these there."""
    own, terms = 1 << number, []
    for before in range(1 << len(FILTERS)):
        if not before & own:
            ahead = before.bit_count()
            orders = factorial(ahead) * factorial(len(FILTERS) - 1 - ahead)
            terms.append((passing[before] - passing[before | own]) * F.lit(orders))
    return sum(terms[1:], terms[0])


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of the five filters over all documents, for every source."""
    return filter_interactions(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
