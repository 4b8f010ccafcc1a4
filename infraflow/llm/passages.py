"""Remove passages that occur more than once anywhere in the corpus.

A passage is any string of ``length`` bytes.  Suffixes of all documents are ordered
only as far as ``length`` bytes, by passes over ever finer digits; what is still
equal after the last pass is exactly the repeated passages.  The first digit of a
suffix is the smallest-hashed stretch of ``ANCHOR`` bytes inside its passage: equal
passages have equal ones, and neighbouring suffixes mostly share theirs, so whole
runs of suffixes are sorted as one row.  The second digit is everything a run
covers.  Only runs that agree in the first and differ in the second digit are taken
apart into single suffixes for the last pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import table, texts_of, written

ANCHOR = 280

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed at once; positions inside take the low bits of a sort key.
SPAN = 1 << 20
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int) -> np.ndarray:
    if base not in _powers:
        steps = np.full(SPAN + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """Hashes of any stretch of a byte array from two look-ups."""

    def __init__(self, data: np.ndarray):
        codes = _BYTE_CODES[data] * _power_table(BASE)[:len(data)]
        self.sums = np.append(np.uint64(0), np.cumsum(codes, dtype=np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * _power_table(INVERSE)[starts])

    def all_of_length(self, n: int) -> np.ndarray:
        return _mixed((self.sums[n:] - self.sums[:-n]) * _power_table(INVERSE)[:len(self.sums) - n])


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each start, the position of the first smallest of the next ``width`` values (to 44 bits)."""
    n = len(values) - width + 1
    keys = (values & ~np.uint64(SPAN - 1)) | np.arange(len(values), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(SPAN - 1)).astype(np.int64)


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (row, first byte, bytes) to hash together; long texts are cut so that every passage lies in one piece."""
    step = SPAN // 4
    held, size = [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(len(text) - length + 1, 0), step):
            piece = text[start:start + step + length - 1]
            if size + len(piece) > SPAN:
                yield held
                held, size = [], 0
            held.append((row, start, piece))
            size += len(piece)
    if held:
        yield held


def runs_of_suffixes(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with one anchor: row, first suffix, count, hash of the anchor and of all the run covers."""
    found = []
    for pieces in _pieces(texts, length):
        data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
        sizes = np.array([len(p[2]) for p in pieces])
        ends = np.cumsum(sizes)
        rolling = RollingHash(data)
        short = rolling.all_of_length(anchor)
        at = leftmost_minimum(short, length - anchor + 1)
        owner = np.repeat(np.arange(len(pieces)), sizes)[:len(at)]
        suffix = np.flatnonzero(np.arange(len(at)) + length <= ends[owner])
        at, owner = at[suffix], owner[suffix]
        cut = np.flatnonzero((at[1:] != at[:-1]) | (owner[1:] != owner[:-1])) + 1
        lo, hi = np.append(0, cut), np.append(cut, len(suffix)) - 1
        rows = np.array([p[0] for p in pieces])[owner[lo]]
        first = suffix[lo] - (ends - sizes)[owner[lo]] + np.array([p[1] for p in pieces])[owner[lo]]
        found.append((rows, first, hi - lo + 1, short[at[lo]].view(np.int64),
                      rolling.of(suffix[lo], suffix[hi] + length).view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else tuple(np.empty(0, np.int64) for _ in range(5))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _compared_runs(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """First two passes: runs that occur again as a whole, and those to be taken apart.

    Rows are sorted by both digits and each is compared with its neighbours only,
    so a passage that very many documents share takes no memory.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, first, n, digit, whole = runs_of_suffixes([_bytes(t) for t in texts_of(batch, 2)], length, anchor)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(digit), pa.array(whole), batch.column(0).take(at), batch.column(1).take(at),
                                              pa.array(first), pa.array(n)], names=["digit", "whole", "doc_id", "version", "first", "n"])

    runs = docs.mapInArrow(cut, f"digit long, whole long, doc_id {kind}, version long, first long, n long")
    runs = runs.repartition("digit").sortWithinPartitions("digit", "whole")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        before, waiting = None, None

        def judge(rows: pa.Table, after: tuple | None) -> pa.RecordBatch:
            nonlocal number, before
            digit, whole = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            same_digit = np.concatenate([[before is not None and before[0] == digit[0]], digit[1:] == digit[:-1],
                                         [after is not None and after[0] == digit[-1]]])
            same_whole = same_digit & np.concatenate([[before is not None and before[1] == whole[0]], whole[1:] == whole[:-1],
                                                      [after is not None and after[1] == whole[-1]]])
            again = same_whole[:-1] | same_whole[1:]
            # At the edge between two different runs with one anchor, both have to be looked at.
            apart = (same_digit & ~same_whole)[:-1] | (same_digit & ~same_whole)[1:]
            before = (digit[-1], whole[-1])
            keep = np.flatnonzero(again | apart)
            names = np.arange(number, number + len(keep))
            number += len(keep)
            out = rows.select([2, 3, 4, 5]).take(pa.array(keep)).combine_chunks()
            columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in out.columns]
            return pa.RecordBatch.from_arrays([*columns, pa.array(again[keep]), pa.array(apart[keep]), pa.array(names)],
                                              names=["doc_id", "version", "first", "n", "again", "apart", "run"])

        for batch in batches:
            if batch.num_rows:
                if waiting is not None:
                    yield judge(waiting, (batch.column(0)[0].as_py(), batch.column(1)[0].as_py()))
                waiting = pa.Table.from_batches([batch])
        if waiting is not None:
            yield judge(waiting, None)

    return runs.mapInArrow(compare, f"doc_id {kind}, version long, first long, n long, again boolean, apart boolean, run long")


def _repeated_suffixes(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Last pass: (run, offsets) of the suffixes in the given runs whose passage occurs again."""
    per_doc = runs.groupBy(F.col("doc_id").alias("d"), F.col("version").alias("v")).agg(
        F.collect_list(F.struct("run", "first", "n")).alias("runs"))
    rows = docs.join(per_doc, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v"))).select("text", "runs")

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(texts_of(batch, 0), batch.column(1).to_pylist()):
                data = np.frombuffer(_bytes(text), np.uint8)
                hashes, names = [], []
                for x in wanted:
                    hashes.append(RollingHash(data[x["first"]:x["first"] + x["n"] + length - 1]).all_of_length(length))
                    names.append(x["run"] * 256 + np.arange(x["n"]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(names))],
                                                 names=["passage", "suffix"])

    suffixes = written(rows.mapInArrow(take_apart, "passage long, suffix long"), "suffixes")
    shared = suffixes.groupBy("passage").agg(F.min("suffix").alias("lo"), F.max("suffix").alias("hi")).where("lo < hi")
    again = suffixes.join(shared.select(F.col("passage").alias("p")), F.col("passage") == F.col("p"), "left_semi")
    return again.groupBy(F.shiftright("suffix", 8).alias("name")).agg(
        F.collect_set(F.col("suffix").bitwiseAND(F.lit(255)).cast("int")).alias("offsets"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                             anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, n_bytes, removed, kept), one row per input row.

    Removes each byte of a document's UTF-8 text that lies in a string of ``length``
    bytes which also starts somewhere else, in this or another document.  All
    copies go.  ``removed`` lists the maximal removed stretches as (start, end),
    end exclusive; ``kept`` is the rest as bytes, since a cut may split a character.
    Null texts count as empty, shorter ones stay whole.  Rows that agree in id and
    text are one document in two rows: each is the other's copy.  ``anchor`` lies
    between ``length - 255`` and ``length``.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("version"), F.col(text_col).alias("text"))
    runs = written(_compared_runs(docs, length, anchor), "suffix-runs")
    apart = _repeated_suffixes(docs, runs.where("apart"), length)
    single = runs.where("apart and not again").join(apart, F.col("run") == F.col("name"))
    where = runs.where("again").select("doc_id", "version", F.struct("first", "n", F.lit(None).cast("array<int>").alias("offsets")).alias("at"))
    where = where.union(single.select("doc_id", "version", F.struct("first", "n", "offsets").alias("at")))
    per_doc = where.groupBy(F.col("doc_id").alias("d"), F.col("version").alias("v")).agg(F.collect_set("at").alias("runs"))
    rows = docs.join(per_doc, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left").select(
        "doc_id", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                sizes, removed, kept = [], [], []
                for text, found in zip(texts_of(part), part.column(2).to_pylist()):
                    data = _bytes(text)
                    edges = np.zeros(len(data) + 1, np.int64)
                    for x in found or ():
                        if x["offsets"] is None:
                            edges[x["first"]] += 1
                            edges[x["first"] + x["n"] - 1 + length] -= 1
                        else:
                            starts = x["first"] + np.array(x["offsets"])
                            edges[starts] += 1
                            edges[starts + length] -= 1
                    gone = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]).astype(np.int8)
                    turns = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
                    sizes.append(len(data))
                    removed.append([{"start": int(a), "end": int(b)} for a, b in turns])
                    kept.append(np.frombuffer(data, np.uint8)[gone[1:-1] == 0].tobytes() if len(turns) else data)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"])

    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
                                "removed array<struct<start:long,end:long>>, kept binary")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of what is left."""
    found = remove_repeated_passages(table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
