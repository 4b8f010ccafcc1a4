"""Pack tokenised documents into sequences of a fixed length.

Documents are cut into full sequences and a rest.  The rests are packed by the
histogram of their lengths alone: from the longest length down, each goes into the
shortest pack that is still open, and packs with equal contents are kept as one
pattern with a count.  Patterns are then joined back to the pieces by each piece's
rank among those of its length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infraflow.llm.common import table, written

#: Words whose ids a worker process keeps, and words tokenised in one call.
KNOWN_WORDS, LEARNED_AT_ONCE = 1_000_000, 4096
#: Bytes of text encoded together.
BYTES_AT_ONCE = 16 << 20


class WordEncoder:
    """Token ids of texts, with the ids of known words kept.

    The vocabulary ends every token at white space, so a text's ids are those of
    its blank-separated parts one after the other.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.sizes = pa.array([], pa.string()), np.empty(0, np.uint32), np.empty(0, np.int64)
        self._learn(pa.array(["", ",", "."]))

    def _learn(self, words: pa.Array) -> None:
        ids, sizes = array("I"), []
        for lo in range(0, len(words), LEARNED_AT_ONCE):
            for got in self.tokenizer.encode_batch_fast(words[lo:lo + LEARNED_AT_ONCE].to_pylist(), add_special_tokens=False):
                own = got.ids
                ids.extend(own)
                sizes.append(len(own))
        self.known = pa.concat_arrays([self.known, words])
        self.ids = np.append(self.ids, np.frombuffer(ids, np.uint32))
        self.sizes = np.append(self.sizes, np.array(sizes, np.int64))

    def _rows(self, parts: pa.Array) -> np.ndarray:
        """Two known words for each part: its own, and one closing comma or stop where that leaves the ids the same."""
        comma, stop = pc.ends_with(parts, ","), pc.ends_with(parts, ".")
        body = pc.if_else(pc.or_(comma, stop), pc.utf8_slice_codeunits(parts, 0, -1), parts)
        # The capital dotted I has two characters in lower case.
        plain = pc.and_not(pc.utf8_is_alpha(body), pc.match_substring(body, "\u0130"))
        words = pc.if_else(plain, pc.utf8_lower(body), parts).dictionary_encode()
        new = words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, value_set=self.known)))
        if len(new):
            if len(self.known) + len(new) > KNOWN_WORDS:
                self._forget()
                new = words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, value_set=self.known)))
            self._learn(new)
        own = pc.index_in(words.dictionary, value_set=self.known).to_numpy()[words.indices.to_numpy()]
        closing = pc.if_else(plain, pc.if_else(comma, 1, pc.if_else(stop, 2, 0)), 0).to_numpy()
        return np.stack([own, closing], axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and where each text's begin, with the end of the last."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        parts = split.flatten().cast(pa.string()).dictionary_encode()
        at = self._rows(parts.dictionary)[parts.indices.to_numpy()].ravel()
        sizes = self.sizes[at]
        ends = np.append(0, np.cumsum(sizes))
        first = np.cumsum(self.sizes) - self.sizes
        # Each word's ids are copied from where they stand among those of the known words.
        source = np.repeat(first[at] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[source], ends[2 * split.offsets.to_numpy()]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker process's encoder for a vocabulary file; its word cache serves all tasks of the process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def runs_of_bytes(texts: pa.Array, limit: int) -> list[tuple[int, int]]:
    """Neighbouring texts, as (first, end), that have about ``limit`` bytes together or are one longer text."""
    size = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(size // limit)) + 1, [len(texts)]]).tolist()
    return list(zip(edges, edges[1:]))


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns (count, [(length, copies), ...]) that hold every length as often as the histogram says.

    Lengths are placed longest first, each into the open pack with the most room
    left; a new pack opens only where none has room.
    """
    open_packs: dict[int, list] = defaultdict(list)  # room left -> [(count, contents)]
    rooms: list[int] = []
    full = []

    def put(room: int, count: int, contents: tuple) -> None:
        if not room:
            full.append((count, contents))
            return
        if not open_packs[room]:
            heapq.heappush(rooms, -room)
        open_packs[room].append((count, contents))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while rooms and not open_packs[-rooms[0]]:
                heapq.heappop(rooms)
            if rooms and -rooms[0] >= length:
                room = -rooms[0]
                count, contents = open_packs[room].pop()
                used = min(count, left)
                if count > used:
                    put(room, count - used, contents)
                put(room - length, used, (contents, length, 1))
                left -= used
            else:
                copies = capacity // length
                used, rest = divmod(left, copies)
                if used:
                    put(capacity - copies * length, used, (None, length, copies))
                if rest:
                    put(capacity - rest * length, 1, (None, length, rest))
                left = 0
    patterns = []
    for count, contents in full + [p for packs in open_packs.values() for p in packs]:
        slots = []
        while contents:
            contents, length, copies = contents
            slots.append((length, copies))
        patterns.append((count, slots[::-1]))
    return patterns


def slot_table(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of each length go, by rank."""
    rows, next_rank, sequence = [], Counter(), 0
    for count, slots in patterns:
        offset = 0
        for length, copies in slots:
            for _ in range(copies):
                rows.append((length, next_rank[length], sequence, offset))
                next_rank[length] += count
                offset += length
        sequence += count
    table_ = np.array(rows, np.int64).reshape(-1, 4)
    return table_[np.lexsort((table_[:, 1], table_[:, 0]))]


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Every document's tokens with ``end_id`` at the end, cut after each ``capacity`` tokens.

    One row per piece: doc_id, start, length, ids_crc32 and doc_tokens, with the
    writing task and the piece's number among that task's pieces of its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, ids, texts = [], batch.column(0), pc.fill_null(batch.column(1), "")
            for lo, hi in runs_of_bytes(texts, BYTES_AT_ONCE):
                tokens, edges = encode(texts.slice(lo, hi - lo))
                for i in range(lo, hi):
                    data = tokens[edges[i - lo]:edges[i - lo + 1]].tobytes() + end
                    n = len(data) // 4
                    for start in range(0, n, capacity):
                        length = min(capacity, n - start)
                        rows.append((i, start, length, zlib.crc32(data[4 * start:4 * (start + length)]), n, task, seen[length]))
                        seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, length long, "
                                "ids_crc32 long, doc_tokens long, task long, nth long")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Place every piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A null or empty text is its end token alone; repeated rows are packed as often
    as they occur.  Only the histogram of lengths, at most ``capacity`` numbers,
    and the patterns made from it leave the executors.
    """
    cut = written(pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col), "pieces")
    counts = cut.groupBy("length", "task").count()
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    slots = slot_table(pack_lengths(histogram, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(F.col("length").alias("l"), F.col("task").alias("t"),
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = cut.join(first, (F.col("length") == F.col("l")) & (F.col("task") == F.col("t"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("nth")).alias("rank"))
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = shared.value
        wide = np.int64(1) << np.int64(48)
        keys = at[:, 0] * wide + at[:, 1]
        for batch in batches:
            length, rank = batch.column(2).to_numpy(), batch.column(5).to_numpy()
            row = np.searchsorted(keys, length * wide + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(at[row, 2] + rank - at[row, 1]),
                                              pa.array(at[row, 3])], names=[*names[:5], "sequence_id", "offset"])

    names = ranked.columns
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema.fields[:5])
    return ranked.mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens of the word-level vocabulary."""
    return pack(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
