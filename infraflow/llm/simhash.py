"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A 64-bit fingerprint holds, bit by bit, the majority over the hashes of a
document's word shingles.  To find all fingerprints within ``max_bits`` bits,
the 64 bits are cut into so few segments that one of them must differ by at most
one bit.  Every segment is indexed once per bit with that bit left open; two such
segments then share an index key, and the fingerprints under one key are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import group_starts, table, texts_of, whole_groups, written
from infraflow.llm.graph import components

SEED = 42
CHUNK = 1 << 18
#: Up to this many fingerprints under one key are compared pair by pair at once.
SMALL_GROUP = 24


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 if it has no word."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(len(words) - shingle_words + 1, 1)
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for lo in range(0, n, CHUNK):
        first = starts[lo:min(lo + CHUNK, n)].tolist()
        last = ends[min(shingle_words, len(words)) - 1:][lo:lo + CHUNK].tolist()
        hashes = np.array([digest(line[s:e], SEED) for s, e in zip(first, last)], np.uint64)
        votes += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as long), one row per input row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t, shingle_words) for t in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def open_bit_masks(max_bits: int) -> list[int]:
    """For every bit: the mask of its segment without that bit, as a signed number.

    With s segments, ``max_bits`` differing bits leave a segment with at most
    ``max_bits // s`` of them, which is at most 1 from s = max_bits // 2 + 1 on.
    """
    segments = max_bits // 2 + 1
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    masks = []
    for lo, hi in zip(edges, edges[1:]):
        whole = ((1 << hi) - 1) ^ ((1 << lo) - 1)
        masks += [whole ^ (1 << bit) for bit in range(lo, hi)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _linked_in_group(prints: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect what is connected in one large group: each fingerprint is reached once, then left out."""
    rest, reached, left, right = prints[1:], [prints[0]], [], []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        one = reached.pop()
        near = np.bitwise_count(rest ^ one) <= max_bits
        if near.any():
            found = rest[near]
            left += [one] * len(found)
            right += found.tolist()
            reached += list(found)
            rest = rest[~near]
    return left, right


def links_between(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): links among distinct fingerprints that connect all within ``max_bits`` bits of each other.

    Every returned pair is a true link.  Pairs already connected through others
    under the same key may be left out, so a dense group of n fingerprints
    gives about n links instead of n squared.
    """
    masks = open_bit_masks(max_bits)
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("bit", "open")
    keyed = (prints.select(keys, "fingerprint").repartition("bit", "open").sortWithinPartitions("bit", "open"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(bit, key, own):
            """Links in whole groups; rows come sorted by (bit, key)."""
            starts = group_starts([bit, key])
            sizes = np.diff(starts)
            group = np.repeat(np.arange(len(sizes)), sizes)
            small = sizes[group] <= SMALL_GROUP
            left, right = [], []
            for gap in range(1, min(int(sizes.max()), SMALL_GROUP)):
                hit = np.flatnonzero((group[gap:] == group[:-gap]) & small[gap:]
                                     & (np.bitwise_count(own[gap:] ^ own[:-gap]) <= max_bits))
                left.append(own[hit])
                right.append(own[hit + gap])
            for g in np.flatnonzero(sizes > SMALL_GROUP):
                a, b = _linked_in_group(own[starts[g]:starts[g] + sizes[g]], max_bits)
                left.append(np.array(a, np.uint64))
                right.append(np.array(b, np.uint64))
            empty = np.empty(0, np.uint64)
            a, b = (np.concatenate([empty, *x]).view(np.int64) for x in (left, right))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for groups in whole_groups(batches, 2):
            bit, key, own = (c.to_numpy() for c in groups.columns)
            yield links(bit, key, own.astype(np.int64).view(np.uint64))

    return keyed.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint as hex text, component_id), one row per input row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable by links, the own one included.
    Null and empty texts have fingerprint zero and are linked like any other.
    Equal fingerprints are compared once, however many documents share them.
    """
    rows = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = components(links_between(firsts.select("fingerprint"), max_bits))
    roots = (firsts.join(reached, firsts["fingerprint"] == reached["node"], "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    roots = written(roots, "fingerprint-roots")
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(least, "root").select(F.col("fingerprint").alias("print"), "component_id")
    return rows.join(named, rows["fingerprint"] == named["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
