"""Remove lines that repeat an earlier line, exactly or but for one word or character.

Lines are compared as lower-case words.  Two lines lie within one word of each
other (a word changed, added or left out) exactly if deleting at most one word from
each leaves the same words, so every line emits all its one-word deletions as
hashed keys and equal keys are joined.  Lines that share neither their first nor
their last half with another line cannot have such a neighbour and emit nothing.  Lines of
very few words are compared in the same way by their characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infraflow.llm.common import sliced, table, texts_of, written

#: Multiplier of the hash over a line's words, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: In lines of fewer words, numbers have to agree: "page 3 of 10" does not repeat "page 4 of 10".
NUMBERS_MAY_DIFFER = 8
#: Lines compared by characters have at least this many; in shorter ones a character makes another word.
LEAST_CHARS = 12

_digest = xxhash.xxh3_64_intdigest
_signed = np.int64


def _words(line: str) -> list[bytes]:
    return line.encode("utf-8", "surrogatepass").lower().split()


def units(words: list[bytes], near_words: int) -> list[bytes]:
    """What near copies may differ in one of: the words, or the characters of a line with fewer than ``near_words``.

    Empty for lines that are too short to have near copies.
    """
    if len(words) >= near_words:
        return words
    chars = b" ".join(words).decode("utf-8", "surrogatepass")
    # The zero byte tells characters from words of one letter.
    return [b"\0" + c.encode("utf-8", "surrogatepass") for c in chars] if len(chars) >= LEAST_CHARS else []


def may_differ(words: list[bytes], parts: list[bytes]) -> np.ndarray:
    """Places of the units that a near copy may have otherwise."""
    if len(words) >= NUMBERS_MAY_DIFFER:
        return np.arange(len(parts))
    return np.array([i for i, x in enumerate(parts) if not re.search(rb"[0-9]", x)], np.int64)


def half_keys(words: list[bytes]) -> list[int]:
    """Hashes of the line's halves: lines within one word of each other share one of them."""
    n = len(words)
    return [_digest(b" ".join(part), seed) for h in {n // 2, (n - 1) // 2}
            for seed, part in ((2 * h, words[:h]), (2 * h + 1, words[n - h:]))]


def deletion_keys(words: list[bytes]) -> tuple[np.ndarray, int]:
    """Hashes of the line without each one of its words, and of the whole line.

    The hash is a polynomial in the words' hashes, so each deletion takes a
    subtraction and a multiplication instead of hashing the line again.
    """
    n = len(words)
    h = np.array([_digest(w) for w in words], np.uint64)
    powers = np.full(n, BASE, np.uint64)
    powers[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(h * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64))
    return sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(INVERSE), int(sums[-1])


def within_one_word(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one word has to be changed, added or left out to turn one line into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _signed_array(values) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _lines(docs: DataFrame, near_words: int) -> DataFrame:
    """One row per line that holds a word: where it stands, its hash and its half keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            row, number, lines, halves = [], [], [], []
            for i, text in enumerate(texts_of(batch, 2)):
                for k, line in enumerate(text.split("\n")):
                    if words := _words(line):
                        row.append(i)
                        number.append(k)
                        lines.append(_digest(b" ".join(words)))
                        parts = units(words, near_words)
                        halves.append(half_keys(parts) if parts else [])
            at = pa.array(row, pa.int64())
            halves = pa.ListArray.from_arrays(np.append(0, np.cumsum([len(h) for h in halves])).astype(np.int32),
                                              _signed_array([k for h in halves for k in h]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(number, pa.int64()),
                                              _signed_array(lines), halves], names=["doc_id", "version", "number", "line", "halves"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, version long, number long, line long, halves array<long>")


def _spelled(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The words of the chosen lines: (line, at, words)."""
    per_doc = chosen.groupBy(F.col("at.doc_id").alias("d"), F.col("at.version").alias("v")).agg(
        F.collect_list(F.struct(F.col("at.number").alias("number"), F.col("line").alias("line"))).alias("wanted"))
    rows = docs.join(per_doc, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v"))).select(
        "doc_id", "version", "text", "wanted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            row, number, line, words = [], [], [], []
            for i, (text, wanted) in enumerate(zip(texts_of(batch, 2), batch.column(3).to_pylist())):
                lines = text.split("\n")
                for x in wanted:
                    row.append(i)
                    number.append(x["number"])
                    line.append(x["line"])
                    words.append(b" ".join(_words(lines[x["number"]])))
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(number, pa.int64()),
                                              pa.array(line, pa.int64()), pa.array(words, pa.binary())],
                                             names=["doc_id", "version", "number", "line", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"doc_id {kind}, version long, number long, line long, words binary")
    # The same document may stand in several equal rows; its lines are needed once.
    return found.select("line", F.struct("doc_id", "version", "number").alias("at"), "words").dropDuplicates(["line"])


def _near_earlier(lines: DataFrame, near_words: int) -> DataFrame:
    """Lines (by hash) that lie within one word, or character, of a line which stands earlier.

    A key is either a deletion with its position, under which all lines are within
    one changed word of each other, or a deletion without it, under which the
    line that equals the key meets the lines with one word more.  Both need only the
    earliest line per key, never all pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, slot, whole, keys, held = [], [], [], [], 0
            for i, line in enumerate(batch.column(1).to_pylist()):
                words = line.split(b" ")
                parts = units(words, near_words)
                cut, full = deletion_keys(parts)
                free = may_differ(words, parts)
                n = len(free)
                row.append(np.full(2 * n + 1, i))
                slot.append(np.concatenate([free, np.full(n + 1, -1)]))
                whole.append(np.arange(2 * n + 1) == 2 * n)
                keys += [cut[free], cut[free], np.array([full], np.uint64)]
                held += 2 * n + 1
                if held > 20_000 or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.concatenate(row))), pa.array(np.concatenate(slot)),
                         pa.array(np.concatenate(whole)), pa.array(np.concatenate(keys).view(np.int64))],
                        names=["line", "slot", "whole", "key"])
                    row, slot, whole, keys, held = [], [], [], [], 0

    keyed = lines.select("line", "words").mapInArrow(run, "line long, slot long, whole boolean, key long")
    # A key that one line alone has says nothing; the rest is joined with where the lines stand.
    shared = keyed.groupBy("slot", "key").agg(F.min("line").alias("lo"), F.max("line").alias("hi")).where("lo < hi")
    keyed = keyed.join(shared.select(F.col("slot").alias("s"), F.col("key").alias("k")),
                       (F.col("slot") == F.col("s")) & (F.col("key") == F.col("k")), "left_semi")
    keyed = written(keyed.join(lines.select(F.col("line").alias("l"), "at"), F.col("line") == F.col("l")).drop("l"),
                    "line-variants")
    first = keyed.groupBy(F.col("slot").alias("s"), F.col("key").alias("k"), F.col("whole").alias("w")).agg(
        F.min(F.struct("at", "line")).alias("first"))
    # Changed words meet lines of their own kind, added words those of the other kind.
    pairs = keyed.join(first, (F.col("slot") == F.col("s")) & (F.col("key") == F.col("k"))
                       & (F.col("whole") == F.when(F.col("slot") < 0, ~F.col("w")).otherwise(F.col("w"))))
    pairs = pairs.where(F.col("first.at") < F.col("at")).select("line", F.col("first.line").alias("other")).distinct()
    texts = lines.select(F.col("line").alias("l"), F.col("words"))
    pairs = (pairs.join(texts, F.col("line") == F.col("l")).select("line", "other", F.col("words").alias("a"))
             .join(texts, F.col("other") == F.col("l")).select("line", "a", F.col("words").alias("b")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_one_word(units(a.split(b" "), near_words), units(b.split(b" "), near_words))
                    for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(near, pa.bool_()))], names=["line"])

    return pairs.mapInArrow(verify, "line long").distinct()


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", near_words: int = 4,
                      carry: list[str] | None = None) -> DataFrame:
    """(doc_id, text, n_lines, n_removed): every document without the lines that an earlier line repeats.

    Lines stand in the order of doc_id and line number.  A line goes if an earlier
    line has the same words or lies within one word of it, where both have at least
    ``near_words`` words, or within one character, where both have fewer; very short
    lines and numbers in short ones have to agree.  Case and spacing of words are ignored; lines
    without a word stay.  A null text stays null and has no lines.  Rows that
    agree in id and text are one document and get the same result; rows with one
    id and different texts are ordered by a hash of the text.  The columns named in
    ``carry`` come along unchanged in a struct ``carried``.
    """
    carried = F.struct(*[F.col(c) for c in carry or [id_col]])
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("version"),
                       F.col(text_col).alias("text"), carried.alias("carried"))
    lines = written(_lines(docs.drop("carried"), near_words), "lines")
    at = F.struct("doc_id", "version", "number")
    unique = lines.groupBy("line").agg(F.min(at).alias("at"), F.count("*").alias("n"))
    unique = written(unique, "unique-lines")

    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("lo"), F.max("line").alias("hi")).where("lo < hi")
    chosen = halves.join(shared.select(F.col("half").alias("h")), F.col("half") == F.col("h"), "left_semi")
    chosen = unique.join(chosen.select(F.col("line").alias("l")).distinct(), F.col("line") == F.col("l"), "left_semi")
    near = _near_earlier(written(_spelled(docs, chosen), "close-lines"), near_words)

    known = unique.join(near.select(F.col("line").alias("l")), F.col("line") == F.col("l"), "left")
    known = known.where((F.col("n") > 1) | F.col("l").isNotNull()).select(
        F.col("line").alias("known"), F.when(F.col("l").isNull(), F.col("at")).alias("kept"))
    repeated = lines.select(at.alias("at"), "line").join(known, F.col("line") == F.col("known"))
    repeated = repeated.where(~F.col("at").eqNullSafe(F.col("kept")))
    per_doc = repeated.groupBy(F.col("at.doc_id").alias("d"), F.col("at.version").alias("v")).agg(
        F.collect_set("at.number").alias("gone"))
    rows = docs.join(per_doc, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left").select(
        "doc_id", "text", F.coalesce("gone", F.expr("cast(array() as array<long>)")).alias("gone"), "carried")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts, counts, removed = [], [], []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                counts.append(0 if text is None else text.count("\n") + 1)
                removed.append(len(gone))
                if gone:
                    out = set(gone)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in out)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(removed, pa.int64()), batch.column(3)],
                                             names=["doc_id", "text", "n_lines", "n_removed", "carried"])

    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("text string, n_lines long, n_removed long"),
                           rows.schema["carried"]])
    out = rows.mapInArrow(run, schema)
    return out if carry else out.drop("carried")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand in earlier ones or earlier in itself."""
    return deduplicate_lines(table(spark, data_dir, "documents"))
