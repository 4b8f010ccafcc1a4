"""Find passages of benchmark items inside documents.

Items and documents are reduced to lower-case words.  All windows of consecutive
item words go into one Aho-Corasick automaton, which scans each document once,
whatever the number of items; hits are mapped back to characters of the original
text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import table, texts_of, written

_KEEP = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")

SCHEMA = ("doc_id {id}, text string, n_words long, runs array<struct<first:long,last:long,start:long,end:long>>, "
          "item_ids array<string>")


def plain_bytes(text: str) -> bytes:
    """ASCII letters in lower case, digits and everything beyond ASCII; each other byte is a space."""
    return text.encode("utf-8", "surrogatepass").translate(_KEEP)


def item_windows(text: str, window_words: int) -> set[bytes]:
    """All runs of ``window_words`` words of an item, or the whole item if it is shorter."""
    words = plain_bytes(text).split()
    return {b" ".join(words[i:i + window_words]) for i in range(max(len(words) - window_words + 1, 1))} - {b""}


def build_automaton(items: list[tuple[str | None, str]], window_words: int) -> ahocorasick.Automaton | None:
    """Automaton over the windows of (item id, text); each window carries its word count, length and item ids."""
    owners: dict[bytes, set] = defaultdict(set)
    for item_id, text in items:
        for window in item_windows(text, window_words):
            owners[window].add(item_id)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        # Latin-1 gives one character per byte, so offsets stay byte offsets.
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, len(window), sorted(ids - {None})))
    automaton.make_automaton()
    return automaton


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, the hit words' numbers and the ids of the items found."""
    words = plain_bytes(text).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(line)) if words else []
    if not found:
        return len(words), np.empty(0, np.int64), set()
    starts = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    change = np.zeros(len(words) + 1, np.int64)
    items: set[str] = set()
    for end, (n, _, ids) in found:
        last = int(np.searchsorted(starts, end))  # the match ends on the space after this word
        change[last - n + 1] += 1
        change[last + 1] -= 1
        items.update(ids)
    return len(words), np.flatnonzero(np.cumsum(change[:-1])), items


def runs_of(text: str, hit: np.ndarray) -> list[dict]:
    """Runs of neighbouring hit words, with their first and last word and their characters in the text."""
    raw = plain_bytes(text)
    spans = np.array([m.span() for m in _WORD.finditer(raw)], np.int64)
    # A character starts at every byte that is no continuation byte.
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    edges = np.flatnonzero(np.diff(hit) > 1)
    firsts, lasts = hit[np.append(0, edges + 1)], hit[np.append(edges, len(hit) - 1)]
    return [{"first": int(a), "last": int(b), "start": int(chars[spans[a, 0]]), "end": int(chars[spans[b, 1]])}
            for a, b in zip(firsts, lasts)]


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window_words: int = 10,
                  automaton_chars: int = 350_000) -> DataFrame:
    """One row per document: its words and the runs of words that also stand in an item.

    Returns doc_id, text, n_words, ``runs`` (first and last word, start and end
    character, end exclusive) and ``item_ids`` of the items found.  Null or empty
    documents have no words; null or empty items match nothing; an item without an
    id still marks words.  At most about ``automaton_chars`` characters of items (some 100 MB) go
    into one automaton; a larger benchmark is dealt over several, one scan each.
    """
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    items = items.where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // automaton_chars + 1
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = SCHEMA.format(id=rows.schema["doc_id"].dataType.simpleString())
    rows = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.expr(
        "cast(array() as array<struct<first:long,last:long,start:long,end:long>>)").alias("runs"),
        F.expr("cast(array() as array<string>)").alias("item_ids"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        shared = docs.sparkSession.sparkContext.broadcast(build_automaton([tuple(r) for r in own.collect()], window_words))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                n_words, runs, ids = [], [], []
                for text, before, known in zip(texts_of(batch), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                    if automaton is None:
                        n, hit, found = len(plain_bytes(text).split()), np.empty(0, np.int64), set()
                    else:
                        n, hit, found = scan(text, automaton)
                    for r in before or ():
                        hit = np.union1d(hit, np.arange(r["first"], r["last"] + 1))
                    n_words.append(n)
                    runs.append(runs_of(text, hit) if len(hit) else [])
                    ids.append(sorted(found.union(known or ())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()),
                     pa.array(runs, pa.list_(pa.struct([(k, pa.int64()) for k in ("first", "last", "start", "end")]))),
                     pa.array(ids, pa.list_(pa.string()))], names=["doc_id", "text", "n_words", "runs", "item_ids"])

        rows = rows.mapInArrow(run, schema)
        if part + 1 < parts:
            rows = written(rows, "passages")  # one automaton in a worker's memory at a time
    return rows


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    found = find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
                        (F.size("runs") > 0).alias("contaminated"))
