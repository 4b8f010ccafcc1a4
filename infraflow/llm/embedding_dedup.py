"""Near-duplicate vectors by cosine, found through a pivot-permutation index.

A fixed set of reference vectors (pivots) that lie apart is drawn from the table.  Every
vector is described by its nearest pivots; close vectors have most of them in common.
Each vector is filed under the pairs of pivots it is close to, so the vectors under
one key share at least two pivots, and the cosine of every such pair is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import group_starts, table, unit_hash, whole_groups, written
from infraflow.llm.graph import components

#: Lists longer than this are compared in blocks of this size, each pair of blocks in a group of its own.
BLOCK = 1024
#: Pivots have a smaller cosine than this with each other, so a large group of close vectors supplies few of them and
#: its members agree on which are nearest.
APART = 0.8
#: Vectors looked at for each pivot wanted.
CANDIDATES = 8


def unit_rows(vectors: list, width: int | None = None) -> np.ndarray:
    """The vectors scaled to length one in double precision, shorter ones filled up with zeros."""
    width = width or max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        own = np.asarray(v, np.float64)[:width]
        # Scaled by the largest component first, so that squares neither overflow nor vanish.
        own = own / (np.abs(own).max(initial=0) or 1)
        out[i, :len(own)] = own / (np.sqrt(own @ own) or 1)
    return out


def vectors_apart(candidates: np.ndarray, limit: int) -> np.ndarray:
    """The first ``limit`` unit vectors that are not close to one taken before."""
    taken: list[int] = []
    nearest = np.full(len(candidates), -1.0)
    for i in range(len(candidates)):
        if nearest[i] < APART:
            taken.append(i)
            if len(taken) == limit:
                break
            np.maximum(nearest, candidates @ candidates[i], out=nearest)
    return candidates[taken]


def _first_shared_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The two smallest pivots that each row of ``a`` and ``b`` (sorted) have in common."""
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    return np.sort(np.where(shared, a, np.iinfo(a.dtype).max), axis=1)[:, :2]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest one it reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_vectors(unique: DataFrame, threshold: float, n_pivots: int, near_pivots: int) -> DataFrame:
    """(node, root, links): partial link counts of each vector and links that keep connected what is."""
    spark = unique.sparkSession
    share = CANDIDATES * n_pivots / max(unique.count(), 1)
    drawn = unique.where(unit_hash(F.col("embedding")) < share).select(F.xxhash64("embedding"), "node", "embedding").collect()
    drawn.sort(key=lambda r: r[:2])
    shared = spark.sparkContext.broadcast(vectors_apart(unit_rows([r[2] for r in drawn]), n_pivots))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value
        k = min(near_pivots, len(pivots))
        pairs = np.array(list(combinations(range(k), 2)) or [(0, 0)])
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                close = unit_rows(part.column(1).to_pylist(), pivots.shape[1]) @ pivots.T
                order = np.sort(np.argsort(-close, axis=1, kind="stable")[:, :k], axis=1)
                row = pa.array(np.repeat(np.arange(len(order)), len(pairs)))
                flat = pa.ListArray.from_arrays(np.arange(0, order.size + 1, k, dtype=np.int32), order.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(order[:, pairs[:, 0]].ravel().astype(np.int32)), pa.array(order[:, pairs[:, 1]].ravel().astype(np.int32)),
                     part.column(0).take(row), part.column(1).take(row), part.column(2).take(row), flat.take(row)],
                    names=["p", "q", "node", "embedding", "copies", "pivots"])

    kind = unique.schema["embedding"].dataType.simpleString()
    filed = written(unique.mapInArrow(file, f"p int, q int, node long, embedding {kind}, copies long, pivots array<int>"),
                    "pivot-lists")
    # One row per pair of pivots, so at most n_pivots squared over two.
    blocks = filed.groupBy(F.col("p").alias("p_"), F.col("q").alias("q_")).count().select(
        "p_", "q_", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.broadcast(blocks)
    keyed = filed.join(blocks, (F.col("p") == F.col("p_")) & (F.col("q") == F.col("q_")), "left")
    own = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")
    keyed = keyed.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    keyed = keyed.select("p", "q", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node",
                         "embedding", "copies", "pivots")
    keyed = keyed.repartition("p", "q", "i", "j").sortWithinPartitions("p", "q", "i", "j")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, 4):
            p, q, i, j, own, node, _, copies, _ = (c.to_numpy() if k not in (6, 8) else None for k, c in enumerate(groups.columns))
            starts = group_starts([p, q, i, j])
            nodes, roots, links = [], [], []
            vectors, pivots = groups.column(6).combine_chunks(), groups.column(8).combine_chunks()
            for lo, hi in zip(starts[:-1], starts[1:]):
                if hi - lo < 2:
                    continue
                lists = vectors[lo:hi].to_pylist()
                x, size = unit_rows(lists), np.array([len(v) for v in lists])
                a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
                keep = size[a] == size[b]
                if i[lo] != j[lo]:
                    keep &= own[lo + a] != own[lo + b]
                a, b = a[keep], b[keep]
                if not len(a):
                    continue
                near = np.array(pivots[lo:hi].to_pylist())
                # A pair that shares more pivots meets under several keys and counts under the first.
                if near.shape[1] > 1:
                    first = np.concatenate([_first_shared_pair(near[a[s:s + 50_000]], near[b[s:s + 50_000]])
                                            for s in range(0, len(a), 50_000)])
                    keep = (first[:, 0] == p[lo]) & (first[:, 1] == q[lo])
                    a, b = a[keep], b[keep]
                n = np.bincount(a, copies[lo + b], hi - lo) + np.bincount(b, copies[lo + a], hi - lo)
                at = np.flatnonzero(n)
                nodes.append(node[lo + at])
                roots.append(node[lo + _roots(hi - lo, a, b)[at]])
                links.append(n[at].astype(np.int64))
            none = np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *c])) for c in (nodes, roots, links)],
                                             names=["node", "root", "links"])

    return keyed.mapInArrow(compare, "node long, root long, links long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                 n_pivots: int = 512, near_pivots: int = 7) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per input row.

    Vectors link if their cosine is at least ``threshold``, whatever else the rows
    hold.  Null vectors, those of zeros, with null, infinite or undefined components,
    and rows without an id link with nothing; vectors of different length do not
    link.  Equal vectors are compared once and counted as often as they occur.  The
    index misses links between vectors that share fewer than two of their
    ``near_pivots`` nearest of ``n_pivots`` pivots.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    fit = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
           & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = rows.withColumn("embedding", F.when(fit, F.col("embedding")))
    unique = written(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).select("node", "embedding", "copies"), "vectors")
    found = written(linked_vectors(unique, threshold, n_pivots, near_pivots), "vector-links")
    links = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    reached = components(found.select("node", "root")).select(F.col("node").alias("reached"), "component")
    known = (unique.join(links, F.col("node") == F.col("linked"), "left").join(reached, F.col("node") == F.col("reached"), "left")
             .select(F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    out = rows.join(known, F.col("embedding") == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every stored vector."""
    return near_vectors(table(spark, data_dir, "embeddings"))
