"""Hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's positives.

Scores are integer inner products.  Every vector keeps its angles to a few reference
directions.  By the triangle inequality the angle between two vectors lies between the
difference and the sum of their angles to a reference, so cosines, and with the norms
scores, lie in intervals that cost no product of vectors.  Anchors visit only blocks of
rows, and within those only runs of rows, whose interval overlaps the window of scores
they look for; the others cannot hold a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infraflow.llm.common import table, unit_hash, written
from infraflow.llm.embedding_dedup import unit_rows, vectors_apart

#: Rows of a block with similar angles to the block's reference that share one interval.
RUN = 128
#: Anchors scored at a time.
ANCHORS = 64
#: Added to every angle interval; far above the error of arc cosines in double precision, which is at most 3e-8.
SLACK = 1e-6
NO_SCORE, TOP_SCORE = -(1 << 63), (1 << 63) - 1
#: Longer vectors have scores beyond a long.
LONGEST = float(1 << 31)

INDEXED = "vec_id long, label int, cell int, norm double, angles array<double>, vector array<double>"


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def score_bounds(norm: np.ndarray, angles: np.ndarray, lowest: np.ndarray, highest: np.ndarray,
                 shortest: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds, anchors by groups of rows, of all scores between them.

    ``angles`` are the anchors' to each reference, ``lowest`` and ``highest`` the smallest
    and largest of each group's rows; the norms of these lie from ``shortest`` to ``longest``.
    """
    near, far = np.zeros((len(angles), len(lowest))), np.full((len(angles), len(lowest)), np.pi)
    for r in range(angles.shape[1]):
        a = angles[:, r, None]
        np.maximum(near, np.maximum(a - highest[:, r], lowest[:, r] - a) - SLACK, out=near)
        # Two angles that add up to more than a half turn leave the way round the other side.
        reach = a + highest[:, r]
        np.minimum(far, np.where(reach <= np.pi, reach, np.where(a + lowest[:, r] >= np.pi, 2 * np.pi - a - lowest[:, r], np.pi)) + SLACK,
                   out=far)
    top, low = np.cos(near), np.cos(np.minimum(far, np.pi))
    # A positive cosine is largest with the longest row and smallest with the shortest one, a negative one the other way round.
    upper = norm[:, None] * top * np.where(top > 0, longest, shortest)
    lower = norm[:, None] * low * np.where(low > 0, shortest, longest)
    spare = 1 + 1e-9 * norm[:, None] * longest
    return lower - spare, upper + spare


def group_bounds(norm: np.ndarray, angles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The last four arguments of ``score_bounds`` for groups of rows that begin at ``starts``."""
    return (np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts),
            np.minimum.reduceat(norm, starts), np.maximum.reduceat(norm, starts))


class Block:
    """Rows of one block, ordered by id, with bounds for runs of rows at similar angles."""

    def __init__(self, rows: pa.Table, cell: int):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.norm, angles, self.vectors = rows["norm"].to_numpy(), matrix(rows["angles"]), matrix(rows["vector"])
        order = np.argsort(angles[:, cell], kind="stable")
        starts = np.arange(0, len(order), RUN)
        self.runs = np.split(order, starts[1:])
        self.bounds = group_bounds(self.norm[order], angles[order], starts)

    def scores(self, vectors: np.ndarray, norm: np.ndarray, angles: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Scores of anchors with all rows; NO_SCORE where the bounds rule out a score from ``low`` to ``high``."""
        out = np.full((len(vectors), len(self.ids)), NO_SCORE)
        lower, upper = score_bounds(norm, angles, *self.bounds)
        overlap = (upper >= low[:, None]) & (lower <= high[:, None])
        exact = norm.max(initial=0) * self.norm.max(initial=0) < 1 << 53
        kind = np.float64 if exact else np.int64
        anchors, rows = vectors.astype(kind), self.vectors.astype(kind)
        for run, columns in enumerate(self.runs):
            some = np.flatnonzero(overlap[:, run])
            if len(some):
                out[np.ix_(some, columns)] = anchors[some] @ rows[columns].T
        return out


def windows_of(anchors: pa.RecordBatch) -> np.ndarray:
    """(anchor, window, (of, low, high)), shorter lists filled up with windows that hold no score."""
    lists = anchors["windows"].to_pylist()
    out = np.tile(np.array([0, TOP_SCORE, NO_SCORE]), (len(lists), max(map(len, lists)), 1))
    for row, own in zip(out, lists):
        row[:len(own)] = own
    return out


def find(same_label: bool, k: int):
    """A function over rows sorted by block, the block's own rows first: the ``k`` best rows of the block for each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, block = None, [], None
        for batch in batches:
            blocks, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
            for lo, hi in zip([0, *edges], [*edges, batch.num_rows]):
                if hi == lo:
                    continue
                part = batch.slice(lo, hi - lo)
                if blocks[lo] != number:
                    number, held, block = blocks[lo], [], None
                if not asks[lo]:
                    held.append(part)
                    continue
                if block is None and held:
                    rows = pa.Table.from_batches(held)
                    block, held = Block(rows, rows["cell"][0].as_py()), []
                for at in range(0, part.num_rows if block else 0, ANCHORS):
                    yield answers(block, part.slice(at, ANCHORS))

    def answers(block: Block, anchors: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        of, low, high = np.moveaxis(windows_of(anchors), 2, 0)
        scores = block.scores(matrix(anchors["vector"]), anchors["norm"].to_numpy(), matrix(anchors["angles"]),
                              low.min(axis=1), high.max(axis=1))
        fits = (labels[:, None] == block.labels) if same_label else (labels[:, None] != block.labels)
        scores[~fits | (ids[:, None] == block.ids)] = NO_SCORE
        found = []
        for w in range(of.shape[1]):
            inside = np.where((scores >= low[:, w, None]) & (scores <= high[:, w, None]), scores, NO_SCORE)
            for _ in range(k):
                # The first of equal scores has the smallest id.
                best = inside.argmax(axis=1)
                score = inside[np.arange(len(ids)), best]
                hit = np.flatnonzero(score > NO_SCORE)
                if not len(hit):
                    break
                found.append(np.column_stack([ids[hit], of[hit, w], block.ids[best[hit]], score[hit], high[hit, w]]))
                inside[hit, best[hit]] = NO_SCORE
        columns = np.concatenate([np.empty((0, 5), np.int64), *found]).T
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                          names=["anchor", "of", "vec_id", "score", "high"])

    return run


class Index:
    """Vectors with their angles to the references, dealt into blocks of bounded size."""

    def __init__(self, vectors: DataFrame, references: int, block_rows: int, most_blocks: int):
        """``vectors`` are (vec_id, label, vector), without nulls and with whole numbers as components."""
        self.spark = spark = vectors.sparkSession
        vectors = written(vectors, "scaled-vectors")
        count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        # Whatever the size of the table, about eight vectors are looked at for each reference.
        drawn = [r[0] for r in vectors.where(unit_hash("vec_id") < 8 * references / max(count, 1)).sort("vec_id").select("vector").collect()]
        directions = vectors_apart(unit_rows([v for v in drawn if any(v)] or [[1.0]], max(width, 1)), references)
        shared = spark.sparkContext.broadcast(directions)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo in range(0, batch.num_rows, 4096):
                    part = batch.slice(lo, 4096)
                    rows = np.zeros((part.num_rows, shared.value.shape[1]))
                    for row, v in zip(rows, part["vector"].to_pylist()):
                        row[:len(v)] = v
                    angles = np.arccos(np.clip(unit_rows(list(rows), rows.shape[1]) @ shared.value.T, -1, 1))
                    lists = [pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * m.shape[1], m.ravel()) for m in (angles, rows)]
                    yield pa.RecordBatch.from_arrays(
                        [part["vec_id"], part["label"], pa.array(angles.argmin(axis=1).astype(np.int32)),
                         pa.array(np.sqrt((rows * rows).sum(axis=1))), *lists],
                        names=["vec_id", "label", "cell", "norm", "angles", "vector"])

        found = vectors.mapInArrow(measure, INDEXED).where(F.col("norm") < LONGEST)
        # The block size grows only once their number would no longer fit a broadcast.
        size = max(block_rows, count // most_blocks)
        found = written(found, "angles")
        cells = found.groupBy(F.col("cell").alias("in")).agg(F.ceil(F.count("*") / size).alias("parts"))
        part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
        # One row per reference, so the broadcast is small.
        self.rows = found.join(F.broadcast(cells), F.col("cell") == F.col("in")).select(
            (F.col("cell") * F.lit(1 << 32) + part).alias("block"), *found.columns)
        each = range(len(directions))
        stats = self.rows.groupBy("block").agg(
            F.array(*[F.min(F.col("angles")[r]) for r in each]), F.array(*[F.max(F.col("angles")[r]) for r in each]),
            F.min("norm"), F.max("norm")).sort("block").collect()
        self.blocks = spark.sparkContext.broadcast(
            (np.array([s[0] for s in stats], np.int64), tuple(np.array([s[i] for s in stats], np.float64) for i in (1, 2, 3, 4))))

    def best(self, anchors: DataFrame, same_label: bool, k: int, own_block: bool = False) -> DataFrame:
        """(anchor, of, vec_id, score, high): at least the ``k`` best rows in every window of every anchor.

        ``anchors`` are rows of the index with ``windows``, an array of (of, low, high).  With
        ``own_block`` only the anchor's own block is searched.
        """
        shared = self.blocks
        kept = [c for c in anchors.columns if c != "block"]

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers, bounds = shared.value
            for batch in batches:
                for lo in range(0, batch.num_rows, ANCHORS):
                    part = batch.slice(lo, ANCHORS)
                    windows = windows_of(part)
                    low, high = windows[:, :, 1].min(axis=1), windows[:, :, 2].max(axis=1)
                    lower, upper = score_bounds(part["norm"].to_numpy(), matrix(part["angles"]), *bounds)
                    row, block = np.nonzero((upper >= low[:, None]) & (lower <= high[:, None]))
                    yield pa.RecordBatch.from_arrays([pa.array(numbers[block]), *(part[c].take(pa.array(row)) for c in kept)],
                                                     names=["block", *kept])

        if not own_block:
            kind = ", ".join(f"{c} {anchors.schema[c].dataType.simpleString()}" for c in kept)
            anchors = anchors.select(*kept).mapInArrow(visit, f"block long, {kind}")
        both = self.rows.withColumn("asks", F.lit(False)).unionByName(anchors.withColumn("asks", F.lit(True)), allowMissingColumns=True)
        both = both.repartition("block").sortWithinPartitions("block", "asks", "vec_id")
        return both.mapInArrow(find(same_label, k), "anchor long, of long, vec_id long, score long, high long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each anchor's windows, higher scores first and ties by smaller id, with their rank."""
    order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def window(of: Column, low: Column, high: Column) -> Column:
    return F.array(of.cast("long"), low.cast("long"), high.cast("long"))


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 5, lowest_percent: int = 80, references: int = 16,
                   block_rows: int = 8192, most_blocks: int = 20_000) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), up to ``negatives`` rows per anchor and positive.

    Components count as floor(``scale`` * x).  ``anchors`` says which rows, by id, are
    anchors.  An anchor's positives are the ``positives`` best other rows of its label; a
    negative has another label and a score from ``lowest_percent`` % of the positive's
    score up to that score.  Higher scores come first, ties by smaller id.

    Rows without id or label, null vectors and those with null, undefined or infinite
    components take no part, nor do vectors too long for scores to fit a long.  Rows that
    share an id count once, as the one of the smallest label and vector.  Shorter vectors
    are filled up with zeros.  An empty table gives no rows.
    """
    fit = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(fit & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), anchors.alias("anchor"), F.col(label_col).cast("int").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    index = Index(one.select("vec_id", "row.label", "row.vector"), references, block_rows, most_blocks)
    chosen = one.where("row.anchor").select(F.col("vec_id").alias("asked"))
    asking = written(index.rows.join(chosen, F.col("vec_id") == F.col("asked"), "left_semi"), "anchors")

    # The positives in an anchor's own block give a score that its positives reach at least.
    everything = window(F.lit(0), F.lit(NO_SCORE + 1), F.lit(TOP_SCORE))
    near = ranked(index.best(asking.withColumn("windows", F.array(everything)), True, positives, own_block=True), positives)
    reached = near.where(F.col("rank") == positives).select(F.col("anchor").alias("asked"), F.col("score").alias("least"))
    bounded = asking.join(reached, F.col("vec_id") == F.col("asked"), "left").select(
        *asking.columns, F.array(window(F.lit(0), F.coalesce("least", F.lit(NO_SCORE + 1)), F.lit(TOP_SCORE))).alias("windows"))
    best = written(ranked(index.best(bounded, True, positives), positives).select(
        "anchor", F.col("vec_id").alias("positive_id"), "score"), "positives")

    # Below zero the window is empty.
    low = F.ceil(F.col("score").cast("decimal(20,0)") * lowest_percent / 100)
    windows = best.where("score >= 0").groupBy(F.col("anchor").alias("asked")).agg(
        F.collect_list(window(F.col("positive_id"), low, F.col("score"))).alias("windows"))
    wanted = asking.join(windows, F.col("vec_id") == F.col("asked")).select(*asking.columns, "windows")
    return ranked(index.best(wanted, False, negatives), negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("of").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth stored vector; every seventh vector stands under the next label."""
    vectors, vec_id = table(spark, data_dir, "embeddings"), F.col("vec_id")
    label = F.when(vec_id % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), vec_id % 100 == 0)
