"""Ordered scans that do not funnel a whole order, or a whole hot key, into one task.

A window with no partition key runs on one task, and a window partitioned by
a key that holds a third of the rows runs that third on one task.  Instead,
rows are range partitioned on (key, order), so a large key spans several
partitions; each partition is scanned locally and the rows at partition edges
are completed from a per-partition boundary table (one row per partition, so
broadcasting it is bounded by the partition count).

The range-partitioned rows are materialized once with ``checkpoint`` in the
shared checkpoint folder: every later branch reads the same partitions, even
when the optimizer would otherwise plan (and sample) the range exchange twice,
and a lost executor cannot change the partition a row belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infraflow.session import shared_dir

_LOW_BITS = 33


def global_rank(df: DataFrame, order: list[str | Column], name: str = "rank0", partitions: int | None = None) -> DataFrame:
    """Add a 0-based dense rank of each row in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    s = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
         .withColumn("_mid", F.monotonically_increasing_id()))
    s = s.withColumn("_pid", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOW_BITS))
    shared_dir(spark)
    s = s.checkpoint(eager=True)
    counts = s.groupBy("_pid").agg(F.count("*").alias("_n"))
    # One row per partition: a bounded table, numbered in a single small window.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (s.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_mid", "_pid", "_pos", "_off"))



def _split_by_range(df: DataFrame, key: str, order: list[Column], partitions: int | None) -> DataFrame:
    """Rows range partitioned on (key, order): a key with many rows spans several partitions."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    shared_dir(df.sparkSession)
    s = df.repartitionByRange(n, F.col(key), *order).withColumn("_pid", F.spark_partition_id())
    return s.checkpoint(eager=True)


def _as_cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def ordered_neighbors(df: DataFrame, key: str, order: list, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: the values of the previous and next row of the same key in ``order``.

    Equivalent to ``lag``/``lead`` over ``Window.partitionBy(key).orderBy(order)``
    (``order`` must be a total order within a key), but a key holding a large
    share of the rows is spread over several tasks: rows are range partitioned
    on (key, order), neighbours are found inside each partition, and rows at a
    partition edge take their neighbour from a per-partition boundary table
    (one row per partition, so broadcasting it is bounded by the partition count).
    """
    order = _as_cols(order)
    s = _split_by_range(df, key, order, partitions)
    w = Window.partitionBy("_pid", key).orderBy(*order)
    local = s.withColumns({
        **{f"prev_{c}": F.lag(c).over(w) for c in cols},
        **{f"next_{c}": F.lead(c).over(w) for c in cols},
        "_is_first": F.lag(F.lit(1)).over(w).isNull(),
        "_is_last": F.lead(F.lit(1)).over(w).isNull(),
        "_rn": F.row_number().over(w),
    })
    # Keys ascend across and within partitions; inside a key, the local row number follows ``order``.
    rank_key = F.struct(F.col(key), F.col("_rn"))
    edges = local.groupBy("_pid").agg(
        F.min_by(F.struct(F.col(key).alias("k"), *[F.col(c) for c in cols]), rank_key).alias("first"),
        F.max_by(F.struct(F.col(key).alias("k"), *[F.col(c) for c in cols]), rank_key).alias("last"))
    bw = Window.orderBy("_pid")
    edges = edges.select("_pid", F.lag("last").over(bw).alias("_before"), F.lead("first").over(bw).alias("_after"))
    j = local.join(F.broadcast(edges), "_pid", "left")
    from_before = F.col("_is_first") & (F.col("_before.k") == F.col(key))
    from_after = F.col("_is_last") & (F.col("_after.k") == F.col(key))
    fixes = {}
    for c in cols:
        fixes[f"prev_{c}"] = F.when(from_before, F.col(f"_before.{c}")).otherwise(F.col(f"prev_{c}"))
        fixes[f"next_{c}"] = F.when(from_after, F.col(f"_after.{c}")).otherwise(F.col(f"next_{c}"))
    return j.withColumns(fixes).drop("_pid", "_is_first", "_is_last", "_rn", "_before", "_after")


def rank_within(df: DataFrame, key: str, order: list, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add the 1-based ``row_number`` of each row within its key in ``order``, spreading hot keys over tasks.

    Rows of a key that continue from earlier partitions are offset by the
    number of that key's rows in those partitions, read from the
    per-partition boundary table.
    """
    order = _as_cols(order)
    s = _split_by_range(df, key, order, partitions)
    w = Window.partitionBy("_pid", key).orderBy(*order)
    local = s.withColumn("_local", F.row_number().over(w))
    rank_key = F.struct(F.col(key), F.col("_local"))
    edges = local.groupBy("_pid").agg(
        F.min_by(F.col(key), rank_key).alias("first_k"),
        F.max_by(F.struct(F.col(key).alias("k"), F.col("_local").alias("n")), rank_key).alias("last"))
    # Rows of each partition's last key, summed over the run of partitions that end in that key.
    run = Window.partitionBy("last.k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = edges.withColumn("_carry", F.sum("last.n").over(run))
    bw = Window.orderBy("_pid")
    edges = edges.select("_pid", "first_k", F.lag("last.k").over(bw).alias("_prev_k"),
                         F.lag("_carry").over(bw).alias("_prev_carry"))
    j = local.join(F.broadcast(edges), "_pid", "left")
    offset = F.when((F.col(key) == F.col("first_k")) & (F.col("_prev_k") == F.col(key)), F.col("_prev_carry")) \
        .otherwise(F.lit(0))
    return (j.withColumn(name, (F.col("_local") + offset).cast("int"))
            .drop("_pid", "_local", "first_k", "_prev_k", "_prev_carry"))


def running_sums(df: DataFrame, key: str, order: list, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``total_<c>``: the sum of ``c`` over the rows of the same key up to and including this one in ``order``.

    A key that spans several partitions carries its sums from one to the next
    through the per-partition boundary table.
    """
    order = _as_cols(order)
    s = _split_by_range(df, key, order, partitions)
    w = Window.partitionBy("_pid", key).orderBy(*order)
    up_to = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = s.withColumns({**{f"total_{c}": F.sum(c).over(up_to) for c in cols}, "_rn": F.row_number().over(w)})
    edges = local.groupBy("_pid").agg(
        F.max_by(F.struct(F.col(key).alias("k"), *[F.col(f"total_{c}").alias(c) for c in cols]), F.struct(F.col(key), F.col("_rn"))).alias("last"))
    run = Window.partitionBy("last.k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = edges.select("_pid", F.struct(F.col("last.k").alias("k"), *[F.sum(f"last.{c}").over(run).alias(c) for c in cols]).alias("sums"))
    edges = edges.select("_pid", F.lag("sums").over(Window.orderBy("_pid")).alias("_before"))
    j = local.join(F.broadcast(edges), "_pid", "left")
    carried = F.col("_before.k") == F.col(key)
    return j.withColumns({f"total_{c}": F.col(f"total_{c}") + F.when(carried, F.col(f"_before.{c}")).otherwise(0) for c in cols}).drop(
        "_pid", "_rn", "_before")
