"""Skew-safe ordered scans agree with plain windows, including a key that spans many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infraflow.functions.sequence import global_rank, ordered_neighbors, rank_within
from table_rows import rows_of


def _data(spark):
    # One hot key with most rows, several small keys, and ties in ts broken by seq.
    base = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("k-small-"), (F.col("id") % 17).cast("string")))
        .otherwise(F.lit("hot")).alias("key"),
        (F.col("id") % 97).alias("ts"), F.col("id").alias("seq"), (F.col("id") * 7 % 11).alias("v"))
    return base


def test_neighbors_match_window(spark):
    df = _data(spark)
    got = ordered_neighbors(df, "key", ["ts", "seq"], ["v", "seq"], partitions=16) \
        .select("seq", "prev_v", "next_v", "prev_seq", "next_seq")
    w = Window.partitionBy("key").orderBy("ts", "seq")
    exp = df.select("seq", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                    F.lag("seq").over(w).alias("prev_seq"), F.lead("seq").over(w).alias("next_seq"))
    assert rows_of(got) == rows_of(exp)


def test_rank_within_matches_row_number(spark):
    df = _data(spark)
    got = rank_within(df, "key", [F.desc("ts"), F.desc("seq")], partitions=16).select("seq", "rank")
    w = Window.partitionBy("key").orderBy(F.desc("ts"), F.desc("seq"))
    exp = df.select("seq", F.row_number().over(w).alias("rank"))
    assert rows_of(got) == rows_of(exp)


def test_global_rank_dense(spark):
    df = _data(spark)
    ranks = sorted(r.rank0 for r in global_rank(df, ["ts", "seq"], partitions=7).collect())
    assert ranks == list(range(3000))


def test_exact_quantile_matches_sort(spark):
    from infraflow.functions.quantiles import exact_quantile_disc
    import math
    # Groups with many ties, a single value, and a long tail.
    rows = [("a", float(i % 7)) for i in range(5000)] + [("b", 3.0)] + [("c", float(i) ** 1.5) for i in range(2000)]
    rows += [(None, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.quantile) for r in exact_quantile_disc(df, ["g"], "v", 0.99, accuracy=100).collect()}
    for g in ["a", "b", "c", None]:
        vals = sorted(v for k, v in rows if k == g)
        assert got[g] == (len(vals), vals[math.ceil(0.99 * len(vals)) - 1]), g
