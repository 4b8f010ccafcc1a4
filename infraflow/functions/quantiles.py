"""Exact order statistics per group without holding a whole group in one task.

``percentile_disc`` keeps every value of a group together.  Instead, a first
pass finds, per group, the count ``n`` and an approximate bracket ``[lo, hi]``
(``percentile_approx`` at ``q -/+ 2/accuracy``; its rank error is at most
``n/accuracy``, so the exact answer lies inside).  A second pass counts the
values below ``lo``, equal to ``lo`` and to ``hi``, and collects only the
values strictly inside the bracket, whose number is bounded by about
``6 n / accuracy``.  The exact ``ceil(q n)``-th smallest value is then read
from those counts and that short sorted list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantile_disc(df: DataFrame, groups: list[str], value: str, q: float, accuracy: int = 10000,
                        name: str = "quantile") -> DataFrame:
    """Per group: ``n`` and the ``ceil(q * n)``-th smallest ``value`` (the discrete percentile)."""
    delta = 2.0 / accuracy
    lo_q, hi_q = max(0.0, q - delta), min(1.0, q + delta)
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"))
    stats = stats.select(*groups, "n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    v = F.col("_v")
    # Group keys may be NULL; NULL groups are groups too, so join null-safely.
    renamed = stats.select(*[F.col(g).alias(f"_k{i}") for i, g in enumerate(groups)], "n", "_lo", "_hi")
    cond = [vals[g].eqNullSafe(renamed[f"_k{i}"]) for i, g in enumerate(groups)]
    joined = vals.join(renamed, cond, "inner").drop(*[f"_k{i}" for i in range(len(groups))])
    inside = joined.groupBy(*groups, "n", "_lo", "_hi").agg(
        F.count_if(v < F.col("_lo")).alias("_below"),
        F.count_if(v == F.col("_lo")).alias("_at_lo"),
        F.count_if(v == F.col("_hi")).alias("_at_hi"),
        F.array_sort(F.collect_list(F.when((v > F.col("_lo")) & (v < F.col("_hi")), v))).alias("_mid"))
    rank = F.ceil(F.lit(q) * F.col("n")).cast("long")
    r1 = rank - F.col("_below")
    r2 = r1 - F.col("_at_lo")
    answer = (F.when(r1 <= F.col("_at_lo"), F.col("_lo"))
              .when(r2 <= F.size("_mid"), F.element_at("_mid", r2.cast("int")))
              .otherwise(F.col("_hi")))
    return inside.select(*groups, "n", answer.alias(name))
