"""Connected components of a link table, computed by joins that stay linear in the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infraflow.llm.common import written


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    moved = both.join(least, F.col("a") == F.col("u")).where(F.col("b") > F.col("a"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
    moved = links.join(least, F.col("a") == F.col("u")).where(F.col("b") != F.col("m"))
    return (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct())


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """(node, component): for every node that has a link, the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats, self
    links and links with a null end do not matter.  Stars are contracted in turn
    until every component is one star around its smallest node; each step
    aggregates before it shuffles, so a node with very many links is no hot spot.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
    links = links.where(F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("a") != F.col("b")))
    links = written(links.select("a", "b").distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        links = written(_small_star(_large_star(links)), "links")
        last, mark = mark, _mark(links)
        if mark == last:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
