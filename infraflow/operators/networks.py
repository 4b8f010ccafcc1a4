"""Overlapping network ranges within a scope (such as a team).

CIDR blocks are nested or disjoint, so two blocks overlap exactly when the
shorter-prefix one contains the other.  Each network lists its ancestor
blocks (the base masked to every prefix length up to its own); an equi-join of
a network's own block with others' ancestors on (scope, prefix, base) finds
every containing pair without comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infraflow.functions import network as N


def cidr_conflicts(networks: DataFrame, scope: str = "team_name") -> DataFrame:
    """Overlapping pairs ``(id_a < id_b)`` of networks in the same scope.

    ``networks`` has ``id``, ``scope`` and ``cidr`` (text); invalid blocks are skipped.
    """
    nets = (networks.select("id", scope, "cidr", N.parse_cidr(F.col("cidr")).alias("c"))
            .where(F.col("c").isNotNull()).dropDuplicates(["id"]))
    own = nets.select(F.col("id").alias("outer_id"), scope, F.col("cidr").alias("outer_cidr"),
                      F.col("c.prefix").alias("prefix"), F.col("c.base").alias("base"))
    ancestors = nets.select(F.col("id").alias("inner_id"), scope, F.col("cidr").alias("inner_cidr"), "c",
                            F.explode(F.sequence(F.lit(0), F.col("c.prefix"))).alias("prefix"))
    ancestors = ancestors.select("inner_id", scope, "inner_cidr", "prefix",
                                 F.col("c.prefix").alias("inner_prefix"),
                                 F.col("c.base").bitwiseAND(N.mask(F.col("prefix"))).alias("base"))
    # Identical blocks contain each other; the order of their ids keeps one of the two matches.
    pairs = (own.join(ancestors, [scope, "prefix", "base"])
             .where((F.col("inner_prefix") > F.col("prefix")) | (F.col("outer_id") < F.col("inner_id"))))
    a_first = F.col("outer_id") < F.col("inner_id")
    return pairs.select(
        scope,
        F.when(a_first, F.col("outer_id")).otherwise(F.col("inner_id")).alias("id_a"),
        F.when(a_first, F.col("inner_id")).otherwise(F.col("outer_id")).alias("id_b"),
        F.when(a_first, F.col("outer_cidr")).otherwise(F.col("inner_cidr")).alias("cidr_a"),
        F.when(a_first, F.col("inner_cidr")).otherwise(F.col("outer_cidr")).alias("cidr_b"))
