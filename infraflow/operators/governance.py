"""Access governance over the request table: effective grants, tag-governed views
and reachability through cross-account shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infraflow.functions import payload as P
from infraflow.sources.tables import norm_enum

LEVELS = ["readonly", "readwrite", "admin"]


def _level_or_default(p: Column, key: str) -> Column:
    v = P.field(p, key)
    return F.when(P.is_null_value(v), F.lit("readonly")).otherwise(P.text_of(v))


def effective_grants(requests: DataFrame) -> DataFrame:
    """Highest level per (principal, resource) over deployed access and sharing requests."""
    r = P.with_payload(requests.where(norm_enum("status") == "deployed")).where(P.ref("_p").isNotNull())
    p, t = P.ref("_p"), F.col("request_type")
    empty = F.array().cast("array<string>")
    principals = F.coalesce(P.string_list(P.field(p, "principal_arns")), empty)
    access = F.transform(principals, lambda x: F.struct(
        x.alias("principal"), P.text_of(P.field(p, "target_resource_arn")).alias("resource"),
        _level_or_default(p, "access_level").alias("level")))
    targets = F.coalesce(P.string_list(P.field(p, "target_account_ids")), empty)
    resources = F.coalesce(P.string_list(P.field(p, "resource_arns")), empty)
    share = F.flatten(F.transform(targets, lambda a: F.transform(resources, lambda res: F.struct(
        a.alias("principal"), res.alias("resource"), _level_or_default(p, "permission_type").alias("level")))))
    grants = F.when(t == "data-access", access).when(t == "cross-account-share", share)
    g = (r.select("id", F.explode(grants).alias("g")).select("id", "g.*")
         .where(F.col("level").isin(*LEVELS) & F.col("principal").isNotNull() & F.col("resource").isNotNull()))
    rank = F.array_position(F.array(*[F.lit(x) for x in LEVELS]), F.col("level"))
    return (g.groupBy("principal", "resource")
            .agg(F.max_by("level", rank).alias("level"), F.count_distinct("id").alias("requests")))


def governed_view(df: DataFrame, column_tags: dict[str, str], principal_tags: set[str],
                  row_filter: Column | None = None) -> DataFrame:
    """``df`` as a principal may see it: tagged columns it lacks become NULL, rows outside ``row_filter`` go."""
    out = df if row_filter is None else df.where(row_filter)
    cols = []
    for c in df.columns:
        tag = column_tags.get(c)
        visible = tag is None or tag in principal_tags
        cols.append(F.col(c) if visible else F.lit(None).cast(df.schema[c].dataType).alias(c))
    return out.select(*cols)


def share_edges(requests: DataFrame) -> DataFrame:
    """Account-to-account edges of deployed cross-account shares (repeats removed)."""
    r = P.with_payload(requests.where((F.col("request_type") == "cross-account-share")
                                      & (norm_enum("status") == "deployed")
                                      & (F.coalesce(F.col("account_id"), F.lit("")) != "")))
    targets = P.string_list(P.field(P.ref("_p"), "target_account_ids"))
    return (r.select(F.col("account_id").alias("src"), F.explode(targets).alias("dst"))
            .where(F.col("dst").isNotNull()).distinct())


def reachability(edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """All (source, target, hops) with the shortest path length, source != target.

    Breadth-first: each round extends the newest frontier by one edge and keeps
    only pairs not reached before (an anti join), so every pair is produced
    once at its shortest distance.  Lineage is cut with ``checkpoint`` every few
    rounds; the loop stops when a round adds nothing, which happens after at
    most as many rounds as the longest shortest path.
    """
    e = edges.select("src", "dst").distinct().cache()
    reached = e.where(F.col("src") != F.col("dst")).select(
        F.col("src").alias("source"), F.col("dst").alias("target"), F.lit(1).alias("hops"))
    frontier = e.select(F.col("src").alias("source"), F.col("dst").alias("node"))
    hops = 1
    while True:
        hops += 1
        step = (frontier.join(e, frontier["node"] == e["src"])
                .select("source", F.col("dst").alias("node")).distinct())
        seen = reached.select("source", F.col("target").alias("node"))
        new = step.where(F.col("source") != F.col("node")).join(seen, ["source", "node"], "left_anti")
        if hops % checkpoint_every == 0:
            new = new.checkpoint()
        else:
            new = new.cache()
        if new.isEmpty():
            break
        reached = reached.unionByName(new.select("source", F.col("node").alias("target"), F.lit(hops).alias("hops")))
        frontier = new
        if hops % checkpoint_every == 0:
            reached = reached.checkpoint()
    return reached


def ownership_findings(requests: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deployed requests whose requester or team cannot answer for them, one row per finding."""
    people = users.groupBy(F.col("email").alias("_email")).agg(F.max(F.coalesce("is_active", F.lit(True))).alias("_enabled"))
    teams = accounts.groupBy(F.col("team_name").alias("_team")).agg(
        F.max(F.coalesce(norm_enum("status") == "active", F.lit(False))).alias("_active"))
    r = (requests.where(norm_enum("status") == "deployed")
         .join(people, F.col("requester_email") == F.col("_email"), "left")
         .join(teams, F.col("team_name") == F.col("_team"), "left"))
    requester = (F.when(F.coalesce("requester_email", F.lit("")) == "", "no_requester")
                 .when(F.col("_enabled").isNull(), "unknown_requester").when(~F.col("_enabled"), "disabled_requester"))
    team = (F.when(F.coalesce("team_name", F.lit("")) == "", "no_team")
            .when(F.col("_active").isNull(), "unregistered_team").when(~F.col("_active"), "inactive_account"))
    found = F.array(F.struct(requester.alias("finding"), F.col("requester_email").alias("owner")),
                    F.struct(team.alias("finding"), F.col("team_name").alias("owner")))
    return (r.select("id", "jira_ticket_key", F.explode(found).alias("f")).where("f.finding is not null")
            .select("id", "f.finding", "jira_ticket_key", "f.owner"))
