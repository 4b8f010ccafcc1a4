"""Request and account reads: filters, pages, top-k lists and event timelines.

Filters are plain predicates, so Spark pushes the equality ones into the
Parquet scan.  Top-k lists use ``orderBy().limit()`` (a distributed top-k that
keeps only k rows per task) or a per-group window whose limit Spark applies
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infraflow.functions.sequence import global_rank, rank_within
from infraflow.functions.text import contains_like, contains_plain
from infraflow.sources.tables import norm_enum

REQUEST_SUMMARY = ["id", "jira_ticket_key", "request_type", "status", "team_name", "environment",
                   "resource_name", "created_at"]

def newest_first() -> list[Column]:
    """Newest first; ties broken by the higher id."""
    return [F.desc("created_at"), F.desc("id")]


def filter_requests(requests: DataFrame, status: str = "", request_type: str = "", team: str = "",
                    environment: str = "", search: str = "") -> DataFrame:
    """Requests matching the AND of the non-empty filters; status shown normalized.

    Status, type and environment match exactly; team and search are
    case-insensitive LIKE patterns (search covers ticket key or resource name).
    """
    conds: list[Column] = []
    if status:
        conds.append(norm_enum("status") == status)
    if request_type:
        conds.append(F.col("request_type") == request_type)
    if environment:
        conds.append(F.col("environment") == environment)
    if team:
        conds.append(contains_like(F.col("team_name"), team))
    if search:
        conds.append(F.coalesce(contains_like(F.col("jira_ticket_key"), search), F.lit(False))
                     | F.coalesce(contains_like(F.col("resource_name"), search), F.lit(False)))
    out = requests
    for c in conds:
        out = out.where(c)
    return out.withColumn("status", norm_enum("status")).select(*REQUEST_SUMMARY)


def filter_accounts(accounts: DataFrame, status: str = "", business_unit: str = "", search: str = "") -> DataFrame:
    """Accounts matching the non-empty filters: exact status, LIKE on unit, search on name, owner or display name."""
    out = accounts
    if status:
        out = out.where(norm_enum("status") == status)
    if business_unit:
        out = out.where(contains_like(F.col("business_unit"), business_unit))
    if search:
        cols = ["team_name", "product_owner_email", "team_display_name"]
        out = out.where(F.greatest(*[F.coalesce(contains_like(F.col(c), search), F.lit(False)) for c in cols]))
    return out.select("id", "team_name", norm_enum("status").alias("status"), "business_unit",
                      "product_owner_email")


def lookup_accounts(teams: DataFrame, accounts: DataFrame, active_only: bool = True) -> DataFrame:
    """Account details per team name, or ``not_found`` / ``not_active``."""
    acc = accounts.select("team_name", norm_enum("status").alias("acc_status"), "account_id", "github_group",
                          "github_repo", "environment", "oidc_role_arn")
    joined = teams.select("team_name").join(acc, "team_name", "left")
    outcome = (F.when(F.col("acc_status").isNull(), "not_found")
               .when(F.lit(active_only) & (F.col("acc_status") != "active"), "not_active")
               .otherwise("found"))
    found = outcome == "found"
    return joined.select(
        "team_name", outcome.alias("outcome"),
        *[F.when(found, F.col(c)).alias(c) for c in
          ["account_id", "github_group", "github_repo", "environment", "oidc_role_arn"]])


# Pages that end within so many rows are cut from a top-N; later ones from a distributed numbering of all rows.
SHALLOW_ROWS = 10_000


def paginate(df: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page, newest first, with the 1-based position in the full order."""
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    if offset < 0:
        raise ValueError("offset must be 0 or more")
    if offset + limit > SHALLOW_ROWS:
        place = global_rank(df, newest_first(), "position").withColumn("position", F.col("position") + 1)
        return place.where(F.col("position").between(offset + 1, offset + limit))
    # Distributed top-(offset+limit): each task keeps at most that many rows.
    head = df.orderBy(*newest_first()).limit(offset + limit)
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("bigint"))
    return ranked.where(F.col("position") > offset)


def recent_requests(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k newest requests of every team (blank teams left out)."""
    w = Window.partitionBy("team_name").orderBy(*newest_first())
    return (requests.where(F.col("team_name").isNotNull() & (F.col("team_name") != ""))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("team_name", F.col("rank").cast("int"), "id", "jira_ticket_key", "created_at"))


def quick_search(requests: DataFrame, term: str, k: int = 8) -> DataFrame:
    """The k newest requests whose ticket key or resource name contains ``term`` (any case)."""
    if not term.strip():
        return requests.limit(0).select(F.lit(0).alias("rank"), "id", "jira_ticket_key", "resource_name")
    hit = (F.coalesce(contains_plain(F.col("jira_ticket_key"), term), F.lit(False))
           | F.coalesce(contains_plain(F.col("resource_name"), term), F.lit(False)))
    top = requests.where(hit).orderBy(*newest_first()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*newest_first())).alias("rank"),
                      "id", "jira_ticket_key", "resource_name")


def distinct_events(events: DataFrame) -> DataFrame:
    """Event rows once each: re-delivered copies share their id."""
    return events.dropDuplicates(["id"])


def activity_feed(events: DataFrame, requests: DataFrame, limit: int = 50) -> DataFrame:
    """The newest events of known requests with their request's ticket, type and requester.

    Only a distributed top-N of the events is read (each task keeps its N
    newest rows), joined to the requests and de-duplicated.  Re-delivered
    copies and events of unknown requests can leave fewer than ``limit`` rows;
    then N grows and the top-N is taken again, so no step shuffles the whole
    event table.
    """
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    req = requests.select(F.col("id").alias("request_id"), "jira_ticket_key", "request_type", "requester_email")
    ev = events.select("id", "request_id", "event_type", "created_at")
    n = 2 * limit
    while True:
        cand = ev.orderBy(*newest_first()).limit(n)
        matched = cand.join(req, "request_id", "inner").dropDuplicates(["id"]).cache()
        if matched.count() >= limit or cand.count() < n:
            break
        matched.unpersist()
        n *= 4
    top = matched.orderBy(*newest_first()).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*newest_first())).alias("position"),
                      F.col("id").alias("event_id"), "event_type", "created_at", "jira_ticket_key",
                      "request_type", "requester_email")


def request_details(requests: DataFrame, events: DataFrame, keys: DataFrame | None = None,
                    request_type: str = "") -> DataFrame:
    """Requests with their events nested oldest first.

    ``keys`` (a ``jira_ticket_key`` column) and ``request_type`` narrow the
    requests, as a detail page for one ticket or one kind of request does.

    Events are grouped by request with a set aggregate, which also drops
    re-delivered copies (they are identical) during the map-side partial
    aggregation, so one shuffle on the request id serves both.
    """
    nested = (events.groupBy("request_id")
              .agg(F.array_sort(F.collect_set(F.struct("created_at", "id", "event_type"))).alias("ev")))
    nested = nested.select(
        "request_id",
        F.transform("ev", lambda e: F.struct(e["id"].alias("id"), e["event_type"].alias("event_type"),
                                             e["created_at"].alias("created_at"))).alias("events"))
    empty = F.array().cast("array<struct<id:bigint,event_type:string,created_at:timestamp>>")
    if keys is not None:
        requests = requests.join(keys.select("jira_ticket_key"), "jira_ticket_key", "left_semi")
    if request_type:
        requests = requests.where(F.col("request_type") == request_type)
    return (requests.select("id", "jira_ticket_key")
            .join(nested, requests["id"] == nested["request_id"], "left")
            .select("id", "jira_ticket_key", F.coalesce("events", empty).alias("events"))
            .select("id", "jira_ticket_key", F.size("events").alias("n_events"), "events"))


def request_timelines(requests: DataFrame, events: DataFrame, keys: DataFrame) -> DataFrame:
    """Events of the given tickets newest first; unknown tickets give a ``not_found`` row."""
    k = keys.select(F.col("jira_ticket_key")).distinct()
    req = requests.select(F.col("id").alias("request_id"), "jira_ticket_key")
    known = k.join(req, "jira_ticket_key", "left")
    missing = known.where(F.col("request_id").isNull()).select(
        "jira_ticket_key", F.lit("not_found").alias("outcome"), F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("timestamp").alias("created_at"))
    named = known.where(F.col("request_id").isNotNull())
    ev = distinct_events(events.select("id", "request_id", "event_type", "created_at")
                         .join(named.select("request_id"), "request_id", "left_semi"))
    found = named.join(ev, "request_id", "inner")
    found = rank_within(found, "jira_ticket_key", newest_first(), "position")
    found = found.select("jira_ticket_key", F.lit("found").alias("outcome"), "position",
                         F.col("id").alias("event_id"), "event_type", "created_at")
    return found.unionByName(missing)
