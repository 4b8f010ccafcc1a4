"""Rows the source database would refuse: duplicate keys, orphans, missing required values, over-long text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column length limits of the request table, in characters.
REQUEST_LIMITS = {
    "jira_ticket_key": 50, "request_type": 50, "status": 30, "requester_email": 255, "team_name": 100,
    "cost_center": 50, "resource_name": 255, "environment": 20, "account_id": 20, "github_group": 255,
    "github_repo": 255, "pr_url": 500, "branch_name": 255,
}
EVENT_LIMITS = {"event_type": 50}
USER_LIMITS = {"email": 255, "full_name": 255, "team_name": 100}
ACCOUNT_LIMITS = {
    "account_id": 20, "environment": 20, "status": 30, "cost_center": 50, "jira_ticket_key": 50, "team_name": 100, "business_unit": 100,
    "ou_id": 100, "team_display_name": 255, "product_owner_email": 255, "account_name": 255, "account_email": 255, "github_group": 255,
    "github_repo": 255, "approved_by": 255, "state_bucket": 255, "pr_url": 500, "oidc_role_arn": 500,
}


def _findings(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    arr = F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks])
    return (df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                      F.explode(F.array_compact(arr)).alias("reason")))


def _too_long(limits: dict[str, int]) -> Column:
    return F.greatest(*[F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()]) \
        if len(limits) > 1 else F.coalesce(F.length(next(iter(limits))) > next(iter(limits.values())), F.lit(False))


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that stand on more than one row."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(key)


def _rows(ids: DataFrame, table: str, reason: str) -> DataFrame:
    return ids.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(reason).alias("reason"))


def check_integrity(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct (table_name, row_id, reason) findings over requests and events."""
    key = "jira_ticket_key"
    checks = [
        _findings(requests, "infra_requests", [
            ("null_required", F.col(key).isNull() | F.col("request_type").isNull() | F.col("status").isNull()),
            ("too_long", _too_long(REQUEST_LIMITS))]),
        _rows(_repeated(requests, "id"), "infra_requests", "duplicate_id"),
        _rows(requests.join(_repeated(requests, key), key, "left_semi"), "infra_requests", "duplicate_ticket"),
        _findings(events, "request_events", [
            ("null_required", F.col("request_id").isNull() | F.col("event_type").isNull()),
            ("too_long", _too_long(EVENT_LIMITS))]),
        _rows(_repeated(events, "id"), "request_events", "duplicate_id"),
        _rows(events.join(requests.select(F.col("id").alias("request_id")), "request_id", "left_anti"),
              "request_events", "orphan"),
    ]
    return reduce(DataFrame.unionByName, checks).distinct()


def check_registry(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (table_name, row_id, reason) findings over users and team accounts."""
    def missing(*columns: str) -> Column:
        return reduce(Column.__or__, [F.col(c).isNull() for c in columns])

    checks = [
        _findings(users, "users", [("null_required", missing("email", "full_name", "team_name", "role", "is_active", "created_at")),
                                   ("too_long", _too_long(USER_LIMITS))]),
        _rows(users.join(_repeated(users, "email"), "email", "left_semi"), "users", "duplicate_key"),
        _findings(accounts, "team_accounts", [("null_required", missing("team_name", "product_owner_email", "status")),
                                              ("too_long", _too_long(ACCOUNT_LIMITS))]),
        _rows(accounts.join(_repeated(accounts, "team_name"), "team_name", "left_semi"), "team_accounts", "duplicate_key"),
    ]
    return reduce(DataFrame.unionByName, checks).distinct()
