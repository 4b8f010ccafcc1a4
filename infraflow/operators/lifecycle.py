"""Pull-request retries on requests and admin changes to users.

Both are folds of a command log over a table.  Their rules only depend on the
first success (retries) or on roles as of the start of the batch (user
changes), so they reduce to aggregates per key: no ordered scan is needed and a
busy key does not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infraflow.functions.catalog import REQUEST_TYPES, ROLES
from infraflow.operators.manifests import pr_number
from infraflow.sources.tables import norm_enum


def _before(a, b):
    """``a`` sorts before ``b``, both ``struct(ts, seq)``."""
    return (a["ts"] < b["ts"]) | ((a["ts"] == b["ts"]) & (a["seq"] < b["seq"]))


def apply_retries(requests: DataFrame, attempts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply pull-request retry attempts; return (updated requests, events, rejects).

    Only requests of a known type without a PR URL take attempts.  A failed
    attempt stores its error and emits ``retry_failed``; the first successful
    one (a non-empty URL) stores URL, number and files, sets ``plan_running``,
    clears the error and emits ``pr_created``; every later attempt is rejected.
    """
    req = requests.select(F.col("id").alias("request_id"), "jira_ticket_key", "request_type",
                          F.coalesce("pr_url", F.lit("")).alias("base_pr_url"))
    a = attempts.join(req, "jira_ticket_key", "left")
    success = F.coalesce(F.col("pr_url"), F.lit("")) != ""
    eligible = F.col("request_id").isNotNull() & F.col("request_type").isin(*REQUEST_TYPES) & \
        (F.col("base_pr_url") == "")
    first = (a.where(eligible & success).groupBy("jira_ticket_key")
             .agg(F.min(F.struct("ts", "seq")).alias("first_ok")))
    a = a.join(first, "jira_ticket_key", "left")
    at = F.struct("ts", "seq")
    after_success = F.col("first_ok").isNotNull() & _before(F.col("first_ok"), at)
    outcome = (F.when(F.col("request_id").isNull(), "not_found")
               .when(~F.col("request_type").isin(*REQUEST_TYPES), "unknown_type")
               .when(F.col("base_pr_url") != "", "has_pr")
               .when(after_success, "has_pr")
               .when(success, "pr_created").otherwise("retry_failed"))
    a = a.withColumn("outcome", outcome)
    applied = a.where(F.col("outcome").isin("pr_created", "retry_failed"))
    events = applied.select("seq", "request_id", F.col("outcome").alias("event_type"),
                            F.when(F.col("outcome") == "pr_created",
                                   F.to_json(F.struct(F.col("pr_url"), F.lit(True).alias("retry"))))
                            .otherwise(F.to_json(F.struct(F.col("error").alias("error")))).alias("metadata_json"),
                            F.col("ts").alias("created_at"))
    order = F.struct("ts", "seq")
    ok = F.col("outcome") == "pr_created"
    state = applied.groupBy("request_id").agg(
        F.max_by(F.struct("pr_url", "file_paths", "ts"), F.when(ok, order)).alias("ok"),
        F.max_by("error", F.when(~ok, order)).alias("last_error"))
    j = requests.join(state, requests["id"] == state["request_id"], "left")
    has_ok = F.col("ok").isNotNull()
    updated = j.select(
        *[c for c in requests.columns if c not in ("status", "pr_url", "pr_number", "file_paths", "files_created",
                                                   "error_message", "updated_at")],
        F.when(has_ok, F.lit("plan_running")).otherwise(F.col("status")).alias("status"),
        F.when(has_ok, F.col("ok.pr_url")).otherwise(F.col("pr_url")).alias("pr_url"),
        F.when(has_ok, pr_number(F.col("ok.pr_url"))).otherwise(F.col("pr_number")).alias("pr_number"),
        F.when(has_ok, F.col("ok.file_paths")).otherwise(F.col("file_paths")).alias("file_paths"),
        F.when(has_ok, F.coalesce(F.size("ok.file_paths"), F.lit(0))).otherwise(F.col("files_created"))
        .cast("int").alias("files_created"),
        F.when(has_ok, F.lit(None).cast("string")).otherwise(F.coalesce("last_error", "error_message"))
        .alias("error_message"),
        F.when(has_ok, F.col("ok.ts")).otherwise(F.col("updated_at")).alias("updated_at"))
    rejects = a.where(~F.col("outcome").isin("pr_created", "retry_failed")).select(
        "seq", "jira_ticket_key", F.col("outcome").alias("reason"))
    return updated, events, rejects


def apply_user_changes(users: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply admin role and activation changes; return (users, rejects).

    Checks in order: the actor is an admin (roles as of the start of the
    batch), the role is valid, the target exists, the target is not the
    actor.  The last valid change of each field per user wins.
    """
    roles = users.select(F.col("id").alias("actor_id"), norm_enum("role").alias("actor_role"))
    targets = users.select(F.col("id").alias("user_id"), F.lit(True).alias("target_exists"))
    c = changes.join(roles, "actor_id", "left").join(targets, "user_id", "left")
    reason = (F.when(F.coalesce(F.col("actor_role"), F.lit("")) != "admin", "not_admin")
              .when(F.col("role").isNotNull() & ~F.col("role").isin(*ROLES), "invalid_role")
              .when(F.col("target_exists").isNull(), "not_found")
              .when(F.col("user_id") == F.col("actor_id"), "self_change"))
    c = c.withColumn("reason", reason)
    ok = c.where(F.col("reason").isNull())
    order = F.struct("ts", "seq")
    state = ok.groupBy("user_id").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), order)).alias("new_role"),
        F.max_by("is_active", F.when(F.col("is_active").isNotNull(), order)).alias("new_active"))
    j = users.join(state, users["id"] == state["user_id"], "left")
    out = j.select(*[c2 for c2 in users.columns if c2 not in ("role", "is_active")],
                   F.coalesce("new_role", norm_enum("role")).alias("role"),
                   F.coalesce("new_active", "is_active").alias("is_active"))
    rejects = c.where(F.col("reason").isNotNull()).select("seq", "actor_id", "user_id", "reason")
    return out, rejects
