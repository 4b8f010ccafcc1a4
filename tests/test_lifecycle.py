"""Retry and user-change folds on their logs, against sequential Python models."""

from __future__ import annotations

import pyarrow.parquet as pq

from infraflow.plans import changes as changes_job
from infraflow.plans.common import raw
from infraflow.operators import lifecycle


def test_retry_state(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    # Made-up request rows and attempts.
    reqs = spark.createDataFrame(
        [(1, "INFRA-1", "vpc", "pending", "", None, None, 0, "old", t)],
        "id long, jira_ticket_key string, request_type string, status string, pr_url string, pr_number int, "
        "file_paths array<string>, files_created int, error_message string, updated_at timestamp")
    att = spark.createDataFrame(
        [("INFRA-1", "", None, "boom", t + dt.timedelta(hours=1), 1),
         ("INFRA-1", "https://x/pull/5/", ["a", "b"], None, t + dt.timedelta(hours=2), 2),
         ("INFRA-1", "https://x/pull/6", None, None, t + dt.timedelta(hours=3), 3)],
        "jira_ticket_key string, pr_url string, file_paths array<string>, error string, ts timestamp, seq long")
    updated, events, rejects = lifecycle.apply_retries(reqs, att)
    r = updated.first()
    assert (r.status, r.pr_number, r.files_created, r.error_message) == ("plan_running", 5, 2, None)
    assert sorted(e.event_type for e in events.collect()) == ["pr_created", "retry_failed"]
    assert [x.reason for x in rejects.collect()] == ["has_pr"]


def test_user_changes_model(spark, sf_medium):
    users = {u["id"]: u for u in pq.read_table(f"{sf_medium}/users.parquet").to_pylist()}
    start_roles = {i: (u["role"] or "").strip().lower() for i, u in users.items()}
    state = {i: {"role": (u["role"] or "viewer").strip().lower(), "is_active": u["is_active"]} for i, u in users.items()}
    changes = sorted(raw(spark, sf_medium, "user_changes").collect(), key=lambda c: (c.ts, c.seq))
    for c in changes:
        if start_roles.get(c.actor_id) != "admin" or c.role not in (None, "admin", "viewer") or c.user_id not in users \
                or c.user_id == c.actor_id:
            continue
        given = {"role": c.role, "is_active": c.is_active}
        state[c.user_id] |= {k: v for k, v in given.items() if v is not None}
    got = {r.id: {"role": r.role, "is_active": r.is_active} for r in changes_job.apply_user_changes(spark, sf_medium).collect()}
    assert got == state
