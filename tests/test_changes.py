"""Retry and user-change jobs over their logs."""

from __future__ import annotations

from infraflow.plans import changes
from infraflow.plans.common import raw


def test_every_retry_has_one_outcome_and_state_is_kept(spark, sf_small):
    attempts = raw(spark, sf_small, "retry_attempts")
    got = changes.retry_pull_requests(spark, sf_small)
    assert sorted(r.seq for r in got.collect()) == sorted(r.seq for r in attempts.collect())
    path = got.inputFiles()[0].rsplit("/", 2)[0]
    updated = spark.read.parquet(f"{path}/requests")
    assert updated.count() == raw(spark, sf_small, "infra_requests").count()
    opened = got.where("outcome = 'pr_created'").join(attempts, "seq").select("jira_ticket_key", "pr_url").collect()
    state = {r.jira_ticket_key: r.pr_url for r in updated.collect()}
    assert opened and all(state[r.jira_ticket_key] == r.pr_url for r in opened)


def test_user_changes_keep_every_user(spark, sf_small):
    got = changes.apply_user_changes(spark, sf_small)
    assert got.count() == raw(spark, sf_small, "users").count()
