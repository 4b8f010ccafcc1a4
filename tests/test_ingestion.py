"""Ingestion jobs: every form or issue ends as exactly one request or one reject."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
from infraflow.plans import ingestion
from table_rows import rows_of


def test_webhook_ingest_inserts_each_key_once(spark, sf_medium):
    out = ingestion.ingest_issue_webhooks(spark, sf_medium)
    keys = [r.jira_ticket_key for r in out.collect()]
    assert len(keys) == len(set(keys))
    existing = {r["jira_ticket_key"] for r in pq.read_table(f"{sf_medium}/infra_requests.parquet").to_pylist()}
    assert not set(keys) & existing


def test_webhook_stream_stores_what_the_batch_job_stores(spark, sf_medium):
    stream = ingestion.ingest_webhook_stream(spark, sf_medium)
    batch = ingestion.ingest_issue_webhooks(spark, sf_medium)
    assert rows_of(stream.select(batch.columns)) == rows_of(batch)
    assert batch.count() > 0
    assert rows_of(ingestion.ingest_webhook_stream(spark, sf_medium)) == rows_of(stream)


def test_created_messages_carry_the_stored_ticket(spark, sf_medium):
    requests = {r.seq: r for r in ingestion.ingest_portal_requests(spark, sf_medium).collect()}
    for _ in range(2):  # a second call adds nothing
        messages = ingestion.created_feed(spark, sf_medium).collect()
        assert sorted(m.seq for m in messages) == sorted(requests)
    for m in messages:
        r = requests[m.seq]
        assert m.ticket_key == r.jira_ticket_key and m.requester_email == (r.requester_email or "")
        assert m.message == f"New {r.request_type} request: {r.resource_name or ''} ({r.jira_ticket_key})"
