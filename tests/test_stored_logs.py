"""Live jobs on logs stored as folders of several files."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json

from infraflow.plans import ingestion
from infraflow.sources.tables import SCHEMAS
from table_rows import stored_folder

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def row(spark, table: str, **values) -> tuple:
    return tuple({**{c: None for c in spark.createDataFrame([], SCHEMAS[table]).columns}, **values}.values())


def test_forms(spark, tmp_path):
    forms = [row(spark, "request_forms", seq=i, ts=START, request_type="vpc", payload=json.dumps({"n": i % 5})) for i in range(10)]
    got = ingestion.form_intake_stream(spark, stored_folder(spark, tmp_path, request_forms=forms)).collect()
    assert sorted(r.payload for r in got) == [json.dumps({"n": n}) for n in range(5)]


def callbacks_folder(spark, path) -> str:
    """Two tickets; eight callbacks, the last of each ticket late."""
    requests = [row(spark, "infra_requests", id=i, jira_ticket_key=f"INFRA-{i}", request_type="vpc", status="pending", requester_email="a@x")
                for i in (0, 1)]
    statuses = ["plan_running", "provisioning", "deployed", "failed"]
    callbacks = [row(spark, "status_callbacks", seq=i, ts=START + dt.timedelta(hours=i if i < 6 else 0), jira_ticket_key=f"INFRA-{i % 2}",
                     status=statuses[i // 2]) for i in range(8)]
    return stored_folder(spark, path, infra_requests=requests, status_callbacks=callbacks)
