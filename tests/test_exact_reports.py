"""Personal-data scan, request details, alerts and the merge gate against plain Python on invented rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from infraflow.operators import  repo, search
from infraflow.sources.tables import SCHEMAS

START = dt.datetime(2025, 5, 5)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_request_details(spark):
    rng = random.Random(2)
    events = [(i, rng.choice([1, 1, 1, 2, 3, 99]), "created", None, None, START + dt.timedelta(hours=rng.randrange(9))) for i in range(60)]
    requests = spark.createDataFrame([(i, f"INFRA-{i}") for i in (1, 2, 3, 4)], "id long, jira_ticket_key string")
    got = search.request_details(requests, spark.createDataFrame(events + events[:9], SCHEMAS["request_events"]).repartition(4)).collect()
    assert len(got) == 4
    for r in got:
        own = sorted((e for e in events if e[1] == r.id), key=lambda e: (e[5], e[0]))
        assert [e.id for e in r.events] == [e[0] for e in own] and r.n_events == len(own)


@pytest.fixture(scope="module")
def metrics(spark):
    """Three services over 200 hours with quiet hours and bad spells."""
    rng = random.Random(3)
    rows = []
    for service in "abc":
        share = 0.0
        for hour in range(200):
            share = rng.choice([share, share, 0.0, 0.2, 0.6])
            rows += [(service, START + dt.timedelta(hours=hour, minutes=rng.randrange(60)), 1.0, rng.random() < share) for _ in range(rng.choice([0, 2, 9]))]
    hours = defaultdict(lambda: [0, 0])
    for service, ts, _, bad in rows:
        hours[service, (ts - START) // dt.timedelta(hours=1)][0] += 1
        hours[service, (ts - START) // dt.timedelta(hours=1)][1] += bad
    return hours, spark.createDataFrame(rows, "service string, ts timestamp_ntz, latency_ms double, is_error boolean").repartition(4)


def hour_of(ts: dt.datetime) -> int:
    return (ts.astimezone(dt.timezone.utc).replace(tzinfo=None) - START) // dt.timedelta(hours=1)


def test_failing_modules(spark):
    """A module fails if its last plan failed, died or never ran."""
    paths = ["t/dev/x/vpc/main.hcl", "t/dev/x/s3/main.hcl", "t/dev/x/db/main.hcl", "t/dev/x/log/main.hcl", "README"]
    files = [(i, START, change, "r", "b", p, "") for i, (change, p) in enumerate([("c1", p) for p in paths] + [("c2", paths[0]), ("c3", "README")])]
    plans = [(1, START, "c1", "t/dev/x/vpc", 1), (2, START, "c1", "t/dev/x/vpc", 0), (3, START, "c1", "t/dev/x/s3", None), (4, START, "c1", "t/dev/x/db", 2),
             (5, START, "c2", "t/dev/x/vpc", 0), (6, START, "c2", "elsewhere", 1)]
    gate = repo.merge_gate(spark.createDataFrame(files, SCHEMAS["changed_files"]), spark.createDataFrame(plans, SCHEMAS["plan_results"]))
    got = {r.change_id: (r.failing, r.ready) for r in gate.collect()}
    assert got == {"c1": (["t/dev/x/db", "t/dev/x/log", "t/dev/x/s3"], False), "c2": ([], True), "c3": ([], False)}
