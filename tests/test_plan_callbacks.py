"""Status callbacks made from plan results, against a replay of the results one by one; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from infraflow.operators import repo
from infraflow.plans import outputs
from infraflow.session import output_dir, run_name
from infraflow.sources.tables import SCHEMAS
from table_rows import stored_folder

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
BRANCHES = {"big": "infra/INFRA-1-eks", "second": "self-service/OPS-2-s3-copy", "same ticket": "infra/INFRA-1-again", "unknown": "infra/INFRA-9-rds",
            "no ticket": "feature/INFRA-1-x", "no files": "infra/INFRA-3-vpc", "short": "infra/INFRA-3"}


def changes_and_plans(n: int) -> tuple[list[tuple], list[tuple]]:
    """Two thirds of all results belong to one change, and most of those to one of its modules."""
    rng, files, plans = random.Random(5), [], []
    for change, branch in BRANCHES.items():
        for i in range(4 if change == "big" else 2):
            name = "readme.md" if change == "no files" else "main.hcl"
            files.append((len(files), START + dt.timedelta(seconds=i), change, "repo", branch if not i else "infra/INFRA-2-late", f"a/dev/eu/vpc/m{i}/{name}", ""))
    for seq in range(n):
        change = "big" if rng.random() < 0.66 else rng.choice(list(BRANCHES))
        module = 0 if rng.random() < 0.6 else rng.randrange(5)
        plans.append((seq, START + dt.timedelta(minutes=rng.randrange(n // 2)), change, f"a/dev/eu/vpc/m{module}", rng.choice([0, 0, 0, 0, 1, None])))
    return files, plans


def replay(plans: list[tuple]) -> list[tuple]:
    tickets = {"big": ("INFRA-1", 4), "second": ("OPS-2", 2), "same ticket": ("INFRA-1", 2)}
    latest, status, out = {c: {} for c in tickets}, {}, []
    for seq, ts, change, directory, code in sorted(plans, key=lambda p: (p[1], p[0])):
        if change not in tickets or int(directory[-1]) >= tickets[change][1]:
            continue
        own = latest[change]
        own[directory] = code
        now = ("plan_failed" if any(c != 0 for c in own.values()) else
               "awaiting_approval" if len(own) == tickets[change][1] else "plan_running")
        if status.get(change) != now:
            out.append((seq, ts, change, tickets[change][0], now))
        status[change] = now
    return sorted(out)


def rows(df) -> list[tuple]:
    return sorted((r.seq, r.ts.astimezone(dt.timezone.utc), r.change_id, r.jira_ticket_key, r.status) for r in df.collect())


def test_callbacks_follow_the_plans(spark):
    files, plans = changes_and_plans(600)
    frames = [spark.createDataFrame(files, SCHEMAS["changed_files"]), spark.createDataFrame(plans, SCHEMAS["plan_results"]).repartition(4)]
    requests = spark.createDataFrame([("INFRA-1",), ("OPS-2",), ("INFRA-2",), ("INFRA-3",)], "jira_ticket_key string")
    got = rows(repo.plan_callbacks(*frames, requests))
    assert got == replay(plans) and {r[4] for r in got} == {"plan_failed", "awaiting_approval", "plan_running"}
    assert repo.plan_callbacks(frames[0], frames[1].limit(0), requests).count() == 0


def test_a_rerun_appends_nothing_and_a_grown_log_only_its_new_callbacks(spark, tmp_path):
    files, plans = changes_and_plans(120)
    plans.sort(key=lambda p: (p[1], p[0]))
    tickets = [{"id": i, "jira_ticket_key": key} for i, key in enumerate(["INFRA-1", "OPS-2", "INFRA-2", "INFRA-3"])]
    columns = spark.createDataFrame([], SCHEMAS["infra_requests"]).columns
    requests = [tuple(t.get(c) for c in columns) for t in tickets]
    for part in (plans[:70], plans[:70], plans):
        folder = stored_folder(spark, tmp_path, changed_files=files, plan_results=part, infra_requests=requests, status_callbacks=[])
        assert rows(outputs.ci_status_callbacks(spark, folder)) == replay(part)
        log = spark.read.parquet(output_dir(spark, run_name("status_callbacks_appended/ci", folder))).drop("batch")
        assert log.columns == spark.createDataFrame([], SCHEMAS["status_callbacks"]).columns
        assert sorted((r.seq, r.jira_ticket_key, r.status) for r in log.collect()) == [(r[0], r[3], r[4]) for r in replay(part)]


def test_the_last_callback_agrees_with_the_merge_gate(spark, sf_medium):
    last = {}
    for seq, ts, change, _, status in sorted(rows(outputs.ci_status_callbacks(spark, sf_medium)), key=lambda r: (r[1], r[0])):
        last[change] = status
    ready = {r.change_id for r in outputs.ci_merge_gate(spark, sf_medium).where("ready").collect()}
    assert last and {c for c, s in last.items() if s == "awaiting_approval"} == ready & set(last)
