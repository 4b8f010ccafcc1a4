"""Backlog, delivery report, audit trail, merging and onboarding against sequential models, with one key that holds most rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from infraflow.operators import delivery, repo
from infraflow.plans import  outputs
from infraflow.sources.tables import SCHEMAS
from table_rows import stored_folder

START = dt.datetime(2025, 1, 30, tzinfo=dt.timezone.utc)
STATUSES = ["pending", "provisioning", "deployed", "failed", "failed", "plan_failed", "no such status"]


def invented_callbacks(rng: random.Random, n: int) -> list[tuple]:
    """Callbacks of 12 tickets, two thirds of them of one; with a gap of several days, late rows, and equal times."""
    rows = []
    for seq in range(n):
        hours = rng.randrange(0, 900) if rng.random() < 0.9 else rng.randrange(1100, 1300)
        key = "INFRA-1" if rng.random() < 0.66 else f"INFRA-{rng.randint(1, 12)}"
        rows.append((seq, START + dt.timedelta(hours=hours), key, rng.choice(STATUSES), None, None))
    return rows


@pytest.fixture(scope="module")
def log(spark):
    rows = invented_callbacks(random.Random(8), 900)
    tickets = [(i, f"INFRA-{i}", "Pending ", None if i == 3 else f"team{i % 3}") for i in range(1, 11)]
    return (rows, tickets, spark.createDataFrame(rows, SCHEMAS["status_callbacks"]).repartition(5),
            spark.createDataFrame(tickets, "id long, jira_ticket_key string, status string, team_name string"))


def applied(rows: list[tuple], tickets: list[tuple]) -> list[tuple]:
    known = {t[1] for t in tickets}
    return sorted((r for r in rows if r[2] in known and r[3] != "no such status"), key=lambda r: (r[1], r[0]))


def test_backlog(log):
    rows, tickets, callbacks, requests_ = log
    ordered = applied(rows, tickets)
    held, expected, at = {}, {}, 0
    day = ordered[0][1].date()
    while day <= ordered[-1][1].date():
        while at < len(ordered) and ordered[at][1].date() <= day:
            held[ordered[at][2]] = ordered[at][3]
            at += 1
        expected |= {(day, status): n for status, n in Counter(held.values()).items()}
        day += dt.timedelta(days=1)
    got = delivery.status_backlog_by_day(callbacks, requests_).collect()
    assert {(r.day, r.status): r.tickets for r in got} == expected and len(got) == len(expected)
    assert delivery.status_backlog_by_day(callbacks.limit(0), requests_).count() == 0


def test_delivery_performance(log):
    rows, tickets, callbacks, requests_ = log
    team = {t[1]: t[3] or "" for t in tickets}
    count, lengths, since = Counter(), defaultdict(list), {}
    for _, ts, key, status, *_ in applied(rows, tickets):
        month = ts.date().replace(day=1)
        if status in ("deployed", "failed"):
            count[team[key], month, status] += 1
        if status == "failed":
            since.setdefault(key, ts)
        elif status == "deployed" and key in since:
            lengths[team[key], month].append((ts - since.pop(key)).total_seconds())
    got = delivery.delivery_performance(callbacks, requests_).collect()
    assert {(r.team_name, r.month) for r in got} == {k[:2] for k in count} and len(got) > 6
    for r in got:
        good, bad = (count[r.team_name, r.month, s] for s in ("deployed", "failed"))
        own = lengths[r.team_name, r.month]
        assert (r.deployments, r.failures, r.restores) == (good, bad, len(own)) and r.failure_share == bad / (good + bad)
        assert r.mean_restore_seconds == (pytest.approx(sum(own) / len(own)) if own else None)


def test_merges_in_order_of_merge_points(spark, tmp_path):
    """Changes become ready in an order of their own; merging in two runs gives the branch of one sequential replay."""
    rng = random.Random(10)
    files, plans = [], []
    for seq in range(400):
        path = rng.choice(["shared.txt", "a/dev/x/vpc/main.hcl", "a/dev/x/s3/main.hcl", "a/prod/x/vpc/main.hcl", "b/README"])
        files.append((seq, START + dt.timedelta(minutes=rng.randrange(500)), f"c{rng.randrange(40)}", "infra", f"branch{seq % 7}", path, f"text {seq}"))
    for seq in range(500):
        directory = rng.choice(["a/dev/x/vpc", "a/dev/x/s3", "a/prod/x/vpc", "elsewhere"])
        plans.append((seq, START + dt.timedelta(minutes=rng.randrange(500)), f"c{rng.randrange(40)}", directory, rng.choice([0, 0, 0, 0, 1, None])))

    def replay(plans):
        last, ready = {}, []
        for p in sorted(plans, key=lambda p: (p[1], p[0])):
            last[p[2], p[3]] = p
        for change in {f[2] for f in files}:
            modules = {f[5].rsplit("/", 1)[0] for f in files if f[2] == change and f[5].endswith(".hcl")}
            found = [last.get((change, m)) for m in modules]
            if found and all(p and p[4] == 0 for p in found):
                ready.append((max((p[1], p[0]) for p in found), change, sorted(modules)))
        return sorted(ready)

    def branch(ready):
        main, merges = {}, Counter()
        for (at, _), change, _ in ready:
            own = {f[5]: f for f in sorted(files, key=lambda f: (f[1], f[0])) if f[2] == change}
            for path, f in own.items():
                merges[path] += 1
                main[path] = (f[6], f[4], change, at, merges[path])
        return main

    final = replay(plans)
    frame, names = spark.createDataFrame(files, SCHEMAS["changed_files"]), ["content", "branch", "change_id", "merged_at", "merges"]
    merges = repo.ready_merges(frame, spark.createDataFrame(plans, SCHEMAS["plan_results"]))
    found = sorted((r.merged_at.astimezone(dt.timezone.utc), r.merge_seq, r.change_id, r.modules, r.environment) for r in merges.collect())
    assert found == [(*point, change, modules, modules[0].split("/")[1]) for point, change, modules in final] and len(final) > 5

    def rows(df):
        return {r.path: tuple(r[n].astimezone(dt.timezone.utc) if n == "merged_at" else r[n] for n in names) for r in df.collect()}

    half = merges.where("merge_seq % 2 = 0")
    in_two = repo.merge_files(frame, merges.where("merge_seq % 2 = 1"), repo.merge_files(frame, half))
    assert rows(in_two) == branch(final)

    folder = stored_folder(spark, tmp_path, changed_files=files, plan_results=plans)
    first = outputs.merge_ready_changes(spark, folder)
    again = outputs.merge_ready_changes(spark, folder)
    assert rows(first) == rows(again) == branch(final)
