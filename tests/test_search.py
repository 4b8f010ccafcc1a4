"""Request reads: pages, searches, feeds and timelines on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from infraflow.operators import search

T0 = dt.datetime(2025, 1, 1)


def _requests(spark, n=5):
    return spark.createDataFrame([Row(id=i, jira_ticket_key=f"INFRA-{3000 + i}", request_type="vpc",
                                      status="deployed", team_name="t", environment="dev",
                                      resource_name="AXB" if i == 1 else f"res-{i}", requester_email=f"u{i}@x",
                                      created_at=T0 + dt.timedelta(hours=i % 3)) for i in range(1, n + 1)])


def test_like_wildcards_and_blank_search(spark):
    req = _requests(spark)
    assert [r.id for r in search.filter_requests(req, search="a_b").collect()] == [1]
    assert search.quick_search(req, "   ").count() == 0
    assert [r.id for r in search.quick_search(req, "res", k=2).collect()] == [5, 2]


def test_paginate_positions(spark):
    page = search.paginate(_requests(spark, 7), limit=2, offset=3).collect()
    assert [(r.position, r.id) for r in page] == [(4, 4), (5, 1)]


def test_deep_pages_follow_the_same_order(spark, monkeypatch):
    req = _requests(spark, 7)
    near = [search.paginate(req, limit=2, offset=o).collect() for o in (0, 3, 6)]
    monkeypatch.setattr(search, "SHALLOW_ROWS", 0)
    far = [search.paginate(req, limit=2, offset=o).collect() for o in (0, 3, 6)]
    assert [sorted((r.position, r.id) for r in p) for p in far] == [[(r.position, r.id) for r in p] for p in near]


def test_activity_feed_widens_past_copies_and_orphans(spark):
    req = _requests(spark, 2)
    # Made-up events: the newest ones are delivered four times or point at no request.
    rows = []
    for i in range(30):
        copies = 4 if i >= 20 else 1
        rid = 99 if i % 5 == 0 else 1 + i % 2
        rows += [Row(id=i, request_id=rid, event_type="e", created_at=T0 + dt.timedelta(minutes=i))] * copies
    ev = spark.createDataFrame(rows)
    got = [(r.position, r.event_id) for r in search.activity_feed(ev, req, limit=10).collect()]
    expected_ids = [i for i in range(29, -1, -1) if i % 5 != 0][:10]
    assert got == list(zip(range(1, 11), expected_ids))


def test_timelines_mark_unknown(spark):
    req = _requests(spark, 2)
    ev = spark.createDataFrame([Row(id=1, request_id=1, event_type="a", created_at=T0),
                                Row(id=2, request_id=1, event_type="b", created_at=T0),
                                Row(id=2, request_id=1, event_type="b", created_at=T0)])
    keys = spark.createDataFrame([("INFRA-3001",), ("NOPE-1",), ("INFRA-3002",)], "jira_ticket_key string")
    got = sorted((r.jira_ticket_key, r.outcome, r.position, r.event_id)
                 for r in search.request_timelines(req, ev, keys).collect())
    assert got == [("INFRA-3001", "found", 1, 2), ("INFRA-3001", "found", 2, 1), ("NOPE-1", "not_found", None, None)]
