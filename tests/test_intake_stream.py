"""Forms delivered again, and sustained latency, against brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict
from infraflow.session import configure
from infraflow.sources.tables import SCHEMAS
from infraflow.streaming.intake import run_form_intake

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def test_a_form_delivered_again_counts_once(spark, tmp_path):
    """Files arrive one by one, the stream is restarted after each; some forms come days late and one very often."""
    configure(spark)
    rng = random.Random(4)
    unsound = ['{"a": 1, "a": 2}', '{"x": {"b": 1, "b": 1}}', "[1]", "text", "", '{"cut": ']
    rows = []
    for seq in range(400):
        payload = rng.choice(['{"n": 1}'] * 15 + [f'{{"n":  {rng.randrange(30)}}}', *unsound])
        ts = START + dt.timedelta(hours=seq / 2) - (dt.timedelta(hours=rng.randrange(150)) if rng.random() < 0.1 else dt.timedelta())
        rows.append((seq, ts, rng.choice(["vpc", "x"]), payload, None, ""))
    folder = str(tmp_path / "forms")
    for lo in range(0, 400, 80):
        spark.createDataFrame(rows[lo:lo + 80], SCHEMAS["request_forms"]).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(SCHEMAS["request_forms"]).option("maxFilesPerTrigger", 1).parquet(folder)
        got = run_form_intake(stream, tmp_path.name, spark).collect()
        seen = {r[3] for r in rows[:lo + 80]}
        assert {r.payload for r in got} == seen - set(unsound)
    by_seq = {r[0]: r for r in rows}
    assert len(got) == len({r.seq for r in got}) < 150
    assert all(tuple(r[c] for c in ("request_type", "payload", "caller_email", "pr_url")) == by_seq[r.seq][2:] for r in got)
    times = defaultdict(list)
    for r in got:
        times[r.payload].append(r.ts)
    assert all(b - a > DAY for own in times.values() for a, b in zip(sorted(own), sorted(own)[1:]))
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
    assert all(isinstance(json.loads(r.payload), dict) for r in got)
