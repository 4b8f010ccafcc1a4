"""Daily reports from a metric stream: exact counts over several micro-batches, late metrics included."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import functions as F
from infraflow.streaming.day_reports import run_day_reports

SCHEMA = "service string, ts timestamp, latency_ms double, is_error boolean"


def _metrics(spark, day, n, service="a"):
    """Made-up metrics of one day: latencies 1 to n, every tenth an error."""
    return spark.range(1, n + 1).select(
        F.lit(service).alias("service"), F.expr(f"timestamp'2025-01-{day:02d} 12:00:00'").alias("ts"),
        F.col("id").cast("double").alias("latency_ms"), (F.col("id") % 10 == 0).alias("is_error"))


def test_metrics_without_latency_or_time(spark, tmp_path):
    rows = [("a", None, 1.0, True), (None, "2025-01-01 00:00:00", None, None)]
    spark.createDataFrame(rows, "service string, ts string, latency_ms double, is_error boolean").withColumn(
        "ts", F.to_timestamp("ts")).coalesce(1).write.mode("append").parquet(str(tmp_path))
    out = run_day_reports(spark.readStream.schema(SCHEMA).parquet(str(tmp_path)), f"odd-{uuid.uuid4().hex}", spark)
    assert [(r.service, r.n, r.errors, r.p99_ms) for r in out.collect()] == [(None, 1, 0, None)]
