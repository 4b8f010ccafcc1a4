"""Jobs that change stored requests and users from a log: pull-request retries and admin changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.operators import lifecycle
from infraflow.plans.common import raw
from infraflow.session import run_dir
from infraflow.sources.tables import write_snapshot


def retry_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retry attempts: writes the requests' new state, the events and the rejects; returns each attempt's outcome."""
    attempts = raw(spark, data_dir, "retry_attempts")
    updated, events, rejects = lifecycle.apply_retries(raw(spark, data_dir, "infra_requests"), attempts)
    root = run_dir(spark, "pull_request_retries", data_dir)
    for name, rows in (("requests", updated), ("events", events), ("rejects", rejects)):
        write_snapshot(rows, f"{root}/{name}")
    applied = spark.read.parquet(f"{root}/events").select("seq", F.col("event_type").alias("outcome"))
    return applied.unionByName(spark.read.parquet(f"{root}/rejects").select("seq", F.col("reason").alias("outcome")))


def apply_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply admin changes of roles and active flags: writes the rejects and returns the users as they are then."""
    changes = raw(spark, data_dir, "user_changes")
    updated, rejects = lifecycle.apply_user_changes(raw(spark, data_dir, "users"), changes)
    write_snapshot(rejects, run_dir(spark, "user_change_rejects", data_dir))
    return updated.select("id", "email", "role", "is_active")
