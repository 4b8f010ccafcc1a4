"""The event table of requests: status changes in its columns, and the audit trail over stored and appended events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infraflow.functions import payload as P
from infraflow.functions.sequence import rank_within


def status_changes(history: DataFrame) -> DataFrame:
    """Applied callbacks as events; the event id is the callback's ``seq``."""
    told = F.to_json(F.struct("old_status", "new_status", "outputs"))
    return history.select(
        F.col("seq").alias("id"), "request_id", F.lit("status_change").alias("event_type"),
        F.concat(F.lit("Status changed from "), "old_status", F.lit(" to "), "new_status").alias("description"),
        told.alias("metadata_json"), F.col("ts").alias("created_at"))


def told_status(key: str) -> Column:
    """A status that an event's metadata names, if the metadata is an object and the value a string."""
    value = P.field(P.parse_object("metadata_json"), key)
    return F.when(P.is_string(value), P.text_of(value)).alias(key)


def audit_trail(stored: DataFrame, appended: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per event of a known request, numbered in order of time.

    Both tables have the event table's columns.  Rows repeated under one id count once
    in each; a change that both tell stays as two entries, the stored one first.  A
    request with a large share of all events spans several tasks.
    """
    columns = ["request_id", "id", "event_type", "metadata_json", "created_at"]
    both = stored.select(*columns).dropDuplicates(["id"]).withColumn("source", F.lit("stored")).unionByName(
        appended.select(*columns).withColumn("source", F.lit("callback")))
    change = F.col("event_type") == "status_change"
    keys = requests.select(F.col("id").alias("request_id"), "jira_ticket_key")
    entries = both.join(keys, "request_id").select(
        "request_id", "jira_ticket_key", "source", F.col("id").alias("entry_id"), "event_type", "created_at",
        *[F.when(change, told_status(k)).alias(k) for k in ("old_status", "new_status")])
    order = [F.col("created_at").asc_nulls_first(), F.col("source").desc(), F.col("entry_id")]
    return rank_within(entries, "request_id", order, "position").select(
        "request_id", "jira_ticket_key", F.col("position").cast("bigint").alias("position"), "source", "entry_id", "event_type",
        "created_at", "old_status", "new_status")
