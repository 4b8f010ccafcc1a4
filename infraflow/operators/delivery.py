"""What the callback log says about the flow of work: backlog per day, deployments, failures and time to restore, hours in service.

The reports need each ticket's callbacks in order.  The ordered scans go through
``ordered_neighbors``, so a ticket with a large share of all callbacks spans several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infraflow.functions.sequence import ordered_neighbors
from infraflow.operators.callbacks import valid_callbacks


def status_backlog_by_day(callbacks: DataFrame, requests: DataFrame) -> DataFrame:
    """(day, status, tickets): how many tickets stand in each status when a UTC day ends, for all days from first to last callback.

    Every callback adds its ticket to one status and takes it from the one before.  Added up
    per day these changes are few, whatever the size of the log, and their running sum is the backlog.
    """
    v = valid_callbacks(callbacks, requests).select("jira_ticket_key", "status", "ts", "seq")
    moves = ordered_neighbors(v, "jira_ticket_key", ["ts", "seq"], ["status"])
    changes = (moves.select(F.to_date("ts").alias("day"), F.explode(F.array(
                   F.struct(F.col("status"), F.lit(1).alias("change")),
                   F.struct(F.col("prev_status").alias("status"), F.lit(-1).alias("change")))).alias("m"))
               .where(F.col("m.status").isNotNull())
               .groupBy("day", F.col("m.status").alias("status")).agg(F.sum("m.change").alias("change")))
    in_order = Window.partitionBy("status").orderBy("day")
    levels = changes.select("day", "status", F.sum("change").over(in_order).alias("tickets"), F.lead("day").over(in_order).alias("next"))
    # One row, so the broadcast is bounded.
    levels = levels.crossJoin(F.broadcast(changes.agg(F.max("day").alias("last"))))
    # A level holds until the day before the next change.
    days = F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), F.col("last"))))
    return levels.where("tickets > 0").select(days.alias("day"), "status", "tickets")


def delivery_performance(callbacks: DataFrame, requests: DataFrame) -> DataFrame:
    """(team_name, month, deployments, failures, failure_share, restores, mean_restore_seconds).

    An outage runs from a ticket's first ``failed`` since it was last deployed to its next
    ``deployed``, however much later, and counts in the month in which it ends.  A first ordered
    scan keeps the callbacks where a ticket changes between failed and deployed; among these the
    one before a deployment is the start of its outage, which a second scan finds.
    """
    teams = requests.select("jira_ticket_key", F.coalesce("team_name", F.lit("")).alias("team_name"))
    v = (callbacks.where(F.col("status").isin("deployed", "failed")).select("jira_ticket_key", "status", "ts", "seq")
         .join(teams, "jira_ticket_key"))
    turns = ordered_neighbors(v, "jira_ticket_key", ["ts", "seq"], ["status"])
    turns = turns.where(~F.col("status").eqNullSafe(F.col("prev_status"))).select("jira_ticket_key", "team_name", "status", "ts", "seq")
    ended = ordered_neighbors(turns, "jira_ticket_key", ["ts", "seq"], ["ts"]).where((F.col("status") == "deployed") & F.col("prev_ts").isNotNull())

    month, none = F.trunc("ts", "month").alias("month"), F.lit(None).cast("bigint").alias("us")
    rows = v.select("team_name", month, "status", none).unionByName(ended.select(
        "team_name", month, F.lit("restored").alias("status"), (F.unix_micros("ts") - F.unix_micros("prev_ts")).alias("us")))
    out = rows.groupBy("team_name", "month").agg(
        F.count_if(F.col("status") == "deployed").alias("deployments"), F.count_if(F.col("status") == "failed").alias("failures"),
        F.count("us").alias("restores"), (F.avg("us") / 1_000_000).alias("mean_restore_seconds"))
    return out.select("team_name", "month", "deployments", "failures",
                      (F.col("failures") / (F.col("deployments") + F.col("failures"))).alias("failure_share"),
                      "restores", "mean_restore_seconds")


def usage_by_month(callbacks: DataFrame, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(team_name, request_type, month, resources, hours): time that deployed resources were in service, up to ``as_of``.

    A resource is in service from ``deployed`` to the next ``destroyed``; nothing else ends it.
    Of the callbacks with these two statuses only those that change the state are kept, so the
    next one of the ticket is the end.
    """
    owners = requests.select("jira_ticket_key", F.coalesce("team_name", F.lit("")).alias("team_name"), "request_type")
    v = (callbacks.where(F.col("status").isin("deployed", "destroyed") & (F.col("ts") < F.lit(as_of).cast("timestamp")))
         .select("jira_ticket_key", "status", "ts", "seq").join(owners, "jira_ticket_key"))
    turns = ordered_neighbors(v, "jira_ticket_key", ["ts", "seq"], ["status"])
    turns = turns.where(~F.col("status").eqNullSafe(F.col("prev_status"))).select(*v.columns)
    served = ordered_neighbors(turns, "jira_ticket_key", ["ts", "seq"], ["ts"]).where(F.col("status") == "deployed").withColumn(
        "until", F.coalesce("next_ts", F.lit(as_of).cast("timestamp")))
    months = F.sequence(F.trunc("ts", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    parts = served.withColumn("month", F.explode(months))
    start, end = F.greatest("ts", F.col("month").cast("timestamp")), F.least("until", F.add_months("month", 1).cast("timestamp"))
    own = (parts.groupBy("team_name", "request_type", "month", "jira_ticket_key")
           .agg(F.sum(F.unix_micros(end) - F.unix_micros(start)).alias("us")).where("us > 0"))
    return own.groupBy("team_name", "request_type", "month").agg(
        F.count("*").alias("resources"), (F.sum("us") / 3_600_000_000).alias("hours"))
