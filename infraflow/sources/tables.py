"""Typed reads of the portal tables.

Every table is read with an explicit schema, so a file written by an older
export (for example a users file without ``team_name``) still yields every
column, with NULL where the file lacks it.  Loaders fill the column defaults of
the source database and normalize enum text (status, role), which may arrive in
any case and with stray blanks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "infra_requests": (
        "id BIGINT, jira_ticket_key STRING, request_type STRING, status STRING, "
        "requester_email STRING, team_name STRING, cost_center STRING, resource_name STRING, "
        "environment STRING, account_id STRING, request_data STRING, github_group STRING, "
        "github_repo STRING, pr_url STRING, pr_number INT, branch_name STRING, files_created INT, "
        "file_paths ARRAY<STRING>, created_at TIMESTAMP, updated_at TIMESTAMP, deployed_at TIMESTAMP, "
        "deployment_outputs STRING, error_message STRING"
    ),
    "request_events": (
        "id BIGINT, request_id BIGINT, event_type STRING, description STRING, "
        "metadata_json STRING, created_at TIMESTAMP"
    ),
    "team_accounts": (
        "id BIGINT, team_name STRING, team_display_name STRING, product_owner_email STRING, "
        "cost_center STRING, business_unit STRING, account_id STRING, account_name STRING, "
        "account_email STRING, ou_id STRING, environment STRING, github_group STRING, "
        "github_repo STRING, status STRING, is_admin_approved BOOLEAN, approved_by STRING, "
        "jira_ticket_key STRING, pr_url STRING, oidc_role_arn STRING, state_bucket STRING, "
        "provisioning_outputs STRING, error_message STRING, created_at TIMESTAMP, "
        "updated_at TIMESTAMP, approved_at TIMESTAMP, provisioned_at TIMESTAMP"
    ),
    "users": (
        "id BIGINT, email STRING, full_name STRING, team_name STRING, role STRING, "
        "is_active BOOLEAN, created_at TIMESTAMP"
    ),
    "request_forms": (
        "seq BIGINT, ts TIMESTAMP, request_type STRING, payload STRING, caller_email STRING, pr_url STRING"
    ),
    "issue_webhooks": "seq BIGINT, ts TIMESTAMP, body STRING, signature STRING",
    "status_callbacks": (
        "seq BIGINT, ts TIMESTAMP, jira_ticket_key STRING, status STRING, "
        "deployment_outputs STRING, error_message STRING"
    ),
    "account_commands": (
        "seq BIGINT, ts TIMESTAMP, team_name STRING, kind STRING, approved BOOLEAN, "
        "approved_by STRING, reason STRING, status STRING, deployment_outputs STRING, "
        "error_message STRING"
    ),
    "upgrade_commands": (
        "seq BIGINT, ts TIMESTAMP, source_cluster_key STRING, target_version STRING, "
        "upgrade_strategy STRING, node_max_unavailable INT, drain_timeout_seconds INT, "
        "notification_slack_channel STRING, notification_email STRING"
    ),
    "onboarding_commands": (
        "seq BIGINT, ts TIMESTAMP, source_cluster_key STRING, project_name STRING, "
        "namespace STRING, services ARRAY<STRING>, environments ARRAY<STRING>, image_registry STRING"
    ),
    "changed_files": (
        "seq BIGINT, ts TIMESTAMP, change_id STRING, repo STRING, branch STRING, path STRING, content STRING"
    ),
    "plan_results": "seq BIGINT, ts TIMESTAMP, change_id STRING, directory STRING, exit_code INT",
    "retry_attempts": "seq BIGINT, ts TIMESTAMP, jira_ticket_key STRING, pr_url STRING, file_paths ARRAY<STRING>, error STRING",
    "user_changes": "seq BIGINT, ts TIMESTAMP, actor_id BIGINT, user_id BIGINT, role STRING, is_active BOOLEAN",
    # Generic tables used as metric, object and vector inputs.
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}

# Text columns that the source database stores as '' rather than NULL.
REQUEST_TEXT_DEFAULTS = [
    "requester_email", "team_name", "cost_center", "resource_name", "environment",
    "account_id", "github_group", "github_repo", "pr_url", "branch_name",
]
ACCOUNT_TEXT_DEFAULTS = [
    "team_display_name", "product_owner_email", "cost_center", "business_unit", "account_id",
    "account_name", "account_email", "ou_id", "github_group", "approved_by", "jira_ticket_key",
    "pr_url", "oidc_role_arn", "state_bucket",
]


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
              partitions: int = 64, lower_id: int | None = None, upper_id: int | None = None) -> DataFrame:
    """Read a table from a database in parallel, split into ``partitions`` ranges of ``id``.

    Without bounds, the id range is read first with one small query.  Columns
    are cast to the declared schema so downstream code sees the same types as
    with file exports.
    """
    props = dict(properties or {})
    if lower_id is None or upper_id is None:
        bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b", properties=props)
                  .first())
        lower_id, upper_id = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    df = spark.read.jdbc(url, name, column="id", lowerBound=lower_id, upperBound=upper_id + 1,
                         numPartitions=partitions, properties=props)
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table from ``data_dir`` with its declared schema.

    Parquet is the default; ``json`` and ``csv`` exports of the same tables read
    the same way.
    """
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    path = os.path.join(data_dir, f"{name}.{fmt}")
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


def norm_enum(c: Column | str) -> Column:
    """Enum text as stored canonically: lower case without surrounding blanks."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def normalize_requests(raw: DataFrame) -> DataFrame:
    """Fill the request table's defaults and normalize its status."""
    fills = {c: F.coalesce(F.col(c), F.lit("")) for c in REQUEST_TEXT_DEFAULTS}
    fills["status"] = norm_enum("status")
    fills["files_created"] = F.coalesce(F.col("files_created"), F.lit(0))
    return raw.withColumns(fills)


def normalize_accounts(raw: DataFrame) -> DataFrame:
    """Fill the account registry's defaults and normalize its status."""
    fills = {c: F.coalesce(F.col(c), F.lit("")) for c in ACCOUNT_TEXT_DEFAULTS}
    fills["status"] = norm_enum("status")
    fills["environment"] = F.coalesce(F.col("environment"), F.lit("dev"))
    fills["github_repo"] = F.coalesce(F.col("github_repo"), F.lit("infra"))
    fills["is_admin_approved"] = F.coalesce(F.col("is_admin_approved"), F.lit(False))
    return raw.withColumns(fills)


def normalize_users(raw: DataFrame) -> DataFrame:
    """Defaults for user exports: older ones lack ``team_name``; roles are lower case."""
    return raw.withColumns({
        "role": F.coalesce(norm_enum("role"), F.lit("viewer")),
        "team_name": F.coalesce(F.col("team_name"), F.lit("")),
        "full_name": F.coalesce(F.col("full_name"), F.lit("")),
        "is_active": F.coalesce(F.col("is_active"), F.lit(True)),
    })


def load_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed read of a portal table with its defaults filled."""
    df = read_table(spark, data_dir, name, fmt)
    if name == "infra_requests":
        return normalize_requests(df)
    if name == "team_accounts":
        return normalize_accounts(df)
    if name == "users":
        return normalize_users(df)
    return df


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a complete new snapshot at ``path`` (replacing a previous one)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
