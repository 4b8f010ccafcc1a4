"""Request and account reads, typed loads and event timelines as named jobs.

Constants named ``*_SQL`` state the same result in plain SQL over tables
registered under their own names; the tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.operators import search, stats
from infraflow.plans.common import raw
from infraflow.session import run_dir
from infraflow.sources.tables import normalize_accounts, normalize_requests, normalize_users, write_snapshot


def _load_and_write(spark: SparkSession, data_dir: str, name: str, normalize) -> DataFrame:
    clean = normalize(raw(spark, data_dir, name))
    path = run_dir(spark, f"clean/{name}", data_dir)
    write_snapshot(clean, path)
    return spark.read.parquet(path)


def load_infra_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of the request table with defaults filled, written as the clean base table.

    The table is written partitioned by request type (most readers filter on
    it, so whole folders are skipped) and sorted by team and creation time
    inside each file, so Parquet row-group statistics skip data for team and
    time filters.
    """
    clean = normalize_requests(raw(spark, data_dir, "infra_requests"))
    path = run_dir(spark, "clean/infra_requests", data_dir)
    # Range partitioning on (type, team, time) gives balanced writers: a large
    # type spans several tasks, and each task's files are already sorted.
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (clean.repartitionByRange(n, "request_type", "team_name", "created_at")
     .sortWithinPartitions("request_type", "team_name", "created_at")
     .write.mode("overwrite").partitionBy("request_type").parquet(path))
    return spark.read.parquet(path).select(*clean.columns)


LOAD_INFRA_REQUESTS_SQL = """
SELECT id, jira_ticket_key, request_type, lower(trim(status)) AS status,
  coalesce(requester_email, '') AS requester_email, coalesce(team_name, '') AS team_name,
  coalesce(cost_center, '') AS cost_center, coalesce(resource_name, '') AS resource_name,
  coalesce(environment, '') AS environment, coalesce(account_id, '') AS account_id, request_data,
  coalesce(github_group, '') AS github_group, coalesce(github_repo, '') AS github_repo,
  coalesce(pr_url, '') AS pr_url, pr_number, coalesce(branch_name, '') AS branch_name,
  coalesce(files_created, 0) AS files_created, file_paths, created_at, updated_at, deployed_at,
  deployment_outputs, error_message
FROM infra_requests
"""


def load_team_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of the account registry; the full normalized table is written, key columns returned."""
    full = _load_and_write(spark, data_dir, "team_accounts", normalize_accounts)
    return full.select("id", "team_name", "status", "environment", "github_repo", "is_admin_approved",
                       "account_id", "business_unit")


LOAD_TEAM_ACCOUNTS_SQL = """
SELECT id, team_name, lower(trim(status)) AS status, coalesce(environment, 'dev') AS environment,
  coalesce(github_repo, 'infra') AS github_repo, coalesce(is_admin_approved, false) AS is_admin_approved,
  coalesce(account_id, '') AS account_id, coalesce(business_unit, '') AS business_unit
FROM team_accounts
"""


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of portal users with defaults for older exports and lower-case roles."""
    return _load_and_write(spark, data_dir, "users", normalize_users)


LOAD_USERS_SQL = """
SELECT id, email, coalesce(full_name, '') AS full_name, coalesce(team_name, '') AS team_name,
  coalesce(lower(trim(role)), 'viewer') AS role, coalesce(is_active, true) AS is_active, created_at
FROM users
"""


def scope_to_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests visible to a viewer of the platform-core team."""
    out = stats.scope_to_team(raw(spark, data_dir, "infra_requests"), "viewer", "platform-core")
    return out.select("id", "jira_ticket_key", "team_name")


SCOPE_TO_TEAM_SQL = """
SELECT id, jira_ticket_key, team_name FROM infra_requests WHERE team_name = 'platform-core'
"""


def filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed clusters of teams matching 'core' whose key or name contains 'INFRA-3'."""
    return search.filter_requests(raw(spark, data_dir, "infra_requests"), status="deployed",
                                  request_type="eks-cluster", team="core", search="INFRA-3")


FILTER_REQUESTS_SQL = """
SELECT id, jira_ticket_key, request_type, lower(trim(status)) AS status, team_name, environment,
       resource_name, created_at
FROM infra_requests
WHERE lower(trim(status)) = 'deployed' AND request_type = 'eks-cluster' AND team_name ILIKE '%core%'
  AND (coalesce(jira_ticket_key ILIKE '%INFRA-3%', false) OR coalesce(resource_name ILIKE '%INFRA-3%', false))
"""


def filter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts whose business unit matches 'pay' and whose names match 'core'."""
    return search.filter_accounts(raw(spark, data_dir, "team_accounts"), status="active",
                                  business_unit="pay", search="core")


FILTER_ACCOUNTS_SQL = """
SELECT id, team_name, lower(trim(status)) AS status, business_unit, product_owner_email
FROM team_accounts
WHERE lower(trim(status)) = 'active' AND business_unit ILIKE '%pay%'
  AND (coalesce(team_name ILIKE '%core%', false) OR coalesce(product_owner_email ILIKE '%core%', false)
       OR coalesce(team_display_name ILIKE '%core%', false))
"""


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account details of every team named on a request, or why there are none."""
    reqs = raw(spark, data_dir, "infra_requests")
    teams = reqs.where(F.col("team_name").isNotNull() & (F.col("team_name") != "")).select("team_name").distinct()
    return search.lookup_accounts(teams, raw(spark, data_dir, "team_accounts"), active_only=True)


LOOKUP_ACCOUNTS_SQL = """
WITH t AS (SELECT DISTINCT team_name FROM infra_requests WHERE team_name IS NOT NULL AND team_name <> '')
SELECT t.team_name,
  CASE WHEN a.team_name IS NULL THEN 'not_found' WHEN lower(trim(a.status)) <> 'active' THEN 'not_active'
       ELSE 'found' END AS outcome,
  CASE WHEN lower(trim(a.status)) = 'active' THEN a.account_id END AS account_id,
  CASE WHEN lower(trim(a.status)) = 'active' THEN a.github_group END AS github_group,
  CASE WHEN lower(trim(a.status)) = 'active' THEN a.github_repo END AS github_repo,
  CASE WHEN lower(trim(a.status)) = 'active' THEN a.environment END AS environment,
  CASE WHEN lower(trim(a.status)) = 'active' THEN a.oidc_role_arn END AS oidc_role_arn
FROM t LEFT JOIN team_accounts a ON a.team_name = t.team_name
"""


def paginate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third page of 50 requests, newest first."""
    page = search.paginate(raw(spark, data_dir, "infra_requests").select("id", "jira_ticket_key", "created_at"),
                           limit=50, offset=100)
    return page.select("position", "id", "jira_ticket_key", "created_at")


PAGINATE_REQUESTS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::BIGINT AS position, id, jira_ticket_key, created_at
  FROM infra_requests) WHERE position > 100 AND position <= 150
"""


def recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest requests of every team."""
    return search.recent_requests(raw(spark, data_dir, "infra_requests"), k=10)


RECENT_REQUESTS_SQL = """
SELECT * FROM (
  SELECT team_name, row_number() OVER (PARTITION BY team_name ORDER BY created_at DESC, id DESC)::INT AS rank,
         id, jira_ticket_key, created_at
  FROM infra_requests WHERE team_name IS NOT NULL AND team_name <> '') WHERE rank <= 10
"""


def quick_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight newest requests whose ticket key or resource name contains 'ledger'."""
    return search.quick_search(raw(spark, data_dir, "infra_requests"), "ledger", k=8)


QUICK_SEARCH_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INT AS rank, id, jira_ticket_key, resource_name
  FROM infra_requests
  WHERE coalesce(contains(lower(jira_ticket_key), 'ledger'), false)
     OR coalesce(contains(lower(resource_name), 'ledger'), false)) WHERE rank <= 8
"""


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest events with their request's ticket, type and requester."""
    return search.activity_feed(raw(spark, data_dir, "request_events"), raw(spark, data_dir, "infra_requests"), 50)


ACTIVITY_FEED_SQL = """
WITH e AS (SELECT DISTINCT id, request_id, event_type, created_at FROM request_events)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY e.created_at DESC, e.id DESC)::INT AS position, e.id AS event_id, e.event_type,
         e.created_at, r.jira_ticket_key, r.request_type, r.requester_email
  FROM e JOIN infra_requests r ON r.id = e.request_id) WHERE position <= 50
"""


def request_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its events nested oldest first."""
    return search.request_details(raw(spark, data_dir, "infra_requests"), raw(spark, data_dir, "request_events"))


def request_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-first timelines of the clusters that upgrade commands name."""
    keys = raw(spark, data_dir, "upgrade_commands").select(F.col("source_cluster_key").alias("jira_ticket_key"))
    return search.request_timelines(raw(spark, data_dir, "infra_requests"), raw(spark, data_dir, "request_events"),
                                    keys)


REQUEST_TIMELINES_SQL = """
WITH k AS (SELECT DISTINCT source_cluster_key AS jira_ticket_key FROM upgrade_commands),
e AS (SELECT DISTINCT id, request_id, event_type, created_at FROM request_events)
SELECT k.jira_ticket_key, 'not_found' AS outcome, NULL::INT AS position, NULL::BIGINT AS event_id,
       NULL::VARCHAR AS event_type, NULL::TIMESTAMPTZ AS created_at
FROM k WHERE k.jira_ticket_key NOT IN (SELECT jira_ticket_key FROM infra_requests)
UNION ALL
SELECT k.jira_ticket_key, 'found',
       row_number() OVER (PARTITION BY k.jira_ticket_key ORDER BY e.created_at DESC, e.id DESC)::INT,
       e.id, e.event_type, e.created_at
FROM k JOIN infra_requests r ON r.jira_ticket_key = k.jira_ticket_key JOIN e ON e.request_id = r.id
"""
