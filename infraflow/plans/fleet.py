"""Fleet, delivery and reliability views over the request table as named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from infraflow.operators import fleet
from infraflow.plans.common import raw
from infraflow.plans.sqltext import PAYLOAD as _PAYLOAD
from infraflow.plans.sqltext import get as _get
from infraflow.plans.sqltext import int_or as _int_or
from infraflow.plans.sqltext import string_list
from infraflow.plans.sqltext import text_or as _text_or
from infraflow.plans.sqltext import truthy


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "infra_requests")


def cluster_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed clusters with versions, node count, open upgrade and upgrade availability."""
    return fleet.cluster_inventory(_requests(spark, data_dir))


def gitops_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed clusters with endpoint, version and any live delivery onboarding."""
    return fleet.gitops_eligibility(_requests(spark, data_dir))


def list_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cluster upgrade requests with payload details."""
    return fleet.list_upgrades(_requests(spark, data_dir), status="")


def list_onboardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivery onboarding requests with payload details."""
    return fleet.list_onboardings(_requests(spark, data_dir))


def sre_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability onboardings with targets and flags."""
    return fleet.sre_inventory(_requests(spark, data_dir))


def sre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability onboarding tiles."""
    return fleet.sre_summary(_requests(spark, data_dir))


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet tiles."""
    return fleet.fleet_summary(_requests(spark, data_dir))


def gitops_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery tiles."""
    return fleet.gitops_summary(_requests(spark, data_dir))


def upgrade_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-by-stage progress of every upgrade request."""
    return fleet.upgrade_progress(_requests(spark, data_dir))


def version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed clusters per team and version with their distance from the latest version."""
    return fleet.version_drift(_requests(spark, data_dir))


# Versions arrive as JSON strings; the SQL below reads them as text and skips
# absent, null and empty values.
VERSION_DRIFT_SQL = """
WITH c AS (
  SELECT coalesce(team_name, '') AS team_name,
    coalesce(nullif(CASE WHEN json_valid(request_data) THEN json_extract_string(request_data, '$.cluster_version') END, ''),
             nullif(CASE WHEN json_valid(request_data) THEN json_extract_string(request_data, '$.kubernetes_version') END, ''),
             '1.30') AS current_version
  FROM infra_requests WHERE request_type = 'eks-cluster' AND lower(trim(status)) = 'deployed'
)
SELECT team_name, current_version, count(*)::BIGINT AS clusters,
  (5 - (list_position(['1.27','1.28','1.29','1.30','1.31','1.32'], current_version) - 1))::INT AS versions_behind,
  list_position(['1.27','1.28','1.29','1.30','1.31','1.32'], current_version) IS NOT NULL AS known
FROM c GROUP BY 1, 2
"""


# Plain-SQL statements of the fleet views.

_VERSIONS = "['1.27', '1.28', '1.29', '1.30', '1.31', '1.32']"
_STATUS = "lower(trim(status))"

LIST_UPGRADES_SQL = f"""
WITH r AS (SELECT *, {_PAYLOAD} FROM infra_requests WHERE request_type = 'eks-upgrade')
SELECT id, jira_ticket_key, {_STATUS} AS status,
  coalesce({_get('current_version')}, '') AS current_version, coalesce({_get('target_version')}, '') AS target_version,
  coalesce(nullif({_get('upgrade_strategy')}, ''), 'rolling') AS upgrade_strategy,
  coalesce({_get('source_request_key')}, '') AS source_request_key, created_at
FROM r
"""

SRE_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {_PAYLOAD} FROM infra_requests WHERE request_type = 'sre-onboarding')
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE {_STATUS} = 'deployed')::BIGINT AS deployed,
  count(*) FILTER (WHERE {_STATUS} NOT IN ('deployed', 'failed'))::BIGINT AS in_progress,
  count(*) FILTER (WHERE coalesce(TRY_CAST({_get('slo_availability_target')} AS DOUBLE) <> 0, false))::BIGINT
    AS with_slo
FROM r
"""

_CLUSTERS_CTE = f"""
c AS (
  SELECT id, jira_ticket_key, team_name, {_text_or(['cluster_version', 'kubernetes_version'], '1.30')} AS current_version,
    {_int_or(['node_desired_size', 'min_nodes'], 3)}::INT AS node_desired
  FROM (SELECT *, {_PAYLOAD} FROM infra_requests) WHERE request_type = 'eks-cluster' AND {_STATUS} = 'deployed'
), u AS (
  SELECT src, arg_max(jira_ticket_key, id) AS active_upgrade_key FROM (
    SELECT id, jira_ticket_key, {_get('source_request_key')} AS src FROM (SELECT *, {_PAYLOAD} FROM infra_requests)
    WHERE request_type = 'eks-upgrade' AND {_STATUS} NOT IN ('deployed', 'failed', 'cancelled'))
  WHERE src IS NOT NULL GROUP BY src
), inv AS (
  SELECT c.*, list_position({_VERSIONS}, current_version) AS pos, u.active_upgrade_key
  FROM c LEFT JOIN u ON u.src = c.jira_ticket_key
)"""

CLUSTER_INVENTORY_SQL = f"""
WITH {_CLUSTERS_CTE}
SELECT id, jira_ticket_key, team_name, current_version,
  CASE WHEN pos BETWEEN 1 AND 5 THEN {_VERSIONS}[pos + 1] END AS next_version,
  (CASE WHEN pos IS NULL THEN 0 ELSE 6 - pos END)::INT AS versions_behind, node_desired, active_upgrade_key,
  coalesce(pos BETWEEN 1 AND 5, false) AND active_upgrade_key IS NULL AS upgrade_available
FROM inv
"""

FLEET_SUMMARY_SQL = f"""
WITH {_CLUSTERS_CTE}
SELECT (SELECT count(*) FROM inv)::BIGINT AS clusters,
  (SELECT count(*) FROM inv WHERE pos BETWEEN 1 AND 5 AND active_upgrade_key IS NULL)::BIGINT AS upgradable,
  (SELECT count(*) FROM inv WHERE NOT coalesce(pos BETWEEN 1 AND 5, false)
     AND active_upgrade_key IS NULL)::BIGINT AS up_to_date,
  (SELECT count(*) FROM infra_requests WHERE request_type = 'eks-upgrade' AND {_STATUS} IN ('deployed', 'failed'))::BIGINT
    AS upgrades_finished,
  (SELECT count(*) FROM infra_requests WHERE request_type = 'eks-upgrade'
     AND {_STATUS} NOT IN ('deployed', 'failed'))::BIGINT AS upgrades_in_flight
"""

_ONBOARDINGS_CTE = f"""
o AS (
  SELECT src, arg_max(jira_ticket_key, id) AS argocd_key, arg_max({_STATUS}, id) AS argocd_status FROM (
    SELECT id, jira_ticket_key, status, coalesce({_get('source_cluster_key')}, '') AS src
    FROM (SELECT *, {_PAYLOAD} FROM infra_requests)
    WHERE request_type = 'argocd-onboarding' AND {_STATUS} NOT IN ('failed', 'cancelled'))
  WHERE src <> '' GROUP BY src
)"""

GITOPS_ELIGIBILITY_SQL = f"""
WITH {_ONBOARDINGS_CTE}, c AS (
  SELECT *, {_PAYLOAD}, CASE WHEN json_valid(deployment_outputs) AND json_type(deployment_outputs) = 'OBJECT'
    THEN deployment_outputs END AS _o
  FROM infra_requests WHERE request_type = 'eks-cluster' AND {_STATUS} = 'deployed'
)
SELECT c.id, c.jira_ticket_key, c.team_name, coalesce({_get('cluster_endpoint', '_o')}, '') AS cluster_endpoint,
  CASE WHEN coalesce({_get('cluster_version')}, '') <> '' THEN {_get('cluster_version')}
       ELSE coalesce({_get('kubernetes_version')}, '') END AS cluster_version,
  o.src IS NOT NULL AS has_argocd, o.argocd_key, o.argocd_status
FROM c LEFT JOIN o ON o.src = c.jira_ticket_key
"""

GITOPS_SUMMARY_SQL = f"""
WITH {_ONBOARDINGS_CTE}, ob AS (SELECT *, {_PAYLOAD} FROM infra_requests WHERE request_type = 'argocd-onboarding')
SELECT (SELECT count(*) FROM ob)::BIGINT AS projects,
  (SELECT count(*) FROM ob WHERE {_STATUS} = 'deployed')::BIGINT AS deployed_projects,
  (SELECT coalesce(sum(
     CASE WHEN json_type(_p, '$.services') = 'ARRAY' THEN json_array_length(_p, '$.services') ELSE 0 END *
     CASE WHEN json_type(_p, '$.environments') = 'ARRAY' THEN json_array_length(_p, '$.environments') ELSE 3 END),
     0) FROM ob)::BIGINT AS applications,
  (SELECT count(*) FROM infra_requests r WHERE request_type = 'eks-cluster' AND {_STATUS} = 'deployed'
     AND NOT EXISTS (SELECT 1 FROM o WHERE o.src = r.jira_ticket_key))::BIGINT AS clusters_not_onboarded
"""

LIST_ONBOARDINGS_SQL = f"""
WITH r AS (SELECT *, {_PAYLOAD} FROM infra_requests WHERE request_type = 'argocd-onboarding')
SELECT id, jira_ticket_key, {_STATUS} AS status,
  coalesce({_get('project_name')}, '') AS project_name, coalesce({_get('namespace')}, '') AS namespace,
  {string_list('services')} AS services, {string_list('environments')} AS environments,
  coalesce({_get('image_registry')}, '') AS image_registry, coalesce({_get('source_cluster_key')}, '') AS source_cluster_key,
  coalesce({_get('cluster_endpoint')}, '') AS cluster_endpoint
FROM r
"""

SRE_INVENTORY_SQL = f"""
WITH r AS (SELECT *, {_PAYLOAD} FROM infra_requests WHERE request_type = 'sre-onboarding'),
v AS (
  SELECT id, {_STATUS} AS status,
    CASE WHEN json_type(_p, '$.slo_availability_target') <> 'BOOLEAN'
      THEN TRY_CAST(trim({_get('slo_availability_target')}) AS DOUBLE) END AS slo_availability_target,
    CASE WHEN TRY_CAST(trim({_get('slo_latency_p99_ms')}) AS DECIMAL(38, 9))
              = floor(TRY_CAST(trim({_get('slo_latency_p99_ms')}) AS DECIMAL(38, 9)))
      THEN CAST(TRY_CAST(trim({_get('slo_latency_p99_ms')}) AS DECIMAL(38, 9)) AS INT) END AS slo_latency_p99_ms,
    coalesce({_get('incident_tool')}, '') AS incident_tool
  FROM r
)
SELECT id, status, slo_availability_target, slo_latency_p99_ms, incident_tool,
  coalesce(slo_availability_target <> 0, false) AS has_slo, incident_tool NOT IN ('', 'none') AS has_incident_tool
FROM v
"""

_NG = "json_extract(_p, '$.stages.node_groups')"

UPGRADE_PROGRESS_SQL = f"""
WITH r AS (SELECT id, {_PAYLOAD} FROM infra_requests WHERE request_type = 'eks-upgrade'),
g AS (
  SELECT id, _p,
    CASE WHEN json_type(_p, '$.stages.node_groups.nodes_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         AND TRY_CAST({_get('stages.node_groups.nodes_total')} AS DOUBLE) > 0
      THEN CAST(floor(TRY_CAST({_get('stages.node_groups.nodes_upgraded')} AS DOUBLE) * 100
           / TRY_CAST({_get('stages.node_groups.nodes_total')} AS DOUBLE) + 0.5) AS INT) END AS node_percent,
    CAST(ceil(coalesce(CASE WHEN {truthy('nodes_total', _NG)} THEN TRY_CAST({_get('nodes_total', _NG)} AS DOUBLE) END, 3.0)
      / coalesce(CASE WHEN {truthy('max_unavailable', _NG)} THEN TRY_CAST({_get('max_unavailable', _NG)} AS DOUBLE) END,
                 CASE WHEN {truthy('node_max_unavailable')} THEN TRY_CAST({_get('node_max_unavailable')} AS DOUBLE) END,
                 1.0)) * 8 AS INT) AS est_minutes
  FROM r
)
SELECT id, s.stage, s.stage_order::INT AS stage_order,
  coalesce(CASE s.stage WHEN 'pre_checks' THEN {_get('pre_checks.status')}
    ELSE json_extract_string(_p, '$.stages.' || s.stage || '.status') END, 'pending') AS stage_status,
  node_percent, est_minutes
FROM g, (VALUES ('pre_checks', 1), ('control_plane', 2), ('addons', 3), ('node_groups', 4), ('post_checks', 5))
  s(stage, stage_order)
"""
