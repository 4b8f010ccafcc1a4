"""What requests generate (names, PR descriptions, files, settings, subnets,
applications) and the repository merge gate, as named jobs.

Constants named ``*_SQL`` state results in plain SQL for independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.operators import manifests as M
from infraflow.operators import repo
from infraflow.plans.common import raw
from infraflow.plans.sqltext import PAYLOAD, get, string_list
from infraflow.session import batch_id, output_dir, run_dir, run_name
from infraflow.sources.batches import stored
from infraflow.sources.tables import write_snapshot


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "infra_requests")


def resource_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's resource name derived from its payload."""
    return M.with_resource_name(_requests(spark, data_dir)).select("id", "resource_name")


_NAME_KEYS = ["cluster_name", "db_name", "bucket_name", "service_name", "function_name", "table_name", "vpc_name",
              "domain_name", "account_name", "summary", "store_name", "data_lake_name", "access_name",
              "classification_name", "share_name", "database_name"]

RESOURCE_NAMES_SQL = f"""
WITH r AS (SELECT *, {PAYLOAD} FROM infra_requests)
SELECT id, coalesce({", ".join(f"CASE WHEN json_type(_p, '$.{k}') = 'VARCHAR' AND {get(k)} <> '' THEN {get(k)} END"
                               for k in _NAME_KEYS)}, coalesce(team_name, '') || '-' || request_type) AS resource_name
FROM r
"""


def pr_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's pull-request number read from its URL."""
    return _requests(spark, data_dir).select("id", M.pr_number(F.col("pr_url")).alias("pr_number"))


PR_NUMBERS_SQL = """
WITH t AS (SELECT id, regexp_replace(pr_url, '/+$', '') AS u FROM infra_requests),
s AS (SELECT id, u, CASE WHEN position('/pull/' IN u) > 0 THEN split_part(u, '/pull/', -1) END AS tail FROM t)
SELECT id, CASE WHEN regexp_full_match(tail, '[0-9]+') THEN TRY_CAST(tail AS INTEGER) END AS pr_number FROM s
"""


def describe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch, title and labels of each request's pull request."""
    return M.describe_changes(_requests(spark, data_dir))


DESCRIBE_CHANGES_SQL = """
SELECT id, CASE WHEN starts_with(jira_ticket_key, 'OPS-') THEN 'webhook' ELSE 'portal' END AS channel,
  CASE WHEN starts_with(jira_ticket_key, 'OPS-') THEN 'self-service/' ELSE 'infra/' END
    || jira_ticket_key || '-' || request_type AS branch,
  '[' || jira_ticket_key || '] ' || request_type || ': ' || coalesce(resource_name, '') || ' ('
    || coalesce(environment, '') || ')' AS title,
  ['self-service', request_type, CASE WHEN starts_with(jira_ticket_key, 'OPS-') THEN coalesce(environment, '')
     WHEN coalesce(environment, '') = '' THEN 'default' ELSE environment END] AS labels
FROM infra_requests
"""


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration file paths each request generates."""
    return M.file_manifest(_requests(spark, data_dir), region="eu-central-1")


def carve_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine subnets for each network request."""
    return M.carve_subnets(_requests(spark, data_dir), region="eu-central-1")


CARVE_SUBNETS_SQL = f"""
WITH r AS (
  SELECT id, coalesce(nullif({get('vpc_cidr')}, ''), '10.0.0.0/16') AS cidr
  FROM (SELECT *, {PAYLOAD} FROM infra_requests) WHERE request_type IN ('vpc', 'eks-cluster')
), m AS (
  SELECT id, regexp_extract(cidr, '^([0-9]{{1,3}})[.]([0-9]{{1,3}})[.]([0-9]{{1,3}})[.]([0-9]{{1,3}})/([0-9]{{1,2}})$',
         ['a', 'b', 'c', 'd', 'p']) AS x
  FROM r WHERE regexp_full_match(cidr, '[0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}/[0-9]{{1,2}}')
), v AS (
  SELECT id, CAST(x.a AS BIGINT) AS a, CAST(x.b AS BIGINT) AS b, CAST(x.c AS BIGINT) AS c, CAST(x.d AS BIGINT) AS d,
    CAST(x.p AS BIGINT) AS p FROM m
), n AS (
  SELECT id, p, ((a * 16777216 + b * 65536 + c * 256 + d) // CAST(pow(2, 32 - p) AS BIGINT))
    * CAST(pow(2, 32 - p) AS BIGINT) AS base
  FROM v WHERE a <= 255 AND b <= 255 AND c <= 255 AND d <= 255 AND p + 4 <= 32
), s AS (SELECT id, p, base + blk * CAST(pow(2, 28 - p) AS BIGINT) AS addr, blk FROM n, range(9) t(blk))
SELECT id, blk::INT AS block,
  CASE WHEN blk < 3 THEN 'private' WHEN blk < 6 THEN 'public' ELSE 'database' END AS tier,
  'eu-central-1' || ['a', 'b', 'c'][blk % 3 + 1] AS zone,
  CAST(addr // 16777216 AS VARCHAR) || '.' || CAST(addr // 65536 % 256 AS VARCHAR) || '.'
    || CAST(addr // 256 % 256 AS VARCHAR) || '.' || CAST(addr % 256 AS VARCHAR) || '/' || CAST(p + 4 AS VARCHAR)
    AS subnet
FROM s
"""


def effective_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived settings of each request as (ticket, setting, value) rows."""
    return M.effective_config(_requests(spark, data_dir))


def _bool(key: str, default: str) -> str:
    w = f"lower(trim({get(key)}))"
    return (f"CASE WHEN {w} IN ('true', '1', 'yes', 'on', 'y', 't') THEN 'true' "
            f"WHEN {w} IN ('false', '0', 'no', 'off', 'n', 'f') THEN 'false' ELSE '{default}' END")


_STORAGE = f"TRY_CAST(trim({get('allocated_storage')}) AS DECIMAL(38, 9))"

EFFECTIVE_CONFIG_SQL = f"""
WITH r AS (
  SELECT *, {PAYLOAD}, coalesce(environment = 'prod', false) AS prod FROM infra_requests
), s AS (
  SELECT jira_ticket_key, 'tag_team' AS setting, coalesce(team_name, '') AS value FROM r
  UNION ALL SELECT jira_ticket_key, 'tag_environment', coalesce(environment, '') FROM r
  UNION ALL SELECT jira_ticket_key, 'tag_cost_center', coalesce(cost_center, '') FROM r
  UNION ALL SELECT jira_ticket_key, 'tag_ticket', coalesce(jira_ticket_key, '') FROM r
  UNION ALL SELECT jira_ticket_key, 'single_nat_gateway',
    CASE WHEN prod THEN 'false' ELSE {_bool('single_nat_gateway', 'false')} END FROM r WHERE request_type = 'vpc'
  UNION ALL SELECT jira_ticket_key, 'endpoint_public_access',
    CASE WHEN {_bool('private_cluster', 'true')} = 'true' THEN 'false' ELSE 'true' END
    FROM r WHERE request_type = 'eks-cluster'
  UNION ALL SELECT jira_ticket_key, 'log_retention_days', CASE WHEN prod THEN '90' ELSE '30' END
    FROM r WHERE request_type = 'eks-cluster'
  UNION ALL SELECT jira_ticket_key, 'single_nat_gateway', CASE WHEN prod THEN 'false' ELSE 'true' END
    FROM r WHERE request_type = 'eks-cluster'
  UNION ALL SELECT jira_ticket_key, 'max_allocated_storage',
    CAST(coalesce(CASE WHEN {_STORAGE} = floor({_STORAGE}) THEN CAST({_STORAGE} AS BIGINT) END, 100) * 2 AS VARCHAR)
    FROM r WHERE request_type = 'rds-database'
  UNION ALL SELECT jira_ticket_key, 'insights_retention_days', CASE WHEN prod THEN '731' ELSE '7' END
    FROM r WHERE request_type = 'rds-database' AND coalesce({get('existing_vpc_id')}, '') <> ''
  UNION ALL SELECT jira_ticket_key, 'skip_final_snapshot', CASE WHEN prod THEN 'false' ELSE 'true' END
    FROM r WHERE request_type = 'documentdb-database'
  UNION ALL SELECT jira_ticket_key, 'auto_accept_peering',
    CASE WHEN coalesce(account_id = {get('central_monitoring_account_id')}, false) THEN 'true' ELSE 'false' END
    FROM r WHERE request_type = 'sre-onboarding'
  UNION ALL SELECT jira_ticket_key, 'dashboard_org',
    CASE WHEN coalesce({get('grafana_org_name')}, '') <> '' THEN {get('grafana_org_name')} ELSE coalesce(team_name, '') END
    FROM r WHERE request_type = 'sre-onboarding'
)
SELECT * FROM s
"""


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable (key, value) rows of each request's payload."""
    return M.flatten_payloads(_requests(spark, data_dir))


def application_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployable applications of every delivery onboarding."""
    return M.application_matrix(_requests(spark, data_dir))


APPLICATION_MATRIX_SQL = f"""
WITH r AS (SELECT id, {PAYLOAD} FROM infra_requests WHERE request_type = 'argocd-onboarding'),
l AS (SELECT id, coalesce({get('namespace')}, '') AS ns, {string_list('services')} AS services,
        {string_list('environments', default="['dev', 'staging', 'prod']")} AS envs FROM r),
e AS (SELECT id, ns, services, unnest(envs) AS environment FROM l),
p AS (SELECT id, ns, environment, unnest(services) AS service FROM e)
SELECT id, environment, service, environment || '-' || service AS app_name, ns || '-' || environment AS namespace,
  environment || '-latest' AS image_tag,
  (CASE environment WHEN 'prod' THEN 3 WHEN 'staging' THEN 2 ELSE 1 END)::INT AS replicas,
  (CASE environment WHEN 'prod' THEN 500 WHEN 'staging' THEN 250 ELSE 100 END)::INT AS cpu_request_m,
  (CASE environment WHEN 'prod' THEN 1000 WHEN 'staging' THEN 500 ELSE 250 END)::INT AS cpu_limit_m,
  (CASE environment WHEN 'prod' THEN 512 WHEN 'staging' THEN 256 ELSE 128 END)::INT AS memory_request_mi,
  (CASE environment WHEN 'prod' THEN 1024 WHEN 'staging' THEN 512 ELSE 256 END)::INT AS memory_limit_mi,
  environment = 'prod' AS autoscaling
FROM p
"""


def upsert_repo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current file table from all file writes; written as a fresh snapshot."""
    table = repo.upsert_files(raw(spark, data_dir, "changed_files"))
    path = run_dir(spark, "repo_files", data_dir)
    write_snapshot(table, path)
    return spark.read.parquet(path)


UPSERT_REPO_FILES_SQL = """
SELECT repo, branch, path, arg_max(content, (ts, seq)) AS content, arg_max(change_id, (ts, seq)) AS change_id,
  arg_max(seq, (ts, seq)) AS last_seq, arg_min(seq, (ts, seq)) AS first_seq, count(*)::BIGINT AS writes
FROM changed_files GROUP BY 1, 2, 3
"""


def changed_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module directories and environment per change."""
    return repo.changed_modules(raw(spark, data_dir, "changed_files"))


_MODULES_CTE = """
m AS (
  SELECT DISTINCT change_id, regexp_extract(path, '^(.*)/[^/]*$', 1) AS module FROM changed_files
  WHERE ends_with(path, '.hcl') AND regexp_matches(path, '^[^/]+/[^/]+/[^/]+/[^/]+/')
), c AS (SELECT DISTINCT change_id FROM changed_files),
ml AS (
  SELECT c.change_id, coalesce(list_sort(list(m.module) FILTER (WHERE m.module IS NOT NULL)), []) AS modules
  FROM c LEFT JOIN m ON m.change_id = c.change_id GROUP BY c.change_id
)"""

CHANGED_MODULES_SQL = f"""
WITH {_MODULES_CTE}
SELECT change_id, modules, coalesce(split_part(modules[1], '/', 2), '') AS environment FROM ml
"""


def merge_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each change may merge: modules exist and every module's latest plan passed."""
    return repo.merge_gate(raw(spark, data_dir, "changed_files"), raw(spark, data_dir, "plan_results")).select(
        "change_id", "n_modules", "n_passed", "ready")


_PLANS_CTE = """
p AS (SELECT change_id, directory, exit_code FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id, directory ORDER BY ts DESC, seq DESC) AS rn
        FROM plan_results) WHERE rn = 1),
mp AS (
  SELECT m.change_id, m.module, coalesce(p.exit_code = 0, false) AS passed
  FROM m LEFT JOIN p ON p.change_id = m.change_id AND p.directory = m.module
)"""

MERGE_READINESS_SQL = f"""
WITH {_MODULES_CTE}, {_PLANS_CTE}
SELECT ml.change_id, len(ml.modules)::INT AS n_modules,
  (SELECT count(*) FROM mp WHERE mp.change_id = ml.change_id AND mp.passed)::INT AS n_passed,
  len(ml.modules) >= 1 AND len(ml.modules) = (SELECT count(*) FROM mp WHERE mp.change_id = ml.change_id AND mp.passed)
    AS ready
FROM ml
"""


def ci_merge_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pull-request gate; writes the decisions table."""
    gate = repo.merge_gate(raw(spark, data_dir, "changed_files"), raw(spark, data_dir, "plan_results")).select(
        "change_id", "environment", "modules", "failing", "ready")
    path = run_dir(spark, "merge_gate", data_dir)
    write_snapshot(gate, path)
    return spark.read.parquet(path)


def merge_ready_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every change that passed the gate and was not merged before; returns the main branch.

    Each run that has something to merge writes the next version of the branch, then the
    merges with the module directories each has to apply.  The merges complete a version:
    a run stopped before them is repeated, and a run without new changes writes nothing.
    """
    files = raw(spark, data_dir, "changed_files")
    branch_root = output_dir(spark, run_name("main_branch", data_dir))
    merges_root = output_dir(spark, run_name("merged_changes", data_dir))
    done = stored(spark, merges_root)
    version = 0 if done is None else done.agg(F.max("version")).first()[0]
    merges = repo.ready_merges(files, raw(spark, data_dir, "plan_results"))
    if done is not None:
        merges = merges.join(done.select("change_id"), "change_id", "left_anti")
    path = run_dir(spark, "merges", data_dir)
    write_snapshot(merges, path)
    merges = spark.read.parquet(path)
    if not version or not merges.isEmpty():
        before = spark.read.parquet(f"{branch_root}/version={version}") if version else None
        version += 1
        write_snapshot(repo.merge_files(files, merges, before), f"{branch_root}/version={version}")
        write_snapshot(merges, f"{merges_root}/version={version}")
    return spark.read.parquet(f"{branch_root}/version={version}").drop("merge_seq").select(
        "repo", "path", "content", "branch", "change_id", "merged_at", "merges")


MERGE_READY_CHANGES_SQL = f"""
WITH {_MODULES_CTE}, last_plans AS (
  SELECT * FROM plan_results QUALIFY row_number() OVER (PARTITION BY change_id, directory ORDER BY ts DESC, seq DESC) = 1
), merged AS (
  SELECT m.change_id, max((p.ts, p.seq)) AS point FROM m LEFT JOIN last_plans p ON p.change_id = m.change_id AND p.directory = m.module
  GROUP BY 1 HAVING bool_and(coalesce(p.exit_code = 0, false))
), writes AS (
  SELECT f.*, point FROM changed_files f JOIN merged USING (change_id)
  QUALIFY row_number() OVER (PARTITION BY change_id, repo, path ORDER BY f.ts DESC, f.seq DESC) = 1
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY repo, path) AS merges, row_number() OVER (PARTITION BY repo, path ORDER BY point DESC) AS place FROM writes
)
SELECT repo, path, content, branch, change_id, point[1] AS merged_at, merges FROM counted WHERE place = 1
"""


def ci_status_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status callbacks that plan results owe the portal, so that requests follow their pull requests.

    Callbacks that no earlier run stored are appended to the callback log, in its columns.
    """
    found = repo.plan_callbacks(raw(spark, data_dir, "changed_files"), raw(spark, data_dir, "plan_results"), _requests(spark, data_dir))
    path = run_dir(spark, "plan_callbacks", data_dir)
    write_snapshot(found, path)
    found = spark.read.parquet(path)
    log = found.select(*[F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in raw(spark, data_dir, "status_callbacks").schema])
    root = output_dir(spark, run_name("status_callbacks_appended/ci", data_dir))
    known = stored(spark, root)
    new = log if known is None else log.join(known.select("seq"), "seq", "left_anti")
    if not new.isEmpty():
        write_snapshot(new, f"{root}/batch={batch_id(new)}")
    return found


CI_STATUS_CALLBACKS_SQL = f"""
WITH {_MODULES_CTE}, tickets AS (
  SELECT change_id, regexp_extract(arg_min(branch, (ts, seq)), '^(infra|self-service)/([^-]*-[^-]*)-', 2) AS jira_ticket_key
  FROM changed_files GROUP BY 1
), modules AS (
  SELECT change_id, module, jira_ticket_key, count(*) OVER (PARTITION BY change_id) AS n_modules
  FROM (SELECT DISTINCT change_id, module FROM m) JOIN tickets USING (change_id)
  WHERE jira_ticket_key IN (SELECT jira_ticket_key FROM infra_requests)
), results AS (
  SELECT p.*, jira_ticket_key, n_modules FROM plan_results p JOIN modules m ON m.change_id = p.change_id AND m.module = p.directory
), so_far AS (
  SELECT r.seq, b.directory, arg_max(coalesce(b.exit_code, 1), (b.ts, b.seq)) AS exit_code
  FROM results r JOIN results b ON b.change_id = r.change_id AND (b.ts, b.seq) <= (r.ts, r.seq) GROUP BY 1, 2
), counted AS (SELECT seq, count_if(exit_code <> 0) AS failing, count(*) AS planned FROM so_far GROUP BY 1),
standing AS (
  SELECT seq, ts, change_id, jira_ticket_key,
    CASE WHEN failing > 0 THEN 'plan_failed' WHEN planned = n_modules THEN 'awaiting_approval' ELSE 'plan_running' END AS status
  FROM results JOIN counted USING (seq)
)
SELECT * FROM standing QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY change_id ORDER BY ts, seq)
"""


def module_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The module version that each configuration file on the main branch pins, and how far it is behind."""
    return repo.module_versions(merge_ready_changes(spark, data_dir))


MODULE_VERSIONS_SQL = f"""
WITH main AS ({MERGE_READY_CHANGES_SQL}), pins AS (
  SELECT repo, path, regexp_extract(content, 'source *= *"([^"?]*)\\?ref=([^"]*)"', 1) AS source,
    regexp_extract(content, 'source *= *"([^"?]*)\\?ref=([^"]*)"', 2) AS version
  FROM main WHERE ends_with(path, '.hcl') AND regexp_matches(content, 'source *= *"[^"?]*\\?ref=[^"]*"')
), used AS (
  SELECT DISTINCT source, version, list_transform(string_split(version[2:], '.'), lambda x: x::HUGEINT) AS n
  FROM pins WHERE regexp_full_match(version, 'v(0|[1-9][0-9]*)\\.(0|[1-9][0-9]*)\\.(0|[1-9][0-9]*)')
)
SELECT repo, path, source, version, (SELECT arg_max(u.version, u.n) FROM used u WHERE u.source = pins.source) AS newest_version,
  CASE WHEN own.n IS NOT NULL THEN (SELECT count(*) FROM used u WHERE u.source = pins.source AND u.n > own.n) END::INT AS versions_behind
FROM pins LEFT JOIN used own USING (source, version)
"""


def request_pr_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of each request's pull request, with its sorted file list."""
    return M.pull_request_summaries(_requests(spark, data_dir))


REQUEST_PR_SUMMARIES_SQL = """
WITH r AS (
  SELECT *, coalesce(list_sort(list_distinct(list_filter(file_paths, lambda x: x IS NOT NULL))), []) AS files FROM infra_requests
)
SELECT id, concat('## Infrastructure request', chr(10), chr(10), '| Field | Value |', chr(10), '|---|---|', chr(10),
  '| **Ticket** | ', jira_ticket_key, ' |', chr(10), '| **Type** | `', request_type, '` |', chr(10),
  '| **Environment** | `', environment, '` |', chr(10), '| **Team** | `', team_name, '` |', chr(10),
  '| **Resource** | `', resource_name, '` |', chr(10), '| **Requester** | ', requester_email, ' |', chr(10),
  '| **Account** | `', account_id, '` |', chr(10), chr(10), '### Files',
  CASE WHEN len(files) > 0 THEN chr(10) || chr(10) || array_to_string(list_transform(files, lambda f: '- `' || f || '`'), chr(10)) END
  ) AS body, len(files)::INT AS file_count
FROM r
"""


def shared_config_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings that requests share in each repository; writes the content of every shared file."""
    path = run_dir(spark, "shared_settings", data_dir)
    write_snapshot(M.shared_settings(_requests(spark, data_dir)), path)
    settings = spark.read.parquet(path)
    write_snapshot(M.settings_files(settings), run_dir(spark, "shared_files", data_dir))
    return settings


SHARED_CONFIG_FILES_SQL = """
WITH r AS (
  SELECT id, created_at, coalesce(github_group, '') AS github_group, coalesce(github_repo, '') AS github_repo,
    coalesce(nullif(team_name, ''), 'default') AS team, coalesce(nullif(environment, ''), 'default') AS env,
    coalesce(account_id, '') AS account_id
  FROM infra_requests WHERE coalesce(request_type, '') NOT IN ('xcr-onboarding', 'argocd-onboarding')
), s AS (
  SELECT *, team || '/account.hcl' AS path, 'account_name' AS setting, team AS value FROM r
  UNION ALL SELECT *, team || '/account.hcl', 'account_id', account_id FROM r
  UNION ALL SELECT *, team || '/' || env || '/env.hcl', 'environment', env FROM r
  UNION ALL SELECT *, team || '/' || env || '/eu-central-1/region.hcl', 'aws_region', 'eu-central-1' FROM r
)
SELECT github_group, github_repo, path, setting, last(value ORDER BY created_at NULLS FIRST, id) AS value,
  last(id ORDER BY created_at NULLS FIRST, id) AS request_id, count(*) AS requests, count(DISTINCT value) AS distinct_values
FROM s GROUP BY 1, 2, 3, 4
"""
