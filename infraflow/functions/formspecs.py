"""Form rules per request type.

Each field is ``(name, kind, required, default, rule)``: kind is ``str``,
``int``, ``float``, ``bool``, ``list`` (of strings) or ``map`` (string to string
lists); ``default`` is JSON text (``None`` when the field is required); ``rule``
may give ``pattern``, ``min``/``max`` (numbers), ``enum`` and
``min_len``/``max_len`` (lists).  Every type also has the common fields.
"""

from __future__ import annotations

SLUG = r"^[a-z][a-z0-9\-]{2,39}$"
ENV = ["dev", "staging", "prod"]

COMMON = [
    ("jira_ticket_key", "str", True, None, {}),
    ("requester_email", "str", False, '""', {}),
    ("account_id", "str", False, '""', {}),
    ("environment", "str", False, '""', {}),
    ("team_name", "str", False, '""', {}),
    ("cost_center", "str", False, '""', {}),
    ("github_group", "str", True, None, {}),
    ("github_repo", "str", False, '"infra"', {}),
]
# Types that require an account: a 12-digit account id and a known environment.
ACCOUNT_FIELDS = [
    ("account_id", "str", True, None, {"pattern": r"^[0-9]{12}$"}),
    ("environment", "str", True, None, {"enum": ENV}),
]


def _s(name, required=False, default='""', **rule):
    return (name, "str", required, None if required else default, rule)


def _i(name, default, lo=None, hi=None):
    return (name, "int", False, str(default), {"min": lo, "max": hi})


def _b(name, default):
    return (name, "bool", False, "true" if default else "false", {})


def _f(name, default, lo=None, hi=None):
    return (name, "float", False, str(default), {"min": lo, "max": hi})


TYPE_FIELDS: dict[str, tuple[bool, list]] = {
    "eks-cluster": (True, [
        _s("cluster_name", True, pattern=SLUG), _s("github_team_slug", True), _s("cluster_version", default='"1.31"'),
        _s("vpc_cidr", default='"10.0.0.0/16"'), _s("node_instance_type", default='"m6i.xlarge"'),
        _i("node_min_size", 2, 1, 100), _i("node_max_size", 10, 1, 500), _i("node_desired_size", 3, 1, 100),
        _b("enable_karpenter", True), _b("private_cluster", True), _b("enable_argocd", True),
        _b("enable_alb_controller", True), _b("enable_external_secrets", True), _b("enable_cert_manager", True)]),
    "rds-database": (True, [
        _s("db_name", True, pattern=r"^[a-z][a-z0-9_]{2,39}$"), _s("engine", default='"postgres"', enum=["postgres", "mysql"]),
        _s("engine_version", default='"16.4"'), _s("instance_class", default='"db.r6g.large"'),
        _i("allocated_storage", 100, 20, 65536), _b("multi_az", True), _b("deletion_protection", True),
        _i("backup_retention_days", 30, 1, 35), _s("existing_vpc_id")]),
    "s3-bucket": (False, [
        _s("bucket_name", True, pattern=r"^[a-z0-9][a-z0-9.\-]{1,61}[a-z0-9]$"), _b("versioning", True),
        _b("enable_lifecycle", True), _i("lifecycle_ia_days", 90, 30), _i("lifecycle_glacier_days", 365, 90),
        _b("enable_cloudfront", False), ("cors_allowed_origins", "list", False, "[]", {})]),
    "ecs-service": (False, [
        _s("service_name", True, pattern=SLUG), _s("container_image", True), _i("container_port", 8080, 1, 65535),
        _i("cpu", 512), _i("memory", 1024), _i("desired_count", 2, 1, 50), _b("enable_autoscaling", True),
        _i("autoscaling_max", 10, 1, 100), _s("health_check_path", default='"/health"'), _s("existing_vpc_id"),
        _s("existing_alb_arn")]),
    "redis": (False, [
        _s("cluster_name", True, pattern=SLUG), _s("node_type", default='"cache.r7g.large"'), _i("num_nodes", 2, 1, 6),
        _s("engine_version", default='"7.1"'), _b("multi_az", True), _s("existing_vpc_id")]),
    "lambda": (False, [
        _s("function_name", True, pattern=SLUG), _s("runtime", default='"python3.12"'),
        _i("memory_size", 256, 128, 10240), _i("timeout", 30, 1, 900), _b("enable_vpc", False),
        _b("enable_api_gateway", False), _s("existing_vpc_id")]),
    "dynamodb": (False, [
        _s("table_name", True, pattern=r"^[a-zA-Z][a-zA-Z0-9_\-]{2,254}$"), _s("partition_key", True),
        _s("partition_key_type", default='"S"', enum=["S", "N", "B"]), _s("sort_key"),
        _s("sort_key_type", default='"S"', enum=["S", "N", "B"]),
        _s("billing_mode", default='"PAY_PER_REQUEST"', enum=["PAY_PER_REQUEST", "PROVISIONED"]),
        _b("enable_streams", False), _b("enable_point_in_time_recovery", True)]),
    "msk": (False, [
        _s("cluster_name", True, pattern=SLUG), _s("kafka_version", default='"3.7.x.kraft"'),
        _s("broker_instance_type", default='"kafka.m7g.large"'), _i("number_of_brokers", 3, 3, 30),
        _i("storage_per_broker_gb", 100, 1, 16384), _s("existing_vpc_id")]),
    "route53": (False, [_s("domain_name", True), _b("private_zone", False), _s("existing_vpc_id")]),
    "vpc": (False, [
        _s("vpc_name", True, pattern=SLUG), _s("vpc_cidr", default='"10.0.0.0/16"'), _b("enable_nat_gateway", True),
        _b("single_nat_gateway", False), _b("enable_vpn_gateway", False)]),
    "xcr-onboarding": (False, [
        _s("summary", True), _s("business_unit", True), _s("client_services", True), _s("team_name", True),
        _s("component", True), _s("primary_contact_email", True), _s("cloud", True), _s("cluster_type", True),
        _s("release_type", True), _s("size", True), _s("connectivity", True), _s("keycloak_group_name", True),
        _s("description")]),
    "sre-onboarding": (True, [
        _s("cluster_name", True, pattern=SLUG), _s("central_monitoring_vpc_id", True),
        _s("prometheus_remote_write_url", True), _s("team_vpc_id", True),
        _s("central_monitoring_vpc_cidr", default='"10.0.0.0/16"'), _s("scrape_interval", default='"30s"'),
        _i("metrics_retention_hours", 2, 1, 24), _f("slo_availability_target", 99.9, 90.0, 100.0),
        _i("slo_latency_p99_ms", 500, 10, 60000), _f("slo_error_rate_threshold", 0.1, 0.0, 100.0),
        _s("incident_tool", default='"pagerduty"', enum=["pagerduty", "opsgenie", "incident.io", "none"]),
        _s("escalation_policy", default='"default"'), _s("runbook_wiki_space", default='"SRE"'),
        _b("enable_otel_collector", True), _b("error_budget_burn_alert", True), _b("enable_runbooks", True),
        _b("enable_tracing", False), _b("enable_logging", False)] + [_s(n) for n in [
            "cluster_endpoint", "central_monitoring_account_id", "team_vpc_cidr", "tracing_endpoint",
            "logging_endpoint", "grafana_org_name", "pagerduty_service_id", "opsgenie_team_id", "oncall_rotation_name",
            "oncall_primary_email", "oncall_secondary_email", "notification_slack_channel", "notification_email"]]),
    "eks-upgrade": (False, [
        _s("cluster_name", True), _s("current_version", True), _s("target_version", True),
        _s("upgrade_strategy", default='"rolling"', enum=["rolling", "blue-green"]),
        _i("node_max_unavailable", 1, 1, 10), _i("drain_timeout_seconds", 300, 60, 3600),
        _b("enable_auto_rollback", True), _b("skip_pre_checks", False), _b("lower_env_validated", False),
        _s("source_request_key"), _s("notification_slack_channel"), _s("notification_email")]),
    "aws-account": (False, [
        _s("team_name", True, pattern=SLUG), _s("team_display_name", True), _s("product_owner_email", True),
        _s("environment", default='"dev"', enum=ENV), _s("ou_path", default='"Workloads"'),
        _s("vpc_cidr", default='"10.0.0.0/16"'), _b("enable_vpc", True), _b("enable_guardduty", True),
        _b("enable_cloudtrail", True), _s("business_unit"), _s("account_email_prefix")]),
    "argocd-onboarding": (False, [
        _s("project_name", True, pattern=SLUG), _s("namespace", True, pattern=r"^[a-z][a-z0-9\-]{1,62}$"),
        _s("source_cluster_key", True), ("services", "list", True, None, {"min_len": 1, "max_len": 20}),
        ("environments", "list", False, '["dev","staging","prod"]', {}), _s("cluster_name"), _s("cluster_endpoint"),
        _s("image_registry")]),
    "documentdb-database": (True, [
        _s("cluster_name", True, pattern=SLUG), _s("engine_version", default='"5.0"', enum=["4.0", "5.0", "6.0"]),
        _s("instance_class", default='"db.r6g.large"'), _i("num_instances", 3, 1, 16),
        _s("master_username", default='"docdbadmin"', pattern=r"^[a-zA-Z][a-zA-Z0-9_]{2,62}$"),
        _b("deletion_protection", True), _i("backup_retention_days", 30, 1, 35), _s("existing_vpc_id")]),
    "iceberg-table": (True, [
        _s("database_name", True, pattern=r"^[a-z][a-z0-9_]{2,59}$"),
        _s("table_name", True, pattern=r"^[a-z][a-z0-9_]{2,59}$"), _s("s3_bucket_name"),
        _s("file_format", default='"parquet"', enum=["parquet", "orc", "avro"]),
        _s("compression", default='"snappy"', enum=["snappy", "gzip", "zstd", "lz4"]),
        ("partition_columns", "list", False, "[]", {})]),
    "vector-store": (True, [
        _s("store_name", True, pattern=SLUG), _s("engine", default='"pgvector"', enum=["pgvector", "opensearch-serverless"]),
        _i("dimensions", 1536, 1, 16000),
        _s("distance_metric", default='"cosine"', enum=["cosine", "euclidean", "inner_product"]),
        _s("instance_class", default='"db.r6g.large"'), _s("existing_vpc_id")]),
    "lake-formation": (True, [
        _s("data_lake_name", True, pattern=SLUG), _s("admin_arn", True),
        ("s3_locations", "list", True, None, {"min_len": 1}), ("lf_tags", "map", False, "{}", {}), _s("catalog_id")]),
    "data-access": (True, [
        _s("access_name", True, pattern=SLUG),
        _s("target_resource_type", True, enum=["s3", "rds", "dynamodb", "msk", "documentdb", "glue", "redshift"]),
        _s("target_resource_arn", True), ("principal_arns", "list", True, None, {"min_len": 1}),
        _s("access_level", default='"readonly"', enum=["readonly", "readwrite", "admin"]),
        _b("enable_cross_account", False)]),
    "data-classification": (True, [
        _s("classification_name", True, pattern=SLUG), ("target_bucket_arns", "list", True, None, {"min_len": 1}),
        _s("sensitivity_level", default='"confidential"', enum=["public", "internal", "confidential", "restricted"]),
        _b("enable_pii_detection", True),
        _s("schedule_frequency", default='"weekly"', enum=["daily", "weekly", "monthly"]), _s("notification_email")]),
    "cross-account-share": (True, [
        _s("share_name", True, pattern=SLUG), ("resource_arns", "list", True, None, {"min_len": 1}),
        ("target_account_ids", "list", True, None, {"min_len": 1}),
        _s("permission_type", default='"readonly"', enum=["readonly", "readwrite"]),
        _b("enable_external_sharing", False)]),
}


def fields_of(request_type: str) -> list[tuple]:
    """All field rules of a type: common fields, account fields when required, then the type's own."""
    needs_account, own = TYPE_FIELDS[request_type]
    by_name = {f[0]: f for f in COMMON}
    if needs_account:
        by_name.update({f[0]: f for f in ACCOUNT_FIELDS})
    for f in own:
        by_name[f[0]] = f
    return list(by_name.values())
