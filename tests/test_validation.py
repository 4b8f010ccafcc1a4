"""Form validation: hand-worked cases per rule kind and every request type."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from infraflow.functions.formspecs import fields_of
from infraflow.operators.validation import validate_forms


def _run(spark, rows):
    df = spark.createDataFrame(rows, "seq long, request_type string, payload string")
    out = validate_forms(df, extra={"jira_ticket_key": F.lit("INFRA-1")})
    return {r.seq: r for r in out.collect()}


def _minimal(t):
    """A made-up form with every required field of type ``t`` filled validly."""
    p = {}
    for name, kind, required, _, rule in fields_of(t):
        if not required or name == "jira_ticket_key":
            continue
        if kind == "list":
            p[name] = ["item-one"]
        elif rule.get("enum"):
            p[name] = rule["enum"][0]
        elif name == "account_id":
            p[name] = "123456789012"
        else:
            p[name] = "abcname"
    return p


def test_edge_cases(spark):
    base = {"account_id": "123456789012", "environment": "prod", "github_group": "g"}
    rows = [
        (1, "rds-database", json.dumps({**base, "db_name": "my-db", "allocated_storage": 19})),
        (2, "eks-cluster", json.dumps({**base, "cluster_name": "abc", "github_team_slug": "x",
                                       "node_min_size": 50, "node_max_size": 2})),
        (3, "s3-bucket", json.dumps({"github_group": "g", "bucket_name": "my-bucket", "environment": "qa"})),
        (4, "eks-cluster", json.dumps({**base, "environment": "qa", "cluster_name": "abc", "github_team_slug": "x"})),
        (5, "nope", "{}"),
        (6, "vpc", "{not json"),
        (7, "lambda", json.dumps({"github_group": "g", "function_name": "fn-one", "memory_size": "512",
                                  "enable_vpc": "yes", "unknown_key": 1})),
        (8, "vpc", json.dumps({"github_group": "g", "vpc_name": "abc\n"})),
        (9, "eks-cluster", json.dumps({**base, "cluster_name": "abc", "github_team_slug": "x", "node_min_size": 3.5})),
        (10, "s3-bucket", json.dumps({"github_group": 5, "bucket_name": "my-bucket"})),
    ]
    out = _run(spark, rows)
    assert sorted(out[1].errors) == ["allocated_storage: too_small", "db_name: pattern"]
    assert out[2].valid
    assert out[3].valid
    assert out[4].errors == ["environment: not_allowed"]
    assert out[5].errors == ["unknown_type"]
    assert out[6].errors == ["invalid_json"]
    form = json.loads(out[7].form)
    assert form["memory_size"] == 512 and form["enable_vpc"] is True and "unknown_key" not in form
    assert form["timeout"] == 30 and form["github_repo"] == "infra" and form["jira_ticket_key"] == "INFRA-1"
    assert out[8].errors == ["vpc_name: pattern"]
    assert out[9].errors == ["node_min_size: not_a_number"]
    assert out[10].errors == ["github_group: not_a_string"]
