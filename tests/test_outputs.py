"""Generated names, files, settings, subnets and payload views, checked by hand and by brute force."""

from __future__ import annotations

import ipaddress
import json

import pyarrow.parquet as pq
from infraflow.operators import repo
from infraflow.plans import outputs


def _requests(data_dir):
    return pq.read_table(f"{data_dir}/infra_requests.parquet").to_pylist()


def _obj(text):
    try:
        d = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def test_carve_subnets_brute_force(spark, sf_medium):
    got = {(r.id, r.block): r.subnet for r in outputs.carve_subnets(spark, sf_medium).collect()}
    exp = {}
    for r in _requests(sf_medium):
        if r["request_type"] not in ("vpc", "eks-cluster"):
            continue
        p = _obj(r["request_data"]) or {}
        c = p.get("vpc_cidr")
        c = "10.0.0.0/16" if c in (None, "") else str(c)
        try:
            addr, pre = c.split("/")
            octs = [int(x) for x in addr.split(".")]
            pre = int(pre)
            assert len(octs) == 4 and all(0 <= o <= 255 for o in octs) and pre + 4 <= 32
            assert all(x.isdigit() for x in addr.split(".")) and pre >= 0
        except (ValueError, AssertionError):
            continue
        net = ipaddress.ip_network(f"{addr}/{pre}", strict=False)
        for n, sub in enumerate(list(net.subnets(prefixlen_diff=4))[:9]):
            exp[(r["id"], n)] = str(sub)
    assert got == exp


def _display(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "Yes" if v else "No"
    if isinstance(v, float) and v == int(v):
        return str(int(v))
    return str(v)


def test_flatten_payloads_brute_force(spark, sf_medium):
    exp = set()
    for r in _requests(sf_medium):
        p = _obj(r["request_data"])
        for k, v in (p or {}).items():
            if isinstance(v, list) and all(not isinstance(e, (list, dict)) for e in v):
                s = ", ".join(_display(e) for e in v)
            elif isinstance(v, (list, dict)):
                s = json.dumps(v, separators=(",", ":"))
            else:
                s = _display(v)
            exp.add((r["id"], k, s))
    got = {tuple(r) for r in outputs.flatten_payloads(spark, sf_medium).collect()}
    assert got == exp


def test_application_matrix_counts(spark, sf_medium):
    n = 0
    for r in _requests(sf_medium):
        if r["request_type"] != "argocd-onboarding":
            continue
        p = _obj(r["request_data"]) or {}
        s = p.get("services") if isinstance(p.get("services"), list) else []
        e = p.get("environments") if isinstance(p.get("environments"), list) else ["dev", "staging", "prod"]
        n += len(s) * len(e)
    rows = outputs.application_matrix(spark, sf_medium).collect()
    assert len(rows) == n
    prod = [r for r in rows if r.environment == "prod"]
    assert all(r.replicas == 3 and r.autoscaling and r.cpu_limit_m == 1000 for r in prod)


def test_changed_modules_example(spark):
    df = spark.createDataFrame([("c1", "t/dev/r/region.hcl"), ("c1", "t/dev/r/vpc/n/terragrunt.hcl"),
                                ("c2", "a/b/c/d/x.HCL")], "change_id string, path string")
    got = {r.change_id: (r.modules, r.environment) for r in repo.changed_modules(df).collect()}
    assert got == {"c1": (["t/dev/r/vpc/n"], "dev"), "c2": ([], "")}


def test_upsert_with_previous_snapshot(spark):
    first = spark.createDataFrame([("r", "b", "p", "v1", "c1", 1, 1)],
                                  "repo string, branch string, path string, content string, change_id string, "
                                  "seq long, ts long").withColumn("ts", __import__("pyspark.sql.functions",
                                                                                  fromlist=["x"]).timestamp_seconds("ts"))
    snap = repo.upsert_files(first)
    second = first.selectExpr("repo", "branch", "path", "'v2' as content", "'c2' as change_id", "2L as seq",
                              "ts + interval 1 second as ts")
    r = repo.upsert_files(second, snap).first()
    assert (r.content, r.change_id, r.last_seq, r.first_seq, r.writes) == ("v2", "c2", 2, 1, 2)
