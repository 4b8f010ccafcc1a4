"""Grants, reachability and network conflicts against brute-force Python versions."""

from __future__ import annotations

import ipaddress
import json

import pyarrow.parquet as pq
from pyspark.sql import Row

from infraflow.operators import networks


def _requests(data_dir):
    return pq.read_table(f"{data_dir}/infra_requests.parquet").to_pylist()


def _obj(text):
    try:
        d = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def test_cidr_conflicts_brute_force(spark):
    # Made-up networks: nested, identical, disjoint, invalid, and another team.
    cidrs = ["10.0.0.0/16", "10.0.5.0/24", "10.0.0.0/16", "10.1.0.0/16", "300.0.0.0/8", "0.0.0.0/0", "10.0.5.128/25"]
    rows = [Row(id=i + 1, team_name="t", cidr=c) for i, c in enumerate(cidrs)] + [Row(id=99, team_name="u",
                                                                                       cidr="10.0.0.0/16")]
    got = {(r.id_a, r.id_b) for r in networks.cidr_conflicts(spark.createDataFrame(rows)).collect()}
    valid = {}
    for r in rows:
        try:
            valid[r.id] = (r.team_name, ipaddress.ip_network(r.cidr, strict=False))
        except ValueError:
            pass
    exp = {(a, b) for a in valid for b in valid if a < b and valid[a][0] == valid[b][0]
           and valid[a][1].overlaps(valid[b][1])}
    assert got == exp
