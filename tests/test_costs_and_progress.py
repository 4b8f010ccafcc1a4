"""Hand-worked cost estimates and upgrade progress."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Row

from infraflow.operators import costs


def _req(spark, rows):
    return spark.createDataFrame([Row(id=i, jira_ticket_key=f"INFRA-{i}", request_type=t, status="deployed",
                                      team_name="t", environment="dev", request_data=json.dumps(p))
                                  for i, (t, p) in enumerate(rows, start=1)])


def test_cost_rules(spark):
    df = _req(spark, [
        ("rds-database", {"instance_class": "db.r6g.large", "allocated_storage": 100, "multi_az": True}),
        ("eks-cluster", {"node_instance_type": "m6i.xlarge", "node_desired_size": 10}),
        ("lambda", {"memory_size": 192}),
        ("msk", {}),
        ("redis", {"node_type": "cache.unknown", "num_nodes": "3"}),
        ("route53", {}),
        ("aws-account", {}),
        ("eks-cluster", {"enable_nat_gateway": True, "desired_capacity": 2, "node_instance_type": "t3.large"}),
    ])
    lines = {r.id: r for r in costs.cost_lines(df).collect()}
    assert lines[1].monthly_total == Decimal("361.500")
    assert [i.amount for i in lines[1].items] == [Decimal("175.000"), Decimal("175.000"), Decimal("12.000")]
    assert lines[2].monthly_total == Decimal("583.000")
    assert lines[3].monthly_total == Decimal("5.000")
    assert lines[4].monthly_total == Decimal("375.000")
    assert [(i.item, i.amount) for i in lines[4].items] == [("brokers", Decimal("345.000")), ("storage", Decimal("30.000"))]
    assert lines[5].monthly_total == Decimal("165.000")
    assert lines[6].monthly_total == Decimal("1.000") and len(lines[6].items) == 2
    assert lines[7].monthly_total == Decimal("0.000") and len(lines[7].items) == 1
    assert lines[8].monthly_total == Decimal("73") + 2 * Decimal("70") + Decimal("45")
    assert [i.item for i in lines[8].items] == ["control_plane", "nodes", "nat_gateway"]
