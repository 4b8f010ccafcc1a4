"""Monthly cost estimates per request from its type and payload.

Prices are data: a ``{type: {size: price}}`` table with a fallback price per
type, passed as an argument (the defaults below are the portal's list
prices).  The estimate reads the payload with its own defaults, which differ
from the form defaults.  Amounts are ``decimal(18,3)`` so sums do not depend
on row order.  Line items are rounded to whole units where the portal rounds
them; totals never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infraflow.functions import payload as P
from infraflow.sources.tables import norm_enum

MONEY = "decimal(18,3)"

# Monthly list prices by size, and the price used for an unknown size.
DEFAULT_PRICES: dict[str, tuple[dict[str, float], float]] = {
    "eks-cluster": ({"t3.medium": 35, "t3.large": 70, "m6i.large": 85, "m6i.xlarge": 170, "m7g.large": 78,
                     "m7g.xlarge": 156, "r6g.large": 115, "r6g.xlarge": 230}, 85),
    "rds-database": ({"db.t3.micro": 18, "db.t3.medium": 70, "db.r6g.large": 175, "db.r6g.xlarge": 350,
                      "db.r7g.large": 190, "db.r7g.xlarge": 380}, 175),
    "ecs-service": ({"256": 10, "512": 20, "1024": 41, "2048": 82, "4096": 164}, 20),
    "redis": ({"cache.t3.micro": 15, "cache.t3.medium": 55, "cache.r7g.large": 175, "cache.r7g.xlarge": 350}, 55),
    "dynamodb": ({"PAY_PER_REQUEST": 5}, 20),
    "msk": ({"kafka.t3.small": 28, "kafka.m5.large": 115, "kafka.m7g.large": 108, "kafka.m5.xlarge": 230}, 115),
    "documentdb-database": ({"db.t3.medium": 75, "db.r6g.large": 200, "db.r6g.xlarge": 400}, 75),
    "vector-store": ({"pgvector": 175}, 120),
    "data-classification": ({"daily": 30, "weekly": 12, "monthly": 5}, 5),
}

# Fixed monthly items of flat-priced types.
FIXED_ITEMS: dict[str, list[tuple[str, float]]] = {
    "s3-bucket": [("storage", 1.15), ("requests", 0.50), ("transfer", 1.35)],
    "vpc": [("nat_gateway", 33), ("endpoints", 12)],
    "route53": [("hosted_zone", 0.50), ("queries", 0.50)],
    "sre-onboarding": [("metrics", 30), ("dashboards", 25), ("alerting", 10)],
    "iceberg-table": [("catalog", 1), ("storage", 5), ("queries", 2)],
}
CONTROL_PLANE = 73
NAT_GATEWAY = 45
ECS_BASE = 22
RDS_STORAGE_PER_GB = 0.115
MSK_STORAGE_PER_GB = 0.10
LAMBDA_PER_128MB = 3


def _m(x) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast(MONEY)


def price_table(spark, prices=None) -> DataFrame:
    """(request_type, size, price) rows, with ``size`` NULL for each type's fallback price.

    Its size is fixed by the price list, so it is safe to broadcast.
    """
    prices = prices or DEFAULT_PRICES
    rows = []
    for rtype, (table, fallback) in prices.items():
        rows += [(rtype, k, float(v)) for k, v in table.items()]
        rows.append((rtype, None, float(fallback)))
    return spark.createDataFrame(rows, "request_type string, size string, price double").withColumn(
        "price", _m(F.col("price")))


# Payload reads per type: (size key and its default, quantity keys and default,
# flag key, amount keys and default).
_SIZING = {
    "eks-cluster": ("node_instance_type", "m6i.large", ["desired_capacity", "min_nodes"], 3, "enable_nat_gateway", None, None),
    "rds-database": ("instance_class", "db.r6g.large", None, 1, "multi_az", ["allocated_storage"], 100),
    "lambda": (None, None, None, 1, None, ["memory_size"], 256),
    "ecs-service": ("cpu", "512", ["desired_count"], 2, None, None, None),
    "redis": ("node_type", "cache.t3.medium", ["num_nodes"], 2, None, None, None),
    "dynamodb": ("billing_mode", "PAY_PER_REQUEST", None, 1, None, None, None),
    "msk": ("broker_instance_type", "kafka.m5.large", ["number_of_brokers"], 3, None, ["storage_per_broker_gb"], 100),
    "documentdb-database": ("instance_class", "db.t3.medium", ["num_instances"], 1, None, None, None),
    "vector-store": ("engine", "pgvector", None, 1, None, None, None),
    "data-classification": ("schedule_frequency", "monthly", None, 1, None, None, None),
}


def _lookup(values: dict[str, object], t: Column, dtype: str) -> Column:
    """``values[request_type]`` as a column (NULL for types without an entry)."""
    pairs = [(k, v) for k, v in values.items() if v is not None]
    if not pairs:
        return F.lit(None).cast(dtype)
    return F.element_at(F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))]), t).cast(dtype)


def _sizing(requests: DataFrame) -> DataFrame:
    """Size key, quantity, flag and amount each request's estimate reads from its payload.

    The payload becomes a ``map<string, variant>`` once; the key names per type
    come from small literal maps, so each fallback rule is applied once per
    row rather than once per type.
    """
    r = requests.withColumn("_m", F.try_variant_get(P.parse_object("request_data"), "$", "map<string,variant>"))
    t = F.col("request_type")

    def get(key: Column) -> Column:
        return F.when(key.isNotNull(), F.try_element_at(F.col("_m"), key))

    size_v = get(_lookup({k: v[0] for k, v in _SIZING.items()}, t, "string"))
    q1 = get(_lookup({k: (v[2] or [None])[0] for k, v in _SIZING.items()}, t, "string"))
    q2 = get(_lookup({k: (v[2] or [None, None])[1] if v[2] and len(v[2]) > 1 else None
                      for k, v in _SIZING.items()}, t, "string"))
    flag_v = get(_lookup({k: v[4] for k, v in _SIZING.items()}, t, "string"))
    amount_v = get(_lookup({k: (v[5] or [None])[0] for k, v in _SIZING.items()}, t, "string"))
    r = r.withColumns({"_sv": size_v, "_q1": q1, "_q2": q2, "_fv": flag_v, "_av": amount_v}).drop("_m")
    sv, q1, q2, av = P.ref("_sv"), P.ref("_q1"), P.ref("_q2"), P.ref("_av")
    size = F.coalesce(F.when(P.truthy(sv), P.text_of(sv)), _lookup({k: v[1] for k, v in _SIZING.items()}, t, "string"))
    qty = F.coalesce(F.when(P.truthy(q1), P.int_of(q1)), F.when(P.truthy(q2), P.int_of(q2)),
                     _lookup({k: v[3] for k, v in _SIZING.items()}, t, "bigint"), F.lit(1).cast("bigint"))
    flag = P.truthy(P.ref("_fv"))
    amount = F.coalesce(F.when(P.truthy(av), P.int_of(av)), _lookup({k: v[6] for k, v in _SIZING.items()}, t, "bigint"))
    return r.withColumns({"_size": size, "_qty": qty, "_flag": flag, "_amount": amount}).drop(
        "_sv", "_q1", "_q2", "_fv", "_av")


def cost_lines(requests: DataFrame, prices=None) -> DataFrame:
    """Per request: ``items`` (array of (item, amount)) and the exact ``monthly_total``."""
    spark = requests.sparkSession
    sized = _sizing(requests)
    pt = price_table(spark, prices)
    exact = pt.where(F.col("size").isNotNull()).select(
        F.col("request_type").alias("_pt"), F.col("size").alias("_ps"), F.col("price").alias("_exact"))
    fallback = pt.where(F.col("size").isNull()).select(F.col("request_type").alias("_ft"),
                                                       F.col("price").alias("_fallback"))
    j = (sized.join(F.broadcast(exact), (F.col("request_type") == F.col("_pt")) & (F.col("_size") == F.col("_ps")),
                    "left")
         .join(F.broadcast(fallback), F.col("request_type") == F.col("_ft"), "left"))
    unit = F.coalesce(F.col("_exact"), F.col("_fallback"))
    qty, flag, amount, t = F.col("_qty"), F.col("_flag"), F.col("_amount"), F.col("request_type")
    j = j.withColumn("_unit", unit)
    u = F.col("_unit")

    def item(name: str, value: Column, keep: Column | None = None) -> Column:
        return F.struct(F.lit(name).alias("item"), _m(value).alias("amount"),
                        (F.lit(True) if keep is None else keep).alias("_keep"))

    rds_storage = _m(amount) * _m(RDS_STORAGE_PER_GB)
    lambda_units = F.greatest(F.lit(1), F.floor(amount / 128.0 * LAMBDA_PER_128MB + 0.5))
    msk_storage = _m(amount) * _m(MSK_STORAGE_PER_GB) * qty
    per_type: dict[str, tuple[list[Column], Column]] = {
        "eks-cluster": ([item("control_plane", F.lit(CONTROL_PLANE)), item("nodes", u * qty),
                         item("nat_gateway", F.lit(NAT_GATEWAY), flag)],
                        _m(CONTROL_PLANE) + u * qty + F.when(flag, _m(NAT_GATEWAY)).otherwise(_m(0))),
        "rds-database": ([item("instance", u), item("standby", u, flag), item("storage", F.round(rds_storage, 0))],
                         u * F.when(flag, 2).otherwise(1) + rds_storage),
        "lambda": ([item("invocations", lambda_units)], _m(lambda_units)),
        "ecs-service": ([item("tasks", u * qty), item("load_balancer", F.lit(ECS_BASE))], u * qty + _m(ECS_BASE)),
        "msk": ([item("brokers", u * qty), item("storage", F.round(msk_storage, 0))], u * qty + msk_storage),
    }
    for rtype in ("redis", "documentdb-database"):
        per_type[rtype] = ([item("nodes", u * qty)], u * qty)
    for rtype in ("dynamodb", "vector-store", "data-classification"):
        per_type[rtype] = ([item("service", u)], u)
    for rtype, items in FIXED_ITEMS.items():
        per_type[rtype] = ([item(n, F.lit(v)) for n, v in items], _m(sum(v for _, v in items)))
    items_expr = F.array(item("none", F.lit(0)))
    total_expr = _m(0)
    for rtype, (items, total) in per_type.items():
        items_expr = F.when(t == rtype, F.array(*items)).otherwise(items_expr)
        total_expr = F.when(t == rtype, total).otherwise(total_expr)
    kept = F.transform(F.filter(items_expr, lambda i: i["_keep"]),
                       lambda i: F.struct(i["item"].alias("item"), i["amount"].alias("amount")))
    drop = ["_size", "_qty", "_flag", "_amount", "_pt", "_ps", "_exact", "_ft", "_fallback", "_unit"]
    return j.select("*", kept.alias("items"), _m(total_expr).alias("monthly_total")).drop(*drop)


def cost_totals(requests: DataFrame, prices=None) -> DataFrame:
    return cost_lines(requests, prices).select("id", "jira_ticket_key", "request_type", "monthly_total")


def cost_items(requests: DataFrame, prices=None) -> DataFrame:
    return cost_lines(requests, prices).select("id", "jira_ticket_key", F.posexplode("items").alias("line", "i")) \
        .select("id", "jira_ticket_key", F.col("line").cast("int"), "i.item", "i.amount")


def monthly_cost_by_team(requests: DataFrame, prices=None) -> DataFrame:
    """Estimated monthly spend of deployed resources per team and environment."""
    deployed = requests.where(norm_enum("status") == "deployed")
    return (cost_lines(deployed, prices)
            .groupBy(F.coalesce("team_name", F.lit("")).alias("team_name"),
                     F.coalesce("environment", F.lit("")).alias("environment"))
            .agg(F.count("*").alias("resources"), F.sum("monthly_total").cast(MONEY).alias("monthly_total")))
