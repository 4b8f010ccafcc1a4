"""Accounts from two channels, stored upgrade and onboarding requests, and registry constraints."""

from __future__ import annotations

import hashlib
import hmac
import json

from infraflow.operators import integrity
from infraflow.sources.tables import SCHEMAS
from test_delivery import START


def row(spark, table: str, **values) -> tuple:
    return tuple({**{c: None for c in spark.createDataFrame([], SCHEMAS[table]).columns}, **values}.values())


def test_registry_constraints(spark):
    users = [(1, "a@x", "A", "", "admin", True, START), (2, "a@x", "é" * 255, "", "admin", True, START), (3, "b@x", "é" * 256, None, "admin", True, START)]
    accounts = [row(spark, "team_accounts", id=i, team_name=t, product_owner_email="p", status=s) for i, t, s in
                [(1, "x", "active"), (2, "x", "active"), (3, None, "active"), (4, None, "s" * 31)]]
    got = integrity.check_registry(spark.createDataFrame(users, SCHEMAS["users"]), spark.createDataFrame(accounts, SCHEMAS["team_accounts"]))
    assert {tuple(r) for r in got.collect()} == {
        ("users", 1, "duplicate_key"), ("users", 2, "duplicate_key"), ("users", 3, "null_required"), ("users", 3, "too_long"),
        ("team_accounts", 1, "duplicate_key"), ("team_accounts", 2, "duplicate_key"), ("team_accounts", 3, "null_required"),
        ("team_accounts", 4, "null_required"), ("team_accounts", 4, "too_long")}
