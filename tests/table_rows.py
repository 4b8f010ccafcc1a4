"""Comparable rows of DataFrames and of DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

from infraflow.sources.tables import SCHEMAS


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    """Collected rows as sortable, comparable tuples."""
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    """Run ``sql`` on DuckDB with each table registered as a view of its Parquet file."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(x) for x in r) for r in out), key=repr)


def stored_folder(spark, path, **tables) -> str:
    """A folder of tables made from the given rows."""
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name]) if isinstance(rows, list) else rows
        df.write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return str(path)
