"""Shared plumbing for the named jobs: table loading from a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from infraflow.session import configure
from infraflow.sources.tables import load_table, read_table

UTC = dt.timezone.utc


def utc(year: int, month: int, day: int) -> dt.datetime:
    return dt.datetime(year, month, day, tzinfo=UTC)


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table exactly as stored, with its declared schema."""
    configure(spark)
    return read_table(spark, data_dir, name)


def clean(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A portal table with its defaults filled and enum text normalized."""
    configure(spark)
    return load_table(spark, data_dir, name)
