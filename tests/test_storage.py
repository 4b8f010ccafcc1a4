"""Lake writes, compaction and typed reads in other formats."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from infraflow.operators import storage
from infraflow.sources.tables import load_table, read_table


def test_orc_gzip_uses_zlib_and_partitions(spark, sf_small):
    df = read_table(spark, sf_small, "infra_requests")
    out = os.path.join(tempfile.mkdtemp(prefix="lake-"), "t")
    storage.write_lake_table(df, out, "orc", "gzip", ["request_type"])
    assert glob.glob(os.path.join(out, "request_type=*", "*.orc"))
    back = spark.read.orc(out)
    assert back.count() == df.count()
    assert sorted(r.id for r in back.select("id").collect()) == sorted(r.id for r in df.select("id").collect())


def test_unknown_format_rejected(spark, sf_small):
    with pytest.raises(ValueError):
        storage.write_lake_table(read_table(spark, sf_small, "users"), "/nonexistent", "csv", "snappy")


def test_compaction_caps_rows_per_file(spark, sf_small):
    src = read_table(spark, sf_small, "status_callbacks")
    out = os.path.join(tempfile.mkdtemp(prefix="compact-"), "t")
    storage.compact_table(spark, src, out, rows_per_file=300)
    files = glob.glob(os.path.join(out, "*.parquet"))
    counts = [pq.read_metadata(f).num_rows for f in files]
    assert max(counts) <= 300 and sum(counts) == src.count()
    assert len(files) <= -(-src.count() // 300) + spark.sparkContext.defaultParallelism


def test_json_export_reads_with_same_schema(spark, sf_small):
    users = read_table(spark, sf_small, "users")
    folder = tempfile.mkdtemp(prefix="json-")
    users.drop("team_name").write.json(os.path.join(folder, "users.json"))
    old = load_table(spark, folder, "users", fmt="json")
    assert old.schema == load_table(spark, sf_small, "users").schema
    assert old.where("team_name <> ''").count() == 0 and old.count() == users.count()
