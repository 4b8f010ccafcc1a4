"""Session helpers: a tuned SparkSession and the shared folder for job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (partition
# coalescing and skew-join splitting), and JSON parsing and map building that
# keep the last of repeated keys, as Python's json module does.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "infraflow", driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    ``driver_memory`` matters in local mode, where the driver JVM also runs
    every task; it only takes effect when this call starts the JVM.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one.  Only when neither is set, as in local tests, a private
    folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if not path:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="infraflow-")
        sc.setCheckpointDir(path)
        return path
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def output_dir(spark: SparkSession, name: str) -> str:
    """A table location under the shared folder.

    ``infraflow.warehouse`` overrides the root; otherwise tables live beside the
    checkpoints in ``<shared>/warehouse``.
    """
    root = spark.conf.get("infraflow.warehouse", None) or os.path.join(shared_dir(spark), "warehouse")
    return os.path.join(root, name)


def run_name(name: str, data_dir: str) -> str:
    """The name of what a job keeps for one folder of tables; calls with the same folder share it."""
    return f"{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def batch_id(df) -> str:
    """A name for one input batch made from its rows: equal rows give the same id, however they are stored."""
    from pyspark.sql import functions as F

    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    count, total = df.agg(F.count("*"), F.coalesce(F.sum(row_hash), F.lit(0))).first()
    return f"{count}-{int(total) % (1 << 64):016x}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused location for a one-off output such as a stream checkpoint."""
    return output_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def run_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where one run of a job writes its table: a folder of its own, so no run replaces what another has returned."""
    return fresh_dir(spark, f"{run_name(name, data_dir)}/run")
