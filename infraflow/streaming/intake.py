"""Live intake of forms in which a form delivered again counts once.

Micro-batches are compared with what earlier ones have stored.  The sink keeps the
forms by the day of their time, so a batch reads only the days around its own forms:
there is no state in memory that grows, old forms are not looked at again, and a form
that arrives very late is still found new or known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.session import output_dir
from infraflow.sources.batches import stored
from infraflow.streaming.runner import run_batches

#: Copies within this time of each other are one form.
HOURS = 24


def sound_forms(batch: DataFrame) -> DataFrame:
    """Forms whose payload is a JSON object in which no object repeats a key."""
    # A stream runs in a session of its own, so the stricter parsing ends with it.
    batch.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    return batch.where(F.col("payload").rlike(r"^\s*\{") & F.try_parse_json("payload").isNotNull())


def new_forms(forms: DataFrame, before: DataFrame | None) -> DataFrame:
    """Of each payload the form with the smallest ``seq``, unless ``before`` holds an equal one of about the same time.

    Every payload gets a row in some batch, and no two rows of a payload lie within ``HOURS``
    of each other.  Copies are reduced before the shuffle, so one form sent very often is no burden to a task.
    """
    kept = [c for c in forms.columns if c != "payload"]
    first = (forms.withColumn("digest", F.sha2("payload", 256)).groupBy("digest")
             .agg(F.min_by(F.struct(*kept, "payload"), "seq").alias("f")).select("digest", "f.*").withColumn("day", F.to_date("ts")))
    if before is None:
        return first
    # A batch's forms lie in few days, which name the folders to read.
    days = {r[0] + dt.timedelta(days=d) for r in first.select("day").distinct().collect() for d in (-1, 0, 1)}
    known = before.where(F.col("day").isin(sorted(days))).select(F.col("digest").alias("known"), F.col("ts").alias("at"))
    apart = F.abs(F.unix_micros("ts") - F.unix_micros("at"))
    return first.join(known, (F.col("digest") == F.col("known")) & (apart <= HOURS * 3_600_000_000), "left_anti")


def run_form_intake(forms: DataFrame, name: str, spark: SparkSession) -> DataFrame:
    """Store each new form of a stream once; returns all forms stored so far.

    A micro-batch that a stop cut short runs again under its number and replaces what it had written.
    """
    sink = output_dir(spark, f"feeds/{name}/forms")

    def store(batch: DataFrame, number: int) -> None:
        before = stored(batch.sparkSession, sink)
        if before is not None:
            before = before.where(F.col("batch") != number)
        new = new_forms(sound_forms(batch), before)
        new.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{sink}/batch={number}")

    run_batches(forms, name, spark, store)
    return spark.read.parquet(sink).drop("digest", "batch", "day")
