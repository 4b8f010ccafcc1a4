"""Daily service-level reports kept up to date from a metric stream.

Every micro-batch leaves one small row per service and day: counts and a
quantile sketch of the latencies.  Such rows add up, so metrics may arrive in
any order and none is dropped.  A day is published once the watermark (the
latest time seen, less the allowed delay) has passed its end, and again with
the corrected figures if metrics of that day still arrive later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.operators.slo import SloTargets
from infraflow.session import output_dir
from infraflow.streaming.runner import run_batches

SKETCH_SIZE = 1000  # keeps the rank of the p99 within about 0.3 % of the day's metrics


def day_parts(metrics: DataFrame) -> DataFrame:
    """Counts, latency sketch and latest time per service and UTC day; metrics without a time are left out."""
    return (metrics.where(F.col("ts").isNotNull()).groupBy("service", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("n"), F.count_if("is_error").alias("errors"),
                 F.kll_sketch_agg_double(F.col("latency_ms").cast("double"), SKETCH_SIZE).alias("latencies"),
                 F.max("ts").alias("last_ts")))


def day_reports(parts: DataFrame, targets: SloTargets) -> DataFrame:
    """Parts of the same service and day added up into one report; without any latency the p99 is NULL."""
    whole = parts.groupBy("service", "day").agg(
        F.sum("n").alias("n"), F.sum("errors").alias("errors"), F.kll_merge_agg_double("latencies").alias("_l"))
    p99 = F.when(F.kll_sketch_get_n_double("_l") > 0, F.kll_sketch_get_quantile_double("_l", F.lit(0.99)))
    availability = 100.0 * (F.col("n") - F.col("errors")) / F.col("n")
    error_rate = 100.0 * F.col("errors") / F.col("n")
    return whole.withColumn("p99_ms", p99).select(
        "service", "day", "n", "errors", availability.alias("availability"), error_rate.alias("error_rate"), "p99_ms",
        (availability >= targets.availability).alias("availability_ok"),
        (error_rate <= targets.error_rate).alias("error_rate_ok"), (F.col("p99_ms") <= targets.p99_ms).alias("latency_ok"))


def run_day_reports(metrics: DataFrame, name: str, spark: SparkSession, targets: SloTargets = SloTargets(),
                    delay: str = "1 day") -> DataFrame:
    """Process all available metrics; return each service and day once.

    Published days come from the table ``feeds/<name>/days``, newest figures first.
    Days still open when the input ends are reported as they stand and stay unpublished.
    """
    parts_path, days_path = (output_dir(spark, f"feeds/{name}/{part}") for part in ("parts", "days"))

    def final_day(parts: DataFrame):
        """The first day that is not final yet."""
        return parts.agg(F.to_date(F.max("last_ts") - F.expr(f"INTERVAL {delay}"))).first()[0]

    def publish(batch: DataFrame, number: int) -> None:
        day_parts(batch).write.mode("overwrite").parquet(f"{parts_path}/batch={number}")
        parts = batch.sparkSession.read.parquet(parts_path).where(F.col("batch") <= number)
        earlier = parts.where(F.col("batch") < number)
        before, now = final_day(earlier), final_day(parts)
        touched = parts.where(F.col("batch") == number).select("day").distinct()
        due = parts.where(F.col("day") < F.lit(now))
        if before is not None:
            due = due.where(F.col("day") >= F.lit(before)).unionByName(
                due.where(F.col("day") < F.lit(before)).join(touched, "day", "left_semi"))
        day_reports(due, targets).write.mode("overwrite").parquet(f"{days_path}/batch={number}")

    run_batches(metrics, name, spark, publish)
    parts, days = spark.read.parquet(parts_path), spark.read.parquet(days_path)
    columns = [c for c in days.columns if c != "batch"]
    newest = (days.groupBy("service", "day").agg(F.max_by(F.struct(*columns), "batch").alias("report"))
              .select("report.*"))
    still_open = parts.where(F.coalesce(F.col("day") >= F.lit(final_day(parts)), F.lit(False)))
    return newest.unionByName(day_reports(still_open, targets))
