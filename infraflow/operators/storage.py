"""Lake storage operations: partitioned writes, compaction and lifecycle tiers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

FORMATS = ("parquet", "orc", "avro")
CODECS = ("snappy", "gzip", "zstd", "lz4")
# Lifecycle thresholds in days: infrequent access, then archive.
INFREQUENT_DAYS = 90
ARCHIVE_DAYS = 365


def write_lake_table(df: DataFrame, path: str, file_format: str = "parquet", compression: str = "snappy",
                     partition_columns: list[str] | None = None) -> None:
    """Write ``df`` as files partitioned by ``partition_columns`` in the given format and codec.

    ORC names its gzip codec ``zlib``.  Avro needs the external Avro package;
    without it the write fails with a clear message.
    """
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}")
    if compression not in CODECS:
        raise ValueError(f"compression must be one of {CODECS}")
    codec = "zlib" if (file_format == "orc" and compression == "gzip") else compression
    if partition_columns:
        # Few tasks write each folder; the hash of the row lets a large folder span several tasks.
        plain = [f.name for f in df.schema if isinstance(f.dataType, AtomicType) and not isinstance(f.dataType, VariantType)]
        df = df.repartitionByRange(*partition_columns, F.xxhash64(*plain))
    writer = df.write.mode("overwrite").format(file_format).option("compression", codec)
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    try:
        writer.save(path)
    except Exception as exc:
        if file_format == "avro" and "avro" in str(exc).lower():
            raise RuntimeError("avro output needs the spark-avro package on the classpath") from exc
        raise


def compact_table(spark: SparkSession, source: DataFrame, target: str, rows_per_file: int) -> None:
    """Rewrite ``source`` at ``target`` in about ``ceil(rows / rows_per_file)`` files of at most that many rows."""
    rows = source.count()
    files = max(1, math.ceil(rows / rows_per_file))
    (source.repartition(files).write.mode("overwrite")
     .option("maxRecordsPerFile", rows_per_file).parquet(target))
    del spark


def lifecycle_tiers(objects: DataFrame, as_of: dt.datetime, infrequent_days: int = INFREQUENT_DAYS,
                    archive_days: int = ARCHIVE_DAYS, enabled: bool = True) -> DataFrame:
    """Objects and bytes per bucket and tier by whole days of age at ``as_of``.

    ``objects`` has bucket, bytes and modified (a timestamp).
    """
    age_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("modified").cast("timestamp"))
    age = F.floor(age_us / F.lit(86_400_000_000))
    tier = (F.when(F.lit(enabled) & (age >= archive_days), "archive")
            .when(F.lit(enabled) & (age >= infrequent_days), "infrequent").otherwise("standard"))
    return (objects.groupBy("bucket", tier.alias("tier"))
            .agg(F.count("*").alias("objects"), F.sum("bytes").cast("bigint").alias("bytes")))
