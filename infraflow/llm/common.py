"""Helpers the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.session import configure, fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, as stored."""
    configure(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: everything built on the result reads the same rows, also
    after executors are lost, and no step before it runs twice.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, n: int) -> Column:
    """crc32 of the id as text, modulo ``n``; a null id counts as 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % n, F.lit(0)).cast("int")


def unit_hash(*cols: Column) -> Column:
    """A number in [0, 1) that depends only on the columns' values."""
    return F.pmod(F.xxhash64(*cols, F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))


def class_sample(df: DataFrame, label: str, key: Column, per_class: int, weight: Column | None = None) -> DataFrame:
    """About ``per_class`` rows of every label (all of them where there are fewer), the same on each run.

    A row's chance to be drawn is multiplied by its ``weight``.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), per_class / n).otherwise(share)
    return df.where(unit_hash(key) < (share if weight is None else share * weight))


def texts_of(batch: pa.RecordBatch, column: int = 1) -> list[str]:
    """A text column with null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that what is built from a row's text is held for few rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Tables that hold whole groups, from batches sorted by their first ``n_keys`` columns.

    Rows of the last group of a batch wait for the next one, which may continue it.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_keys)]
        other = np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0))
        ends_before = held and any(held[-1].column(i)[-1].as_py() != k[-1] for i, k in enumerate(keys))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut or ends_before:
            yield pa.Table.from_batches([*held, *([batch.slice(0, cut)] if cut else [])])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_starts(keys: list[np.ndarray]) -> np.ndarray:
    """Where each group of equal keys starts, with the row count at the end."""
    change = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(keys[0])]])
