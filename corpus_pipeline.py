"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder of tables) and reads what the
stage before it has written.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import table, written
from infraflow.llm.decontaminate import find_passages
from infraflow.llm.language_id import language_of, train
from infraflow.llm.line_dedup import deduplicate_lines
from infraflow.llm.packing import pack
from infraflow.llm.simhash import near_duplicates

#: A document's language has to be likelier than all others together.  Of 12,820 documents in four known languages
#: that were kept out of training, 6 fell below this.
LEAST_SCORE = 0.5


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key ``row`` of each row's own, as ids may be missing or repeated; in order of id, missing ones last.

    Written, so that every later read sees the same keys.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("n"))
    return written(docs.withColumn("row", key), "numbered-documents")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``docs`` without the rows in ``dropped``; written first, so that Spark knows their size and picks the join."""
    gone = written(dropped.select(F.col("doc_id.n").alias("gone")), "dropped-documents")
    return docs.join(gone, F.col("row.n") == F.col("gone"), "left_anti").drop("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; without any label, all those that hold a letter."""
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["score"] >= LEAST_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line repeats; those left without any word go."""
    found = deduplicate_lines(docs, carry=[c for c in docs.columns if c != "text"])
    lost_all = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    own = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("carried.n_chars"))
    return found.where(~F.coalesce(lost_all, F.lit(False))).select(
        *[(own[c] if c in own else F.col("carried")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near-duplicate documents, the one with the smallest id."""
    docs = _numbered(docs)
    groups = near_duplicates(docs, id_col="row")
    return _without(docs, groups.where(F.col("doc_id.n") != F.col("component_id.n")))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    docs = _numbered(docs)
    return _without(docs, find_passages(docs, table(spark, data_dir, "benchmark"), id_col="row").where(F.size("runs") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4,096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
