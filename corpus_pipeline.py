"""Prepare a corpus for training, from raw documents to token ids.

Every stage takes all documents that the stage before it kept and is stored before the
next one starts, so a run that loses executors repeats single tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import bpe, mixing, near_duplicates, passages, quality
from cohortlens.llm.staging import staged


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are out of line for their language and source."""
    return quality.keep_good(docs)


def near_duplicate_join(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.keep_one_each(docs, width=5, percent=80)


def passage_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    cut = passages.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every source in proportion to its weight."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text that they decode to."""
    return bpe.decode(bpe.encode(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_join),
    ("repeated passages", passage_dedup),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
