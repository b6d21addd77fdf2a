"""Corpus jobs of (spark, tables_dir) over the ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import bpe, codebooks, divergence, licenses, mixing, near_duplicates, neighbors, passages, quality, ring, token_shards
from cohortlens.llm import personal_data as personal
from cohortlens.llm.staging import staged


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are ordinary texts for their language and source, with the measures that decide it."""
    return quality.judge(_documents(spark, tables_dir))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, to keep restricted texts out of training data."""
    return licenses.scan_licenses(_documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, to judge how the embeddings group texts."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbors.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and decoded text to compare tokenizer versions."""
    decoded = bpe.decode(bpe.encode(_documents(spark, tables_dir)))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    return mixing.mix_report(_documents(spark, tables_dir))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in training order, and list where each sequence lies."""
    return token_shards.write_shards(_documents(spark, tables_dir))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds, and where those stood."""
    return passages.remove_repeats(_documents(spark, tables_dir))


def shard_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document for eight readers that get the same number of documents."""
    placed = ring.shard_report(_documents(spark, tables_dir), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each source's words differ from the other sources of its language, and which words stand out."""
    return divergence.audit(_documents(spark, tables_dir))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error they cause per vector and per label."""
    codes, books = codebooks.compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = staged(codes, "vector-codes")
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks.digest(books)).alias("codebooks_sha256")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card, phone and account numbers, and names."""
    found = personal.find(_documents(spark, tables_dir))
    kinds = F.transform("spans", lambda s: F.when(s["by_pattern"], s["kind"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["by_pattern"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
