"""Jobs over the text tables: each reads whole tables from a folder and returns the full result of one operator."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (bpe, centroids, divergence, lines, neighbours, overlap, pseudonyms, quality, repeats, shards,
                           signatures)
from riskframe.sources.tables import read_parquet, table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "documents"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that resemble an earlier line of the corpus."""
    return lines.drop_repeated_lines(spark, documents(spark, data_dir))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of its decoded bytes."""
    return bpe.encode_texts(documents(spark, data_dir), bpe.default_ranks_path())


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced under a fresh key, which links equal values within this result only."""
    return pseudonyms.pseudonymise_texts(documents(spark, data_dir), secrets.token_bytes(32))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules rest on."""
    return quality.judge(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes, cut along language, source and length; equal texts stay together."""
    dimensions = {"lang": shards.category("lang"), "source": shards.category("source"),
                  "length": F.log2(F.octet_length("text") + 1)}
    return shards.shard_texts(spark, documents(spark, data_dir), dimensions, shards=16).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    vectors = read_parquet(spark, table_path(data_dir, "embeddings"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return overlap.link_texts(spark, documents(spark, data_dir))


def drop_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return repeats.drop_repeats(spark, documents(spark, data_dir))


def keep_one_of_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when each group of near copies keeps one."""
    return signatures.link_by_signatures(spark, documents(spark, data_dir))


def audit_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their use of words."""
    return divergence.audit_sources(spark, documents(spark, data_dir))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings, with a digest of each vector's centroid."""
    found = centroids.cluster_vectors(spark, read_parquet(spark, table_path(data_dir, "embeddings")))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
