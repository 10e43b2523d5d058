"""Prepare a text corpus for training: filter, deduplicate, mix and encode, each stage on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import bpe, lines, mixing, overlap, quality
from riskframe.llm.columns import stored, words
from riskframe.llm.jobs import documents

#: Target shares of the languages; sources of one language weigh the same.
LANGUAGE_WEIGHTS = {("en",): 0.60, ("de",): 0.15, ("fr",): 0.15, ("es",): 0.10}


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.judge(docs).where("kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that resemble an earlier one; a document goes when no words are left of it."""
    left = lines.drop_repeated_lines(spark, docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, in one row.

    A document without an id gets one made from its text, above those of the others, so it is compared like them.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    first = overlap.link_texts(spark, docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The largest part of the corpus in which languages have their target weights; no document is repeated.

    A language that has to give up documents does so from its largest sources.
    """
    size = F.size(words(F.col("text")))
    total = mixing.full_total(spark, docs, "lang", LANGUAGE_WEIGHTS, size)
    return mixing.mix(spark, docs, ["lang", "source"], LANGUAGE_WEIGHTS, size, total, epochs=1).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the bytes that they decode to."""
    return bpe.encode_texts(docs, bpe.default_ranks_path(), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
