"""Prepare a text corpus for training: five stages, each stored before the next reads it.

Every stage takes (spark, docs, sf_dir) and returns the documents it keeps with
all their columns; the last one deals them out to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitboss.llm.decontaminate import benchmark_leaks
from pitboss.llm.expressions import small
from pitboss.llm.language_id import keep_identified
from pitboss.llm.mixing import mix_sources
from pitboss.llm.near_dedup import MAX_BROADCAST_IDS, near_duplicates
from pitboss.llm.substring_dedup import without_repeats
from pitboss.session import job_dir


# Documents that share so much of their shingles count as near-duplicates in the corpus.
SIMILARITY_PERCENT = 80


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(small(ids.distinct(), MAX_BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs, SIMILARITY_PERCENT).where("not kept").select("doc_id"))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each repeated passage in one document only."""
    return without_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents out so that every source gets its target weight."""
    return mix_sources(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from `documents` to the mixed corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
