"""Prepare a corpus for training: five stages from raw documents to token files.

Each stage takes (spark, docs, folder), works on what its predecessor kept and returns the
columns of documents; the last returns the position and checksum of every document's token
ids.  ``run`` writes each result as Parquet into the shared checkpoint folder and hands it on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import decontamination, jobs, mixing, simhash, toxicity
from cohortflow.session import bound_python_batches, stage_table


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with whole texts handed to Python a few MB at a time, which bounds the executors' memory."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        bound_python_batches(spark)
        return stage(spark, docs, folder)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject."""
    chain = jobs.toxicity_chain(spark, folder, docs)
    return toxicity.with_toxicity(docs, chain).filter(~toxicity.is_rejected(chain)).select(*docs.columns)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id."""
    return simhash.keep_one_of_each_group(docs).select(*docs.columns)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(*docs.columns)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, F.array("source"), jobs.one_two_three)


@in_small_batches
def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents, and each one's position and checksum read back from them."""
    return jobs.token_files_summary(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name)
    return docs
