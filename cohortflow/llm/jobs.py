"""Ready-made corpus jobs: one function per operator, taking a session and a corpus folder."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (binary_codes, decontamination, divergence, language, line_dedup, middle, mixing, pii,
                            simhash, token_files, toxicity)
from cohortflow.session import checkpoint_root

END_OF_DOCUMENT = 2
SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL (DuckDB dialect) that states what a job returns, used to test it."""
    return (SQL_DIR / f"{name}.sql").read_text()


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))


def one_two_three(names: list) -> list[int]:
    """Weights 1, 2, 3, 1, ... for sources in code-point order."""
    return [1 + i % 3 for i in range(len(names))]


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes of each, with sources weighing 1, 2 and 3 in turn."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mixing.mix(docs, F.array("source"), one_two_three).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_files_summary(docs: DataFrame) -> DataFrame:
    """Write token files for ``docs`` and return each document's position, number of ids and checksum from them."""
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, tokenizer_path(), end_id=END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_files_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Position, number and checksum of every document's token ids, from the files written for them."""
    return token_files_summary(spark.read.parquet(f"{root}/documents.parquet"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document; the trees are fitted on a sample of the same table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pii.find_personal_data(docs, pii.fit_detector(docs))


def toxicity_chain(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.Chain:
    """The chain for ``docs`` from the folder's labels: poor quality first, then toxicity."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.fit_chain(docs, labels, {"poor": F.col("quality") == 0, "toxic": F.col("toxic") == 1})


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that the chain rejects, with the probability of each category."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    chain = toxicity_chain(spark, root, docs)
    return (toxicity.with_toxicity(docs.select("doc_id", "text"), chain).filter(toxicity.is_rejected(chain))
            .select("doc_id", *(F.col("_toxicity")[i].alias(c) for i, c in enumerate(chain.categories))))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those whose id's checksum is not a multiple of five."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return (language.predict_language(docs, language.learn(docs, ~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    return decontamination.find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicates among all embeddings."""
    return binary_codes.near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many were dropped as repeated elsewhere, and a checksum of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select(
        "doc_id", F.col("_lines.n").alias("n_lines"), F.col("_lines.dropped").alias("n_dropped"),
        F.sha2("_lines.text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms each uses most of its own."""
    return divergence.audit_sources(spark.read.parquet(f"{root}/documents.parquet"))


def middle_last(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document with its middle moved to the end, and of the text restored from that."""
    docs = middle.with_middle_last(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    restored = middle.original_text(F.col("_fim.output"), F.col("_fim.form"))
    return docs.select("doc_id", "_fim.n", "_fim.form", "_fim.prefix_chars", "_fim.middle_chars",
                       F.sha2("_fim.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
