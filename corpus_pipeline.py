"""A corpus pipeline: from raw documents to token files for training.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``documents``. The stages
remove toxic documents, near duplicates and documents with benchmark passages,
mix the sources by weight, and write token files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airshed.llm import decontamination, jobs, mixing, simhash, token_files, toxicity
from airshed.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, doesn't reject."""
    return toxicity.without_toxic(docs, *toxicity.learn(docs, jobs.table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_matches(docs, jobs.table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Index of the token files made of the mix."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    token_files.write_tokens(docs, jobs.tokenizer_file(jobs.TOKENIZER).decode(), jobs.END_ID, path)
    return token_files.read_documents(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = jobs.table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
