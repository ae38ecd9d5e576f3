"""Preparing a training corpus: toxic documents, copies and leaked benchmark items go, then sources are mixed.

Each stage is a function of (spark, docs, folder); ``folder`` holds the tables that a stage
needs besides its documents. All but the last return documents with unchanged columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from statusfold.llm import decontamination, exact_copies, mixing, near_copies, toxicity
from statusfold.session import checkpoint_root
from statusfold.sinks.files import remove_own_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_copies.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.repeat_by_mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each writes its result to the shared checkpoint folder.

    A stage's result is removed once the next one is written; the last one stays for the caller.
    """
    work = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
        if number:
            remove_own_folder(spark, f"{work}/{number - 1}")
    return docs
