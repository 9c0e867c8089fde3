"""Turns raw documents into a training corpus.

Toxic documents, near duplicates and documents that give away benchmark items go; secrets
in the others are masked; what remains is mixed to the target weights of its sources.
``run`` takes the folder that holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
Each stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, mixing, secrets, simhash, toxicity
from encore.llm.common import stored, unused_name
from encore.llm.queries import toxic_examples
from encore.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones finds clean."""
    labels = spark.read.parquet(table_path(folder, "labels.parquet"))
    model = toxicity.train(toxic_examples(docs, labels))
    score = unused_name(docs, "score")
    return toxicity.score(docs, model, docs.columns, name=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(folder, "benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    ledger = stored(secrets.scan(docs, spark.createDataFrame([], secrets.LEDGER_SCHEMA)), "secrets")
    masked = secrets.redact(docs, ledger)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in mixed order, those of sources with a high weight up to three times."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus made from the documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
