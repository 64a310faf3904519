"""From raw documents to a clean, mixed training corpus, one stage after the other.

Every stage is a function of ``(spark, docs, folder)``: it works on all documents that the stage
before it kept, and takes labels and benchmark items from the tables of ``folder``.  ``run`` writes
each stage's result as Parquet and reads it again, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxoprofile.llm import decontamination, line_dedup, near_duplicates, queries, toxicity
from taxoprofile.session import scratch_dir
from taxoprofile.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that reach no toxicity grade."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, load(spark, folder, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that 10 or more of them share; ``n_chars`` follows the text."""
    return line_dedup.clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, load(spark, folder, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their domain, tokens and sampling rate."""
    return queries.mixed(docs, load(spark, folder, "labels"))


STAGES = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("domain mix", mix_domains),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; results go to a new folder below the checkpoint folder."""
    docs, out = load(spark, folder, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage_{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
