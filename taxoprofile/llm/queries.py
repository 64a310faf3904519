"""Runnable queries over a folder of tables: each applies one corpus operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import load
from . import decontamination, exact_dedup, language_id, license_scan, line_dedup, mixing, near_duplicates, secret_scan, token_counts, toxicity


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those in known formats, and all spans."""
    docs = load(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped because 10 or more documents have them, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(load(spark, folder, "documents"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, among those of equal text."""
    return exact_dedup.find_copies(spark, f"{folder.rstrip('/')}/documents.parquet").withColumnRenamed("digest", "text_sha256")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    named = F.filter("places", lambda p: p["label"].isin([n.label for n in license_scan.NAMES]))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["start"])
    return license_scan.find_notices(load(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels("places").alias("labels"), F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = load(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    found = language_id.identify(docs, language_id.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity and toxicity grade of every document, learned from the labelled ones."""
    docs = load(spark, folder, "documents")
    return toxicity.grade_texts(docs, toxicity.train(docs, load(spark, folder, "labels")))


def tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Token count of every document, and whether it is over ``limit``; the folder of tokenizers defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(load(spark, folder, "documents"), file).withColumn("over_limit", F.col("n_tokens") > limit)


#: Wanted shares of tokens: mostly English, some of other languages, little of low quality.
MIX = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1, "low": 0.05}


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to, and whether it is the one kept."""
    return near_duplicates.group_near_duplicates(load(spark, folder, "documents")).select("doc_id", "group_id", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the passage's place."""
    return decontamination.find_passages(load(spark, folder, "documents"), load(spark, folder, "benchmark")).drop("raw")


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with their domain: ``low`` if quality is 0, else their language."""
    known = labels.filter("quality is not null").select("doc_id", "quality")
    return docs.select("doc_id", "text", "lang").join(known, "doc_id").select("doc_id", "text", F.when(F.col("quality") == 0, "low").otherwise(F.col("lang")).alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate of every document for the wanted mix of languages and quality."""
    docs = load(spark, folder, "documents")
    model = mixing.train_domains(domain_labels(docs, load(spark, folder, "labels")))
    return mixing.document_mix(docs, model, MIX).select("doc_id", "mix.*")


def mixed(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their domain, tokens and sampling rate for the wanted mix."""
    model = mixing.train_domains(domain_labels(docs, labels))
    return mixing.with_rates(docs, model, mixing.fit_rates(docs, model, MIX))
