"""Removal of lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower

#: White space that a line's key doesn't have at its ends: blank, tab, line and page breaks.
BLANKS = " \t\n\x0b\f\r"


def line_hashes(text: Column) -> Column:
    """For each line of a text the hash of its key, the trimmed and lower-cased line; null if that is empty."""
    return F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.when(F.btrim(line, F.lit(BLANKS)) != "", F.xxhash64(F.btrim(line, F.lit(BLANKS)))))


def _without_shared(docs: DataFrame, columns: list[str], min_documents: int) -> DataFrame:
    """``row`` (the given columns), text without shared lines, n_lines and n_dropped."""
    docs = docs.select(F.struct(*columns).alias("row"), F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    hashed = docs.select(F.col("row.doc_id").alias("doc_id"), "content", line_hashes(F.col("text")).alias("lines"))
    shared = (
        hashed.select(F.explode(F.array_distinct("lines")).alias("line")).filter("line is not null")
        .groupBy("line").count().filter(F.col("count") >= min_documents).select("line")
    )
    gone = (
        hashed.select("doc_id", "content", F.posexplode("lines").alias("at", "line")).filter("line is not null")
        .join(shared, "line", "left_semi")
        .groupBy("doc_id", "content").agg(F.collect_set("at").alias("gone"))
        .select(F.col("doc_id").alias("id"), F.col("content").alias("of"), "gone")
    )
    met = docs.join(gone, F.col("row.doc_id").eqNullSafe(gone["id"]) & (docs["content"] == gone["of"]), "left")
    split = met.select("row", "text", "gone", F.split("text", "\n", -1).alias("lines"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(stay, lambda at: F.get("lines", at)), "\n")
    return split.select(
        "row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"))


def drop_shared_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """One row per document: doc_id, text without shared lines, n_lines before, n_dropped.

    A line is shared if at least ``min_documents`` documents have its key; rows count as documents,
    even equal ones.  Empty lines stay.  Null text counts as one empty line.  Keys are compared by
    64-bit hashes.  Only hashes are shuffled to count keys, after each task has summed up its own;
    texts move only to meet the positions of lines that go.
    """
    return _without_shared(docs, ["doc_id"], min_documents).select("row.doc_id", "text", "n_lines", "n_dropped")


def clean_documents(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """The documents with all their columns, their texts without the lines that many share."""
    others = [c for c in docs.columns if c != "text"]
    clean = _without_shared(docs, others, min_documents)
    return clean.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
