"""Stored classifier outputs: per-sample clade reports and per-rank abundance tables.

Both arrive as rows of text files; the sample (and for abundance the rank) is encoded in
the path: ``<...>/<sample>/<sample>.kreport`` and ``<...>/<sample>/<rank>.tsv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parent_dir(path: Column) -> Column:
    """Name of the directory holding the file."""
    return F.regexp_extract(path, r"([^/]+)/[^/]*$", 1)


def stem(path: Column, suffix: str) -> Column:
    """Base name of the file with ``suffix`` dropped."""
    escaped = suffix.replace(".", r"\.")
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), escaped + r"\z", "")


def read_report(rows: DataFrame) -> DataFrame:
    """Clade report rows with sample id, depth from the name's indentation and a clean name."""
    indent = F.length(F.regexp_extract(F.col("name"), r"^( *)", 1))
    return rows.dropDuplicates(["file", "line_no"]).select(
        parent_dir(F.col("file")).alias("sample_id"),
        "line_no",
        F.col("pct").cast("double").alias("pct"),
        "clade_reads",
        "direct_reads",
        "rank_code",
        "tax_id",
        F.floor(indent / 2).cast("bigint").alias("depth"),
        F.regexp_replace(F.col("name"), r"\A +| +\z", "").alias("name"),
    )


def read_abundance(rows: DataFrame) -> DataFrame:
    """Abundance rows with sample id and rank taken from the path; all rows kept."""
    return rows.select(
        parent_dir(F.col("file")).alias("sample_id"),
        stem(F.col("file"), ".tsv").alias("rank"),
        "name",
        "taxonomy_id",
        "taxonomy_lvl",
        "kraken_assigned_reads",
        "added_reads",
        "new_est_reads",
        F.col("fraction_total_reads").cast("double").alias("fraction_total_reads"),
    )
