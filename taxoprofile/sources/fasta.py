"""Genome FASTA records: one clean row per sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import first_token, strip_space

# File types the library search accepts.
FASTA_SUFFIXES = (".fna", ".fasta")


def genome_of(path) -> F.Column:
    """The path segment right after 'library/'."""
    return F.regexp_extract(path, r"library/([^/]+)", 1)


def read_fasta(records: DataFrame) -> DataFrame:
    """``genome, file, record_no, header, seq_id, sequence, length`` for accepted files.

    Line breaks inside the stored sequence are removed; case and non-ACGT letters stay.
    Rows equal in (file, record_no) are copies and count once.
    """
    accepted = F.lit(False)
    for suffix in FASTA_SUFFIXES:
        accepted = accepted | F.endswith(F.col("file"), F.lit(suffix))
    rows = records.filter(accepted).dropDuplicates(["file", "record_no"])
    header = strip_space(F.regexp_replace(F.col("header"), r"\A>", ""))
    sequence = F.regexp_replace(F.col("sequence"), r"[\r\n]", "")
    return rows.select(
        genome_of(F.col("file")).alias("genome"),
        "file",
        "record_no",
        header.alias("header"),
        first_token(header).alias("seq_id"),
        sequence.alias("sequence"),
        F.length(sequence).cast("bigint").alias("length"),
    )
