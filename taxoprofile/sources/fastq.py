"""FASTQ records: validation, quarantine and sample naming.

The input is one row per 4-line FASTQ record as it sits in a sample file
(``file, record_no, header, sequence, quality``).  ``(file, record_no)`` identifies a
record; rows equal in that key are copies, so de-duplicating on the key alone is exact
and hashes two short columns instead of whole reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.naming import check_unique_sample_ids, sample_id_from_name
from ..functions.text import drop_trailing_cr, first_token

RECORD_KEY = ["file", "record_no"]


def _cleaned(records: DataFrame) -> DataFrame:
    """Header, sequence and quality of each row, without the end of a Windows line."""
    return records.select(
        "file",
        "record_no",
        drop_trailing_cr(F.col("header")).alias("header"),
        drop_trailing_cr(F.col("sequence")).alias("sequence"),
        drop_trailing_cr(F.col("quality")).alias("quality"),
    )


def _failed_rule(header: Column, sequence: Column, quality: Column) -> Column:
    """First validation rule a record breaks, or null for a valid record."""
    return (
        F.when(header.isNull() | ~F.startswith(header, F.lit("@")), F.lit("bad header"))
        .when(sequence.isNull() | (F.length(sequence) == 0), F.lit("no sequence"))
        .when(quality.isNull() | (F.length(quality) == 0), F.lit("no quality"))
        .when(F.length(sequence) != F.length(quality), F.lit("length mismatch"))
    )


def _checked(records: DataFrame) -> DataFrame:
    return _cleaned(records).withColumn("reason", _failed_rule(F.col("header"), F.col("sequence"), F.col("quality")))


def validated(records: DataFrame) -> DataFrame:
    """Every record once, cleaned, with the first rule it breaks in ``reason``, null if none.

    Rules are applied before copies are dropped, so qualities are only shuffled for those who read them.
    """
    return _checked(records).dropDuplicates(RECORD_KEY)


def read_fastq(records: DataFrame, sample_id: Column | None = None, check_ids: bool = True, copies: bool = False) -> DataFrame:
    """Valid reads with sample ids: one row per valid record.

    ``sample_id`` defaults to the file's base name after its last underscore.  Two files
    that would share a sample id raise :class:`SampleIdCollision`.  With ``copies``, copies of a record
    stay, for steps that shuffle reads by record anyway and drop them there.
    """
    naming = sample_id if sample_id is not None else sample_id_from_name(F.col("file"))
    if check_ids:
        files = records.select("file").distinct().select("file", naming.alias("sample_id"))
        check_unique_sample_ids(files.filter(F.col("sample_id").isNotNull()))
    # Measured before copies are dropped, so that whoever only asks for lengths doesn't have bases shuffled and sorted.
    valid = _checked(records).filter(F.col("reason").isNull()).withColumn("length", F.length("sequence").cast("bigint"))
    rows = valid if copies else valid.dropDuplicates(RECORD_KEY)
    return rows.select(
        naming.alias("sample_id"),
        "file",
        "record_no",
        first_token(F.substring(F.col("header"), 2, 1 << 30)).alias("read_id"),
        F.substring(F.col("header"), 2, 1 << 30).alias("header"),
        "sequence",
        "quality",
        "length",
    ).filter(F.col("sample_id").isNotNull())


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records that fail validation, with the first rule each breaks and their field lengths."""
    return (
        validated(records)
        .filter(F.col("reason").isNotNull())
        .select(
            "file",
            "record_no",
            "reason",
            F.length("sequence").cast("bigint").alias("seq_length"),
            F.length("quality").cast("bigint").alias("qual_length"),
        )
    )


def measured(records: DataFrame) -> DataFrame:
    """Every record once: ``sample_id, file, record_no, header, seq_length, qual_length, reason``.

    Bases and qualities are measured before copies are dropped, so they aren't shuffled.  Two files that
    would share a sample id raise :class:`SampleIdCollision`.
    """
    naming = sample_id_from_name(F.col("file"))
    check_unique_sample_ids(sample_files(records, naming).filter("sample_id is not null"))
    length = lambda name: F.length(name).cast("bigint")
    return _cleaned(records).select(
        naming.alias("sample_id"), *RECORD_KEY, F.substring("header", 2, 1 << 30).alias("header"),
        length("sequence").alias("seq_length"), length("quality").alias("qual_length"),
        _failed_rule(F.col("header"), F.col("sequence"), F.col("quality")).alias("reason"),
    ).dropDuplicates(RECORD_KEY)


def sample_files(records: DataFrame, naming: Column) -> DataFrame:
    """One row per distinct file with its sample id (null when ``naming`` gives none)."""
    return records.select("file").distinct().select("file", naming.alias("sample_id"))
