"""Paired-end records: mates brought together, and records without a fitting mate set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.naming import SampleIdCollision, base_name
from ..sources.fastq import validated

MATE = r"_R([12])\.fq\.gz\z"
#: Columns that name a pair and are carried through classification.
PAIR_COLS = ["sample_id", "file", "record_no", "read_id", "length1", "length2"]


def join_mates(records: DataFrame) -> DataFrame:
    """One row per record number of each pair of files, with both mates as far as they are there.

    ``reason`` is null for pairs whose mates are both valid and of one name; else it says why they
    aren't used.  Mates come as structs ``r1`` and ``r2`` of ``read_id, header, sequence, quality, reason``.
    """
    rows = validated(records)
    mate = F.regexp_extract("file", MATE, 1)
    own = F.regexp_replace(F.regexp_extract("header", r"\A@([^ \t]*)", 1), F.concat(F.lit("/"), mate, F.lit(r"\z")), F.lit(""))
    stem = F.regexp_replace("file", MATE, "")
    sides = rows.select(stem.alias("stem"), "record_no", mate.alias("mate"), F.struct(own.alias("read_id"), "header", "sequence", "quality", "reason").alias("side"))
    # Both files' rows share one shuffle: a record number of one stem has at most one row for each mate.
    pairs = sides.groupBy("stem", "record_no").agg(*(F.max(F.when(F.col("mate") == str(i), F.col("side"))).alias(f"r{i}") for i in (1, 2)), F.max(F.when(F.col("mate") == "", 1)).alias("_odd"))
    reason = (
        F.when(F.col("_odd").isNotNull(), "no mate file").when(F.col("r1").isNull() | F.col("r2").isNull(), "no mate")
        .when(F.col("r1.reason").isNotNull() | F.col("r2.reason").isNotNull(), "invalid mate").when(F.col("r1.read_id") != F.col("r2.read_id"), "other read's name"))
    file = F.when(F.col("_odd").isNull(), F.concat("stem", F.lit("_R1.fq.gz"))).otherwise(F.col("stem"))
    sample = F.regexp_replace(base_name(F.col("stem")), r"\A.*_", "")
    return pairs.select(sample.alias("sample_id"), file.alias("file"), "record_no", "r1", "r2", reason.alias("reason"))


def check_sample_ids(records: DataFrame) -> None:
    """Raise if two pairs of files would share a sample id."""
    stems = records.select(F.regexp_replace("file", MATE, "").alias("stem")).distinct()
    clash = stems.groupBy(F.regexp_replace(base_name(F.col("stem")), r"\A.*_", "").alias("sample_id")).agg(F.array_sort(F.collect_list("stem")).alias("stems")).filter("size(stems) > 1").limit(5).collect()
    if clash:
        raise SampleIdCollision("; ".join(f"{r['sample_id']!r} from {r['stems']}" for r in clash))


def pair_reads(pairs: DataFrame) -> DataFrame:
    """Two rows for each usable pair, one per mate, both under the pair's name: ``PAIR_COLS, sequence``."""
    length = lambda mate: F.length(f"{mate}.sequence").cast("long")
    return pairs.filter("reason is null").select(
        "sample_id", "file", "record_no", F.col("r1.read_id").alias("read_id"), length("r1").alias("length1"), length("r2").alias("length2"),
        F.explode(F.array("r1.sequence", "r2.sequence")).alias("sequence"))


def set_aside(pairs: DataFrame) -> DataFrame:
    """The records that no usable pair holds, each with the reason: ``sample_id, file, record_no, reason``."""
    present = F.array_compact(F.array(*(F.when(F.col(f"r{i}").isNotNull(), F.regexp_replace("file", r"_R1\.fq\.gz\z", f"_R{i}.fq.gz")) for i in (1, 2))))
    files = F.when(F.size(present) > 0, present).otherwise(F.array("file"))
    return pairs.filter("reason is not null").select("sample_id", F.explode(files).alias("file"), "record_no", "reason")
