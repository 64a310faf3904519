"""Whole fragments from mates that overlap, without PCR copies."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ..functions.overlaps import merge_ends
from .kmers import _string_parts


@F.pandas_udf(StructType().add("overlap", LongType()).add("sequence", StringType()).add("quality", StringType()))
def _merged(bases: pd.Series, quality: pd.Series, bases2: pd.Series, quality2: pd.Series) -> pd.DataFrame:
    parts = [_string_parts(pa.array(s, type=pa.large_string())) for s in (bases, quality, bases2, quality2)]
    offsets = parts[0][0]
    overlap, letters, marks = merge_ends((offsets, parts[0][1], parts[1][1]), (parts[2][0], parts[2][1], parts[3][1]))
    text = lambda data: pa.LargeStringArray.from_buffers(len(bases), pa.py_buffer(offsets), pa.py_buffer(data)).to_pandas()
    return pd.DataFrame({"overlap": overlap, "sequence": text(letters), "quality": text(marks)})


def join_overlaps(pairs: DataFrame) -> DataFrame:
    """The pairs of ``pairs.join_mates`` with their ``fragment`` (overlap, sequence, quality).

    The fragment is the first mate and what the second one, turned, has beyond the overlap.  Pairs whose
    mates don't overlap get the reason ``no overlap``; those that had a reason before keep it.
    """
    usable = F.col("reason").isNull()
    text = lambda value: F.when(usable, value).otherwise("")
    turned = F.reverse(F.translate(F.upper("r2.sequence"), "ACGT", "TGCA"))
    mates = pairs.select("*", text(F.upper("r1.sequence")).alias("_b1"), text(F.col("r1.quality")).alias("_q1"), text(turned).alias("_b2"), text(F.reverse("r2.quality")).alias("_q2"))
    laid = mates.withColumn("_m", _merged("_b1", "_q1", "_b2", "_q2"))
    beyond = lambda mate: F.substring(mate, F.col("_m.overlap").cast("int") + 1, F.length(mate))
    fragment = F.struct("_m.overlap", F.concat("_m.sequence", beyond(F.col("_b2"))).alias("sequence"), F.concat("_m.quality", beyond(F.col("_q2"))).alias("quality"))
    joined = F.col("_m.overlap") > 0
    return laid.select(*(c for c in pairs.columns if c != "reason"), F.when(usable & ~joined, "no overlap").otherwise(F.col("reason")).alias("reason"), F.when(joined, fragment).alias("fragment"))


def distinct_fragments(joined: DataFrame) -> DataFrame:
    """One row for all fragments of a sample that have equal bases, the first by file and record, with their number as ``copies``."""
    own = F.struct("file", "record_no", F.col("r1.read_id").alias("read_id"), "fragment.quality", "fragment.overlap")
    first = joined.filter("reason is null").groupBy("sample_id", F.col("fragment.sequence").alias("sequence")).agg(F.min(own).alias("first"), F.count("*").alias("copies"))
    return first.select("sample_id", "first.file", "first.record_no", "first.read_id", "sequence", "first.quality", F.length("sequence").cast("long").alias("length"), "first.overlap", "copies")
