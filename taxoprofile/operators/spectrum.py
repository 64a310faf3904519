"""Exact counts of the k-mers that reads contain, and how many occur once, twice and so on.

Reads are cut into runs of neighbouring k-mers with the same minimizer.  A k-mer's copies, on either
strand, all have that minimizer, so runs that share it meet in one place and are counted there.  A
run is much shorter than its k-mers written out, and equal runs travel once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.minimizer import MinimizerParams, segments
from ..session import cut_lineage
from .kmers import _string_parts

#: Bases of the minimizers that deal out runs.
MINIMIZER = 15
#: Distinct runs of one minimizer that a task counts; with more, each task counts a share of their k-mers.
RUNS = 1_000_000
#: Any fixed pattern: without one, runs of A would be everyone's minimizer.
_TOGGLE = 0x2D1C0F3B

RUN = "sample_id string, minimizer long, bases string"


def kmer_runs(reads: DataFrame, k: int) -> DataFrame:
    """``sample_id, minimizer, bases``: each read's runs of k-mers of A, C, G and T that share a minimizer."""
    params = MinimizerParams(k, min(k, MINIMIZER), 0, _TOGGLE & ((1 << 2 * min(k, MINIMIZER)) - 1))
    params.check()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            offsets, data = _string_parts(batch.column("sequence"))
            found = segments(offsets - offsets[0], data[offsets[0]:offsets[-1]], params)
            clear = ~found.ambiguous
            row, start, length = found.row[clear], found.start[clear], found.count[clear] + k - 1
            ends = np.cumsum(length)
            at = np.repeat(offsets[row] + start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
            bases = pa.LargeStringArray.from_buffers(len(row), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data[at]))
            yield pa.RecordBatch.from_arrays([batch.column("sample_id").take(pa.array(row)), pa.array(found.minimizer[clear]), bases.cast(pa.string())], names=["sample_id", "minimizer", "bases"])

    return reads.select("sample_id", F.upper("sequence").alias("sequence")).mapInArrow(cut, RUN)


def _multiplicities(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """How many k-mers occur how often in ``rows``, which hold all runs of their minimizers."""
    found = []
    for sample, part in rows.groupby("sample_id", sort=False):
        offsets, data = _string_parts(pa.array(part["bases"], type=pa.large_string()))
        kmers = segments(offsets, data, MinimizerParams(k, k, 0))
        code, count = kmers.minimizer, kmers.count * part["n"].to_numpy()[kmers.row]
        parts = part["parts"].to_numpy()[kmers.row]
        own = (code ^ (code >> 17)) % parts == part["part"].to_numpy()[kmers.row]
        # Parts of one minimizer may follow each other here; each counts k-mers that no other part does.
        _, of = np.unique(code[own], return_inverse=True)
        times, distinct = np.unique(np.bincount(of, weights=count[own]).astype(np.int64), return_counts=True)
        found.append(pd.DataFrame({"sample_id": sample, "multiplicity": times, "distinct_kmers": distinct}))
    return pd.concat(found)


def kmer_spectrum(reads: DataFrame, k: int = 30) -> DataFrame:
    """Per sample and multiplicity, the number of different k-mers that occur exactly so often.

    A k-mer and its reverse complement are one; those with letters other than A, C, G and T don't
    count.  ``k`` is at most 31.
    """
    group = ["sample_id", "minimizer"]
    runs = cut_lineage(kmer_runs(reads, k).groupBy(*group, "bases").agg(F.count("*").alias("n")))
    crowded = runs.groupBy(*group).agg(F.ceil(F.count("*") / RUNS).alias("parts")).filter("parts > 1")
    dealt = runs.join(crowded, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    order = [*group, "part"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last group of a batch may go on in the next one, so it waits; all before it are whole.
        waiting, name = [], None
        for rows in batches:
            if rows.empty:
                continue
            last = (rows[order] == rows[order].iloc[-1]).all(axis=1).to_numpy()
            if not last.all() or name != tuple(rows[order].iloc[-1]):
                whole = pd.concat([*waiting, rows[~last]])
                if len(whole):
                    yield _multiplicities(whole, k)
                waiting, name = [], tuple(rows[order].iloc[-1])
            waiting.append(rows[last])
        if waiting:
            yield _multiplicities(pd.concat(waiting), k)

    counted = dealt.repartition(*order).sortWithinPartitions(*order).mapInPandas(count, "sample_id string, multiplicity long, distinct_kmers long")
    return counted.groupBy("sample_id", "multiplicity").agg(F.sum("distinct_kmers").alias("distinct_kmers"))
