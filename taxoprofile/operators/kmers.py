"""Spark side of the minimizer kernel: chunking, batch mapping and per-position rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.minimizer import MinimizerParams, Segments, segments

# Bases handed to NumPy at once; bounds the kernel's working memory per task.
KERNEL_BASES = 1 << 19
# Long sequences are cut into pieces of this many k-mer starts (overlapping by k - 1 bases)
# so that a chromosome spreads over many rows and tasks.  Arrow hands over thousands of rows at
# once, so pieces are short; they are cut from longer ones, as each cut scans its text.
CHUNK_KMERS, LONG_CHUNK = 1 << 10, 1 << 16

# Slots of a table that says which minimizers can be in an index: a prime, 16 MB as bits.
SLOTS = 134_217_689

RUNS = "array<struct<start:bigint,n:bigint,minimizer:bigint,new_group:boolean>>"


def chunk_sequences(df: DataFrame, k: int, chunk: int = CHUNK_KMERS, seq: str = "sequence") -> DataFrame:
    """Cut each sequence into pieces of ``chunk`` k-mer starts, adding ``_offset`` (0-based).

    Piece i holds bases ``[i*chunk, i*chunk + chunk + k - 1)``, so every k-mer lies in
    exactly one piece.  Sequences shorter than k give no pieces.
    """
    if "_offset" not in df.columns:
        df = _cut(df.withColumn("_offset", F.lit(0).cast("bigint")), k, LONG_CHUNK, seq)
    return _cut(df, k, chunk, seq)


def _cut(df: DataFrame, k: int, chunk: int, seq: str) -> DataFrame:
    n_kmers = F.length(seq) - k + 1
    pieces = F.when(n_kmers > 0, F.sequence(F.lit(0), ((n_kmers - 1) / chunk).cast("int"))).otherwise(F.array().cast("array<int>"))
    exploded = df.withColumn("_piece", F.explode(pieces))
    return exploded.withColumn("_offset", F.col("_offset") + F.col("_piece") * chunk).withColumn(
        seq, F.substring(seq, F.col("_piece") * chunk + 1, chunk + k - 1)
    ).drop("_piece")


def minimizer_segments(
    df: DataFrame,
    params: MinimizerParams,
    keep: Sequence[str],
    seq: str = "sequence",
    keep_empty: bool = False,
    by: Sequence[str] = (),
    once: bool = False,
    among: Broadcast | None = None,
) -> DataFrame:
    """Runs of equal minimizers of every row's ``seq``: ``*keep, start, n, minimizer, new_group``.

    ``minimizer`` is null for a run of ambiguous k-mers.  ``new_group`` marks a run whose
    minimizer differs from the previous unambiguous run of the row.  With ``keep_empty`` a
    row without k-mers yields one run with ``n = 0``.  A column ``_offset`` in ``df`` (from
    :func:`chunk_sequences`) is added to ``start``.  With ``by``, all runs of a row move there together,
    as one value, and what follows per ``by`` needs no other shuffle.  With ``once``, rows equal in ``by``
    are copies, of which one stays.  With ``among``, a table from :func:`slots_of`, only runs that it allows for leave Python.
    """
    params.check()
    carried = [*keep, "_offset"]

    offset = F.col("_offset") if "_offset" in df.columns else F.lit(0).cast("bigint").alias("_offset")
    source = df.select(*keep, offset, F.col(seq).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text"), f"_runs {RUNS}"])
    packed = source.mapInArrow(lambda batches: packed_runs(batches, carried, params, keep_empty, among), schema)
    placed = packed.repartition(*by) if by else packed
    runs = (placed.dropDuplicates([*by]) if once else placed).select(*keep, "_offset", F.inline("_runs"))
    return runs.select(*keep, (F.col("start") + F.col("_offset")).alias("start"), "n", "minimizer", "new_group")


def slots_of(index: DataFrame) -> Broadcast:
    """Table of one bit per slot: whether any minimizer of ``index`` falls there.

    Its size is fixed, so a very large index fills it and it rules out less, but never a minimizer that the index has.
    """
    slot = F.col("minimizer") % SLOTS
    words = index.select(F.shiftright(slot, 6).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(minimizer % {SLOTS} % 64 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(SLOTS // 64 + 1, dtype=np.int64)
    table[np.asarray(found["word"])] = np.asarray(found["bits"])
    return index.sparkSession.sparkContext.broadcast(table)


def packed_runs(batches: Iterator[pa.RecordBatch], carried: Sequence[str], params: MinimizerParams, keep_empty: bool, among: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """Columns ``carried`` of every row and, in ``_runs``, the minimizer runs of its ``_text``.

    Runs take many times the room of their bases, so a large batch leaves in parts of ``KERNEL_BASES``.
    """
    for batch in batches:
        offsets, data = _string_parts(batch.column("_text"))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + KERNEL_BASES, side="right")) - 1)
            part = batch.slice(begin, end - begin)
            yield pa.RecordBatch.from_arrays([*map(part.column, carried), _runs(offsets[begin:end + 1], data, params, keep_empty, among)], names=[*carried, "_runs"])
            begin = end


def _runs(offsets: np.ndarray, data: np.ndarray, params: MinimizerParams, keep_empty: bool, among: Broadcast | None) -> pa.Array:
    lo, hi = int(offsets[0]), int(offsets[-1])
    seg = segments(offsets - lo, data[lo:hi], params, keep_empty)
    if keep_empty:  # rows without k-mers come last
        order = np.argsort(seg.row, kind="stable")
        seg = Segments(*(getattr(seg, f.name)[order] for f in fields(seg)))
    if among is not None:
        slot = seg.minimizer % SLOTS
        allowed = ~seg.ambiguous & ((among.value[slot >> 6] >> (slot & 63)) & 1 == 1)
        seg = Segments(*(getattr(seg, f.name)[allowed] for f in fields(seg)))
    runs = pa.StructArray.from_arrays(
        [pa.array(seg.start), pa.array(seg.count), pa.array(seg.minimizer, mask=seg.ambiguous), pa.array(seg.new_group)],
        names=["start", "n", "minimizer", "new_group"])
    ends = np.cumsum(np.bincount(seg.row, minlength=len(offsets) - 1))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), runs)


def _string_parts(arr):
    """``(offsets, data)`` of an Arrow string array as NumPy views (offsets as int64)."""
    wide = pa.types.is_large_string(arr.type)
    bufs = arr.buffers()
    raw = np.frombuffer(bufs[1], dtype=np.int64 if wide else np.int32)
    offsets = raw[arr.offset: arr.offset + len(arr) + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, dtype=np.uint8)
    return offsets, data


def positions(segs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per k-mer position from minimizer runs: ``*keep, position, minimizer``."""
    pos = F.when(F.col("n") > 0, F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
    return segs.select(*keep, F.explode(pos).alias("position"), "minimizer")


def spaced_minimizers(fasta: DataFrame, params: MinimizerParams = MinimizerParams()) -> DataFrame:
    """Canonical spaced minimizer of every k-mer of every sequence: ``file, record_no, position, minimizer``."""
    pieces = chunk_sequences(fasta.select("file", "record_no", F.upper("sequence").alias("sequence")), params.k)
    segs = minimizer_segments(pieces, params, ["file", "record_no"])
    return positions(segs, ["file", "record_no"])
