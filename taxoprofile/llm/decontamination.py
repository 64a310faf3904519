"""Search for benchmark passages in training documents, tolerant of replaced words.

Spaced seeds are windows of words hashed at fixed positions only, so a replaced word at one of the
other positions doesn't hide a match; several masks cover each other's blind spots.  Documents are
filtered by a bitmap of the benchmark's hashes, the rest joins on the hashes, and each hit's item is
laid over the document there and compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import texts
from .tokens import text_slices, window_hashes, word_hashes

#: Positions within a window that count.
MASKS = ((0, 1, 2, 3, 4, 5, 6, 7), (0, 1, 2, 4, 5, 7, 9, 10), (0, 1, 3, 6, 7, 8, 10, 11), (0, 2, 3, 4, 7, 9, 10, 11))
BITMAP_BITS = 24
SEEDS = "doc_id long, raw long, seed long, at int"


def _seeds(column: pa.Array):
    """Seeds of all masks with their places: hashes, word positions in the text, and texts."""
    words, offsets = word_hashes(column)
    for number, mask in enumerate(MASKS):
        found, at = window_hashes(words, offsets, mask)
        owner = np.searchsorted(offsets, at, side="right") - 1
        yield found + np.uint64(number), at - offsets[owner], owner


def seed_table(rows: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """doc_id, raw, seed, at: the seeds of each text; with ``bitmap`` only those whose bit is set."""

    def read(batches):
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                for seeds, at, owner in _seeds(part.column("text")):
                    if bitmap is not None:
                        cell = seeds >> np.uint64(64 - BITMAP_BITS)
                        hit = np.flatnonzero(bitmap[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1)
                        seeds, at, owner = seeds[hit], at[hit], owner[hit]
                    take = pa.array(owner)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(take), part.column("raw").take(take), pa.array(seeds.view(np.int64)), pa.array(at.astype(np.int32))],
                                                     names=["doc_id", "raw", "seed", "at"])

    return rows.mapInArrow(read, SEEDS)


def seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for each leading part of a seed that occurs; 2 MB, whatever the benchmark's size."""
    cell = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    packed = seeds.select(F.shiftright(cell, 3).alias("byte"), F.expr(f"shiftleft(1, cast(shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 7 as int))").alias("bit")).groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    bitmap[np.asarray(packed["byte"])] = np.asarray(packed["bits"]).astype(np.uint8)
    return bitmap


def best_stretch(agree: np.ndarray, penalty: int = 2) -> tuple[int, int, int]:
    """The stretch of greatest score, +1 for an equal word and -penalty for another: start, end, equal words."""
    if not len(agree):
        return 0, 0, 0
    sums = np.concatenate([[0], np.cumsum(np.where(agree, 1, -penalty))])
    low = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - low))
    start = int(np.flatnonzero(sums[:end + 1] == low[end])[-1])
    return start, end, int(agree[start:end].sum())


def find_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Where documents hold a stretch of a benchmark item: doc_id, raw, item_id, start, end, same_words.

    ``start`` and ``end`` (exclusive) are word positions in the document; ``raw`` is the hash of its
    text.  At least ``min_words`` words of the stretch, or all of a shorter item, must be equal, with
    few others between them.  Items of fewer than eight words can't be told from chance and are not
    searched.  Rows with null item_id or text are left out of the benchmark; documents without text
    hold nothing.  Equal documents have equal rows, listed once.
    """
    docs = texts(docs).withColumn("raw", F.xxhash64("text"))
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").alias("doc_id"), F.lit(0).cast("long").alias("raw"), "text")
    known = seed_table(items).select(F.col("doc_id").alias("item_id"), "seed", F.col("at").alias("item_at"))
    hits = seed_table(docs, seed_bitmap(known)).join(known, "seed")
    laid = hits.select("doc_id", "raw", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    laid = laid.join(items.select(F.col("doc_id").alias("item_id"), F.col("text").alias("item")), "item_id")
    candidates = laid.groupBy("doc_id", "raw").agg(F.collect_list(F.struct("item_id", "shift", "item")).alias("laid")).select(F.col("doc_id").alias("id"), F.col("raw").alias("of"), "laid")
    met = candidates.join(docs, docs["doc_id"].eqNullSafe(F.col("id")) & (docs["raw"] == F.col("of")))

    def verify(batches):
        for batch in batches:
            rows = {name: [] for name in ("doc_id", "raw", "item_id", "start", "end", "same_words")}
            for i in range(batch.num_rows):
                words = word_hashes(batch.column("text").slice(i, 1))[0]
                tried = batch.column("laid")[i].as_py()
                item_words, offsets = word_hashes(pa.array([t["item"] for t in tried], pa.string()))
                for k, t in enumerate(tried):
                    own, shift = item_words[offsets[k]:offsets[k + 1]], t["shift"]
                    first, last = max(0, -shift), min(len(own), len(words) - shift)
                    start, end, same = best_stretch(own[first:last] == words[first + shift:last + shift])
                    if same >= min(min_words, len(own)):
                        for name, value in zip(rows, (batch.column("doc_id")[i].as_py(), batch.column("raw")[i].as_py(), t["item_id"], start + first + shift, end + first + shift, same), strict=True):
                            rows[name].append(value)
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in rows.items()})

    return met.select("doc_id", "raw", "text", "laid").mapInArrow(verify, "doc_id long, raw long, item_id long, start long, end long, same_words long").distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = find_passages(docs, benchmark, min_words).select(F.col("doc_id").alias("id"), F.col("raw").alias("of")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"))
    return rows.join(found, F.col("own").eqNullSafe(F.col("id")) & (F.col("content") == F.col("of")), "left_anti").select("row.*")
