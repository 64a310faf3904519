"""Read QC: read lengths, length histogram, k-mer yield per k and the slope of that curve.

Everything aggregates to (sample, length) before expanding over k, so the expanded rows
grow with the number of distinct lengths, never with the number of reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import spread

# k always runs up to 200: the range ends at max(longest read, this value) - 1.
K_RANGE_FLOOR = 201


def read_lengths(reads: DataFrame) -> DataFrame:
    """Name (whole header) and base count of every valid read."""
    return reads.select("sample_id", "file", "record_no", F.col("header").alias("read_name"), "length")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Reads per sample and distinct length; null lengths are dropped."""
    return (
        lengths.filter(F.col("length").isNotNull())
        .groupBy("sample_id", "length")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _k_upper(longest) -> F.Column:
    return F.greatest(longest, F.lit(K_RANGE_FLOOR)) - 1


def _k_values(lo, hi, step: int) -> F.Column:
    """``lo, lo+step, ... <= hi`` as an array; empty when hi < lo (never counts down)."""
    return F.when(hi >= lo, F.sequence(lo.cast("bigint"), hi.cast("bigint"), F.lit(step).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )


def kmer_yield(hist: DataFrame, min_k: int = 20, step: int = 1) -> DataFrame:
    """Per sample, length and k: ``max(length - k + 1, 0) * count``.

    k runs from ``min_k`` to ``max(longest read of the sample, 201) - 1`` in steps of
    ``step``; rows with a zero yield are kept.
    """
    if step < 1:
        raise ValueError("step must be at least 1")
    longest = F.max("length").over(Window.partitionBy("sample_id"))
    with_range = spread(hist.withColumn("_hi", _k_upper(longest)), "sample_id", "length")
    return with_range.select(
        "sample_id",
        "length",
        "count",
        F.explode(_k_values(F.lit(min_k), F.col("_hi"), step)).alias("k"),
    ).withColumn("kmer_count", F.greatest(F.col("length") - F.col("k") + 1, F.lit(0)) * F.col("count"))


def kmer_totals(yield_df: DataFrame) -> DataFrame:
    """Total k-mers per sample and k from a long (``k, kmer_count``) or wide (``k_<k>``) yield."""
    if "k" not in yield_df.columns:
        yield_df = wide_to_long(yield_df)
    return yield_df.groupBy("sample_id", "k").agg(F.sum("kmer_count").cast("bigint").alias("kmer_count"))


def kmer_totals_from_histogram(hist: DataFrame, min_k: int = 20, step: int = 1) -> DataFrame:
    """Same result as ``kmer_totals(kmer_yield(hist))`` without the zero rows of the long table.

    Each length only expands over the k it actually yields (k <= length); a per-sample grid
    of zeros makes sure every k of the range appears.
    """
    longest = F.max("length").over(Window.partitionBy("sample_id"))
    h = hist.withColumn("_hi", _k_upper(longest))
    lo = F.lit(min_k)
    yields = h.select(
        "sample_id",
        "length",
        "count",
        F.explode(_k_values(lo, F.least(F.col("length"), F.col("_hi")), step)).alias("k"),
    ).select("sample_id", "k", ((F.col("length") - F.col("k") + 1) * F.col("count")).alias("kmer_count"))
    grid = (
        h.groupBy("sample_id")
        .agg(F.max("_hi").alias("_hi"))
        .select("sample_id", F.explode(_k_values(lo, F.col("_hi"), step)).alias("k"))
        .withColumn("kmer_count", F.lit(0).cast("bigint"))
    )
    return (
        yields.unionByName(grid)
        .groupBy("sample_id", "k")
        .agg(F.sum("kmer_count").cast("bigint").alias("kmer_count"))
    )


def kmer_gradient(totals: DataFrame) -> DataFrame:
    """Slope of kmer_count against numeric k per sample (one-sided at the ends, null for one point).

    Inside, with ``a = x - x_prev`` and ``b = x_next - x`` the slope is
    ``(a²·y_next + (b² − a²)·y − b²·y_prev) / (a·b·(a + b))``; equal steps use
    ``(y_next − y_prev) / 2a`` so that the result matches NumPy's ``gradient`` exactly.
    """
    w = Window.partitionBy("sample_id").orderBy("k")
    x, y = F.col("k").cast("double"), F.col("kmer_count").cast("double")
    xp, yp = F.lag(x).over(w), F.lag(y).over(w)
    xn, yn = F.lead(x).over(w), F.lead(y).over(w)
    t = totals.select("sample_id", "k", "kmer_count", x.alias("_x"), y.alias("_y"),
                      xp.alias("_xp"), yp.alias("_yp"), xn.alias("_xn"), yn.alias("_yn"))
    a = F.col("_x") - F.col("_xp")
    b = F.col("_xn") - F.col("_x")
    inside = F.when(
        a == b, (F.col("_yn") - F.col("_yp")) / (a * 2.0)
    ).otherwise(
        (a * a * F.col("_yn") + (b * b - a * a) * F.col("_y") - b * b * F.col("_yp")) / (a * b * (a + b))
    )
    slope = (
        F.when(F.col("_xp").isNull() & F.col("_xn").isNull(), F.lit(None).cast("double"))
        .when(F.col("_xp").isNull(), (F.col("_yn") - F.col("_y")) / b)
        .when(F.col("_xn").isNull(), (F.col("_y") - F.col("_yp")) / a)
        .otherwise(inside)
    )
    return t.select("sample_id", "k", "kmer_count", slope.alias("dkmer_dk"))


def k_column(k: int) -> str:
    return f"k_{k}"


def kmer_matrix_wide(hist: DataFrame, min_k: int = 20, step: int = 1, k_max: int | None = None) -> DataFrame:
    """Wide k-mer matrix: ``sample_id, length, count, k_<min_k> … k_<k_max>``.

    Each histogram row becomes one wide row; the k columns are filled per Arrow batch
    with NumPy, since thousands of column expressions overwhelm the planner.  A column
    past a sample's own k range is null.  ``k_max`` defaults to the largest k of any
    sample (one small aggregate).
    """
    import numpy as np
    import pyarrow as pa

    if k_max is None:
        longest = hist.agg(F.max("length")).first()[0] or 0
        k_max = max(longest, K_RANGE_FLOOR) - 1
    ks = np.arange(min_k, k_max + 1, step, dtype=np.int64)
    names = [k_column(int(k)) for k in ks]
    sample_hi = _k_upper(F.max("length").over(Window.partitionBy("sample_id")))
    h = hist.select("sample_id", F.col("length").cast("bigint"), F.col("count").cast("bigint"), sample_hi.cast("bigint").alias("_hi"))
    schema = "sample_id string, length bigint, count bigint" + "".join(f", {n} bigint" for n in names)

    def fill(batches):
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            count = batch.column("count").to_numpy(zero_copy_only=False)
            hi = batch.column("_hi").to_numpy(zero_copy_only=False)
            values = np.maximum(length[:, None] - ks[None, :] + 1, 0) * count[:, None]
            missing = ks[None, :] > hi[:, None]
            arrays = [batch.column("sample_id"), batch.column("length"), batch.column("count")]
            arrays += [pa.array(values[:, j], mask=missing[:, j], type=pa.int64()) for j in range(len(ks))]
            yield pa.RecordBatch.from_arrays(arrays, names=["sample_id", "length", "count", *names])

    return h.mapInArrow(fill, schema)


def wide_to_long(wide: DataFrame) -> DataFrame:
    """Melt the ``k_<k>`` columns of a wide matrix back to ``k, kmer_count`` rows (nulls dropped)."""
    k_cols = [c for c in wide.columns if c.startswith("k_")]
    ids = [c for c in wide.columns if not c.startswith("k_")]
    if not k_cols:
        return wide.select(*ids, F.lit(None).cast("bigint").alias("k"), F.lit(None).cast("bigint").alias("kmer_count")).limit(0)
    long = wide.unpivot(ids, k_cols, "k_name", "kmer_count")
    return long.filter(F.col("kmer_count").isNotNull()).select(
        *ids,
        F.substring_index(F.col("k_name"), "_", -1).cast("bigint").alias("k"),
        F.col("kmer_count").cast("bigint").alias("kmer_count"),
    )
