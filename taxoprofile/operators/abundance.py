"""Read-distribution model and abundance re-estimation per rank.

The model says, for every genome taxon of a build, where its read-length windows get
classified.  The estimate moves reads a report left above a rank down to the taxa at
that rank, in proportion to how often reads of those taxa land where the stuck reads are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import classify_windows
from ..session import broadcast_if_small
from .ranks import rank_code

# Windows classified per kernel call; a chunk needs this many + r - k k-mer taxa.  Arrow hands
# thousands of chunks over at once, so this bounds a Python worker's memory.
WINDOW_CHUNK = 1024


def read_distribution(hits: DataFrame, lineage: DataFrame, read_length: int, k: int) -> DataFrame:
    """``genome_tax_id, mapped_tax_id, windows, total_windows`` from per-k-mer index taxa.

    ``hits`` holds ``file, record_no, tax_id`` (the sequence's own taxon), ``length`` of
    the sequence, and runs ``start, n, hit`` (index taxon of k-mers ``start … start+n-1``,
    null when ambiguous).  Every window of ``read_length`` bases is classified with one
    required hit group.
    """
    import pyarrow as pa

    m = read_length - k + 1
    if m < 1:
        raise ValueError("read length must be at least k")
    w = WINDOW_CHUNK
    nwin = F.col("length") - read_length + 1
    end = F.col("start") + F.col("n")
    c_lo = F.greatest(F.floor((F.col("start") - m + 1) / w), F.lit(0)).cast("bigint")
    c_hi = F.least(F.floor((end - 1) / w), F.floor((nwin - 1) / w)).cast("bigint")
    paths = broadcast_if_small(lineage.select(F.col("tax_id").alias("hit"), "path"))
    runs = (
        hits.filter((nwin > 0) & (F.col("n") > 0))
        .join(paths, "hit", "left")
        .withColumn("_chunk", F.explode(F.when(c_hi >= c_lo, F.sequence(c_lo, c_hi)).otherwise(F.array().cast("array<bigint>"))))
    )
    chunks = runs.groupBy("file", "record_no", "tax_id", "length", "_chunk").agg(
        F.collect_list(F.struct("start", "n", F.coalesce("hit", F.lit(0)).alias("hit"))).alias("_runs"),
        F.collect_set(F.when(F.col("path").isNotNull(), F.struct("hit", "path"))).alias("_paths"),
    )
    schema = "genome_tax_id bigint, mapped_tax_id bigint, windows bigint"

    def kernel(batches):
        for batch in batches:
            out_g, out_t, out_n = [], [], []
            genome = batch.column("tax_id").to_pylist()
            length = batch.column("length").to_pylist()
            chunk = batch.column("_chunk").to_pylist()
            for g, L, c, runs, paths in zip(genome, length, chunk, batch.column("_runs"), batch.column("_paths")):
                first = c * w
                count = min(w, L - read_length + 1 - first)
                starts, ns, taxa = (part.to_numpy(zero_copy_only=False) for part in runs.values.flatten())
                path_of = {p["hit"]: p["path"] for p in paths.as_py()}
                t, n = classify_windows(starts, ns, taxa, [path_of.get(x, []) for x in taxa.tolist()], first, count, m)
                out_g.extend([g] * len(t))
                out_t.extend(t.tolist())
                out_n.extend(n.tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_g, pa.int64()), pa.array(out_t, pa.int64()), pa.array(out_n, pa.int64())],
                names=["genome_tax_id", "mapped_tax_id", "windows"],
            )

    counted = chunks.mapInArrow(kernel, schema).groupBy("genome_tax_id", "mapped_tax_id").agg(
        F.sum("windows").alias("windows")
    )
    total = F.sum("windows").over(Window.partitionBy("genome_tax_id"))
    return counted.withColumn("total_windows", total.cast("bigint")).filter(F.col("mapped_tax_id") > 0).select(
        "genome_tax_id", "mapped_tax_id", F.col("windows").cast("bigint"), "total_windows"
    )


def clade_model(model: DataFrame, lineage: DataFrame) -> DataFrame:
    """``clade, mapped_tax_id, p``: windows of all model genomes under each clade, pooled.

    ``p = Σ windows(g, n) / Σ total_windows(g)`` over genome taxa g inside the clade.
    """
    lin = broadcast_if_small(lineage.select("tax_id", "path"))
    genomes = model.select("genome_tax_id", "total_windows").distinct()
    g_up = genomes.join(lin, genomes.genome_tax_id == lin.tax_id).select(
        "genome_tax_id", "total_windows", F.explode("path").alias("clade")
    )
    denom = g_up.groupBy("clade").agg(F.sum("total_windows").alias("_den"))
    numer = (
        model.join(g_up.select("genome_tax_id", "clade"), "genome_tax_id")
        .groupBy("clade", "mapped_tax_id").agg(F.sum("windows").alias("_num"))
    )
    return numer.join(denom, "clade").select("clade", "mapped_tax_id", (F.col("_num") / F.col("_den")).alias("p"))


def estimate_abundance(
    report: DataFrame,
    model: DataFrame,
    lineage: DataFrame,
    ranks: Sequence[str],
    threshold: int = 10,
) -> DataFrame:
    """Abundance per sample, rank and kept taxon from clade counts and a read model.

    ``report`` holds ``sample_id, tax_id, clade_reads, direct_reads, rank_code, name``.
    """
    if threshold < 0:
        raise ValueError("threshold must be a non-negative integer")
    lin = broadcast_if_small(lineage.select("tax_id", "path"))
    pooled = clade_model(model, lineage).cache()
    in_clade = pooled.join(lin.withColumnRenamed("tax_id", "mapped_tax_id"), "mapped_tax_id").filter(
        F.array_contains("path", F.col("clade"))
    )
    spread = in_clade.groupBy("clade").agg(F.sum("p").alias("_u"))
    codes = F.array(*[F.struct(F.lit(r).alias("rank"), F.lit(rank_code(r)).alias("_code")) for r in ranks])
    floor_reads = max(threshold, 1)
    kept = (
        report.select("sample_id", "tax_id", "clade_reads", "rank_code", "name", F.inline(codes))
        .filter((F.col("rank_code") == F.col("_code")) & (F.col("clade_reads") >= floor_reads))
        .join(spread.withColumnRenamed("clade", "tax_id"), "tax_id", "left")
        .withColumn("_prior", F.col("clade_reads") / F.when(F.coalesce("_u", F.lit(0.0)) > 0, F.col("_u")).otherwise(F.lit(1.0)))
        .join(lin, "tax_id")
    )
    direct = report.filter(F.col("direct_reads") > 0).select(
        "sample_id", F.col("tax_id").alias("_anc"), F.col("direct_reads").alias("_stuck")
    )
    pairs = (
        kept.select("sample_id", "rank", "tax_id", "_prior", F.explode(F.slice("path", 1, F.size("path") - 1)).alias("_anc"))
        .join(direct, ["sample_id", "_anc"])
        .join(pooled.select(F.col("clade").alias("tax_id"), F.col("mapped_tax_id").alias("_anc"), "p"), ["tax_id", "_anc"], "left")
        .withColumn("_w", F.coalesce("p", F.lit(0.0)) * F.col("_prior"))
    )
    weight_sum = F.sum("_w").over(Window.partitionBy("sample_id", "rank", "_anc"))
    shares = (
        pairs.withColumn("_ws", weight_sum)
        .withColumn("_share", F.when(F.col("_ws") > 0, F.col("_stuck") * F.col("_w") / F.col("_ws")).otherwise(F.lit(0.0)))
        .groupBy("sample_id", "rank", "tax_id").agg(F.sum("_share").alias("_shared"))
    )
    est = kept.join(shares, ["sample_id", "rank", "tax_id"], "left").select(
        "sample_id", "rank", "name", F.col("tax_id").alias("taxonomy_id"), F.col("_code").alias("taxonomy_lvl"),
        F.col("clade_reads").cast("bigint").alias("kraken_assigned_reads"),
        F.floor(F.round(F.col("clade_reads") + F.coalesce("_shared", F.lit(0.0)), 6)).cast("bigint").alias("new_est_reads"),
    )
    total = F.sum("new_est_reads").over(Window.partitionBy("sample_id", "rank"))
    return est.select(
        "sample_id", "rank", "name", "taxonomy_id", "taxonomy_lvl", "kraken_assigned_reads",
        (F.col("new_est_reads") - F.col("kraken_assigned_reads")).cast("bigint").alias("added_reads"),
        "new_est_reads",
        F.round(F.col("new_est_reads") / total, 5).alias("fraction_total_reads"),
    )
