"""End-to-end profiling: raw reads to per-rank taxon-by-sample matrices, and the batch run.

One lazy plan covers all samples: classification feeds one report per sample, which is
cached because every rank's estimate reads it.  Samples with nothing classified skip
estimation through a semi join instead of a driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import naming
from ..operators import abundance, classify, merge, ranks, report
from ..sinks import stage
from ..sources import fastq
from .reference import Reference


#: Stages that a run leaves as files, those it has.
PUBLISHED = ("quarantine", "classifications", "reads", "report_text", "abundance", "standardized", "merged", "notes", "summary")


class SampleFailure(RuntimeError):
    """A sample has no valid reads."""


def publish(run: dict[str, DataFrame], out_dir: str) -> None:
    """Write the stages of a run below ``out_dir``; notes are appended to those of earlier runs."""
    for name in PUBLISHED:
        if name in run:
            stage.write_stage(run[name], out_dir, name.removesuffix("_text"))


def _stop_on_failure(files: DataFrame, counts: DataFrame) -> None:
    failed = files.join(counts, "sample_id", "left_anti").select("file").limit(5).collect()
    if failed:
        raise SampleFailure(f"no valid reads in {[r['file'] for r in failed]}")


def notes(status: DataFrame, files: DataFrame) -> DataFrame:
    """Status rows in the layout of the run log: noted_at, sample, input, stage, rank, status, message."""
    inputs = files.select("sample_id", F.col("file").alias("input"))
    return status.join(inputs, "sample_id", "left").select(
        F.current_timestamp().alias("noted_at"), F.col("sample_id").alias("sample"), "input", "stage", "rank", "status", "message")


def _report_and_counts(ref: Reference, reads: DataFrame, build: str, texts: bool = False):
    params, _ = ref.params_of(build)
    hits = classify.taxon_hits(reads, ref.build_index(build), params)
    classified = classify.classify(hits, ref.lineage, texts=texts).cache()
    rep = report.clade_report(classified, ref.lineage).cache()
    counts = ranks.classified_read_counts(rep.withColumn("line_no", F.lit(0)))
    return classified, rep, counts


def profile_samples(
    spark: SparkSession,
    folder: str,
    build: str = "panel_all_k30",
    ranks_: Sequence[str] = ranks.DEFAULT_RANKS,
    threshold: int = 10,
    min_abd: float = 0.001,
    continue_on_error: bool = False,
) -> dict[str, DataFrame]:
    """Reads to merged matrices; returns every stage table keyed by stage name.

    A sample without valid reads stops the run, or is noted as failed with ``continue_on_error``.
    """
    ref = Reference(spark, folder)
    records = ref.t.fastq_records
    reads = fastq.read_fastq(records, copies=True)
    files = fastq.sample_files(records, naming.sample_id_from_name(F.col("file")))
    classified, rep, counts = _report_and_counts(ref, reads, build)
    if not continue_on_error:
        _stop_on_failure(files, counts)
    proceed = counts.filter("proceed").select("sample_id")
    model = ref.model([build]).drop("build", "read_length")
    est = abundance.estimate_abundance(rep.join(proceed, "sample_id", "left_semi"), model, ref.lineage, ranks_, threshold).cache()
    standardized = merge.standardize(est.withColumn("name", F.col("name")), min_abd).withColumn("tax_id", F.col("tax_id").cast("string"))
    summed = merge.sum_duplicate_taxa(merge.normalize_taxon_keys(standardized))
    samples = merge.sample_labels(reads.select("sample_id").distinct())
    merged = merge.merge_by_rank(summed, samples)
    return {
        "quarantine": fastq.quarantined_records(records),
        "classifications": classified,
        "report": rep,
        "report_text": report.report_text(rep, report.order_report(rep, ref.lineage), ref.lineage),
        "abundance": est,
        "standardized": summed,
        "merged": merged,
        "notes": notes(run_status(files, counts, est, ranks_), files),
    }


def batch_run(
    spark: SparkSession,
    folder: str,
    root: str = "/seq/raw",
    build: str = "panel_all_k30",
    ranks_: Sequence[str] = ("phylum", "species"),
    threshold: int = 0,
    continue_on_error: bool = False,
) -> dict[str, DataFrame]:
    """Batch classification and estimation of the FASTQ files under ``root``.

    Returns ``abundance`` (one row per sample, rank and kept taxon), ``status`` (outcome
    per sample, stage and rank) and ``summary`` (processed, failed, exit code), with the
    per-read lines, report text and log notes to publish.  A sample without valid reads stops
    the run, or is noted as failed with ``continue_on_error``.
    """
    ref = Reference(spark, folder)
    records = ref.t.fastq_records
    sample_col = naming.sample_id_from_path(F.col("file"), root)
    files = fastq.sample_files(records, sample_col).filter(F.col("sample_id").isNotNull())
    naming.check_unique_sample_ids(files)
    reads = fastq.read_fastq(records, sample_col, check_ids=False, copies=True)
    classified, rep, counts = _report_and_counts(ref, reads, build, texts=True)
    if not continue_on_error:
        _stop_on_failure(files, counts)
    proceed = counts.filter("proceed").select("sample_id")
    model = ref.model([build]).drop("build", "read_length")
    est = abundance.estimate_abundance(rep.join(proceed, "sample_id", "left_semi"), model, ref.lineage, ranks_, threshold).cache()
    status = run_status(files, counts, est, ranks_)
    return {
        "reads": classify.read_table_text(classified),
        "report_text": report.report_text(rep, report.order_report(rep, ref.lineage), ref.lineage),
        "abundance": est,
        "status": status,
        "notes": notes(status, files),
        "summary": run_summary(status),
    }


def run_status(files: DataFrame, counts: DataFrame, est: DataFrame, ranks_: Sequence[str]) -> DataFrame:
    """Outcome per sample, stage and rank: FAIL, SKIP or OK, with a message."""
    s = files.select("sample_id", "file").join(counts, "sample_id", "left")
    kraken = s.select(
        "sample_id", F.lit("kraken2").alias("stage"), F.lit("-").alias("rank"),
        F.when(F.col("classified_reads").isNull(), F.lit("FAIL")).otherwise(F.lit("OK")).alias("status"),
        F.when(F.col("classified_reads").isNull(), F.concat(F.lit("no valid reads in "), F.col("file")))
        .otherwise(F.concat(F.lit("classified "), F.col("file"))).alias("message"),
    )
    return kraken.unionByName(estimation_status(s.filter(F.col("classified_reads").isNotNull()), est, ranks_))


def estimation_status(counts: DataFrame, est: DataFrame, ranks_: Sequence[str]) -> DataFrame:
    """Outcome of estimation per sample and rank: SKIP where nothing was classified or kept, else OK."""
    gate = counts.filter(~F.col("proceed")).select(
        "sample_id", F.lit("bracken").alias("stage"), F.lit("-").alias("rank"), F.lit("SKIP").alias("status"),
        F.lit("no classified reads").alias("message"),
    )
    kept = est.groupBy("sample_id", "rank").agg(F.count(F.lit(1)).alias("_kept"))
    per_rank = (
        counts.filter("proceed").select("sample_id", F.explode(F.array(*[F.lit(r) for r in ranks_])).alias("rank"))
        .join(kept, ["sample_id", "rank"], "left")
        .select(
            "sample_id", F.lit("bracken").alias("stage"), "rank",
            F.when(F.col("_kept").isNull(), F.lit("SKIP")).otherwise(F.lit("OK")).alias("status"),
            F.when(F.col("_kept").isNull(), F.lit("no reads at this rank"))
            .otherwise(F.concat(F.lit("estimated "), F.col("_kept").cast("string"), F.lit(" taxa"))).alias("message"),
        )
    )
    return gate.unionByName(per_rank)


def run_summary(status: DataFrame) -> DataFrame:
    """Processed samples, FAIL events and the exit code of the batch run."""
    return status.agg(
        F.count_distinct(F.when((F.col("stage") == "kraken2") & (F.col("status") == "OK"), F.col("sample_id"))).cast("bigint").alias("processed"),
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("failed"),
    ).withColumn("exit_code", F.when(F.col("failed") > 0, F.lit(2)).otherwise(F.lit(0)).cast("bigint"))
