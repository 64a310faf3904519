"""Read QC run: raw FASTQ records to each sample's k-mer yield curve and its slope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import qc
from ..session import cut_lineage
from ..sources import fastq
from ..tables import Tables


def read_qc(spark: SparkSession, folder: str, min_k: int = 20, step: int = 1, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Lengths, histogram, wide k-mer matrix and curve; written per sample when ``out_dir`` is set.

    Records are read and validated once; all stages come from their stored lengths.
    """
    records = cut_lineage(fastq.measured(Tables(spark, folder).fastq_records))
    lengths = qc.read_lengths(records.filter("reason is null and sample_id is not null").withColumnRenamed("seq_length", "length"))
    hist = cut_lineage(qc.length_histogram(lengths))
    curve = cut_lineage(qc.kmer_gradient(qc.kmer_totals_from_histogram(hist, min_k, step)))
    stages = {"quarantine": records.filter("reason is not null").select("file", "record_no", "reason", "seq_length", "qual_length"), "lengths": lengths, "histogram": hist, "curve": curve}
    if out_dir is not None:
        from ..sinks import stage

        stage.write_stage(lengths, out_dir, "lengths")
        stage.write_kmer_matrix(hist, f"{out_dir}/kmer_matrix", min_k, step)
        stage.write_stage(curve, out_dir, "curve")
        stage.write_stage(stages["quarantine"], out_dir, "quarantine")
    return stages
