"""Loading the raw input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "fastq_records",
    "genome_records",
    "accession_taxa",
    "tax_nodes",
    "tax_names",
    "genome_catalog",
    "db_builds",
    "clade_reports",
    "abundance_rows",
    "run_notes",
    "paired_fastq_records",
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).fastq_records``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return load(self.spark, self.folder, name)
        raise AttributeError(name)
