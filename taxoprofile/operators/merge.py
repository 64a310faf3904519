"""From per-sample abundance tables to taxon-by-sample matrices.

The matrix is kept in long form (one row per key and sample) and only widened at the
edge.  Absent pairs are filled from a per-key map of sample values, so the dense result
is produced by one shuffle on the key and an explode over the (small) sample list,
without joining every key with every sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_space

CLASSIFIER = "kraken_bracken"
KEYS = ["classifier", "clade", "tax_id"]


def floor_value(value: Column, min_abd: float) -> Column:
    """``value`` when it is at least ``min_abd``, else 0; null and NaN give 0."""
    v = F.nanvl(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.when(v >= F.lit(min_abd), v).otherwise(F.lit(0.0))


def floor_abundance(abundance: DataFrame, min_abd: float = 0.001) -> DataFrame:
    """Zero out fractions below ``min_abd`` without dropping rows or renormalizing."""
    return abundance.select(
        "sample_id", "rank", "taxonomy_id", "fraction_total_reads",
        floor_value(F.col("fraction_total_reads"), min_abd).alias("abundance"),
    )


def standardize(abundance: DataFrame, min_abd: float = 0.001) -> DataFrame:
    """Restate abundance rows as ``classifier, clade, tax_id, abundance`` (floored)."""
    return abundance.select(
        "sample_id",
        "rank",
        F.lit(CLASSIFIER).alias("classifier"),
        F.col("name").alias("clade"),
        F.col("taxonomy_id").cast("bigint").alias("tax_id"),
        floor_value(F.col("fraction_total_reads"), min_abd).alias("abundance"),
    )


def normalize_taxon_keys(standardized: DataFrame) -> DataFrame:
    """Key columns as text without surrounding Unicode white space; nulls stay null."""
    return standardized.select(
        "sample_id",
        "rank",
        strip_space(F.col("classifier").cast("string")).alias("classifier"),
        strip_space(F.col("clade").cast("string")).alias("clade"),
        strip_space(F.col("tax_id").cast("string")).alias("tax_id"),
        "abundance",
    )


def sum_duplicate_taxa(normalized: DataFrame) -> DataFrame:
    """One row per sample, rank and key with the summed abundance."""
    return normalized.groupBy("sample_id", "rank", *KEYS).agg(F.sum("abundance").alias("abundance"))


def sample_labels(df: DataFrame, column: str = "sample_id") -> list[str]:
    """Sorted distinct sample ids: the labels of the matrix columns."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def merge_by_rank(summed: DataFrame, samples: Sequence[str] | None = None) -> DataFrame:
    """Long taxon-by-sample matrix per rank: every key found at a rank times every sample.

    ``samples`` defaults to every sample id in ``summed``.  Keys are compared as given
    (normalize them first); null keys group together.
    """
    labels = list(samples) if samples is not None else sample_labels(summed)
    per_key = summed.groupBy("rank", *KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("sample_id", "abundance"))).alias("_values")
    )
    sample_col = F.explode(F.array(*[F.lit(s) for s in labels]).cast("array<string>")) if labels else F.explode(F.array().cast("array<string>"))
    expanded = per_key.select("rank", *KEYS, "_values", sample_col.alias("sample_id"))
    return expanded.select(
        "rank", *KEYS, "sample_id",
        F.coalesce(F.try_element_at(F.col("_values"), F.col("sample_id")), F.lit(0.0)).alias("abundance"),
    )


def merge_samples(summed: DataFrame, rank: str = "species", samples: Sequence[str] | None = None) -> DataFrame:
    """Long matrix of one rank over ``samples`` (default: every sample in ``summed``)."""
    labels = list(samples) if samples is not None else sample_labels(summed)
    merged = merge_by_rank(summed.filter(F.col("rank") == rank), labels)
    return merged.drop("rank")


def order_merged_rows(merged: DataFrame) -> DataFrame:
    """Row number of each key within its rank, by classifier, clade, tax_id as text, nulls last."""
    keys = merged.select("rank", *KEYS).distinct()
    w = Window.partitionBy("rank").orderBy(*[F.col(k).asc_nulls_last() for k in KEYS])
    return keys.withColumn("row_no", F.row_number().over(w).cast("bigint"))


def widen(merged: DataFrame, samples: Sequence[str] | None = None) -> DataFrame:
    """Wide matrix: ``rank, classifier, clade, tax_id`` and one column per sample, sorted."""
    labels = sorted(samples) if samples is not None else sample_labels(merged)
    return merged.groupBy("rank", *KEYS).pivot("sample_id", labels).agg(F.sum("abundance")).na.fill(0.0, subset=labels)
