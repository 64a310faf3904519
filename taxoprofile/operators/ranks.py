"""Ranks to estimate and their one-letter report codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank names and the letter a clade report uses for them.
RANK_CODES = {
    "superkingdom": "D",
    "domain": "D",
    "kingdom": "K",
    "phylum": "P",
    "class": "C",
    "order": "O",
    "family": "F",
    "genus": "G",
    "species": "S",
}

ESTIMATED_RANKS = ("phylum", "class", "order", "family", "genus", "species")
DEFAULT_RANKS = ("phylum", "family", "genus", "species")


def rank_code(rank: str) -> str:
    if rank not in ESTIMATED_RANKS:
        raise ValueError(f"unknown rank {rank!r}; expected one of {ESTIMATED_RANKS}")
    return RANK_CODES[rank]


def classified_read_counts(report: DataFrame) -> DataFrame:
    """Classified reads of each sample's report: the first root row's clade count, else 0."""
    is_root = (F.col("rank_code") == "R") & (F.col("tax_id") == 1)
    first_root = F.min(F.when(is_root, F.struct("line_no", "clade_reads")))
    counted = report.groupBy("sample_id").agg(first_root.alias("_r"))
    n = F.coalesce(F.col("_r.clade_reads"), F.lit(0)).cast("bigint")
    return counted.select("sample_id", n.alias("classified_reads"), (n > 0).alias("proceed"))


def expand_ranks(samples: DataFrame, ranks: Sequence[str] = DEFAULT_RANKS) -> DataFrame:
    """Every sample paired with every rank (and its code), by exploding a literal list."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rank"), F.lit(rank_code(r)).alias("rank_code")) for r in ranks])
    return samples.select("sample_id", F.inline(pairs))


def taxa_at(lineage: DataFrame, rank: str) -> DataFrame:
    """``tax_id, at_rank``: for each taxon the deepest one of ``rank`` on its path, itself included; taxa without one are left out."""
    steps = lineage.select("tax_id", F.posexplode("path").alias("depth", "at_rank"))
    named = lineage.filter(F.col("rank") == rank).select(F.col("tax_id").alias("at_rank"))
    return steps.join(named, "at_rank").groupBy("tax_id").agg(F.max_by("at_rank", "depth").alias("at_rank"))
