"""Clade reports: direct and clade read counts per taxon and sample, and their line order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, cut_lineage
from .lineage import dfs_positions

UNCLASSIFIED = "unclassified"


def clade_report(classified: DataFrame, lineage: DataFrame) -> DataFrame:
    """``sample_id, tax_id, direct_reads, clade_reads, pct, rank_code, name`` per sample.

    Reads are counted per (sample, taxon) first; only those counts are spread over the
    taxon's path, so the roll-up grows with the taxa hit, not with the reads.
    """
    # Stored, as four steps below read these few rows and each would classify all reads again.
    direct = cut_lineage(classified.groupBy("sample_id", "tax_id").agg(F.count(F.lit(1)).alias("direct_reads")))
    totals = direct.groupBy("sample_id").agg(F.sum("direct_reads").alias("_total"))
    lin = broadcast_if_small(lineage.select("tax_id", "path", "rank_code", "name"))
    placed = direct.filter(F.col("tax_id") > 0).join(lin.select("tax_id", "path"), "tax_id")
    clade = (
        placed.select("sample_id", F.explode("path").alias("tax_id"), "direct_reads")
        .groupBy("sample_id", "tax_id").agg(F.sum("direct_reads").alias("clade_reads"))
    )
    tree = (
        clade.join(direct.filter(F.col("tax_id") > 0), ["sample_id", "tax_id"], "left")
        .join(lin.select("tax_id", "rank_code", "name"), "tax_id")
        .select("sample_id", "tax_id", F.coalesce("direct_reads", F.lit(0)).alias("direct_reads"), "clade_reads", "rank_code", "name")
    )
    unclassified = direct.filter(F.col("tax_id") == 0).select(
        "sample_id", "tax_id", "direct_reads", F.col("direct_reads").alias("clade_reads"),
        F.lit("U").alias("rank_code"), F.lit(UNCLASSIFIED).alias("name"),
    )
    rows = tree.unionByName(unclassified).join(totals, "sample_id")
    return rows.select(
        "sample_id",
        F.col("tax_id").cast("bigint").alias("tax_id"),
        F.col("direct_reads").cast("bigint").alias("direct_reads"),
        F.col("clade_reads").cast("bigint").alias("clade_reads"),
        (F.col("clade_reads") * 100.0 / F.col("_total")).alias("pct"),
        "rank_code",
        "name",
    )


def order_report(report: DataFrame, lineage: DataFrame) -> DataFrame:
    """``sample_id, tax_id, line_no``: unclassified first, then depth-first with children by
    clade reads descending and tax id ascending."""
    lin = broadcast_if_small(lineage.select("tax_id", "parent_id", "path"))
    tree = report.filter(F.col("tax_id") > 0).join(lin, "tax_id")
    placed = dfs_positions(tree, ["sample_id"], [F.col("clade_reads").desc(), F.col("tax_id").asc()])
    has_u = report.filter(F.col("tax_id") == 0).select("sample_id", F.lit(1).alias("_u"))
    numbered = placed.join(has_u, "sample_id", "left").select(
        "sample_id", "tax_id", (F.col("dfs_position") + F.coalesce("_u", F.lit(0))).cast("bigint").alias("line_no")
    )
    first = report.filter(F.col("tax_id") == 0).select("sample_id", "tax_id", F.lit(1).cast("bigint").alias("line_no"))
    return numbered.unionByName(first)


def report_text(report: DataFrame, order: DataFrame, lineage: DataFrame) -> DataFrame:
    """Indented report lines: ``pct`` with two decimals, counts, code, taxon, indented name."""
    depth = lineage.select("tax_id", "depth")
    rows = report.join(order, ["sample_id", "tax_id"]).join(broadcast_if_small(depth), "tax_id", "left")
    pct = F.format_number(F.round(F.col("pct"), 2), 2)
    pct = F.regexp_replace(pct, ",", "")
    indent = F.repeat(F.lit("  "), F.when(F.col("tax_id") == 0, F.lit(0)).otherwise(F.coalesce("depth", F.lit(0))).cast("int"))
    line = F.concat_ws(
        "\t", pct, F.col("clade_reads").cast("string"), F.col("direct_reads").cast("string"), "rank_code",
        F.col("tax_id").cast("string"), F.concat(indent, F.col("name")),
    )
    return rows.select("sample_id", "line_no", line.alias("line"))
