"""Taxonomy and accession-map readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space

SCIENTIFIC = "scientific name"


class TaxonomyError(ValueError):
    """The taxonomy tables break a structural rule."""


def read_taxonomy(nodes: DataFrame, names: DataFrame, validate: bool = True) -> DataFrame:
    """Nodes joined to their one scientific name: ``tax_id, parent_id, rank, name``.

    With ``validate`` the function raises when a node lacks exactly one scientific name
    or a name row points at a missing node (two small anti/aggregate checks).
    """
    sci = names.filter(F.col("name_class") == SCIENTIFIC).select("tax_id", strip_space(F.col("name_txt")).alias("name"))
    if validate:
        per_node = sci.groupBy("tax_id").agg(F.count(F.lit(1)).alias("n"))
        bad = nodes.select("tax_id").join(per_node, "tax_id", "left").filter(F.coalesce(F.col("n"), F.lit(0)) != 1).limit(5).collect()
        if bad:
            raise TaxonomyError(f"taxa without exactly one scientific name: {[r['tax_id'] for r in bad]}")
        orphans = names.select("tax_id").join(nodes.select("tax_id"), "tax_id", "left_anti").limit(5).collect()
        if orphans:
            raise TaxonomyError(f"names of taxa that have no node: {[r['tax_id'] for r in orphans]}")
    return nodes.select("tax_id", "parent_id", "rank").join(sci, "tax_id", "left")


def read_accession_map(rows: DataFrame, validate: bool = True) -> DataFrame:
    """One row per accession version; conflicting rows for one version raise."""
    distinct = rows.select("accession", "accession_version", "taxid", "gi").distinct()
    if validate:
        clash = distinct.groupBy("accession_version").count().filter(F.col("count") > 1).limit(5).collect()
        if clash:
            raise TaxonomyError(f"accession versions mapped twice: {[r['accession_version'] for r in clash]}")
    return distinct
