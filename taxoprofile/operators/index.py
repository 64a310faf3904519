"""Minimizer index per database build: minimizer -> LCA of the taxa whose sequences hold it.

Builds that share a parameter set share one minimizer pass over each needed sequence;
the (genome -> builds) membership is a small broadcast table.  The per-minimizer LCA is
a min/max of preorder positions, which aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.minimizer import MinimizerParams
from ..session import broadcast_if_small
from .kmers import chunk_sequences, minimizer_segments
from .lineage import lca


def index_params(valid: DataFrame) -> list[MinimizerParams]:
    """Distinct minimizer parameter sets of the valid builds (a handful of config rows)."""
    rows = valid.select("k", "l", "s").distinct().collect()
    return [MinimizerParams(int(r["k"]), int(r["l"]), int(r["s"])) for r in rows]


def library_minimizers(library: DataFrame, membership: DataFrame, params: MinimizerParams) -> DataFrame:
    """``build, genome, file, record_no, tax_id, length, start, n, minimizer`` for the builds using ``params``.

    ``library`` holds ``genome, file, record_no, tax_id, sequence``; ``membership`` holds
    ``build, genome, k, l, s``.  Each sequence is scanned once however many builds use it.
    """
    members = membership.filter(
        (F.col("k") == params.k) & (F.col("l") == params.l) & (F.col("s") == params.s)
    ).select("build", "genome")
    needed = library.join(members.select("genome").distinct(), "genome", "left_semi")
    src = needed.select("genome", "file", "record_no", "tax_id", F.length("sequence").cast("bigint").alias("length"),
                        F.upper("sequence").alias("sequence"))
    pieces = chunk_sequences(src, params.k)
    pieces = pieces.repartition(pieces.sparkSession.sparkContext.defaultParallelism, "file", "record_no", "_offset")
    segs = minimizer_segments(pieces, params, ["genome", "file", "record_no", "tax_id", "length"])
    return segs.join(F.broadcast(members), "genome")


def build_index(library: DataFrame, membership: DataFrame, lineage: DataFrame) -> DataFrame:
    """``build, minimizer, tax_id``: every non-null minimizer of each build's library, at its LCA."""
    parts = []
    for params in index_params(membership):
        segs = library_minimizers(library, membership, params)
        parts.append(segs.filter(F.col("minimizer").isNotNull()).select("build", "minimizer", "tax_id"))
    if not parts:
        return library.sparkSession.createDataFrame([], "build string, minimizer bigint, tax_id bigint")
    hits = parts[0]
    for p in parts[1:]:
        hits = hits.unionByName(p)
    return lca(hits, ["build", "minimizer"], lineage, count_taxa=False).withColumnRenamed("lca_tax_id", "tax_id")
