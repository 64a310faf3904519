"""Taxonomy lineage: root-to-node paths, depth-first positions, rank codes and LCAs.

Paths are found by pointer doubling: each pass joins every unfinished node to the node
at the top of its partial path, so a tree of depth d needs about log2(d) passes, each a
join of the taxonomy with itself.  Depth-first positions come from subtree sizes, so no
pass sorts the whole tree in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, cut_lineage
from .ranks import RANK_CODES

ROOT = 1


class LineageError(ValueError):
    """The parent links do not form a tree rooted at 1."""


def paths(taxonomy: DataFrame, max_passes: int = 64) -> DataFrame:
    """Add ``path``: tax ids from the root down to the node, both included."""
    if taxonomy.filter((F.col("tax_id") == ROOT) & (F.col("parent_id") == ROOT)).isEmpty():
        raise LineageError(f"the taxonomy has no root: taxon {ROOT} must be there and be its own parent")
    base = taxonomy.select(
        "tax_id",
        F.when(F.col("tax_id") == ROOT, F.lit(ROOT)).otherwise(F.col("parent_id")).alias("_top"),
        F.when(F.col("tax_id") == ROOT, F.array(F.lit(ROOT).cast("bigint")))
        .otherwise(F.array(F.col("parent_id"), F.col("tax_id"))).alias("path"),
    )
    state = cut_lineage(base)
    for _ in range(max_passes):
        open_rows = state.filter(F.col("_top") != ROOT)
        if open_rows.isEmpty():
            break
        tops = state.select(F.col("tax_id").alias("_top"), F.col("_top").alias("_next"), F.col("path").alias("_head"))
        joined = open_rows.join(tops, "_top", "left")
        missing = joined.filter(F.col("_head").isNull()).select("tax_id", "_top").limit(5).collect()
        if missing:
            raise LineageError(f"parents missing from the taxonomy: {[(r['tax_id'], r['_top']) for r in missing]}")
        looped = joined.filter(F.array_contains(F.col("_head"), F.col("tax_id"))).select("tax_id").limit(5).collect()
        if looped:
            raise LineageError(f"the parent links contain a cycle through {[r['tax_id'] for r in looped]}")
        advanced = joined.select(
            "tax_id",
            F.col("_next").alias("_top"),
            F.concat(F.col("_head"), F.slice(F.col("path"), 2, 1 << 30)).alias("path"),
        )
        state = cut_lineage(state.filter(F.col("_top") == ROOT).unionByName(advanced))
    else:
        raise LineageError("the parent links contain a cycle")
    return taxonomy.join(state.select("tax_id", "path"), "tax_id")


def dfs_positions(nodes: DataFrame, group: Sequence[str], sibling_order: Sequence[Column]) -> DataFrame:
    """1-based depth-first position of each node within its group.

    ``nodes`` holds ``*group, tax_id, parent_id, path`` and is closed under ancestors.
    A node precedes its subtree; siblings follow ``sibling_order``.  The position is
    ``depth + 1 + Σ`` over the node's non-root ancestors-or-self of the sizes of the
    subtrees of their earlier siblings.
    """
    g = list(group)
    sizes = (
        nodes.select(*g, F.explode("path").alias("tax_id"))
        .groupBy(*g, "tax_id").agg(F.count(F.lit(1)).alias("_size"))
    )
    sib = Window.partitionBy(*g, "parent_id").orderBy(*sibling_order).rowsBetween(Window.unboundedPreceding, -1)
    left = (
        nodes.filter(F.col("tax_id") != ROOT)
        .join(sizes, [*g, "tax_id"])
        .select(*g, "tax_id", F.coalesce(F.sum("_size").over(sib), F.lit(0)).alias("_left"))
    )
    steps = nodes.select(*g, F.col("tax_id").alias("_node"), F.explode(F.slice("path", 2, 1 << 30)).alias("tax_id"))
    offsets = steps.join(left, [*g, "tax_id"]).groupBy(*g, "_node").agg(F.sum("_left").alias("_offset"))
    return nodes.join(offsets.withColumnRenamed("_node", "tax_id"), [*g, "tax_id"], "left").withColumn(
        "dfs_position", (F.size("path") + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint")
    ).drop("_offset")


def _letter(rank: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, code in RANK_CODES.items():
        expr = F.when(rank == name, F.lit(code)).otherwise(expr)
    return expr


def rank_codes(with_paths: DataFrame) -> DataFrame:
    """Report rank code: the letter of the nearest coded ancestor-or-self plus its distance."""
    letters = with_paths.select(
        F.col("tax_id").alias("_anc"),
        F.when(F.col("tax_id") == ROOT, F.lit("R")).otherwise(_letter(F.col("rank"))).alias("_letter"),
    ).filter(F.col("_letter").isNotNull())
    steps = with_paths.select("tax_id", F.posexplode("path").alias("_pos", "_anc"), F.size("path").alias("_len"))
    nearest = (
        steps.join(letters, "_anc")
        .groupBy("tax_id")
        .agg(F.max(F.struct("_pos", "_letter", "_len")).alias("_n"))
        .select(
            "tax_id",
            F.when(F.col("_n._len") - 1 == F.col("_n._pos"), F.col("_n._letter"))
            .otherwise(F.concat(F.col("_n._letter"), (F.col("_n._len") - 1 - F.col("_n._pos")).cast("string")))
            .alias("rank_code"),
        )
    )
    return with_paths.join(nearest, "tax_id", "left")


def taxon_lineage(taxonomy: DataFrame) -> DataFrame:
    """``tax_id, parent_id, rank, name, path, depth, preorder, rank_code`` for every taxon.

    ``preorder`` is the position when all paths are sorted as integer sequences, i.e.
    the depth-first order with children by ascending tax id.
    """
    with_paths = paths(taxonomy)
    positioned = dfs_positions(with_paths, [], [F.col("tax_id").asc()])
    coded = rank_codes(positioned)
    return cut_lineage(coded.select(
        "tax_id", "parent_id", "rank", "name", "path",
        (F.size("path") - 1).cast("bigint").alias("depth"),
        F.col("dfs_position").alias("preorder"),
        "rank_code",
    ))


def lca(groups: DataFrame, keys: Sequence[str], lineage: DataFrame, taxon: str = "tax_id", count_taxa: bool = True) -> DataFrame:
    """Lowest common ancestor of the taxa in each group: ``*keys, lca_tax_id, n_taxa``.

    The LCA of a set is the LCA of its members with the least and greatest preorder, so
    the aggregate is two partial-aggregable extremes; the paths of those two nodes are
    then joined back and their common prefix taken.  Taxa absent from ``lineage`` are
    ignored.
    """
    k = list(keys)
    pre = lineage.select(F.col("tax_id").alias(taxon), "preorder")
    aggs = [F.min("preorder").alias("_lo"), F.max("preorder").alias("_hi")]
    if count_taxa:
        aggs.append(F.count_distinct(taxon).cast("bigint").alias("n_taxa"))
    extremes = groups.select(*k, taxon).join(broadcast_if_small(pre), taxon).groupBy(*k).agg(*aggs)
    by_pre = lineage.select("preorder", "path", "tax_id")
    lo = by_pre.select(F.col("preorder").alias("_lo"), F.col("path").alias("_lo_path"))
    hi = by_pre.select(F.col("preorder").alias("_hi"), F.col("path").alias("_hi_path"))
    joined = extremes.join(broadcast_if_small(lo), "_lo").join(broadcast_if_small(hi), "_hi")
    return joined.select(
        *k,
        F.element_at(F.array_intersect("_lo_path", "_hi_path"), -1).alias("lca_tax_id"),
        *(["n_taxa"] if count_taxa else []),
    )
