"""Genome catalog, database builds and the tagged sequence library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = "|kraken:taxid|"

# Build parameters used when a build leaves them unset: k-mer length, minimizer length,
# minimizer spaces and read length.
DEFAULT_PARAMS = {"kmer_len": 30, "minimizer_len": 21, "minimizer_spaces": 5, "read_length": 50}


class LibraryError(ValueError):
    """A requested genome or build cannot be served."""


def build_params(builds: DataFrame) -> DataFrame:
    """``build, k, l, s, r`` with unset parameters defaulted."""
    return builds.select(
        "build",
        F.coalesce("kmer_len", F.lit(DEFAULT_PARAMS["kmer_len"])).cast("bigint").alias("k"),
        F.coalesce("minimizer_len", F.lit(DEFAULT_PARAMS["minimizer_len"])).cast("bigint").alias("l"),
        F.coalesce("minimizer_spaces", F.lit(DEFAULT_PARAMS["minimizer_spaces"])).cast("bigint").alias("s"),
        F.coalesce("read_length", F.lit(DEFAULT_PARAMS["read_length"])).cast("bigint").alias("r"),
    )


def _listed(builds: DataFrame) -> DataFrame:
    return builds.select("build", F.explode(F.array_distinct("includes")).alias("genome"))


def rejected_builds(builds: DataFrame, catalog: DataFrame, check_read_length: bool = True) -> DataFrame:
    """Builds naming unknown genomes or breaking a parameter rule, with the reasons."""
    unknown = (
        _listed(builds).join(catalog.select("genome"), "genome", "left_anti")
        .groupBy("build").agg(F.array_sort(F.collect_set("genome")).alias("unknown_genomes"))
    )
    p = build_params(builds)
    rules = [
        ("l<=k", F.col("l") <= F.col("k")),
        ("l<=31", F.col("l") <= 31),
        ("s<=l/4", F.col("s") * 4 <= F.col("l")),
    ]
    if check_read_length:
        rules.append(("r>=k", F.col("r") >= F.col("k")))
    broken = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules]), lambda x: x.isNotNull())
    out = p.join(unknown, "build", "left").select(
        "build",
        F.coalesce("unknown_genomes", F.array().cast("array<string>")).alias("unknown_genomes"),
        broken.alias("broken_rules"),
    )
    return out.filter((F.size("unknown_genomes") > 0) | (F.size("broken_rules") > 0))


def build_genomes(builds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows of every genome of every build that names no unknown genome."""
    listed = _listed(builds)
    cat = catalog.select("genome", "accession", "label", "tax_id", "method")
    bad = listed.join(cat.select("genome"), "genome", "left_anti").select("build").distinct()
    return listed.join(bad, "build", "left_anti").join(cat, "genome").select(
        "build", "genome", "accession", "label", "tax_id", "method"
    )


def valid_builds(builds: DataFrame, catalog: DataFrame, check_read_length: bool = True) -> DataFrame:
    """Parameters of the builds that are not rejected."""
    rejected = rejected_builds(builds, catalog, check_read_length).select("build")
    return build_params(builds).join(rejected, "build", "left_anti")


def needed_genomes(builds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct genomes any build lists, whether the catalog has them, and how many builds list them."""
    return (
        _listed(builds).groupBy("genome").agg(F.count_distinct("build").cast("bigint").alias("n_builds"))
        .join(catalog.select("genome", F.lit(True).alias("in_catalog")), "genome", "left")
        .select("genome", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "n_builds")
    )


def tag_sequences(fasta: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog genomes' sequences with the taxon tag appended to their headers."""
    cat = catalog.select("genome", "tax_id")
    return fasta.join(cat, "genome").select(
        "genome",
        "file",
        "record_no",
        F.concat(F.lit(">"), F.col("header"), F.lit(TAG), F.col("tax_id").cast("string")).alias("tagged_header"),
        "tax_id",
        "sequence",
    )


def library_counts(tagged: DataFrame) -> DataFrame:
    """Source files, sequences and bases per genome."""
    return tagged.groupBy("genome").agg(
        F.count_distinct("file").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("sequences"),
        F.sum(F.length("sequence")).cast("bigint").alias("bases"),
    )


def add_to_library(existing: DataFrame, tagged: DataFrame, requested: DataFrame) -> DataFrame:
    """Existing library rows plus the tagged rows of requested genomes it lacks.

    ``requested`` holds a ``genome`` column.  A requested genome without any tagged
    sequence raises; existing rows are passed through unchanged.
    """
    wanted = requested.select("genome").distinct()
    empty = wanted.join(tagged.select("genome").distinct(), "genome", "left_anti").limit(5).collect()
    if empty:
        raise LibraryError(f"requested genomes without sequences: {[r['genome'] for r in empty]}")
    new = wanted.join(existing.select("genome").distinct(), "genome", "left_anti")
    added = tagged.join(new, "genome", "left_semi")
    return existing.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))


def resolve_sequence_taxa(fasta: DataFrame, accession_map: DataFrame, nodes: DataFrame) -> DataFrame:
    """Taxon of each sequence from its header tag, else from the accession map.

    ``source`` is 'tag', 'map' or 'none'; a taxon missing from ``nodes`` counts as none.
    """
    tag = F.regexp_extract(F.col("header"), r"\|kraken:taxid\|(\d+)", 1)
    amap = accession_map.select(F.col("accession_version").alias("seq_id"), F.col("taxid").alias("map_taxid"))
    known = nodes.select(F.col("tax_id").alias("_cand"), F.lit(True).alias("_known"))
    with_cand = fasta.join(amap, "seq_id", "left").select(
        "genome", "file", "record_no", "seq_id", "map_taxid",
        F.when(tag != "", tag.cast("bigint")).otherwise(F.col("map_taxid")).alias("_cand"),
        F.when(tag != "", F.lit("tag")).when(F.col("map_taxid").isNotNull(), F.lit("map")).alias("_src"),
    )
    resolved = with_cand.join(known, "_cand", "left")
    ok = F.col("_known").isNotNull()
    return resolved.select(
        "genome", "file", "record_no", "seq_id", "map_taxid",
        F.when(ok, F.col("_cand")).alias("tax_id"),
        F.when(ok, F.col("_src")).otherwise(F.lit("none")).alias("source"),
    )


class CatalogError(ValueError):
    """A genome names one sequence id twice."""


def sequence_catalog(fasta: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-genome nucleotide table keyed by seq_id, and the genomes failed for repeated ids.

    Returns ``(table, failed)``: ``table`` has ``genome, seq_id, length, tax_id, title``;
    a genome where one seq_id names two records is listed in ``failed`` and has no rows.
    """
    cat = catalog.select("genome", "tax_id", F.coalesce("label", "genome").alias("title"))
    rows = fasta.join(cat, "genome")
    counts = rows.groupBy("genome", "seq_id").agg(F.count(F.lit(1)).alias("_n"), F.max("length").alias("length"))
    failed = counts.filter(F.col("_n") > 1).groupBy("genome").agg(F.array_sort(F.collect_list("seq_id")).alias("repeated_ids"))
    table = (
        counts.join(failed.select("genome"), "genome", "left_anti")
        .join(cat, "genome")
        .select("genome", "seq_id", F.col("length").cast("bigint").alias("length"), "tax_id", "title")
    )
    return table, failed


def catalog_totals(table: DataFrame) -> DataFrame:
    """Sequence count, total and longest length per genome of a sequence catalog."""
    return table.groupBy("genome").agg(
        F.count(F.lit(1)).cast("bigint").alias("sequences"),
        F.sum("length").cast("bigint").alias("total_length"),
        F.max("length").cast("bigint").alias("longest"),
    )
