"""Shared inputs of the reference-database jobs: taxonomy, lineage, library and builds.

The taxonomy and lineage are computed once per run and checkpointed; every build reads
the same library rows, so genomes shared by several builds are tagged once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.minimizer import MinimizerParams
from ..operators import index as index_ops
from ..operators import library as lib
from ..operators.lineage import taxon_lineage
from ..sources.fasta import read_fasta
from ..sources.taxonomy import read_accession_map, read_taxonomy
from ..tables import Tables


class UnknownBuild(ValueError):
    """The requested build does not exist or is rejected."""


class Reference:
    """Lazily built reference-side tables over one folder of raw inputs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.t = Tables(spark, folder)

    @cached_property
    def taxonomy(self) -> DataFrame:
        return read_taxonomy(self.t.tax_nodes, self.t.tax_names)

    @cached_property
    def lineage(self) -> DataFrame:
        return taxon_lineage(self.taxonomy)

    @cached_property
    def fasta(self) -> DataFrame:
        return read_fasta(self.t.genome_records)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.t.genome_catalog

    @cached_property
    def builds(self) -> DataFrame:
        return self.t.db_builds

    @cached_property
    def accession_map(self) -> DataFrame:
        return read_accession_map(self.t.accession_taxa)

    @cached_property
    def tagged(self) -> DataFrame:
        return lib.tag_sequences(self.fasta, self.catalog)

    @cached_property
    def library(self) -> DataFrame:
        """Tagged sequences whose taxon is in the taxonomy: what an index is built from."""
        return self.tagged.join(self.t.tax_nodes.select("tax_id"), "tax_id", "left_semi")

    def membership(self, check_read_length: bool = False) -> DataFrame:
        """``build, genome, k, l, s, r`` of the builds that pass the checks."""
        valid = lib.valid_builds(self.builds, self.catalog, check_read_length)
        return lib.build_genomes(self.builds, self.catalog).select("build", "genome").join(valid, "build")

    def index(self, check_read_length: bool = False, builds: list[str] | None = None) -> DataFrame:
        members = self.membership(check_read_length)
        if builds is not None:
            members = members.filter(F.col("build").isin(builds))
        return index_ops.build_index(self.library, members, self.lineage)

    def params_of(self, build: str, check_read_length: bool = False) -> tuple[MinimizerParams, int]:
        """Minimizer parameters and read length of one valid build."""
        rows = lib.valid_builds(self.builds, self.catalog, check_read_length).filter(F.col("build") == build).collect()
        if not rows:
            raise UnknownBuild(f"build {build!r} is unknown or rejected")
        r = rows[0]
        return MinimizerParams(int(r["k"]), int(r["l"]), int(r["s"])), int(r["r"])

    def build_index(self, build: str) -> DataFrame:
        """Index of one build, materialized for reuse by lookups."""
        self.params_of(build)
        from ..session import cut_lineage

        return cut_lineage(self.index(builds=[build]).select("minimizer", "tax_id"))

    def model(self, builds: list[str] | None = None, idx: DataFrame | None = None) -> DataFrame:
        """Read-distribution model of every valid build (read length at least k).

        ``idx`` may pass an index already built for these builds.  The model is small and read
        several times by an estimate, so it is stored once.
        """
        from ..operators import abundance
        from ..session import cut_lineage

        members = self.membership(check_read_length=True)
        if builds is not None:
            members = members.filter(F.col("build").isin(builds))
        members = cut_lineage(members)
        if idx is None:
            idx = cut_lineage(index_ops.build_index(self.library, members, self.lineage))
        parts = []
        for row in members.select("build", "k", "l", "s", "r").distinct().collect():
            params = MinimizerParams(int(row["k"]), int(row["l"]), int(row["s"]))
            segs = index_ops.library_minimizers(self.library, members.filter(F.col("build") == row["build"]), params)
            b_idx = idx.filter(F.col("build") == row["build"]).select("minimizer", F.col("tax_id").alias("hit"))
            hits = segs.join(b_idx, "minimizer", "left").select("file", "record_no", "tax_id", "length", "start", "n", "hit")
            model = abundance.read_distribution(hits, self.lineage, int(row["r"]), int(row["k"]))
            parts.append(model.select(F.lit(row["build"]).alias("build"), F.lit(int(row["r"])).cast("bigint").alias("read_length"), "*"))
        if not parts:
            return self.spark.createDataFrame(
                [], "build string, read_length bigint, genome_tax_id bigint, mapped_tax_id bigint, windows bigint, total_windows bigint"
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return cut_lineage(out)
