"""Building, storing, resuming and loading reference databases.

A stored database is a folder of Parquet tables partitioned by build: ``params`` (the
parameters, sorted genome list and input fingerprint it was built with), ``library``,
``index`` and ``model``.  A restart compares the stored parameters, genome lists and
fingerprints with the requested ones and rebuilds only builds that changed or are missing;
a rebuild replaces all that was stored of the build.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import index as index_ops
from ..operators import library as lib
from ..session import cut_lineage
from .reference import Reference

TABLES = ("params", "library", "index", "model")


class MissingModel(LookupError):
    """The stored database has no read model for the requested read length."""


def _write(df: DataFrame, path: str, parts: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*parts).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _stored_params(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Parameters of the builds already stored in ``out_dir``, or None for a new database."""
    path = f"{out_dir}/params"
    return spark.read.parquet(path) if _exists(spark, path) else None


def requested_params(ref: Reference) -> DataFrame:
    """``build, k, l, s, r, genomes`` (sorted distinct genome list) of every db_builds build."""
    genomes = ref.builds.select("build", F.array_sort(F.array_distinct("includes")).alias("genomes"))
    return lib.build_params(ref.builds).join(genomes, "build")


def input_fingerprints(ref: Reference, members: DataFrame) -> DataFrame:
    """``build, inputs``: a hash of the sequences and the taxonomy that each build is made from."""
    taxonomy = ref.t.tax_nodes.agg(F.bit_xor(F.xxhash64("tax_id", "parent_id", "rank"))).first()[0]
    rows = ref.library.select("genome", F.xxhash64("file", "record_no", "tax_id", "sequence").alias("row"))
    genomes = rows.groupBy("genome").agg(F.bit_xor("row").alias("content"))
    return members.select("build", "genome").join(genomes, "genome").groupBy("build").agg(
        F.xxhash64(F.bit_xor("content"), F.lit(taxonomy)).alias("inputs"))


def build_reference_db(
    spark: SparkSession, folder: str, out_dir: str, builds: Sequence[str] | None = None
) -> DataFrame:
    """Build and store every valid build (or those named); one status row per build.

    Columns ``build, status, reason, genomes, sequences, minimizers, model_rows, action``;
    ``action`` says whether this run built the build, found it unchanged in ``out_dir``
    ('skipped') or rejected it.
    """
    ref = Reference(spark, folder)
    wanted = requested_params(ref)
    if builds is not None:
        wanted = wanted.filter(F.col("build").isin(list(builds)))
    members = cut_lineage(ref.membership(check_read_length=True).join(wanted.select("build"), "build", "left_semi"))
    wanted = cut_lineage(wanted.join(input_fingerprints(ref, members), "build", "left"))
    rejected = lib.rejected_builds(ref.builds, ref.catalog, check_read_length=True)
    stored = _stored_params(spark, out_dir)
    if stored is not None:
        cmp = wanted.alias("w").join(stored.alias("s"), "build").filter(
            (F.col("w.k") == F.col("s.k")) & (F.col("w.l") == F.col("s.l")) & (F.col("w.s") == F.col("s.s"))
            & (F.col("w.r") == F.col("s.r")) & (F.col("w.genomes") == F.col("s.genomes")) & F.col("w.inputs").eqNullSafe(F.col("s.inputs"))
        ).select("build")
        unchanged = [r["build"] for r in cmp.collect()]
    else:
        unchanged = []
    todo = members.filter(~F.col("build").isin(unchanged)) if unchanged else members
    todo = cut_lineage(todo)
    todo_builds = [r["build"] for r in todo.select("build").distinct().collect()]
    if todo_builds:
        library = ref.library.join(F.broadcast(todo.select("build", "genome")), "genome")
        idx = cut_lineage(index_ops.build_index(ref.library, todo, ref.lineage))
        model = ref.model(todo_builds, idx)
        _write(library.select("build", "genome", "file", "record_no", "tax_id", "tagged_header", "sequence"), f"{out_dir}/library", ["build"])
        _write(idx, f"{out_dir}/index", ["build"])
        _write(model, f"{out_dir}/model", ["build"])
        _write(wanted.filter(F.col("build").isin(todo_builds)), f"{out_dir}/params", ["build"])
    db = spark.read.parquet(f"{out_dir}/params").select("build")
    counts = (
        db.join(members.groupBy("build").agg(F.count_distinct("genome").cast("bigint").alias("genomes")), "build", "left")
        .join(spark.read.parquet(f"{out_dir}/library").groupBy("build").agg(F.count(F.lit(1)).cast("bigint").alias("sequences")), "build", "left")
        .join(spark.read.parquet(f"{out_dir}/index").groupBy("build").agg(F.count(F.lit(1)).cast("bigint").alias("minimizers")), "build", "left")
        .join(spark.read.parquet(f"{out_dir}/model").groupBy("build").agg(F.count(F.lit(1)).cast("bigint").alias("model_rows")), "build", "left")
    )
    built = counts.join(members.select("build").distinct(), "build", "left_semi").select(
        "build", F.lit("built").alias("status"), F.lit(None).cast("string").alias("reason"),
        "genomes", "sequences", F.coalesce("minimizers", F.lit(0)).cast("bigint").alias("minimizers"),
        F.coalesce("model_rows", F.lit(0)).cast("bigint").alias("model_rows"),
        F.when(F.col("build").isin(todo_builds) if todo_builds else F.lit(False), F.lit("built")).otherwise(F.lit("skipped")).alias("action"),
    )
    reason = F.concat_ws(
        "; ",
        F.when(F.size("unknown_genomes") > 0, F.concat(F.lit("unknown genomes: "), F.array_join("unknown_genomes", ", "))),
        F.when(F.size("broken_rules") > 0, F.concat(F.lit("broken rules: "), F.array_join("broken_rules", ", "))),
    )
    bad = rejected.join(wanted.select("build"), "build", "left_semi").select(
        "build", F.lit("rejected").alias("status"), reason.alias("reason"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("genomes", "sequences", "minimizers", "model_rows")],
        F.lit("rejected").alias("action"),
    )
    return built.unionByName(bad)


def load_reference_db(spark: SparkSession, out_dir: str, build: str, read_length: int) -> dict[str, DataFrame]:
    """Stored index, model and parameters of one build, for one read length."""
    params = spark.read.parquet(f"{out_dir}/params").filter(F.col("build") == build)
    model = spark.read.parquet(f"{out_dir}/model").filter((F.col("build") == build) & (F.col("read_length") == read_length))
    if model.isEmpty():
        raise MissingModel(f"no read model for build {build!r} and read length {read_length}")
    index = spark.read.parquet(f"{out_dir}/index").filter(F.col("build") == build)
    return {"params": params, "index": index, "model": model}
