"""Files that the composite jobs leave, read back; and restarts of reference builds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taxoprofile import jobs
from taxoprofile.operators import lineage
from taxoprofile.plans import profile, reference_db


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_sample_without_valid_reads_stops_the_run(spark):
    files = spark.createDataFrame([("a", "/r/a.fq.gz"), ("b", "/r/b.fq.gz")], "sample_id string, file string")
    counts = spark.createDataFrame([("a", 0, False)], "sample_id string, classified_reads bigint, proceed boolean")
    with pytest.raises(profile.SampleFailure, match="b.fq.gz"):
        profile._stop_on_failure(files, counts)
    est = spark.createDataFrame([], "sample_id string, rank string")
    status = profile.run_status(files, counts, est, ["species"])
    assert sorted((r.sample_id, r.stage, r.status) for r in status.collect()) == [("a", "bracken", "SKIP"), ("a", "kraken2", "OK"), ("b", "kraken2", "FAIL")]
    assert profile.run_summary(status).first().exit_code == 2


def test_fasta_files_and_catalog(spark, sf0001, tmp_path):
    out = str(tmp_path)
    lines = jobs.write_fasta(spark, sf0001, out_dir=out)
    assert spark.read.text(f"{out}/fasta").count() == lines.count() == lines.select("genome", "line_no").distinct().count()
    heads = lines.filter("line like '>%'").count()
    assert heads == jobs.tag_sequences(spark, sf0001).count()
    table = jobs.sequence_catalog(spark, sf0001, out_dir=out)
    totals = spark.read.parquet(f"{out}/catalog_totals")
    assert totals.agg(F.sum("sequences")).first()[0] == table.count() > 0


def test_taxonomy_needs_its_root(spark):
    tax = spark.createDataFrame([(5, 1, "genus", "g")], "tax_id bigint, parent_id bigint, rank string, name string")
    with pytest.raises(lineage.LineageError, match="root"):
        lineage.taxon_lineage(tax)


def test_restart_redoes_changed_builds_only(spark, sf0001, tmp_path):
    """A copy of the reference tables is changed step by step between runs."""
    folder, out = str(tmp_path / "tables"), str(tmp_path / "db")
    names = ("genome_records", "genome_catalog", "db_builds", "tax_nodes", "tax_names", "accession_taxa")
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in names}
    builds = tables["db_builds"].filter("build in ('core4_k30', 'panel_all_k30')")

    def run(**changed):
        for name, df in ({**tables, "db_builds": builds} | changed if not os.path.exists(folder) else changed).items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return {r.build: r.action for r in reference_db.build_reference_db(spark, folder, out).collect()}

    assert run() == {"core4_k30": "built", "panel_all_k30": "built"}
    assert run() == {"core4_k30": "skipped", "panel_all_k30": "skipped"}
    longer = builds.withColumn("read_length", F.when(F.col("build") == "core4_k30", 60).otherwise(F.col("read_length")).cast("bigint"))
    assert run(db_builds=longer) == {"core4_k30": "built", "panel_all_k30": "skipped"}
    with pytest.raises(reference_db.MissingModel):
        reference_db.load_reference_db(spark, out, "core4_k30", 50)
    assert reference_db.load_reference_db(spark, out, "core4_k30", 60)["model"].count() > 0
    gone = builds.filter("build = 'core4_k30'").first().includes[0]
    assert run(genome_catalog=tables["genome_catalog"].filter(F.col("genome") != gone))["core4_k30"] == "rejected"
    changed = tables["genome_records"].withColumn("sequence", F.when(F.col("file").contains(f"/{gone}/"), F.concat("sequence", F.lit("A"))).otherwise(F.col("sequence")))
    assert run(genome_catalog=tables["genome_catalog"], genome_records=changed)["core4_k30"] == "built"
