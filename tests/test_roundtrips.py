"""Jobs without a SQL restatement: round trips through files, laws of the reports and classification."""

from __future__ import annotations

from pyspark.sql import functions as F

from taxoprofile import jobs
from taxoprofile.operators import classify
from taxoprofile.plans.reference import Reference


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_read_qc_equals_gradient(spark, sf0001):
    assert same(jobs.read_qc(spark, sf0001), jobs.kmer_gradient(spark, sf0001))


def test_report_laws_and_blank_sample(spark, sf0001):
    rep = jobs.clade_report(spark, sf0001).cache()
    reads = jobs.read_fastq(spark, sf0001).groupBy("sample_id").count()
    root = rep.filter("tax_id = 1").select("sample_id", F.col("clade_reads").alias("root"))
    unc = rep.filter("tax_id = 0").select("sample_id", F.col("clade_reads").alias("unc"))
    check = reads.join(root, "sample_id", "left").join(unc, "sample_id", "left")
    bad = check.filter(F.coalesce("root", F.lit(0)) + F.coalesce("unc", F.lit(0)) != F.col("count"))
    assert bad.count() == 0
    lin = Reference(spark, sf0001).lineage.select("tax_id", "parent_id")
    children = rep.filter("tax_id > 1").join(lin, "tax_id").groupBy("sample_id", F.col("parent_id").alias("tax_id")).agg(
        F.sum("clade_reads").alias("below"))
    law = rep.filter("tax_id > 0").join(children, ["sample_id", "tax_id"], "left").filter(
        F.col("clade_reads") != F.col("direct_reads") + F.coalesce("below", F.lit(0)))
    assert law.count() == 0
    blank = jobs.classify_reads(spark, sf0001).filter("sample_id = 'EB0001' AND status = 'C'")
    assert blank.count() == 0


def test_reverse_complement_classifies_alike(spark, sf0001):
    ref = Reference(spark, sf0001)
    params, _ = ref.params_of("panel_all_k30")
    idx = ref.build_index("panel_all_k30")
    reads = jobs.read_fastq(spark, sf0001).limit(300).cache()
    flipped = reads.withColumn("sequence", F.reverse(F.translate(F.upper("sequence"), "ACGT", "TGCA")))
    a = classify.classify(classify.read_hits(reads, idx, params), ref.lineage).select("file", "record_no", "status", "tax_id")
    b = classify.classify(classify.read_hits(flipped, idx, params), ref.lineage).select("file", "record_no", "status", "tax_id")
    assert same(a, b)


def test_fractions_sum_to_one(spark, sf0001):
    est = jobs.reestimate_from_reports(spark, sf0001)
    sums = est.groupBy("sample_id", "rank").agg(F.sum("fraction_total_reads").alias("t")).collect()
    assert sums and all(abs(r["t"] - 1.0) < 1e-3 for r in sums)
