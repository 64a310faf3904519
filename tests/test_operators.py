"""Worked examples for the operators, on small tables built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxoprofile.functions import naming
from taxoprofile.functions.minimizer import MinimizerParams
from taxoprofile.functions.windows import classify_windows
from taxoprofile.operators import abundance, classify, kmers, lineage, merge, qc, report


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---------------------------------------------------------------- read QC

def test_length_histogram_counts_reads_per_length(spark):
    lengths = spark.createDataFrame(
        [("s", "read1", 5), ("s", "read2", 5), ("s", "read3", 7), ("s", "read4", 10)], "sample_id string, read_name string, length bigint"
    )
    assert rows(qc.length_histogram(lengths), "length", "count") == [(5, 2), (7, 1), (10, 1)]


def test_kmer_totals_for_small_k(spark):
    hist = spark.createDataFrame([("s", 5, 2), ("s", 7, 1)], "sample_id string, length bigint, count bigint")
    totals = {r["k"]: r["kmer_count"] for r in qc.kmer_totals(qc.kmer_yield(hist, min_k=3)).collect()}
    assert [totals[k] for k in range(3, 10)] == [11, 8, 5, 2, 1, 0, 0]
    fast = {r["k"]: r["kmer_count"] for r in qc.kmer_totals_from_histogram(hist, min_k=3).collect()}
    assert fast == totals


def test_kmer_yield_clips_at_zero(spark):
    hist = spark.createDataFrame([("s", 2, 1), ("s", 3, 1)], "sample_id string, length bigint, count bigint")
    k3 = rows(qc.kmer_yield(hist, min_k=3).filter("k = 3"), "length", "kmer_count")
    assert k3 == [(2, 0), (3, 1)]


def test_k_range_always_reaches_200(spark):
    for longest, last in [(90, 200), (201, 200), (250, 249)]:
        hist = spark.createDataFrame([("s", longest, 1)], "sample_id string, length bigint, count bigint")
        assert qc.kmer_yield(hist).agg(F.max("k")).first()[0] == last


def test_gradient_matches_numpy_on_even_and_uneven_steps(spark):
    even = spark.createDataFrame([("s", k, y) for k, y in zip(range(3, 10), [11, 8, 5, 2, 1, 0, 0])], "sample_id string, k bigint, kmer_count bigint")
    got = [r["dkmer_dk"] for r in qc.kmer_gradient(even).orderBy("k").collect()]
    assert got == pytest.approx(list(np.gradient([11, 8, 5, 2, 1, 0, 0], range(3, 10))))
    uneven = spark.createDataFrame([("s", 3, 11), ("s", 4, 8), ("s", 6, 2), ("s", 7, 1)], "sample_id string, k bigint, kmer_count bigint")
    got = [r["dkmer_dk"] for r in qc.kmer_gradient(uneven).orderBy("k").collect()]
    assert got == pytest.approx([-3, -3, -5 / 3, -1])
    single = spark.createDataFrame([("s", 3, 11)], "sample_id string, k bigint, kmer_count bigint")
    assert qc.kmer_gradient(single).first()["dkmer_dk"] is None


def test_wide_matrix_round_trips_to_long(spark):
    hist = spark.createDataFrame([("a", 50, 10), ("a", 25, 1), ("b", 230, 2)], "sample_id string, length bigint, count bigint")
    wide = qc.kmer_matrix_wide(hist)
    first = wide.filter("sample_id = 'a' AND length = 50").first()
    assert (first["k_20"], first["k_21"]) == (310, 300)
    back = qc.wide_to_long(wide).select("sample_id", "length", "count", "k", "kmer_count")
    assert back.exceptAll(qc.kmer_yield(hist)).count() == 0
    assert qc.kmer_yield(hist).exceptAll(back).count() == 0


# ---------------------------------------------------------------- sample naming

def test_sample_ids_from_name_and_path(spark):
    files = spark.createDataFrame([("/x/a_b_S1.fq.gz",), ("/x/plain.fq.gz",), ("/raw/site/x_1.fq.gz",), ("/raw/run 02/x_1.fq.gz",)], "file string")
    named = dict(rows(files.select("file", naming.sample_id_from_name(F.col("file")).alias("s")), "file", "s"))
    assert named["/x/a_b_S1.fq.gz"] == "S1" and named["/x/plain.fq.gz"] == "plain"
    pathed = dict(rows(files.select("file", naming.sample_id_from_path(F.col("file"), "/raw").alias("s")), "file", "s"))
    assert pathed["/raw/site/x_1.fq.gz"] == "site__x_1"
    assert pathed["/raw/run 02/x_1.fq.gz"] == "run 02__x_1"
    assert pathed["/x/plain.fq.gz"] is None


def test_colliding_sample_ids_raise(spark):
    files = spark.createDataFrame([("/r/A_1.fq.gz",), ("/r/B_1.fq.gz",)], "file string")
    with pytest.raises(naming.SampleIdCollision):
        naming.check_unique_sample_ids(files.select("file", naming.sample_id_from_name(F.col("file")).alias("sample_id")))


# ---------------------------------------------------------------- abundance tables

def _abundance(spark, data):
    return spark.createDataFrame(data, "sample_id string, rank string, name string, taxonomy_id bigint, fraction_total_reads double")


def test_floor_keeps_inclusive_threshold_and_zeroes_the_rest(spark):
    df = _abundance(spark, [("s", "species", "a", 1, 0.001), ("s", "species", "b", 2, 0.00099), ("s", "species", "c", 3, None),
                            ("s", "species", "d", 4, float("nan")), ("s", "species", "e", 5, 0.1)])
    got = dict(rows(merge.floor_abundance(df), "taxonomy_id", "abundance"))
    assert got == {1: 0.001, 2: 0.0, 3: 0.0, 4: 0.0, 5: 0.1}


def test_duplicates_are_floored_before_summing(spark):
    df = _abundance(spark, [("s", "species", "x ", 9, 0.0006), ("s", "species", "\tx", 9, 0.0006)])
    summed = merge.sum_duplicate_taxa(merge.normalize_taxon_keys(merge.standardize(df)))
    assert rows(summed, "clade", "tax_id", "abundance") == [("x", "9", 0.0)]


def test_outer_merge_fills_zero(spark):
    df = _abundance(spark, [
        ("sample1", "species", "E. coli", 562, 0.5), ("sample1", "species", "S. aureus", 1280, 0.3),
        ("sample2", "species", "E. coli", 562, 0.4), ("sample2", "species", "B. subtilis", 1423, 0.2),
    ])
    summed = merge.sum_duplicate_taxa(merge.normalize_taxon_keys(merge.standardize(df)))
    wide = merge.widen(merge.merge_by_rank(summed))
    got = {r["clade"]: (r["sample1"], r["sample2"]) for r in wide.collect()}
    assert got == {"E. coli": (0.5, 0.4), "S. aureus": (0.3, 0.0), "B. subtilis": (0.0, 0.2)}


def test_duplicate_taxa_are_summed_within_a_sample(spark):
    df = _abundance(spark, [
        ("sample1", "species", "E. coli", 562, 0.3), ("sample1", "species", "E. coli", 562, 0.2),
        ("sample1", "species", "S. aureus", 1280, 0.1), ("sample2", "species", "B. subtilis", 1423, 0.5),
    ])
    merged = merge.merge_by_rank(merge.sum_duplicate_taxa(merge.normalize_taxon_keys(merge.standardize(df))))
    assert merged.select("clade").distinct().count() == 3
    assert merged.filter("clade = 'E. coli' AND sample_id = 'sample1'").first()["abundance"] == pytest.approx(0.5)


# ---------------------------------------------------------------- minimizers

def test_minimizer_vectors_and_reverse_complement(spark):
    p = MinimizerParams(5, 3, 0, 0)
    seqs = spark.createDataFrame([("f", 1, "ACGTTGCA"), ("f", 2, "TGCAACGT"), ("f", 3, "ACGTTNCA"), ("f", 4, "ACGT")],
                                 "file string, record_no bigint, sequence string")
    got = {}
    for r in kmers.spaced_minimizers(seqs, p).collect():
        got.setdefault(r["record_no"], {})[r["position"]] = r["minimizer"]
    assert [got[1][i] for i in range(4)] == [1, 1, 1, 16]
    assert [got[2][i] for i in range(4)] == [16, 1, 1, 1]
    assert [got[3][i] for i in range(4)] == [1, None, None, None]
    assert 4 not in got


def test_chunked_sequences_give_the_same_minimizers(spark):
    rng = np.random.default_rng(7)
    seq = "".join(rng.choice(list("ACGTN"), p=[0.24, 0.24, 0.24, 0.24, 0.04], size=3000))
    df = spark.createDataFrame([("f", 1, seq)], "file string, record_no bigint, sequence string")
    p = MinimizerParams()
    whole = kmers.positions(kmers.minimizer_segments(df, p, ["file", "record_no"]), ["file", "record_no"])
    pieces = kmers.chunk_sequences(df, p.k, chunk=257)
    chunked = kmers.positions(kmers.minimizer_segments(pieces, p, ["file", "record_no"]), ["file", "record_no"])
    assert whole.count() == 3000 - p.k + 1
    assert whole.exceptAll(chunked).count() == 0 and chunked.exceptAll(whole).count() == 0


# ---------------------------------------------------------------- taxonomy

def _tree(spark):
    # Root 1, genus 10, species 11 and 12 under it.
    tax = spark.createDataFrame(
        [(1, 1, "no rank", "root"), (10, 1, "genus", "G"), (11, 10, "species", "S11"), (12, 10, "species", "S12")],
        "tax_id bigint, parent_id bigint, rank string, name string",
    )
    return lineage.taxon_lineage(tax)


def test_lineage_paths_preorder_and_codes(spark):
    lin = {r["tax_id"]: r for r in _tree(spark).collect()}
    assert list(lin[12]["path"]) == [1, 10, 12]
    assert [lin[t]["preorder"] for t in (1, 10, 11, 12)] == [1, 2, 3, 4]
    assert [lin[t]["rank_code"] for t in (1, 10, 11)] == ["R", "G", "S"]


def test_lineage_rejects_missing_parents_and_cycles(spark):
    broken = spark.createDataFrame([(1, 1, "no rank", "r"), (5, 99, "genus", "g")], "tax_id bigint, parent_id bigint, rank string, name string")
    with pytest.raises(lineage.LineageError):
        lineage.taxon_lineage(broken)
    looped = spark.createDataFrame([(1, 1, "no rank", "r"), (5, 6, "genus", "g"), (6, 5, "genus", "h")],
                                   "tax_id bigint, parent_id bigint, rank string, name string")
    with pytest.raises(lineage.LineageError):
        lineage.taxon_lineage(looped)


def _items(spark, lin, hits):
    paths = {r["tax_id"]: list(r["path"]) for r in lin.collect()}
    data = [(1, [(t, h, paths[t]) for t, h in hits.items()])]
    return spark.createDataFrame(data, "id int, items array<struct<tax_id:bigint,hits:bigint,path:array<bigint>>>")


def test_top_score_wins_and_ties_go_to_their_lca(spark):
    lin = _tree(spark)
    pick = lambda hits: _items(spark, lin, hits).select(classify.winner(F.col("items"))).first()[0]
    assert pick({11: 3, 12: 1, 10: 2}) == 11
    assert pick({11: 2, 12: 2, 10: 1}) == 10


def test_window_kernel_agrees_with_read_scoring():
    paths = {10: [1, 10], 11: [1, 10, 11], 12: [1, 10, 12]}
    # Six k-mers: 11 11 12 10 10 11 -> one window of all six
    taxa = [11, 12, 10, 11]
    starts, counts = np.array([0, 2, 3, 5]), np.array([2, 1, 2, 1])
    t, n = classify_windows(starts, counts, np.array(taxa), [paths[x] for x in taxa], 0, 1, 6)
    assert dict(zip(t.tolist(), n.tolist())) == {11: 1}
    taxa = [11, 12, 10]
    starts, counts = np.array([0, 2, 4]), np.array([2, 2, 1])
    t, n = classify_windows(starts, counts, np.array(taxa), [paths[x] for x in taxa], 0, 1, 5)
    assert dict(zip(t.tolist(), n.tolist())) == {10: 1}


def test_clade_report_rolls_counts_up_the_tree(spark):
    lin = _tree(spark)
    reads = [(11,)] * 80 + [(12,)] * 25 + [(10,)] * 45 + [(0,)] * 50
    classified = spark.createDataFrame([("s", t) for (t,) in reads], "sample_id string, tax_id bigint")
    rep = {r["tax_id"]: r for r in report.clade_report(classified, lin).collect()}
    assert rep[1]["clade_reads"] == 150 and rep[10]["clade_reads"] == 150
    assert [rep[t]["pct"] for t in (1, 11, 12, 0)] == pytest.approx([75.0, 40.0, 12.5, 25.0])
    order = dict(rows(report.order_report(report.clade_report(classified, lin), lin), "tax_id", "line_no"))
    assert order == {0: 1, 1: 2, 10: 3, 11: 4, 12: 5}


def test_worked_abundance_example(spark):
    lin = _tree(spark)
    rep = spark.createDataFrame(
        [("s", 1, 150, 0, "R", "root"), ("s", 10, 150, 45, "G", "G"), ("s", 11, 80, 80, "S", "S11"), ("s", 12, 25, 25, "S", "S12")],
        "sample_id string, tax_id bigint, clade_reads bigint, direct_reads bigint, rank_code string, name string",
    )
    model = spark.createDataFrame([(11, 11, 80, 100), (11, 10, 20, 100), (12, 12, 50, 100), (12, 10, 50, 100)],
                                  "genome_tax_id bigint, mapped_tax_id bigint, windows bigint, total_windows bigint")
    est = {r["taxonomy_id"]: r for r in abundance.estimate_abundance(rep, model, lin, ["species"], threshold=10).collect()}
    assert (est[11]["new_est_reads"], est[12]["new_est_reads"]) == (100, 50)
    assert (est[11]["fraction_total_reads"], est[12]["fraction_total_reads"]) == (0.66667, 0.33333)
    only = abundance.estimate_abundance(rep, model, lin, ["species"], threshold=30).collect()
    assert [(r["taxonomy_id"], r["new_est_reads"], r["fraction_total_reads"]) for r in only] == [(11, 125, 1.0)]
