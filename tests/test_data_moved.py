"""Shared steps move no more rows than they need, and hand Python workers short texts."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from taxoprofile.functions.minimizer import MinimizerParams
from taxoprofile.operators import abundance, classify, kmers, qc, report
from taxoprofile.sources.fastq import read_fastq

LINEAGE = [(1, "R", "root", [1], 1), (7, "S", "seven", [1, 7], 2)]


def _reads(spark, n=40):
    pick = random.Random(5)
    rows = [("/x/a_one.fq", i, f"@r{i}", "".join(pick.choices("ACGT", k=60)), "I" * 60) for i in range(n)]
    return spark.createDataFrame(rows, "file string, record_no bigint, header string, sequence string, quality string")


def _index(spark, reads):
    runs = kmers.minimizer_segments(reads.filter("record_no < 30"), MinimizerParams(), ["file"])
    return runs.select("minimizer", F.lit(7).cast("bigint").alias("tax_id")).distinct().localCheckpoint()


def _lineage(spark):
    return spark.createDataFrame(LINEAGE, "tax_id bigint, rank_code string, name string, path array<bigint>, preorder bigint").localCheckpoint()


def test_classifying_shuffles_runs_packed_and_no_qualities(spark):
    records = _reads(spark)
    hits = classify.read_hits(read_fastq(records), _index(spark, records), MinimizerParams())
    plan = classify.classify(hits, _lineage(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "first(quality" not in plan
    assert plan.index("Generate inline") < plan.index("Exchange hashpartitioning"), "runs are unpacked after their shuffle"


def test_index_joined_by_shuffle_gives_the_same_classes(spark, monkeypatch):
    records = _reads(spark)
    index, lineage = _index(spark, records), _lineage(spark)
    found = lambda: sorted(map(tuple, classify.classify(classify.read_hits(read_fastq(records), index, MinimizerParams()), lineage).collect()))
    broadcast = found()
    monkeypatch.setattr(classify, "INDEX_BROADCAST_ROWS", 0)
    assert found() == broadcast and {row[4] for row in broadcast} == {"C", "U"} and len(broadcast) == 40


def test_report_classifies_reads_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            calls.add(batch.num_rows)
            yield batch

    reads = spark.createDataFrame([("one", 7), ("one", 0), ("two", 7)], "sample_id string, tax_id bigint").mapInArrow(seen, "sample_id string, tax_id bigint")
    assert report.clade_report(reads, _lineage(spark)).count() == 5
    assert calls.value == 3


def test_sequences_reach_python_in_short_pieces(spark):
    text = spark.createDataFrame([("g", "ACGTTGCA" * 20_000)], "file string, sequence string")
    pieces = kmers.chunk_sequences(text, 30)
    longest, bases = pieces.select(F.max(F.length("sequence")), F.sum(F.length("sequence") - 29)).first()
    assert longest <= 2048 and bases == 160_000 - 29


def test_read_model_gets_each_taxon_path_once_for_a_chunk(spark):
    schema = "file string, record_no bigint, tax_id bigint, length bigint, start bigint, n bigint, hit bigint"
    hits = spark.createDataFrame([("g", 1, 7, 100, 0, 40, 7), ("g", 1, 7, 100, 40, 31, 7)], schema)
    model = abundance.read_distribution(hits, _lineage(spark), 50, 30)
    plan = model._jdf.queryExecution().optimizedPlan().toString()
    runs = next(line for line in plan.split("\n") if "collect_list" in line).split("collect_list")[1].split(" AS ")[0]
    assert "path" not in runs
    assert [tuple(row) for row in model.collect()] == [(7, 7, 51, 51)]


def test_lines_of_reads_are_made_in_the_pass_that_classifies_them(spark):
    records = _reads(spark)
    hits = classify.read_hits(read_fastq(records, copies=True), _index(spark, records), MinimizerParams(), once=True)
    classified = classify.classify(hits, _lineage(spark), texts=True)
    lines = classify.read_table_text(classified)
    assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    texts = {row.record_no: row.hits for row in classify.hit_runs(hits).collect()}
    assert {row.record_no: row.line.split("\t")[4] for row in lines.collect()} == texts and texts[0] == "7:31" and texts[39] == "0:31"


def test_runs_of_a_large_batch_leave_python_in_parts():
    pick = random.Random(9)
    batch = pa.RecordBatch.from_pydict({"row": list(range(2000)), "_text": ["".join(pick.choices("ACGT", k=1000)) for _ in range(2000)]})
    parts = list(kmers.packed_runs(iter([batch]), ["row"], MinimizerParams(), False))
    assert [row for part in parts for row in part.column("row").to_pylist()] == list(range(2000))
    assert max(part.num_rows for part in parts) * 1000 <= kmers.KERNEL_BASES


def test_lengths_are_counted_without_moving_or_sorting_bases(spark):
    records = _reads(spark)
    hist = qc.length_histogram(qc.read_lengths(read_fastq(records.unionByName(records))))
    plan = hist._jdf.queryExecution().executedPlan().toString()
    assert "first(sequence" not in plan and "SortAggregate" not in plan
    assert [(row["length"], row["count"]) for row in hist.collect()] == [(60, 40)]


def test_kmer_yield_is_made_by_many_tasks(spark):
    hist = spark.createDataFrame([("one", n, 1) for n in range(50, 90)], "sample_id string, length bigint, count bigint")
    made = qc.kmer_yield(hist).groupBy(F.spark_partition_id()).count().collect()
    assert len(made) > 4 and sum(row["count"] for row in made) == 40 * 181


def test_copies_are_dropped_with_an_index_joined_by_shuffle(spark, monkeypatch):
    records = _reads(spark)
    index, lineage = _index(spark, records), _lineage(spark)
    monkeypatch.setattr(classify, "INDEX_BROADCAST_ROWS", 0)
    hits = classify.read_hits(read_fastq(records.unionByName(records), copies=True), index, MinimizerParams(), once=True)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "first(sequence" not in plan and "ShuffledHashJoin" in plan
    one = classify.read_hits(read_fastq(records), index, MinimizerParams())
    found = lambda runs: sorted(map(tuple, classify.classify(runs, lineage).collect()))
    assert hits.count() == one.count() and found(hits) == found(one)


def test_only_minimizers_that_the_index_can_have_leave_python(spark):
    records = _reads(spark)
    index = _index(spark, records)
    runs = kmers.minimizer_segments(records, MinimizerParams(), ["record_no"])
    few = kmers.minimizer_segments(records, MinimizerParams(), ["record_no"], among=kmers.slots_of(index))
    assert sorted(few.collect()) == sorted(runs.join(index.select("minimizer"), "minimizer", "left_semi").select(few.columns).collect())
