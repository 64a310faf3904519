"""Per-read classification against a minimizer index, and the per-read output text.

Scoring needs only the runs of a read that hit the index, so :func:`taxon_hits` moves no others to their
read.  :func:`read_hits` gives all runs with their minimizers, for those who look at each k-mer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.minimizer import MinimizerParams
from ..session import broadcast_if_small
from .kmers import minimizer_segments, positions, slots_of

READ_KEY = ["file", "record_no"]
READ_COLS = ["sample_id", "file", "record_no", "read_id", "length"]

# Index sizes up to this many rows are broadcast to the read scan; larger ones are joined
# by a shuffle on the minimizer.
INDEX_BROADCAST_ROWS = 8_000_000


def read_hits(reads: DataFrame, index: DataFrame, params: MinimizerParams, read_cols: Sequence[str] = READ_COLS, once: bool = False) -> DataFrame:
    """Minimizer runs of every read with the index taxon of each run.

    Columns ``*read_cols, start, n, minimizer, new_group, tax_id``: ``tax_id`` is null for
    ambiguous runs and 0 for minimizers absent from the index.  A read shorter than k
    keeps one run with ``n = 0``.  With ``once``, rows equal in file and record are copies, of which one
    counts; they are dropped where the runs are shuffled, so reads needn't be shuffled before.
    """
    idx = index.select("minimizer", F.col("tax_id").alias("_hit"))
    src = reads.withColumn("sequence", F.upper("sequence"))
    tax = F.when(F.col("minimizer").isNull(), F.lit(None).cast("bigint")).otherwise(F.coalesce("_hit", F.lit(0))).alias("tax_id")
    run = ["start", "n", "minimizer", "new_group"]
    if index.count() <= INDEX_BROADCAST_ROWS:
        return minimizer_segments(src, params, read_cols, keep_empty=True, by=READ_KEY, once=once).join(F.broadcast(idx), "minimizer", "left").select(*read_cols, *run, tax)
    segs = minimizer_segments(src, params, READ_KEY, keep_empty=True)
    # The index has each minimizer once, so its share of a partition is small and the many runs needn't be sorted to meet it.
    met = segs.join(idx.hint("shuffle_hash"), "minimizer", "left").select(*READ_KEY, *run, tax).repartition(*READ_KEY)
    names = reads.select(*read_cols)
    if once:  # copies have the same runs, which is cheaper to see than their bases are to move
        met, names = met.dropDuplicates([*READ_KEY, "start"]), names.dropDuplicates(READ_KEY)
    else:
        names = names.distinct()
    return met.join(names, READ_KEY).select(*read_cols, *run, "tax_id")


def taxon_hits(reads: DataFrame, index: DataFrame, params: MinimizerParams, read_cols: Sequence[str] = READ_COLS) -> DataFrame:
    """Every read with those of its minimizer runs that hit the index: all that scoring needs.

    Columns ``*read_cols, kmers, ambiguous, start, n, new_group, tax_id``, where ``kmers`` counts the read's k-mers that
    aren't ambiguous and ``ambiguous`` has start and n of each run of those that are.  A read without hits keeps one row, of null ``tax_id``.  Rows equal in file and record are copies, of which one counts.
    Minimizers stay behind once looked up, and what misses the index isn't moved to its read.
    """
    idx = index.select("minimizer", "tax_id")
    small = index.count() <= INDEX_BROADCAST_ROWS
    idx = F.broadcast(idx) if small else idx.hint("shuffle_hash")
    # One number for a run's start, length and group, as each further column takes room in every row moved.
    run = F.shiftleft("start", 32) + F.shiftleft("n", 1) + F.col("new_group").cast("bigint")
    segs = minimizer_segments(reads.withColumn("sequence", F.upper("sequence")), params, READ_KEY, among=None if small else slots_of(index)).filter("minimizer is not null")
    met = segs.select(*READ_KEY, "minimizer", run.alias("_run")).join(idx, "minimizer").select(*READ_KEY, "_run", "tax_id")
    met = met.repartition(*READ_KEY).dropDuplicates([*READ_KEY, "_run"])
    names = reads.select(*read_cols, _clear_kmers(F.col("sequence"), params.k).alias("kmers"), _ambiguous(F.col("sequence"), params.k).alias("ambiguous")).dropDuplicates(READ_KEY)
    return names.join(met, READ_KEY, "left").select(
        *read_cols, "kmers", "ambiguous", F.shiftright("_run", 32).alias("start"), F.shiftright("_run", 1).bitwiseAND(F.lit((1 << 31) - 1)).alias("n"),
        (F.col("_run").bitwiseAND(F.lit(1)) == 1).alias("new_group"), "tax_id")


def _clear_kmers(sequence: Column, k: int) -> Column:
    """Number of k-mers of ``sequence`` without any character but A, C, G and T."""
    return F.aggregate(F.split(F.upper(sequence), "[^ACGT]"), F.lit(0).cast("bigint"), lambda n, part: n + F.greatest(F.length(part) - k + 1, F.lit(0)))


def _ambiguous(sequence: Column, k: int) -> Column:
    """Start and n of each run of k-mers of ``sequence`` that hold any character but A, C, G and T."""
    number = lambda n: F.lit(n).cast("bigint")
    upto = lambda state, end: F.when(end > state["done"], F.array(F.struct(state["done"].alias("start"), (end - state["done"]).alias("n")))).otherwise(F.array().cast("array<struct<start:bigint,n:bigint>>"))

    def step(state, part):
        clear, at = F.length(part) >= k, state["at"]
        return F.struct(
            (at + F.length(part) + 1).alias("at"), F.when(clear, at + F.length(part) - k + 1).otherwise(state["done"]).alias("done"),
            F.when(clear, F.concat(state["runs"], upto(state, at))).otherwise(state["runs"]).alias("runs"))

    start = F.struct(number(0).alias("at"), number(0).alias("done"), F.array().cast("array<struct<start:bigint,n:bigint>>").alias("runs"))
    return F.aggregate(F.split(F.upper(sequence), "[^ACGT]"), start, step, lambda state: F.concat(state["runs"], upto(state, F.length(sequence) - k + 1)))


def lookup_minimizers(hits: DataFrame) -> DataFrame:
    """One row per read k-mer: ``sample_id, file, record_no, position, minimizer, tax_id``."""
    keep = ["sample_id", "file", "record_no", "tax_id"]
    return positions(hits, keep).select("sample_id", "file", "record_no", "position", "minimizer", "tax_id")


def _score(items: Column) -> Column:
    """Per hit taxon: the sum of hits over the taxon and its ancestors."""
    return F.transform(
        items,
        lambda x: F.struct(
            x["tax_id"].alias("tax_id"),
            x["path"].alias("path"),
            F.aggregate(
                F.filter(items, lambda y: F.array_contains(x["path"], y["tax_id"])),
                F.lit(0).cast("bigint"),
                lambda acc, y: acc + y["hits"],
            ).alias("score"),
        ),
    )


def _resolve(tied: Column) -> Column:
    """Winner among tied top taxa: the one taxon, or the LCA (common path prefix) of several."""
    common = F.aggregate(tied, F.element_at(tied, 1)["path"], lambda acc, x: F.array_intersect(acc, x["path"]))
    return F.when(F.size(tied) == 1, F.element_at(tied, 1)["tax_id"]).otherwise(F.element_at(common, -1))


def with_winner(df: DataFrame, items: str, out: str) -> DataFrame:
    """Add ``out``: the top-scoring taxon of ``items`` (struct tax_id, hits, path), ties to their LCA.

    Scores and the tied set are separate projections so that the quadratic scoring is
    evaluated once per read instead of being inlined into every later expression.
    """
    scored = df.withColumn("_scored", _score(F.col(items)))
    best = scored.withColumn("_best", F.array_max(F.transform("_scored", lambda x: x["score"])))
    tied = best.withColumn("_tied", F.filter("_scored", lambda x: x["score"] == F.col("_best")))
    return tied.withColumn(out, _resolve(F.col("_tied"))).drop("_scored", "_best", "_tied")


def winner(items: Column) -> Column:
    """Top-scoring taxon of ``items`` as one expression (for small inputs)."""
    scored = _score(items)
    best = F.array_max(F.transform(scored, lambda x: x["score"]))
    return _resolve(F.filter(scored, lambda x: x["score"] == best))


def score_reads(hits: DataFrame, lineage: DataFrame, min_hit_groups: int = 2, read_cols: Sequence[str] = READ_COLS, runs: bool = False) -> DataFrame:
    """One row per read: ``read_cols``, ``items`` (tax_id, hits, path of each taxon hit), ``kmers`` that aren't ambiguous, and ``tax_id``.

    ``tax_id`` is the winner, 0 for a read with no hits or fewer than ``min_hit_groups`` groups of them.
    Rows equal in ``read_cols`` are scored together, so two mates or several builds can share a pass.
    ``hits`` should be partitioned by the read key, as those of ``read_hits`` are, so that neither aggregate shuffles.
    With ``runs``, the array of that name has start, n and tax_id of each run of k-mers.  Hits of ``taxon_hits`` bring
    ``kmers`` along; otherwise they are summed from the runs.
    """
    counted = "kmers" in hits.columns
    per_taxon = hits.groupBy(*read_cols, "tax_id").agg(
        F.sum("n").alias("hits"),
        F.sum((F.col("new_group") & (F.col("tax_id") > 0)).cast("int")).alias("groups"),
        *([F.max("kmers").alias("_kmers")] if counted else []),
        *([F.first("ambiguous").alias("_ambiguous")] if counted and runs else []),
        *([F.collect_list(F.when(F.col("n") > 0, F.struct("start", "n"))).alias("_at")] if runs else []),
    )
    of_taxon = F.transform("_at", lambda run: F.struct(run["start"].alias("start"), run["n"].alias("n"), F.col("tax_id").alias("tax_id")))
    paths = broadcast_if_small(lineage.select("tax_id", "path"))
    with_paths = per_taxon.join(paths, "tax_id", "left")
    item = F.when(F.col("tax_id") > 0, F.struct("tax_id", F.col("hits").cast("bigint").alias("hits"), "path"))
    known = F.max("_kmers") if counted else F.sum(F.when(F.col("tax_id").isNotNull(), F.col("hits")))
    all_runs = F.flatten(F.collect_list(of_taxon))
    if counted:
        all_runs = _with_misses(all_runs, F.first("_ambiguous"), F.max("_kmers"))
    per_read = with_paths.groupBy(*read_cols).agg(
        F.collect_list(item).alias("items"), F.sum("groups").alias("_groups"), F.coalesce(known, F.lit(0)).cast("bigint").alias("kmers"),
        *([all_runs.alias("runs")] if runs else []),
    )
    classified = (F.size("items") > 0) & (F.col("_groups") >= min_hit_groups)
    return with_winner(per_read, "items", "_won").select(
        *read_cols, "items", "kmers", *(["runs"] if runs else []), F.when(classified, F.col("_won")).otherwise(F.lit(0)).cast("bigint").alias("tax_id"))


def classify(hits: DataFrame, lineage: DataFrame, min_hit_groups: int = 2, texts: bool = False) -> DataFrame:
    """``sample_id, file, record_no, read_id, status, tax_id, length`` for every read; with ``texts``, also ``hits`` as :func:`hit_runs` has it."""
    status = F.when(F.col("tax_id") > 0, F.lit("C")).otherwise(F.lit("U"))
    text = [_run_text(F.col("runs")).alias("hits")] if texts else []
    return score_reads(hits, lineage, min_hit_groups, runs=texts).select("sample_id", "file", "record_no", "read_id", status.alias("status"), "tax_id", "length", *text)


def read_confidence(hits: DataFrame, lineage: DataFrame, threshold: float = 0.5, min_hit_groups: int = 2) -> DataFrame:
    """How well a read's k-mers support its taxon, and the taxon that stays at a confidence threshold.

    ``confidence`` is the share of the read's k-mers that hit its taxon or a descendant, and
    ``lineage_share`` that of those that hit the taxon or an ancestor.  ``confident_tax_id`` is the
    deepest taxon from the root to the read's own whose clade has at least ``threshold`` of the k-mers, else 0.
    """
    total = lambda chosen: F.aggregate(F.filter("items", chosen), F.lit(0).cast("bigint"), lambda n, item: n + item["hits"])
    clade = lambda taxon: total(lambda item: F.array_contains(item["path"], taxon))
    under = F.get(F.filter("items", lambda item: F.array_contains(item["path"], F.col("tax_id"))), F.lit(0))["path"]
    # The path down to the winner, as any taxon hit below it has it.
    with_path = score_reads(hits, lineage, min_hit_groups, ["sample_id", *READ_KEY]).withColumn("_path", F.when(F.col("tax_id") > 0, F.slice(under, F.lit(1), F.array_position(under, F.col("tax_id")).cast("int"))))
    share = lambda n: F.when(F.col("tax_id") > 0, n / F.col("kmers")).otherwise(F.lit(0.0))
    firm = F.filter("_path", lambda taxon: clade(taxon) >= threshold * F.col("kmers"))
    return with_path.select(
        "sample_id", *READ_KEY, "tax_id", "kmers", share(clade(F.col("tax_id"))).alias("confidence"),
        share(total(lambda item: F.array_contains("_path", item["tax_id"]))).alias("lineage_share"),
        F.coalesce(F.try_element_at(firm, F.lit(-1)), F.lit(0)).cast("bigint").alias("confident_tax_id"))


def _with_misses(found: Column, ambiguous: Column, kmers: Column) -> Column:
    """All runs ``start, n, tax_id`` of a read from those that hit the index, in order: what lies between them missed it."""
    number = lambda n, name: n.cast("bigint").alias(name)
    run = lambda start, n, taxon: F.struct(number(start, "start"), number(n, "n"), number(taxon, "tax_id"))
    total = F.aggregate(ambiguous, kmers, lambda n, part: n + part["n"])
    known = F.array_sort(F.concat(found, F.transform(ambiguous, lambda x: run(x["start"], x["n"], F.lit(None))), F.array(run(total, F.lit(0), F.lit(0)))))
    end = lambda before: F.coalesce(before["start"] + before["n"], F.lit(0))
    pairs = F.arrays_zip(F.concat(F.array(run(F.lit(0), F.lit(0), F.lit(0))), known).alias("before"), known.alias("own"))
    both = F.transform(F.filter(pairs, lambda x: x["own"].isNotNull()), lambda x: F.array(run(end(x["before"]), x["own"]["start"] - end(x["before"]), F.lit(0)), x["own"]))
    return F.filter(F.flatten(both), lambda x: x["n"] > 0)


def _run_text(runs: Column) -> Column:
    """Text of an array of runs ``start, n, tax_id``, in any order."""
    token = lambda run: F.when(run["tax_id"].isNull(), F.lit("A")).otherwise(run["tax_id"].cast("string"))
    tokens = F.array_sort(F.transform(runs, lambda run: F.struct(run["start"].alias("start"), run["n"].alias("n"), token(run).alias("token"))))
    empty = F.array().cast("array<struct<token:string,n:bigint>>")

    def merge(acc, x):
        last = F.element_at(acc, -1)
        same = (F.size(acc) > 0) & (last["token"] == x["token"])
        grown = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(last["token"].alias("token"), (last["n"] + x["n"]).alias("n"))))
        appended = F.concat(acc, F.array(F.struct(x["token"].alias("token"), x["n"].alias("n"))))
        return F.when(same, grown).otherwise(appended)

    return F.array_join(F.transform(F.aggregate(tokens, empty, merge), lambda r: F.concat(r["token"], F.lit(":"), r["n"].cast("string"))), " ")


def hit_runs(hits: DataFrame) -> DataFrame:
    """Run-length text of each read's k-mer hits, e.g. ``'562:13 0:1 A:4'``; empty under k."""
    runs = F.collect_list(F.when(F.col("n") > 0, F.struct("start", "n", "tax_id")))
    if "kmers" in hits.columns:
        runs = _with_misses(runs, F.first("ambiguous"), F.max("kmers"))
    per_read = hits.groupBy(*READ_KEY, "sample_id").agg(runs.alias("_runs"))
    return per_read.select("sample_id", "file", "record_no", _run_text(F.col("_runs")).alias("hits"))


def read_table_text(classified: DataFrame) -> DataFrame:
    """Per-read output lines: status, read id, taxon, length and hit runs, tab-separated.

    ``classified`` comes from :func:`classify` with ``texts``, so that reads are gone through once.
    """
    line = F.concat_ws("\t", "status", "read_id", F.col("tax_id").cast("string"), F.col("length").cast("string"), "hits")
    return classified.select("sample_id", "file", "record_no", line.alias("line"))
