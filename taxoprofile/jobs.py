"""Runnable jobs over a folder of raw input tables.

Each function takes ``(spark, folder)``, reads the Parquet tables it needs from
``folder`` and returns the job's result as a lazy DataFrame.  Parameters a job needs
(build name, ranks, thresholds) are keyword arguments with the project's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.minimizer import MinimizerParams
from .operators import abundance, align, ancient, classify, compare, evidence, fragments, kmers, library, merge, pairs, qc, ranks, report, runs, spectrum
from .operators import lineage as lineage_ops
from .plans import profile
from .plans.reference import Reference
from .session import cut_lineage, scratch_dir
from .sinks import stage
from .sources import fastq, reports, stage_tables
from .tables import Tables
from .functions import naming


# ---------------------------------------------------------------- reads and QC

def read_fastq(spark: SparkSession, folder: str) -> DataFrame:
    """Validated reads with sample ids."""
    return fastq.read_fastq(Tables(spark, folder).fastq_records)


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """FASTQ records that fail validation, with the first rule broken."""
    return fastq.quarantined_records(Tables(spark, folder).fastq_records)


def sample_id_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Sample id of each FASTQ file from its base name; shared ids raise."""
    files = fastq.sample_files(Tables(spark, folder).fastq_records, naming.sample_id_from_name(F.col("file")))
    naming.check_unique_sample_ids(files)
    return files


def sample_id_from_path(spark: SparkSession, folder: str, root: str = "/seq/raw") -> DataFrame:
    """Sample id of each FASTQ file under ``root`` from its relative path."""
    files = fastq.sample_files(Tables(spark, folder).fastq_records, naming.sample_id_from_path(F.col("file"), root))
    return files.filter(F.col("sample_id").isNotNull())


def read_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Name and base count of every valid read."""
    return qc.read_lengths(read_fastq(spark, folder))


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reads per sample and length."""
    return qc.length_histogram(read_lengths(spark, folder))


def kmer_yield(spark: SparkSession, folder: str, min_k: int = 20, step: int = 1) -> DataFrame:
    """K-mers each read length yields for each k, per sample."""
    return qc.kmer_yield(length_histogram(spark, folder), min_k, step)


def kmer_totals(spark: SparkSession, folder: str, min_k: int = 20, step: int = 1) -> DataFrame:
    """Total k-mers per sample and k."""
    return qc.kmer_totals_from_histogram(length_histogram(spark, folder), min_k, step)


def kmer_gradient(spark: SparkSession, folder: str, min_k: int = 20, step: int = 1) -> DataFrame:
    """Slope of the k-mer yield curve per sample."""
    return qc.kmer_gradient(kmer_totals(spark, folder, min_k, step))


def kmer_matrix_wide(spark: SparkSession, folder: str, min_k: int = 20, step: int = 1) -> DataFrame:
    """Wide per-sample k-mer matrix: length, count, k_<k> columns."""
    return qc.kmer_matrix_wide(length_histogram(spark, folder).cache(), min_k, step)


def kmer_spectrum(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """How many k-mers of each sample's reads occur once, twice and so on."""
    return spectrum.kmer_spectrum(read_fastq(spark, folder), k)


# ---------------------------------------------------------------- stored abundance tables and merging

def read_abundance(spark: SparkSession, folder: str) -> DataFrame:
    """Stored abundance rows with sample and rank from the path."""
    return reports.read_abundance(Tables(spark, folder).abundance_rows)


def floor_abundance(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Abundance fractions below ``min_abd`` set to 0."""
    return merge.floor_abundance(read_abundance(spark, folder), min_abd)


def standardize_abundance(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Abundance rows in classifier, clade, tax_id, abundance form."""
    return merge.standardize(read_abundance(spark, folder), min_abd)


def normalize_taxon_keys(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Standardized rows with comparable text keys."""
    return merge.normalize_taxon_keys(standardize_abundance(spark, folder, min_abd))


def sum_duplicate_taxa(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Abundance summed per sample, rank and key."""
    return merge.sum_duplicate_taxa(normalize_taxon_keys(spark, folder, min_abd))


def _abundance_samples(spark: SparkSession, folder: str) -> list[str]:
    return merge.sample_labels(read_abundance(spark, folder))


def merge_samples(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Species matrix in long form over every sample of the stored tables."""
    return merge.merge_samples(sum_duplicate_taxa(spark, folder, min_abd), "species", _abundance_samples(spark, folder))


def merge_by_rank(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """One long matrix per rank over every sample of the stored tables."""
    return merge.merge_by_rank(sum_duplicate_taxa(spark, folder, min_abd), _abundance_samples(spark, folder))


def standardize_and_merge(spark: SparkSession, folder: str, min_abd: float = 0.001, out_dir: str | None = None) -> DataFrame:
    """Stored abundance tables to merged matrices per rank (standardize, normalize, sum, merge).

    Writes a standardized table per sample and rank and one wide matrix per rank.
    """
    out = out_dir or scratch_dir(spark, "merged")
    summed = sum_duplicate_taxa(spark, folder, min_abd).cache()
    merged = merge.merge_by_rank(summed, _abundance_samples(spark, folder))
    stage.write_stage(summed, out, "standardized")
    stage.write_stage(merged, out, "merged")
    return merged


def order_merged_rows(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Row order of each rank's merged matrix by key text."""
    return merge.order_merged_rows(merge_by_rank(spark, folder, min_abd))


def sample_diversity(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Richness and Shannon diversity of every sample at each rank."""
    return compare.sample_diversity(merge_by_rank(spark, folder, min_abd))


def compare_samples(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Shared taxa and distances of every two samples at each rank."""
    return compare.compare_samples(merge_by_rank(spark, folder, min_abd))


def abundance_matrix_wide(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Wide merged matrix per rank: one column per sample, sorted."""
    labels = _abundance_samples(spark, folder)
    return merge.widen(merge_by_rank(spark, folder, min_abd), labels)


# ---------------------------------------------------------------- stored clade reports

def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored clade report rows with sample, depth and clean name."""
    return reports.read_report(Tables(spark, folder).clade_reports)


def classified_read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Classified reads per stored report and whether estimation proceeds."""
    return ranks.classified_read_counts(read_report(spark, folder))


def expand_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Samples with classified reads times the ranks to estimate."""
    counts = classified_read_counts(spark, folder).filter("proceed")
    return ranks.expand_ranks(counts, ranks.DEFAULT_RANKS)


# ---------------------------------------------------------------- batch status log

def latest_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest outcome per sample, stage and rank across appended runs."""
    return runs.latest_run_status(Tables(spark, folder).run_notes)


def resume_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose latest batch attempt calls for a rerun."""
    return runs.resume_batch(Tables(spark, folder).run_notes)


def notes_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Processed and failed totals of the stored status log."""
    return runs.notes_summary(Tables(spark, folder).run_notes)


# ---------------------------------------------------------------- taxonomy and library

def read_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Taxonomy nodes with their scientific names."""
    return Reference(spark, folder).taxonomy


def taxon_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Path, depth, preorder and rank code of every taxon."""
    return Reference(spark, folder).lineage


def read_accession_map(spark: SparkSession, folder: str) -> DataFrame:
    """Accession-to-taxon map, one row per accession version."""
    return Reference(spark, folder).accession_map


def read_fasta(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per genome sequence of accepted files."""
    return Reference(spark, folder).fasta


def build_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows of each build's genomes; builds with unknown genomes give none."""
    ref = Reference(spark, folder)
    return library.build_genomes(ref.builds, ref.catalog)


def rejected_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Builds that cannot be built, with unknown genomes and broken rules."""
    ref = Reference(spark, folder)
    return library.rejected_builds(ref.builds, ref.catalog)


def needed_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct genomes any build lists."""
    ref = Reference(spark, folder)
    return library.needed_genomes(ref.builds, ref.catalog)


def taxon_lca(spark: SparkSession, folder: str) -> DataFrame:
    """LCA of the catalog taxa of each build without unknown genomes."""
    ref = Reference(spark, folder)
    taxa = library.build_genomes(ref.builds, ref.catalog).select("build", "tax_id")
    return lineage_ops.lca(taxa, ["build"], ref.lineage)


def tag_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog genomes' sequences with tagged headers."""
    return Reference(spark, folder).tagged


def library_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files, sequences and bases per tagged genome."""
    return library.library_counts(Reference(spark, folder).tagged)


def resolve_sequence_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Taxon of each genome sequence from its tag or the accession map."""
    ref = Reference(spark, folder)
    res = library.resolve_sequence_taxa(ref.fasta, ref.accession_map, ref.t.tax_nodes)
    return res.select("file", "record_no", "seq_id", "tax_id", "source")


def unresolved_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Genome sequences whose taxon cannot be resolved."""
    ref = Reference(spark, folder)
    res = library.resolve_sequence_taxa(ref.fasta, ref.accession_map, ref.t.tax_nodes)
    return res.filter(F.col("source") == "none").select("genome", "file", "record_no", "seq_id", "map_taxid")


def add_to_library(spark: SparkSession, folder: str, existing_build: str = "core4_k30", requested_build: str = "panel_all_k30") -> DataFrame:
    """Existing library of one build extended with the genomes another build needs."""
    ref = Reference(spark, folder)
    genomes = library.build_genomes(ref.builds, ref.catalog)
    tagged = ref.tagged.select("genome", "file", "record_no", "tax_id")
    existing = tagged.join(genomes.filter(F.col("build") == existing_build).select("genome"), "genome", "left_semi")
    requested = genomes.filter(F.col("build") == requested_build).select("genome")
    return library.add_to_library(existing, tagged, requested)


def sequence_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Nucleotide lookup table per genome keyed by sequence id.

    Stores the table sorted by sequence id, each genome's totals, and the genomes that failed
    because an id names two of their sequences.
    """
    ref, out = Reference(spark, folder), out_dir or scratch_dir(spark, "catalog")
    table, failed = library.sequence_catalog(ref.fasta, ref.catalog)
    path = stage.write_stage(table, out, "catalog")
    stored = spark.read.schema(table.schema).parquet(path).select(table.columns)
    stage.write_stage(library.catalog_totals(stored), out, "catalog_totals")
    stage.write_stage(failed, out, "failed_genomes")
    return stored


def fetch_sequences(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Sequences whose id the accession map names, fetched from the stored sequence database.

    Also stores the ids that the database lacks.
    """
    ref, out = Reference(spark, folder), out_dir or scratch_dir(spark, "sequences")
    table, _ = library.sequence_catalog(ref.fasta, ref.catalog)
    stage.write_sequence_store(table.join(ref.fasta.select("genome", "seq_id", "sequence"), ["genome", "seq_id"]), f"{out}/store")
    found, missing = stage_tables.fetch_sequences(spark, f"{out}/store", ref.t.accession_taxa.select(F.col("accession_version").alias("seq_id")))
    stage.write_stage(missing, out, "missing_ids")
    return found.select("genome", "seq_id", "length", "tax_id", "title", "sequence")


def spaced_minimizers(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical spaced minimizer of every k-mer of every genome sequence."""
    return kmers.spaced_minimizers(Reference(spark, folder).fasta, MinimizerParams())


def build_minimizer_index(spark: SparkSession, folder: str) -> DataFrame:
    """Minimizer index of every valid build."""
    return Reference(spark, folder).index()


# ---------------------------------------------------------------- classification

def _read_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reads for steps that drop the copies of a record themselves."""
    return fastq.read_fastq(Tables(spark, folder).fastq_records, copies=True)


def _read_hits(spark: SparkSession, folder: str, build: str):
    ref = Reference(spark, folder)
    params, _ = ref.params_of(build)
    return ref, classify.read_hits(_read_copies(spark, folder), ref.build_index(build), params, once=True)


def _taxon_hits(spark: SparkSession, folder: str, build: str, read_cols: list[str] = classify.READ_COLS):
    """What scoring needs of every valid read; cheaper to move than all its runs."""
    ref = Reference(spark, folder)
    params, _ = ref.params_of(build)
    return ref, classify.taxon_hits(_read_copies(spark, folder), ref.build_index(build), params, read_cols)


def lookup_minimizers(spark: SparkSession, folder: str, build: str = "panel_all_k30") -> DataFrame:
    """Index taxon of every k-mer of every valid read."""
    _, hits = _read_hits(spark, folder, build)
    return classify.lookup_minimizers(hits)


def classify_reads(spark: SparkSession, folder: str, build: str = "panel_all_k30", min_hit_groups: int = 2) -> DataFrame:
    """Best-scoring taxon of every valid read, or unclassified."""
    ref, hits = _taxon_hits(spark, folder, build)
    return classify.classify(hits, ref.lineage, min_hit_groups)


def read_confidence(spark: SparkSession, folder: str, build: str = "panel_all_k30", threshold: float = 0.5, min_hit_groups: int = 2) -> DataFrame:
    """Support of every read's taxon by its k-mers, and the taxon left at a confidence threshold."""
    ref, hits = _taxon_hits(spark, folder, build, evidence.READ)
    return classify.read_confidence(hits, ref.lineage, threshold, min_hit_groups)


def taxon_evidence(spark: SparkSession, folder: str, build: str = "panel_all_k30", min_hit_groups: int = 2) -> DataFrame:
    """How much of each reported taxon's own part of the index the reads of a sample hit."""
    ref = Reference(spark, folder)
    params, _ = ref.params_of(build)
    index = ref.build_index(build)
    return evidence.taxon_evidence(classify.read_hits(_read_copies(spark, folder), index, params, once=True), index, ref.lineage, min_hit_groups)


def classify_reads_paired(spark: SparkSession, folder: str, build: str = "panel_all_k30", min_hit_groups: int = 2, out_dir: str | None = None) -> DataFrame:
    """Best-scoring taxon of every pair of mates, from the k-mers of both; stores the records set aside, with reasons."""
    ref, out = Reference(spark, folder), out_dir or scratch_dir(spark, "paired")
    params, _ = ref.params_of(build)
    records = ref.t.paired_fastq_records
    pairs.check_sample_ids(records)
    joined = cut_lineage(pairs.join_mates(records))
    stage.write_stage(pairs.set_aside(joined), out, "set_aside")
    hits = classify.read_hits(pairs.pair_reads(joined), ref.build_index(build), params, pairs.PAIR_COLS)
    scored = classify.score_reads(hits, ref.lineage, min_hit_groups, pairs.PAIR_COLS)
    return scored.select("sample_id", "file", "record_no", "read_id", F.when(F.col("tax_id") > 0, "C").otherwise("U").alias("status"), "tax_id", "length1", "length2")


def prepare_paired_samples(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Paired samples as single reads: overlapping mates joined to whole fragments, PCR copies dropped.

    Writes one FASTQ file per sample, and the records set aside, with reasons.
    """
    records, out = Tables(spark, folder).paired_fastq_records, out_dir or scratch_dir(spark, "fragments")
    pairs.check_sample_ids(records)
    joined = cut_lineage(fragments.join_overlaps(pairs.join_mates(records)))
    stage.write_stage(pairs.set_aside(joined), out, "set_aside")
    found = cut_lineage(fragments.distinct_fragments(joined))
    stage.write_fastq(found.withColumn("header", F.col("read_id")), f"{out}/reads", ["sample_id"])
    return found


def compare_builds(spark: SparkSession, folder: str, baseline: str = "panel_all_k30", min_hit_groups: int = 2) -> DataFrame:
    """How every valid build changes the assignments of each sample's reads from the baseline build's."""
    ref, reads = Reference(spark, folder), read_fastq(spark, folder)
    rows = ref.membership().select("build", "k", "l", "s").distinct().collect()
    params = {r["build"]: MinimizerParams(r["k"], r["l"], r["s"]) for r in rows}
    classified = compare.classify_by_builds(reads, cut_lineage(ref.index()), params, ref.lineage, min_hit_groups)
    return compare.compare_builds(reads, classified, baseline, list(params), ref.lineage)


def extract_reads_by_genus(spark: SparkSession, folder: str, build: str = "panel_all_k30", out_dir: str | None = None) -> DataFrame:
    """The classified reads of every sample with their genus; writes one FASTQ file per sample and genus."""
    ref, classified = _classified(spark, folder, build)
    genus = ranks.taxa_at(ref.lineage, "genus").withColumnRenamed("at_rank", "genus_tax_id")
    texts = read_fastq(spark, folder).select("file", "record_no", "header", "sequence", "quality")
    found = classified.filter("status = 'C'").select("sample_id", "file", "record_no", "tax_id").join(genus, "tax_id").join(texts, ["file", "record_no"])
    found = cut_lineage(found.select("sample_id", "genus_tax_id", "file", "record_no", "tax_id", "header", "sequence", "quality"))
    stage.write_fastq(found, f"{out_dir or scratch_dir(spark, 'genera')}/reads", ["sample_id", "genus_tax_id"])
    return found


def hit_runs(spark: SparkSession, folder: str, build: str = "panel_all_k30") -> DataFrame:
    """Run-length text of each read's k-mer hits."""
    _, hits = _taxon_hits(spark, folder, build, evidence.READ)
    return classify.hit_runs(hits)


def read_table_text(spark: SparkSession, folder: str, build: str = "panel_all_k30", min_hit_groups: int = 2) -> DataFrame:
    """Per-read classifier output lines."""
    ref, hits = _taxon_hits(spark, folder, build)
    return classify.read_table_text(classify.classify(hits, ref.lineage, min_hit_groups, texts=True))


# ---------------------------------------------------------------- similarity search

def align_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Where in the reference genomes each read lies, and with how many mismatches."""
    return align.align_reads(_read_copies(spark, folder), read_fasta(spark, folder))


def verify_classification(spark: SparkSession, folder: str, build: str = "panel_all_k30", min_hit_groups: int = 2) -> DataFrame:
    """Each read's taxon by k-mers against the taxon of the build's sequences where it really lies."""
    ref, classified = _classified(spark, folder, build, min_hit_groups)
    members = ref.membership().filter(F.col("build") == build).select("genome")
    aligned = evidence.aligned_taxa(_read_copies(spark, folder), ref.library.join(members, "genome", "left_semi"), ref.lineage)
    return evidence.verify_classification(classified, aligned, ref.lineage)


def damage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Damage curve of each sample: C read as T near read starts, G read as A near read ends."""
    aligned = align.align_reads(_read_copies(spark, folder), read_fasta(spark, folder), keep=["bases", "target_bases"])
    return ancient.damage_profile(cut_lineage(aligned))


def authenticate_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence per sample and genome that the organism is present and old: reads, coverage, damage."""
    fasta = read_fasta(spark, folder)
    return ancient.authenticate_genomes(align.align_reads(_read_copies(spark, folder), fasta, keep=["bases", "target_bases"]), fasta)


# ---------------------------------------------------------------- clade reports

def _classified(spark: SparkSession, folder: str, build: str = "panel_all_k30", min_hit_groups: int = 2):
    ref, hits = _taxon_hits(spark, folder, build)
    return ref, classify.classify(hits, ref.lineage, min_hit_groups)


def _report(spark: SparkSession, folder: str, build: str):
    """Clade report of a build; read names aren't asked for, so they aren't moved either."""
    ref, hits = _taxon_hits(spark, folder, build, evidence.READ)
    return ref, report.clade_report(classify.score_reads(hits, ref.lineage, read_cols=evidence.READ), ref.lineage)


def clade_report(spark: SparkSession, folder: str, build: str = "panel_all_k30") -> DataFrame:
    """Direct and clade read counts and percentage per taxon and sample."""
    return _report(spark, folder, build)[1]


def order_report(spark: SparkSession, folder: str, build: str = "panel_all_k30") -> DataFrame:
    """Line order of each sample's clade report."""
    ref, rep = _report(spark, folder, build)
    return report.order_report(rep.cache(), ref.lineage)


def write_classification(spark: SparkSession, folder: str, build: str = "panel_all_k30", out_dir: str | None = None) -> DataFrame:
    """Per-sample clade report text lines in the classifier's indented layout.

    Writes them, and each read's output line, as text files per sample.
    """
    out = out_dir or scratch_dir(spark, "classification")
    ref, hits = _taxon_hits(spark, folder, build)
    classified = classify.classify(hits, ref.lineage, texts=True).cache()
    rep = report.clade_report(classified, ref.lineage).cache()
    text = report.report_text(rep, report.order_report(rep, ref.lineage), ref.lineage)
    stage.write_stage(text, out, "report")
    stage.write_stage(classify.read_table_text(classified), out, "reads")
    return text


# ---------------------------------------------------------------- read model and abundance

def read_distribution_model(spark: SparkSession, folder: str) -> DataFrame:
    """Where read-length windows of each genome taxon get classified, per valid build."""
    return Reference(spark, folder).model()


def _estimate(ref: Reference, rep: DataFrame, build: str, ranks_: tuple[str, ...], threshold: int) -> DataFrame:
    model = ref.model([build]).drop("build", "read_length")
    return abundance.estimate_abundance(rep, model, ref.lineage, ranks_, threshold)


def estimate_abundance(spark: SparkSession, folder: str, build: str = "panel_all_k30", threshold: int = 10,
                       ranks_: tuple[str, ...] = ranks.DEFAULT_RANKS) -> DataFrame:
    """Abundance per sample, rank and kept taxon from classified reads."""
    ref, rep = _report(spark, folder, build)
    rep = rep.cache()
    counts = ranks.classified_read_counts(rep.withColumn("line_no", F.lit(0)))
    rep = rep.join(counts.filter("proceed").select("sample_id"), "sample_id", "left_semi")
    return _estimate(ref, rep, build, ranks_, threshold)


def reestimate_from_reports(spark: SparkSession, folder: str, build: str = "panel_all_k30", threshold: int = 10,
                            ranks_: tuple[str, ...] = ranks.DEFAULT_RANKS, out_dir: str | None = None) -> DataFrame:
    """Abundance re-estimated from stored clade reports with a build's read model.

    Writes one abundance table per sample and rank, and the status of each: SKIP if nothing is kept.
    """
    out = out_dir or scratch_dir(spark, "reestimate")
    ref = Reference(spark, folder)
    rep = read_report(spark, folder)
    counts = ranks.classified_read_counts(rep)
    rep = rep.join(counts.filter("proceed").select("sample_id"), "sample_id", "left_semi")
    est = _estimate(ref, rep, build, ranks_, threshold).cache()
    stage.write_stage(est, out, "abundance")
    stage.write_stage(profile.estimation_status(counts, est, ranks_), out, "status")
    return est


# ---------------------------------------------------------------- end-to-end runs

def profile_samples(spark: SparkSession, folder: str, build: str = "panel_all_k30", continue_on_error: bool = True,
                    out_dir: str | None = None) -> DataFrame:
    """Raw reads to one long taxon-by-sample matrix per rank; every stage is written as files."""
    run = profile.profile_samples(spark, folder, build, continue_on_error=continue_on_error)
    profile.publish(run, out_dir or scratch_dir(spark, "profile"))
    return run["merged"]


def batch_classify_estimate(spark: SparkSession, folder: str, root: str = "/seq/raw", build: str = "panel_all_k30",
                            continue_on_error: bool = True, out_dir: str | None = None) -> DataFrame:
    """Batch run over the FASTQ files under ``root``: phylum and species abundance.

    Writes per-read lines, reports and abundance tables, and appends the outcomes to the run log.
    """
    run = profile.batch_run(spark, folder, root, build, continue_on_error=continue_on_error)
    profile.publish(run, out_dir or scratch_dir(spark, "batch"))
    return run["abundance"]


def run_status(spark: SparkSession, folder: str, root: str = "/seq/raw", build: str = "panel_all_k30") -> DataFrame:
    """Outcome of every sample, stage and rank of the batch run."""
    return profile.batch_run(spark, folder, root, build, continue_on_error=True)["status"]


def run_summary(spark: SparkSession, folder: str, root: str = "/seq/raw", build: str = "panel_all_k30") -> DataFrame:
    """Processed and failed totals and exit code of the batch run."""
    return profile.batch_run(spark, folder, root, build, continue_on_error=True)["summary"]


def read_qc(spark: SparkSession, folder: str, min_k: int = 20, step: int = 1, out_dir: str | None = None) -> DataFrame:
    """Raw FASTQ records to each sample's k-mer yield curve and slope.

    Writes read lengths, k-mer matrix and curve per sample, and the records set apart.
    """
    from .plans import qc as qc_plan

    return qc_plan.read_qc(spark, folder, min_k, step, out_dir or scratch_dir(spark, "qc"))["curve"]


# ---------------------------------------------------------------- published stages and read-back

def write_fasta(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Tagged FASTA text of each genome, line by line; written as one text file per genome."""
    ref = Reference(spark, folder)
    lines = stage.write_fasta_lines(ref.tagged, ref.t.genome_records)
    stage.write_stage(lines, out_dir or scratch_dir(spark, "fasta"), "fasta")
    return lines


def read_length_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read-length files written per sample, read back as rows."""
    lengths = read_lengths(spark, folder)
    path = scratch_dir(spark, "lengths")
    stage.write_lengths(lengths, path)
    return stage_tables.read_length_table(spark, path)


def read_kmer_matrix(spark: SparkSession, folder: str, min_k: int = 20, step: int = 1) -> DataFrame:
    """Wide per-sample k-mer CSVs written and read back into long form."""
    path = scratch_dir(spark, "kmer-matrix")
    stage.write_kmer_matrix(length_histogram(spark, folder), path, min_k, step)
    return stage_tables.read_kmer_matrix(spark, path)


def read_standardized(spark: SparkSession, folder: str, min_abd: float = 0.001) -> DataFrame:
    """Per-sample standardized CSVs written and read back, sample from the last header field."""
    path = scratch_dir(spark, "standardized")
    stage.write_standardized(sum_duplicate_taxa(spark, folder, min_abd), path)
    return stage_tables.read_standardized(spark, path)


def write_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stage tables (lengths, k-mer matrix, curve, abundance, standardized,
    merged, run notes) and list what each stage folder holds."""
    out = scratch_dir(spark, "stages")
    hist = length_histogram(spark, folder).cache()
    tables = {
        "lengths": read_lengths(spark, folder),
        "kmer_matrix": hist,
        "curve": qc.kmer_gradient(qc.kmer_totals_from_histogram(hist)),
        "abundance": read_abundance(spark, folder),
        "standardized": sum_duplicate_taxa(spark, folder),
        "merged": merge_by_rank(spark, folder),
        "notes": Tables(spark, folder).run_notes,
    }
    written = [(name, stage.write_stage(df, out, name)) for name, df in tables.items()]
    listed = None
    for name, path in written:
        files = spark.read.option("recursiveFileLookup", True).text(path).select(
            F.lit(name).alias("stage"), F.lit(path).alias("path"), F.col("_metadata.file_path").alias("file"))
        counted = files.groupBy("stage", "path").agg(F.count_distinct("file").cast("bigint").alias("files"),
                                                     F.count(F.lit(1)).cast("bigint").alias("lines"))
        listed = counted if listed is None else listed.unionByName(counted)
    return listed


# ---------------------------------------------------------------- stored reference databases

def build_reference_db(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and store every valid reference database; one status row per build."""
    from .plans import reference_db

    out = out_dir or scratch_dir(spark, "reference-db")
    return reference_db.build_reference_db(spark, folder, out).drop("action")


def save_load_reference_db(spark: SparkSession, folder: str, build: str = "panel_all_k30", read_length: int = 50) -> DataFrame:
    """Store one build and load it back for a read length: sizes of what was loaded."""
    from .plans import reference_db

    out = scratch_dir(spark, "reference-db")
    reference_db.build_reference_db(spark, folder, out, [build]).collect()
    db = reference_db.load_reference_db(spark, out, build, read_length)
    p = db["params"].select("build", "k", "l", "s", "r", F.size("genomes").cast("bigint").alias("genomes"))
    return p.join(db["index"].groupBy("build").agg(F.count(F.lit(1)).cast("bigint").alias("minimizers")), "build").join(
        db["model"].groupBy("build").agg(F.count(F.lit(1)).cast("bigint").alias("model_rows")), "build")


def resume_reference_build(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted database build: a first run stored only some builds; the
    restart redoes only the builds it lacks and reports what it did for each."""
    from .plans import reference_db

    out = scratch_dir(spark, "reference-db")
    names = sorted(r["build"] for r in Tables(spark, folder).db_builds.select("build").collect())
    reference_db.build_reference_db(spark, folder, out, names[: max(1, len(names) // 2)]).collect()
    return reference_db.build_reference_db(spark, folder, out).select("build", "status", "action")
