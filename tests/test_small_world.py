"""Jobs over a small folder of made-up tables, each against a plain restatement."""

from __future__ import annotations

import gzip
import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from taxoprofile import jobs

from . import small_world as sw


@pytest.fixture(scope="module")
def world():
    return sw.tables()


@pytest.fixture(scope="module")
def folder(world, tmp_path_factory):
    path = tmp_path_factory.mktemp("world")
    for name, table in world.items():
        table.to_parquet(path / f"{name}.parquet", index=False)
    return str(path)


@pytest.fixture(scope="module")
def index(world):
    return sw.index_of(world, {"g1", "g2", "g3"})


@pytest.fixture(scope="module")
def aligned(world):
    targets = sw.targets_of(world)
    found = {key: sw.placements(seq, targets) for key, seq in sw.reads_of(world).items()}
    return {key: (p[0], sum(q[0] == p[0][0] for q in p)) for key, p in found.items() if p}


def test_index_maps_minimizers_to_common_ancestors(spark, world, folder, index):
    found = {(r.build, r.minimizer): r.tax_id for r in jobs.build_minimizer_index(spark, folder).collect()}
    assert found == {(sw.BUILD, m): t for m, t in index.items()} | {("one", m): t for m, t in sw.index_of(world, {"g1"}).items()}
    assert {r.build: r.lca_tax_id for r in jobs.taxon_lca(spark, folder).collect()} == {sw.BUILD: 10, "one": 21}


def test_reads_are_looked_up_and_classified(spark, world, folder, index):
    reads = sw.reads_of(world)
    hits = {key: sw.hits_of(seq, index) for key, seq in reads.items()}
    looked_up = {(r.file, r.record_no, r.position): r.tax_id for r in jobs.lookup_minimizers(spark, folder).collect()}
    assert looked_up == {(*key, i): t for key, found in hits.items() for i, t in enumerate(found)}
    text = {key: " ".join(f"{'A' if t is None else t}:{len(list(run))}" for t, run in groupby(found)) for key, found in hits.items()}
    assert {(r.file, r.record_no): r.hits for r in jobs.hit_runs(spark, folder).collect()} == text
    taxa = {key: sw.classified([seq], index) for key, seq in reads.items()}
    assert {(r.file, r.record_no): r.tax_id for r in jobs.classify_reads(spark, folder).collect()} == taxa and len(set(taxa.values())) > 4
    lines = {(r.file, r.record_no): r.line for r in jobs.read_table_text(spark, folder).collect()}
    assert lines == {key: "\t".join(["C" if t else "U", f"r{key[1]}", str(t), str(len(reads[key])), text[key]]) for key, t in taxa.items()}
    for r in jobs.read_confidence(spark, folder).collect():
        taxon, known = taxa[r.file, r.record_no], [t for t in hits[r.file, r.record_no] if t is not None]
        clade = lambda t: sum(h > 0 and t in sw.path(h) for h in known)
        firm = [t for t in sw.path(taxon) if clade(t) >= 0.5 * len(known)] if taxon else []
        assert (r.tax_id, r.kmers, r.confident_tax_id) == (taxon, len(known), firm[-1] if firm else 0)
        assert r.confidence == pytest.approx(clade(taxon) / len(known) if taxon else 0)
        assert r.lineage_share == pytest.approx(sum(t in sw.path(taxon) for t in known) / len(known) if taxon else 0)


def test_genus_files_hold_the_reads(spark, world, folder, index, tmp_path):
    found = jobs.extract_reads_by_genus(spark, folder, out_dir=str(tmp_path)).collect()
    genus = {21: 20, 22: 20, 20: 20, 31: 30, 30: 30}
    expected = {key: genus[t] for key, seq in sw.reads_of(world).items() if (t := sw.classified([seq], index)) in genus}
    assert {(r.file, r.record_no): r.genus_tax_id for r in found} == expected and len(found) == len(expected)
    written = Counter()
    for file in tmp_path.glob("reads/sample_id=*/genus_tax_id=*/*.gz"):
        lines = gzip.open(file, "rt").read().splitlines()
        written[file.parts[-3].split("=")[1], int(file.parts[-2].split("=")[1])] += len(lines) // 4
        assert all(line == "+" for line in lines[2::4]) and all(line.startswith("@r") for line in lines[::4])
    assert written == Counter((r.sample_id, r.genus_tax_id) for r in found)
    assert len(list(tmp_path.glob("reads/sample_id=*/genus_tax_id=*/*.gz"))) == len(written)


def test_pairs_are_scored_together(spark, world, folder, index, tmp_path):
    found = {r.record_no: r for r in jobs.classify_reads_paired(spark, folder, out_dir=str(tmp_path)).collect()}
    mates = defaultdict(dict)
    for r in world["paired_fastq_records"].itertuples():
        mates[r.record_no][r.file[-7]] = r.sequence.upper()
    assert {i: (r.tax_id, r.length1, r.length2) for i, r in found.items()} == {
        i: (sw.classified([m["1"], m["2"]], index), len(m["1"]), len(m["2"])) for i, m in mates.items() if i < 80}
    assert all((r.sample_id, r.read_id, r.file) == ("P1", f"p{i}", "/seq/raw/core_P1_R1.fq.gz") for i, r in found.items())
    aside = {(r.file[-7], r.record_no): r.reason for r in spark.read.parquet(str(tmp_path / "set_aside")).collect()}
    assert aside == {("1", 80): "no mate", ("2", 81): "no mate", ("1", 82): "other read's name", ("2", 82): "other read's name"}


def test_builds_are_compared_read_by_read(spark, world, folder, index):
    one, expected = sw.index_of(world, {"g1"}), Counter()
    for (file, _), seq in sw.reads_of(world).items():
        a, b = sw.classified([seq], index), sw.classified([seq], one)
        relation = ("neither" if not a and not b else "lost" if not b else "gained" if not a else "same" if a == b
                    else "deeper" if a in sw.path(b) else "shallower" if b in sw.path(a) else "conflict")
        expected["one", file[-8:-6], relation] += 1
    assert {(r.build, r.sample_id, r.relation): r.reads for r in jobs.compare_builds(spark, folder).collect()} == expected


def test_evidence_counts_what_each_clade_hits(spark, world, folder, index):
    reads, kmers, met = Counter(), Counter(), defaultdict(set)
    for (file, _), seq in sw.reads_of(world).items():
        sample = file[-8:-6]
        if taxon := sw.classified([seq], index):
            reads.update((sample, t) for t in sw.path(taxon))
        for m in sw.minimizers(seq):
            for t in sw.path(index[m]) if m in index else ():
                kmers[sample, t] += 1
                met[sample, t].add(m)
    size = Counter(t for taxon in index.values() for t in sw.path(taxon))
    found = {(r.sample_id, r.tax_id): tuple(r)[2:] for r in jobs.taxon_evidence(spark, folder).collect()}
    assert found == {key: (reads[key], kmers[key], len(m), size[key[1]], len(m) / size[key[1]]) for key, m in met.items()}


def test_classes_are_checked_by_where_reads_lie(spark, world, folder, index):
    targets, taxa = sw.targets_of(world), dict(zip(world["genome_catalog"]["genome"], world["genome_catalog"]["tax_id"]))
    expected = {}
    for key, seq in sw.reads_of(world).items():
        a, places = sw.classified([seq], index), sw.placements(seq, targets)
        b = sw.lca([taxa[p[1].split("/")[1]] for p in places if p[0] == places[0][0]]) if places else 0
        relation = ("kmer only" if not b else "aligned only" if not a else "same" if a == b
                    else "deeper" if a in sw.path(b) else "shallower" if b in sw.path(a) else "conflict")
        if a or b:
            expected[key] = (a, b, places[0][0] if places else None, relation)
    found = {(r.file, r.record_no): (r.kmer_tax_id, r.aligned_tax_id, r.mismatches, r.relation) for r in jobs.verify_classification(spark, folder).collect()}
    assert found == expected and len({r[3] for r in expected.values()}) > 2


def test_reads_lie_where_brute_force_finds_them(spark, folder, aligned):
    found = {(r.file, r.record_no): ((r.mismatches, r.target_file, r.target_record_no, r.start, r.strand), r.placements) for r in jobs.align_reads(spark, folder).collect()}
    assert found == aligned and {n for _, n in aligned.values()} > {1, 2}


def test_damage_and_coverage_follow_from_the_placements(spark, world, folder, aligned):
    reads, targets = sw.reads_of(world), sw.targets_of(world)
    damage, genomes = defaultdict(Counter), defaultdict(lambda: (Counter(), set(), set()))
    for key, ((_, file, no, start, strand), n) in aligned.items():
        if n > 1:
            continue
        read, sample = reads[key], key[0][-8:-6]
        target = targets[file, no][start:start + len(read)]
        target = target if strand == "+" else sw.turned(target)
        for p in range(min(len(read), 25)):
            damage[sample, p + 1].update(c=target[p] == "C", t=target[p] == "C" and read[p] == "T", g=target[-1 - p] == "G", a=target[-1 - p] == "G" and read[-1 - p] == "A")
        sums, spots, covered = genomes[sample, file.split("/")[1]]
        sums.update(reads=1, c=target[0] == "C", t=target[0] == "C" and read[0] == "T")
        spots.add((file, no, start, strand, len(read)))
        covered.update((file, no, at) for at in range(start, start + len(read)))
    found = {(r.sample_id, r.position): r for r in jobs.damage_profile(spark, folder).collect()}
    assert len(found) == 50 and all((r.c_sites, r.c_to_t, r.g_sites, r.g_to_a) == tuple(damage[key][x] for x in "ctga") for key, r in found.items())
    rows = {(r.sample_id, r.genome): r for r in jobs.authenticate_genomes(spark, folder).collect()}
    assert rows.keys() == genomes.keys()
    for key, (sums, spots, covered) in genomes.items():
        r, size = rows[key], sum(len(s) for (file, _), s in targets.items() if file.split("/")[1] == key[1])
        depth = sum(s[4] for s in spots) / size
        assert (r.reads, r.distinct_reads, r.covered_bases, r.genome_bases) == (sums["reads"], len(spots), len(covered), size)
        assert (r.mean_depth, r.expected_breadth) == pytest.approx((depth, 1 - math.exp(-depth))) and r.damage == (sums["t"] / sums["c"] if sums["c"] else None)


@pytest.mark.parametrize("runs", [1, 1_000_000])
def test_spectrum_counts_every_kmer(spark, world, folder, runs, monkeypatch):
    """With one run a part, each common minimizer is dealt to several tasks."""
    from taxoprofile.operators import spectrum

    monkeypatch.setattr(spectrum, "RUNS", runs)
    counts = Counter()
    for (file, _), seq in sw.reads_of(world).items():
        for kmer in (seq[i:i + 30] for i in range(len(seq) - 29)):
            if set(kmer) <= set("ACGT"):
                counts[file[-8:-6], min(kmer, sw.turned(kmer))] += 1
    expected = Counter((sample, n) for (sample, _), n in counts.items())
    assert {(r.sample_id, r.multiplicity): r.distinct_kmers for r in jobs.kmer_spectrum(spark, folder).collect()} == expected


def test_sequences_are_fetched_by_id(spark, world, folder, tmp_path):
    found = {r.seq_id: (r.genome, r.length, r.tax_id, r.sequence.upper()) for r in jobs.fetch_sequences(spark, folder, out_dir=str(tmp_path)).collect()}
    targets = sw.targets_of(world)
    assert found == {f"{g}.1": (g, len(s := targets[f"library/{g}/{g}.fna", 1]), t, s) for g, t in (("g1", 21), ("g3", 31))}
    assert [r.seq_id for r in spark.read.parquet(str(tmp_path / "missing_ids")).collect()] == ["zz.9"]
