"""A small made-up folder of raw tables, and plain restatements of what jobs should find in it.

Bases, taxa, names and reads are random or invented for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pandas as pd

BUILD = "panel_all_k30"
TREE = {1: (1, "no rank"), 10: (1, "family"), 20: (10, "genus"), 21: (20, "species"), 22: (20, "species"), 30: (10, "genus"), 31: (30, "species")}
K, L, SPACES = 30, 21, 5
_TURN = str.maketrans("ACGT", "TGCA")
_MASK = int("".join("11" if c == "1" else "00" for c in "1" * (L - 2 * SPACES) + "01" * SPACES), 2)


def turned(bases: str) -> str:
    """The reverse complement."""
    return bases.translate(_TURN)[::-1]


def path(taxon: int) -> list[int]:
    return [1] if taxon == 1 else [*path(TREE[taxon][0]), taxon]


def lca(taxa) -> int:
    return [a for a in path(next(iter(taxa))) if all(a in path(t) for t in taxa)][-1]


def tables() -> dict[str, pd.DataFrame]:
    rng = random.Random(11)
    bases = lambda n: "".join(rng.choices("ACGT", k=n))
    a, c = bases(700), bases(500)
    b = a[:300] + bases(300) + turned(a[400:480])
    genomes = {("g1", 1): a, ("g1", 2): bases(60) + "N" * 5 + bases(90) + "A" * 60, ("g2", 1): b[:200].lower() + b[200:], ("g3", 1): c}
    taxa = {"g1": 21, "g2": 22, "g3": 31}
    reads = []
    for i in range(160):
        source = rng.choice(list(genomes.values())).upper()
        start, n = rng.randrange(len(source) - 40), rng.choice([18, 24, 35, 50, 75])
        read = list(source[start:start + n])
        for _ in range(rng.choice([0, 0, 0, 1, 2, 9])):
            read[rng.randrange(len(read))] = rng.choice("ACGTN")
        read = "".join(read)
        reads.append(turned(read) if i % 2 else read)
    reads += [reads[0], reads[0], turned(reads[0]), "A" * 50, bases(50), "acgtn"]
    record = lambda file, no, name, seq: {"file": file, "record_no": no, "header": f"@{name} x", "sequence": seq, "quality": None if seq is None else "I" * len(seq)}
    single = [record(f"/seq/raw/run 1/sediment_T{i % 2}.fq.gz", i, f"r{i}", r) for i, r in enumerate(reads)]
    single += [single[5], record("/seq/raw/run 1/sediment_T0.fq.gz", 999, "bad", None)]
    mate = lambda i, side, name=None: record(f"/seq/raw/core_P1_R{side}.fq.gz", i, f"{name or f'p{i}'}/{side}", reads[i] if side == 1 else turned(reads[(i * 7) % 150]))
    paired = [mate(i, side) for i in range(80) for side in (1, 2)] + [mate(80, 1), mate(81, 2), mate(82, 1), mate(82, 2, "other")]
    fasta = [{"file": f"library/{g}/{g}.fna", "record_no": n, "header": f">{g}.{n} made up", "sequence": "\n".join(s[i:i + 60] for i in range(0, len(s), 60))} for (g, n), s in genomes.items()]
    builds = [(BUILD, ["g1", "g2", "g3"]), ("one", ["g1"]), ("broken", ["g1", "unknown"])]
    return {
        "fastq_records": pd.DataFrame(single), "paired_fastq_records": pd.DataFrame(paired), "genome_records": pd.DataFrame(fasta),
        "tax_nodes": pd.DataFrame([(t, p, r, 0) for t, (p, r) in TREE.items()], columns=["tax_id", "parent_id", "rank", "division_id"]),
        "tax_names": pd.DataFrame([(t, f"taxon {t} ", "", "scientific name") for t in TREE], columns=["tax_id", "name_txt", "unique_name", "name_class"]),
        "genome_catalog": pd.DataFrame([(g, f"GCF_{g}", None, t, "made up") for g, t in taxa.items()], columns=["genome", "accession", "label", "tax_id", "method"]).astype({"label": "string"}),
        "accession_taxa": pd.DataFrame([("g1", "g1.1", 21, None), ("g1", "g1.1", 21, None), ("g3", "g3.1", 31, "7"), ("zz", "zz.9", 31, None)], columns=["accession", "accession_version", "taxid", "gi"]).astype({"gi": "string"}),
        "db_builds": pd.DataFrame([(b, g, None, None, None, None) for b, g in builds], columns=["build", "includes", "kmer_len", "minimizer_len", "minimizer_spaces", "read_length"]).astype({c: "Int64" for c in ("kmer_len", "minimizer_len", "minimizer_spaces", "read_length")}),
    }


def reads_of(world) -> dict[tuple[str, int], str]:
    rows = world["fastq_records"]
    return {(r.file, r.record_no): r.sequence.upper() for r in rows.itertuples() if r.sequence}


def targets_of(world) -> dict[tuple[str, int], str]:
    return {(r.file, r.record_no): r.sequence.replace("\n", "").upper() for r in world["genome_records"].itertuples()}


def minimizers(seq: str) -> list[int | None]:
    """Minimizer of every k-mer, null if it holds other letters."""
    code = lambda s: int("".join(f"{'ACGT'.index(c):02b}" for c in s), 2)
    found = []
    for i in range(len(seq) - K + 1):
        kmer = seq[i:i + K]
        found.append(min(min(code(m), code(turned(m))) & _MASK for m in (kmer[j:j + L] for j in range(K - L + 1))) if set(kmer) <= set("ACGT") else None)
    return found


def index_of(world, genomes) -> dict[int, int]:
    taxa = dict(zip(world["genome_catalog"]["genome"], world["genome_catalog"]["tax_id"]))
    holders = defaultdict(set)
    for (file, _), seq in targets_of(world).items():
        genome = file.split("/")[1]
        if genome in genomes:
            for m in minimizers(seq):
                holders[m].add(taxa[genome])
    return {m: lca(t) for m, t in holders.items() if m is not None}


def hits_of(seq: str, index: dict[int, int]) -> list[int | None]:
    """Index taxon of every k-mer: 0 if it has none, null if ambiguous."""
    return [None if m is None else index.get(m, 0) for m in minimizers(seq)]


def classified(seqs: list[str], index: dict[int, int]) -> int:
    """Taxon of the reads taken together, 0 for none."""
    hits, groups = Counter(), 0
    for seq in seqs:
        last = None
        for m in minimizers(seq):
            if m is not None:
                taxon = index.get(m, 0)
                hits[taxon] += taxon > 0
                groups += taxon > 0 and m != last
                last = m
    hits = {t: n for t, n in hits.items() if t and n}
    if not hits or groups < 2:
        return 0
    score = {t: sum(hits.get(a, 0) for a in path(t)) for t in hits}
    return lca([t for t in hits if score[t] == max(score.values())])


def placements(seq: str, targets) -> list[tuple]:
    """(mismatches, target file, record, start, strand) of every placement that counts."""
    found = []
    for strand, read in (("+", seq), ("-", turned(seq))):
        for (file, no), target in targets.items():
            for start in range(len(target) - len(read) + 1):
                match = "".join("1" if x == y and x in "ACGT" else "0" for x, y in zip(read, target[start:]))
                if match.count("0") * 10 <= len(read) and "1" * 20 in match:
                    found.append((match.count("0"), file, no, start, strand))
    return sorted(found)
