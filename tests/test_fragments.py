"""Mates joined to fragments, against a plain restatement."""

from __future__ import annotations

import gzip
import random
from collections import defaultdict

import pandas as pd

from taxoprofile import jobs

from .small_world import turned


def joined(a, qa, b, qb):
    """Overlap, letters and qualities of the fragment; ``b`` is on the strand of ``a``.  None without overlap."""
    best = (0, 0)
    for n in range(1, min(len(a), len(b)) + 1):
        known = [(x, y) for x, y in zip(a[-n:], b[:n]) if x in "ACGT" and y in "ACGT"]
        same = sum(x == y for x, y in known)
        if same >= 11 and (len(known) - same) * 10 <= same:
            best = max(best, (same, n))
    n = best[1]
    if not n:
        return None
    chosen = []
    for x, qx, y, qy in zip(a[-n:], qa[-n:], b[:n], qb[:n]):
        second = qy > qx if (x in "ACGT") == (y in "ACGT") else y in "ACGT"
        chosen.append((y, qy) if second else (x, qx))
    return n, a[:-n] + "".join(c[0] for c in chosen) + b[n:], qa[:-n] + "".join(c[1] for c in chosen) + qb[n:]


def test_mates_become_fragments_without_copies(spark, tmp_path):
    # All reads are made up: random fragments, read from both ends with errors.
    rng, rows, groups, apart = random.Random(4), [], defaultdict(list), set()
    source = ["".join(rng.choices("ACGT", k=n)) for n in (12, 20, 40, 60, 75, 90, 120, 139, 145, 300, 900)] + ["AC" * 40, "A" * 100]
    for i in range(260):
        whole, length = source[i % len(source)], 700 if i % 50 == 9 else 75
        errors = rng.choice([0, 0, 0, 1, 3, 9])
        mates = []
        for strand in (whole, turned(whole)):
            read = list(strand[:length])
            for _ in range(errors):
                read[rng.randrange(len(read))] = rng.choice("ACGTN")
            mates.append(("".join(read), "".join(rng.choices("#5I", k=len(read)))))
        sample = f"P{i % 2}"
        for side, (read, quality) in enumerate(mates, 1):
            rows.append({"file": f"/raw/core_{sample}_R{side}.fq.gz", "record_no": i, "header": f"@f{i}/{side}", "sequence": read.lower() if i % 7 == 0 else read, "quality": quality})
        (a, qa), (b, qb) = mates
        found = joined(a, qa, turned(b), qb[::-1])
        if found:
            groups[sample, found[1]].append((i, found))
        else:
            apart |= {(i, "no overlap")}
    rows.append({"file": "/raw/core_P0_R1.fq.gz", "record_no": 999, "header": "@alone", "sequence": "ACGT", "quality": None})
    pd.DataFrame(rows).to_parquet(tmp_path / "paired_fastq_records.parquet", index=False)
    found = jobs.prepare_paired_samples(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    expected = {(sample, copies[0][0]): (seq, copies[0][1][2], len(seq), copies[0][1][0], len(copies)) for (sample, seq), copies in groups.items()}
    assert {(r.sample_id, r.record_no): (r.sequence, r.quality, r.length, r.overlap, r.copies) for r in found} == expected
    assert {r.copies for r in found} > {1} and all(r.read_id == f"f{r.record_no}" for r in found)
    aside = {(r.record_no, r.reason) for r in spark.read.parquet(str(tmp_path / "out/set_aside")).collect()}
    assert aside == apart | {(999, "no mate")}
    for sample in ("P0", "P1"):
        (file,) = (tmp_path / f"out/reads/sample_id={sample}").glob("*.gz")
        assert len(gzip.open(file, "rt").read().splitlines()) == 4 * sum(r.sample_id == sample for r in found)
