"""Classify every fixed-length window of a sequence from its per-k-mer index taxa.

For a chunk of windows the kernel counts, with cumulative sums, how many k-mers of each
window hit each taxon, scores every hit taxon by the hits on its path (a matrix product
with the ancestor matrix) and resolves ties to the deepest common ancestor.  It works on
the taxa that occur in the chunk only, so its cost is windows × distinct taxa.
"""

from __future__ import annotations

import numpy as np


def classify_windows(
    starts: np.ndarray,
    counts: np.ndarray,
    taxa: np.ndarray,
    paths: list[list[int]],
    first_window: int,
    n_windows: int,
    kmers_per_window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Winning taxon of windows ``first_window … first_window + n_windows - 1``.

    Runs ``(starts, counts, taxa)`` give the index taxon of consecutive k-mer positions
    (taxon <= 0 means ambiguous or absent); ``paths[i]`` is the root path of ``taxa[i]``.
    Returns ``(taxon, windows)`` counts per winning taxon, 0 for unclassified windows.
    """
    if n_windows <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    m = kmers_per_window
    lo = first_window
    span = n_windows + m - 1
    token = np.zeros(span, dtype=np.int64)
    path_of: dict[int, list[int]] = {}
    for a, c, t, p in zip(starts, counts, taxa, paths):
        if t is None or t <= 0:
            continue
        b0, b1 = max(a - lo, 0), min(a + c - lo, span)
        if b1 > b0:
            token[b0:b1] = t
            path_of[int(t)] = p
    hit_taxa = np.array(sorted(path_of), dtype=np.int64)
    if hit_taxa.size == 0:
        return np.array([0], dtype=np.int64), np.array([n_windows], dtype=np.int64)
    col = np.searchsorted(hit_taxa, token)
    col = np.where(token > 0, col, hit_taxa.size)
    onehot = np.zeros((span + 1, hit_taxa.size + 1), dtype=np.int32)
    onehot[np.arange(1, span + 1), col] = 1
    cum = np.cumsum(onehot, axis=0)[:, : hit_taxa.size]
    hits = cum[m: m + n_windows] - cum[0:n_windows]
    # ancestor[i, j] = 1 when hit taxon i lies on the path of hit taxon j
    universe = sorted({a for t in hit_taxa for a in path_of[int(t)]})
    pos = {a: i for i, a in enumerate(universe)}
    on_path = np.zeros((len(universe), hit_taxa.size), dtype=np.int32)
    for j, t in enumerate(hit_taxa):
        for a in path_of[int(t)]:
            on_path[pos[a], j] = 1
    ancestor = on_path[[pos[int(t)] for t in hit_taxa], :]
    score = hits @ ancestor
    score = np.where(hits > 0, score, -1)
    best = score.max(axis=1)
    tied = (score == best[:, None]) & (hits > 0)
    n_tied = tied.sum(axis=1)
    winner = np.zeros(n_windows, dtype=np.int64)
    single = n_tied == 1
    winner[single] = hit_taxa[np.argmax(tied[single], axis=1)]
    multi = np.flatnonzero(n_tied > 1)
    if multi.size:
        depth_of = {}
        for t in hit_taxa:
            p = path_of[int(t)]
            for d, a in enumerate(p):
                depth_of[a] = d
        depth = np.array([depth_of[a] for a in universe], dtype=np.int64)
        shared = tied[multi].astype(np.int32) @ on_path.T
        common = shared == n_tied[multi][:, None]
        deepest = np.argmax(np.where(common, depth[None, :] + 1, 0), axis=1)
        winner[multi] = np.array(universe, dtype=np.int64)[deepest]
    taxa_out, n_out = np.unique(winner, return_counts=True)
    return taxa_out, n_out.astype(np.int64)
