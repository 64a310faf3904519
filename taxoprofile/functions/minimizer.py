"""Canonical spaced minimizers of every k-mer, computed per Arrow batch with NumPy.

Bases are encoded A=0, C=1, G=2, T=3 (upper-cased first, first base most significant).
An l-mer's value is ``min(code, reverse-complement code) & mask`` where the mask keeps
two bits per position by the pattern ``'1' * (l - 2s) + '01' * s``.  A k-mer's minimizer
is the value among its ``k - l + 1`` l-mers with the least ``value ^ toggle``.  A k-mer
holding any other character is ambiguous (null).

All sequences of a batch are laid end to end and processed with whole-array operations;
windows that straddle two sequences are computed and then discarded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LUT = np.full(256, 4, dtype=np.uint8)
for _i, _c in enumerate(b"ACGT"):
    _LUT[_c] = _i
    _LUT[_c + 32] = _i  # lower case


@dataclass(frozen=True)
class MinimizerParams:
    k: int = 30
    l: int = 21
    s: int = 5
    toggle: int = 0

    def check(self) -> None:
        if not (self.l <= self.k and self.l <= 31 and 4 * self.s <= self.l and self.l >= 1):
            raise ValueError(f"invalid minimizer parameters {self}: need l <= k, l <= 31 and s <= l/4")

    @property
    def mask(self) -> int:
        return spaced_mask(self.l, self.s)


def spaced_mask(l: int, s: int) -> int:
    """Bit mask keeping positions by the pattern '1' * (l - 2s) + '01' * s, two bits each."""
    pattern = "1" * (l - 2 * s) + "01" * s
    value = 0
    for ch in pattern:
        value = (value << 2) | (3 if ch == "1" else 0)
    return value


def _windows_min(values: np.ndarray, w: int) -> np.ndarray:
    if w == 1:
        return values.copy()
    return np.lib.stride_tricks.sliding_window_view(values, w).min(axis=1)


def kmer_minimizers(data: np.ndarray, p: MinimizerParams) -> tuple[np.ndarray, np.ndarray]:
    """Minimizer of the k-mer starting at every index of ``data`` (bytes of joined sequences).

    Returns ``(minimizer, ambiguous)`` of length ``len(data) - k + 1`` (empty if shorter).
    Entries for k-mers crossing a sequence boundary are meaningless and must be dropped
    by the caller.
    """
    n = data.shape[0]
    k, l = p.k, p.l
    if n < k:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=bool)
    codes = _LUT[data]
    bad = codes == 4
    c = (codes & 3).astype(np.uint64)
    m = n - l + 1
    fwd = np.zeros(m, dtype=np.uint64)
    rev = np.zeros(m, dtype=np.uint64)
    for j in range(l):
        part = c[j:j + m]
        fwd |= part << np.uint64(2 * (l - 1 - j))
        rev |= (np.uint64(3) - part) << np.uint64(2 * j)
    value = np.minimum(fwd, rev) & np.uint64(p.mask)
    key = value ^ np.uint64(p.toggle)
    best = _windows_min(key, k - l + 1) ^ np.uint64(p.toggle)
    nbad = np.concatenate(([0], np.cumsum(bad, dtype=np.int64)))
    ambiguous = (nbad[k:] - nbad[:-k]) > 0
    return best, ambiguous


@dataclass
class Segments:
    """Runs of consecutive k-mers of one row with equal minimizer (or all ambiguous)."""

    row: np.ndarray        # index of the input row
    start: np.ndarray      # first k-mer position of the run, 0-based within the row
    count: np.ndarray      # k-mers in the run (0 marks a row without k-mers)
    minimizer: np.ndarray  # int64 value, meaningless where ambiguous
    ambiguous: np.ndarray  # bool
    new_group: np.ndarray  # run starts a new minimizer among the row's unambiguous k-mers


def segments(offsets: np.ndarray, data: np.ndarray, p: MinimizerParams, keep_empty: bool = False) -> Segments:
    """Minimizer runs of every row of a string column given as Arrow ``offsets`` and ``data``.

    ``offsets`` has one more entry than rows.  With ``keep_empty`` a row yielding no
    k-mer still gets one run of count 0, so it survives later joins and aggregates.
    """
    rows = offsets.shape[0] - 1
    lengths = np.diff(offsets)
    per_row = np.maximum(lengths - p.k + 1, 0)
    total = int(per_row.sum())
    best, amb = kmer_minimizers(data, p)
    row_of = np.repeat(np.arange(rows, dtype=np.int64), per_row)
    first = np.concatenate(([0], np.cumsum(per_row)[:-1])) if rows else np.zeros(0, dtype=np.int64)
    local = np.arange(total, dtype=np.int64) - np.repeat(first, per_row)
    glob = offsets[:-1][row_of] + local
    mins = best[glob].astype(np.int64) if total else np.zeros(0, dtype=np.int64)
    ambs = amb[glob] if total else np.zeros(0, dtype=bool)
    mins = np.where(ambs, 0, mins)
    if total:
        change = np.ones(total, dtype=bool)
        change[1:] = (row_of[1:] != row_of[:-1]) | (mins[1:] != mins[:-1]) | (ambs[1:] != ambs[:-1])
        starts = np.flatnonzero(change)
        counts = np.diff(np.append(starts, total))
        seg_row = row_of[starts]
        seg_start = local[starts]
        seg_min = mins[starts]
        seg_amb = ambs[starts]
    else:
        seg_row = seg_start = seg_min = counts = np.zeros(0, dtype=np.int64)
        seg_amb = np.zeros(0, dtype=bool)
    # A run opens a new hit group when its minimizer differs from the previous
    # unambiguous run of the same row (ambiguous runs neither break nor open groups).
    new_group = np.zeros(seg_row.shape[0], dtype=bool)
    clear = np.flatnonzero(~seg_amb)
    if clear.size:
        r, v = seg_row[clear], seg_min[clear]
        fresh = np.ones(clear.size, dtype=bool)
        fresh[1:] = (r[1:] != r[:-1]) | (v[1:] != v[:-1])
        new_group[clear] = fresh
    out = Segments(seg_row, seg_start, counts.astype(np.int64), seg_min, seg_amb, new_group)
    if keep_empty:
        empty = np.flatnonzero(per_row == 0)
        if empty.size:
            z = np.zeros(empty.size, dtype=np.int64)
            out = Segments(
                np.concatenate((out.row, empty)), np.concatenate((out.start, z)), np.concatenate((out.count, z)),
                np.concatenate((out.minimizer, z)), np.concatenate((out.ambiguous, np.ones(empty.size, dtype=bool))),
                np.concatenate((out.new_group, np.zeros(empty.size, dtype=bool))),
            )
    return out
