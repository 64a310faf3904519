"""NumPy kernel that lays the ends of two mates over each other."""

from __future__ import annotations

import numpy as np

#: An overlap has at least so many equal bases, and so many of them for each that differs.
LEAST_EQUAL = 11
EQUAL_PER_DIFFERENT = 10

#: Cells of the matrices that one step compares.
CELLS = 1 << 20

_BASE = np.isin(np.arange(256), np.frombuffer(b"ACGT", np.uint8))


def best_overlaps(left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each row, how many last letters of ``left`` lie on as many first ones of ``right``; 0 for no fit.

    Both matrices are as wide as the largest ``size``, the most letters that may overlap; ``left`` is
    filled up at its start and ``right`` at its end.  Most equal bases win, then the longest overlap.
    """
    width = left.shape[1]
    most, best = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    left_base, right_base = _BASE[left], _BASE[right]
    for n in range(LEAST_EQUAL, width + 1):
        same = left[:, width - n:] == right[:, :n]
        known = left_base[:, width - n:] & right_base[:, :n]
        equal = (same & known).sum(axis=1)
        fits = (n <= size) & (equal >= LEAST_EQUAL) & ((known.sum(axis=1) - equal) * EQUAL_PER_DIFFERENT <= equal) & (equal >= most)
        most[fits], best[fits] = equal[fits], n
    return best


def merge_ends(first: tuple, second: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlap of each pair, and the first mates' letters and qualities with the better of both where they overlap.

    Each mate comes as ``offsets, letters, qualities`` with the bytes of all rows end to end, the second
    one turned to the first one's strand.  A base beats other letters, then the higher quality wins, then
    the first mate.
    """
    (begin, bases, quality), (begin2, bases2, quality2) = first, second
    bases, quality = bases.copy(), quality.copy()
    size = np.minimum(np.diff(begin), np.diff(begin2))
    overlap = np.zeros(len(size), np.int64)
    # Rows of like size share a matrix, so that one long read doesn't widen it for all.
    order = np.argsort(size, kind="stable")
    done = 0
    while done < len(order):
        fits = size[order[done:]] * np.arange(1, len(order) - done + 1) <= CELLS
        rows = order[done:done + max(1, int(fits.sum()))]
        done += len(rows)
        width = int(size[rows[-1]])
        if width < LEAST_EQUAL:
            continue
        column = np.arange(width)
        at = begin[rows + 1][:, None] - width + column
        at2 = begin2[rows][:, None] + column
        inside, inside2 = column >= width - size[rows][:, None], column < size[rows][:, None]
        pick = lambda data, where, valid: np.where(valid, data[np.where(valid, where, 0)], 0)
        n = best_overlaps(pick(bases, at, inside), pick(bases2, at2, inside2), size[rows])
        overlap[rows] = n
        row, col = np.nonzero(column >= width - n[:, None])
        here = at[row, col]
        there = begin2[rows][row] + col - (width - n[row])
        base, base2 = _BASE[bases[here]], _BASE[bases2[there]]
        other = np.where(base == base2, quality2[there] > quality[here], base2)
        bases[here[other]], quality[here[other]] = bases2[there[other]], quality2[there[other]]
    return overlap, bases, quality
