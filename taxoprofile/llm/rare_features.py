"""Document fingerprints made of each text's least probable byte windows.

Every window of 32 bytes has an entropy, and over a corpus some entropies are rarer than others.
Within each run of neighbouring windows the one of rarest entropy stands out; windows that win
enough runs are the text's features.  They go into a chain of Bloom filters, a new one whenever
the last is full, so a fingerprint grows with its text but never holds any of it.  Two
fingerprints are as alike as their filters share more bits than chance would give.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokens import mix

#: Bytes in a window, and neighbouring windows among which the rarest one wins.
WINDOW = RUN = 32
#: Runs a window has to win to be a feature; a text where none does keeps its most frequent winner.
WINS = 8
#: Steps of entropy told apart, over 0 to 5 bits a byte.
LEVELS = 512
#: Windows of less entropy (in bits), such as rulers and blanks, rank behind all others.
WEAK = 2.0
#: Bits of a filter, bits set for each feature, and features in a full filter.
BITS, HASHES, FULL = 2048, 5, 128
_BLOCK = 1 << 17

_COUNTS = np.arange(WINDOW + 1)
_WEIGHT = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 65536).astype(np.int64)
_GAIN = np.diff(_WEIGHT)


def _blocks(texts: Sequence[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of about 128 KB of text: index of the first, all bytes end to end, and each text's bounds.

    Texts shorter than a window are filled up with zero bytes.
    """
    first, parts, size = 0, [], 0
    for at, text in enumerate(texts):
        parts.append(text.encode("utf-8", "replace").ljust(WINDOW, b"\0"))
        size += len(parts[-1])
        if size >= _BLOCK or at == len(texts) - 1:
            yield first, np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([0, *map(len, parts)])
            first, parts, size = at + 1, [], 0


def window_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level of the window that starts at each byte, as far as windows fit.

    Sliding on by a byte changes only the counts of the byte that leaves and of the one that
    enters.  Both counts come from comparing the data with itself at every distance below a window's length.
    """
    ahead, behind = np.zeros(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for step in range(1, WINDOW):
        same = (data[step:] == data[:-step]).view(np.uint8)
        ahead[:-step] += same
        behind[step:] += same
    total = np.empty(len(data) - WINDOW + 1, dtype=np.int64)
    total[0] = _WEIGHT[np.bincount(data[:WINDOW])].sum()
    total[1:] = _GAIN[behind[WINDOW:]] - _GAIN[ahead[:-WINDOW]]
    np.cumsum(total, out=total)
    most = int(_WEIGHT[WINDOW])
    return (most - total) * (LEVELS - 1) // most


def _inside(bounds: np.ndarray, n: int) -> np.ndarray:
    """Which of the ``n`` windows lie inside one text."""
    inside = np.ones(n + WINDOW, dtype=bool)
    for back in range(1, WINDOW):
        inside[bounds[1:] - back] = False
    return inside[:n]


def learn_rarity(docs: DataFrame) -> list[int]:
    """Rank of every entropy level, the least frequent one of all texts of ``docs`` first."""
    def count(batches):
        totals = np.zeros(LEVELS, dtype=np.int64)
        for batch in batches:
            for _, data, bounds in _blocks(batch["text"].fillna("")):
                levels = window_levels(data)
                totals += np.bincount(levels[_inside(bounds, len(levels))], minlength=LEVELS)
        yield pd.DataFrame({"level": np.arange(LEVELS), "n": totals})

    counted = docs.select("text").mapInPandas(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n"))
    totals = {row["level"]: row["n"] for row in counted.collect()}
    weak = int(WEAK / np.log2(WINDOW) * (LEVELS - 1))
    order = sorted(range(LEVELS), key=lambda level: (level < weak, totals.get(level, 0), level))
    return np.argsort(order).tolist()


def _features(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every feature, in text order, each hash once a text."""
    levels = window_levels(data)
    key = (ranks[levels] << 32) | np.arange(len(levels))
    key[~_inside(bounds, len(levels))] = np.iinfo(np.int64).max
    best = np.concatenate([key, np.full(RUN - 1, np.iinfo(np.int64).max)])
    reach = 1
    while reach < RUN:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    # Runs lie inside one text; a text with fewer windows than a run has one run with all of them.
    starts = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(starts, bounds[:-1], 1)
    np.add.at(starts, np.maximum(bounds[1:] - WINDOW - RUN + 2, bounds[:-1] + 1), -1)
    winners = best[np.cumsum(starts)[:len(best)] > 0] & 0xFFFFFFFF
    first = np.concatenate([[0], np.flatnonzero(winners[1:] != winners[:-1]) + 1])
    at, wins = winners[first], np.diff(first, append=len(winners))
    owner = np.searchsorted(bounds, at, side="right") - 1
    most = np.zeros(len(bounds) - 1, dtype=np.int64)
    np.maximum.at(most, owner, wins)
    kept = wins >= np.minimum(WINS, most[owner])
    at, owner = at[kept], owner[kept]
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at].view(np.uint64)
    hashes = np.zeros(len(at), dtype=np.uint64)
    for column in words.T:
        hashes = mix(hashes + column)
    _, once = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True)
    once.sort()
    return owner[once], hashes[once]


def digests(texts: Sequence[str], ranks: np.ndarray) -> list[bytes]:
    """Fingerprint of each text: its filters end to end, none for an empty text."""
    found = []
    for start, data, bounds in _blocks(texts):
        owner, hashes = _features(data, bounds, ranks)
        n = np.bincount(owner, minlength=len(bounds) - 1)
        chain = np.concatenate([[0], np.cumsum(-(-n // FULL))])
        place = chain[owner] + (np.arange(len(owner)) - (np.cumsum(n) - n)[owner]) // FULL
        filters = np.zeros((chain[-1], BITS), dtype=bool)
        for k in range(HASHES):
            filters[place, (hashes >> np.uint64(11 * k)).astype(np.int64) % BITS] = True
        packed = np.packbits(filters, axis=1)
        found += [packed[a:b].tobytes() if texts[start + i] else b"" for i, (a, b) in enumerate(zip(chain[:-1], chain[1:], strict=True))]
    return found


def overlap(a: bytes, b: bytes) -> float:
    """Likeness of two fingerprints, 0 to 1: bits shared beyond chance, of those that could be.

    Each filter is compared with all of the other fingerprint and counts with its best match, by
    its number of bits; both directions are averaged.  Equal fingerprints give 1, an empty one and another 0.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    rows, others = (np.frombuffer(x, dtype=np.uint64).reshape(-1, BITS // 64) for x in (a, b))
    n, m = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (rows, others))
    best, best_other = np.zeros(len(n)), np.zeros(len(m))
    for i, row in enumerate(rows):
        shared = np.bitwise_count(others & row).sum(axis=1, dtype=np.int64)
        chance = n[i] * m / BITS
        chance = chance + 3 * np.sqrt(chance)
        room = np.minimum(n[i], m) - chance
        scores = np.where(room > 0, np.maximum(shared - chance, 0) / np.where(room > 0, room, 1), 0)
        best[i] = scores.max()
        np.maximum(best_other, scores, out=best_other)
    return float(((best * n).sum() / n.sum() + (best_other * m).sum() / m.sum()) / 2)


def fingerprint(text: Column, rarity: list[int]) -> Column:
    """Fingerprint (binary) of each text, with the ranks that ``learn_rarity`` gave.

    Equal texts have equal fingerprints.  Null counts as empty, and an empty text has an empty fingerprint.
    """
    ranks = np.array(rarity, dtype=np.int64)

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(digests(texts.fillna("").tolist(), ranks), dtype=object)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness (0 to 1) of two fingerprints; null counts as that of an empty text."""
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([overlap(x or b"", y or b"") for x, y in zip(left, right, strict=True)], dtype="float64")

    return of(a, b)
