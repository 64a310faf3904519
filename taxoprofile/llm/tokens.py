"""Word hashing over Arrow text columns, shared by the operators that compare word sequences.

All texts of a batch are hashed together with NumPy: a word's hash is a polynomial over its
bytes, read from running sums, so no Python loop runs over words.  Words are runs of ASCII
letters, digits and non-ASCII characters, lower-cased; null counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 17


def _in_word(data: np.ndarray) -> np.ndarray:
    """Which bytes of lower-cased UTF-8 text belong to words."""
    return (data - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10) | (data >= 128)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


_STEP = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the (odd) base modulo 2**64 and of its inverse, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, _BLOCK + 1024)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _block_words(data: np.ndarray, text_starts: np.ndarray, prefixes: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each prefix length the hashes of one block's words, and the words' first bytes.

    A word never crosses a text's start.
    """
    word = _in_word(data)
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[text_starts] = word[text_starts]
    last = word.copy()
    last[:-1] &= ~word[1:]
    ends_before = text_starts[text_starts > 0] - 1
    last[ends_before] = word[ends_before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    before, scale, found = sums[starts], down[starts], []
    for prefix in prefixes:
        stop = np.minimum(ends, starts + prefix) if prefix else ends
        found.append(mix((sums[stop] - before) * scale + (stop - starts).astype(np.uint64)))
    return found, starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and offsets: text i owns ``hashes[offsets[i]:offsets[i + 1]]``."""
    found, offsets = prefix_hashes(texts, (0,))
    return found[0], offsets


def prefix_hashes(texts: pa.Array, prefixes: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """As ``word_hashes``, with one array for each prefix length: hashes of the words' first bytes (0: all)."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    if isinstance(lowered, pa.ChunkedArray):
        lowered = lowered.combine_chunks()
    bounds = np.frombuffer(lowered.buffers()[1], dtype=np.int64)[lowered.offset:lowered.offset + len(lowered) + 1]
    if len(lowered) == 0 or bounds[-1] == bounds[0]:
        return [np.zeros(0, dtype=np.uint64) for _ in prefixes], np.zeros(len(lowered) + 1, dtype=np.int64)
    data = np.frombuffer(lowered.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = _cut(data, min(at + _BLOCK, len(data)))
        inside = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)]
        h, s = _block_words(data[at:end], inside - at, prefixes)
        hashes.append(h)
        starts.append(s + at)
        at = end
    return [np.concatenate(h) for h in zip(*hashes, strict=True)], np.searchsorted(np.concatenate(starts), bounds)


def _cut(data: np.ndarray, end: int) -> int:
    """The first place from ``end`` on where no word goes on."""
    while end < len(data):
        gap = np.flatnonzero(~_in_word(data[end:end + 4096]))
        if len(gap):
            return end + int(gap[0])
        end += 4096
    return len(data)


def window_hashes(words: np.ndarray, offsets: np.ndarray, picks: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per window, over the window's words at ``picks``, and the word index it starts at.

    Windows lie inside one text and are as long as the last pick needs.
    """
    span = max(picks) + 1
    if len(words) < span:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    n = len(words) - span + 1
    total = np.zeros(n, dtype=np.uint64)
    for k, p in enumerate(picks):
        total += words[p:p + n] * _STEP[k]
    whole = np.ones(n, dtype=bool)
    for back in range(1, span):
        crossing = offsets[1:-1] - back
        whole[crossing[(crossing >= 0) & (crossing < n)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text each lies in, in text order.

    A text with fewer words has one shingle, made of all its words; one without words has none.
    """
    found, at = window_hashes(words, offsets, tuple(range(width)))
    owner = np.searchsorted(offsets, at, side="right") - 1
    sizes = np.diff(offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if len(short):
        total = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            has = sizes[short] > k
            total[has] += words[offsets[short[has]] + k] * _STEP[k]
        found, owner = np.concatenate([found, mix(total)]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return found, owner


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text, to bound working memory."""
    if batch.num_rows == 0:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64()))
    part = np.cumsum(sizes) // max_bytes
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(int(a), int(b - a))
