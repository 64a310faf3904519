"""Spelling variants: words of a corpus that differ by one letter, led back to the usual form.

The vocabulary is scanned in sorted order, as if it were a trie.  The edit matrix of a word
against its successors is kept by rows, one for each letter: a successor reuses the rows of all
letters it shares with the word before, and once a shared beginning is more than one edit away,
every word with that beginning is skipped.  Rows are cut to the band that one edit can reach.

One edit leaves the first or the last half of a word as it is, so only words that share one of
them meet, each group in its own task.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Letters of words: A to Z in either case, and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes its counts on.
COUNTED = 500_000
#: Words of a group that are scanned together; larger groups are dealt into parts, and every two parts meet.
PART = 20_000
_LAST = chr(0x10FFFF)


def ascii_lowered(text: str) -> str:
    """``text`` with A to Z in lower case and all else as it is."""
    return text.encode("utf-8", "replace").lower().decode()


def count_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """``word, n``: occurrences of every word of at least ``min_length`` letters, A to Z in lower case.

    Null texts have no words.  Each task sums up its own counts before they are shuffled.
    """
    words = re.compile(f"[{LETTERS}]{{{min_length},}}")
    frame = lambda counts: pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())}).astype({"n": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                counts.update(words.findall(ascii_lowered(text)))
                if len(counts) > COUNTED:
                    yield frame(counts)
                    counts.clear()
        if counts:
            yield frame(counts)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _shared(a: str, b: str) -> int:
    """Letters that two words share from their start."""
    for at, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return at
    return min(len(a), len(b))


def one_edit_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Index pairs of the sorted, distinct ``words`` that one insertion, deletion or replacement separates."""
    shared = [0, *(_shared(a, b) for a, b in zip(words, words[1:]))]
    for i, word in enumerate(words):
        n, letters = len(word), word + "\0\0\0"
        # Row d: edits between a successor's first d letters and the word's first d-1, d and d+1.
        rows = [(2, 0, 1), *[(1, 0, 1)] * n]
        j = i + 1
        while j < len(words):
            other = words[j]
            del rows[shared[j] + 1:]
            for d in range(len(rows), len(other) + 1):
                letter = other[d - 1]
                left, middle, right = rows[-1]
                low = min(left + (letter != letters[d - 2]), middle + 1) if d > 1 else 1
                same = min(middle + (letter != letters[d - 1]), right + 1, low + 1)
                high = min(right + (letter != letters[d]), same + 1)
                rows.append((low, same, high))
                if low > 1 and same > 1 and high > 1:
                    j = bisect_left(words, other[:d] + _LAST, j + 1)
                    break
            else:
                if abs(len(other) - n) <= 1 and rows[-1][n - len(other) + 1] == 1:
                    yield i, j
                j += 1


def near_words(vocabulary: DataFrame, min_length: int = 6) -> DataFrame:
    """``a, n_a, b, n_b``: each pair of words of ``vocabulary`` (word, n) one edit apart, once.

    Words are distinct and have at least ``min_length`` letters.
    """
    half = min_length // 2
    sides = F.array(
        F.struct(F.lit(False).alias("ends"), F.substring("word", 1, half).alias("key"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("ends"), F.expr(f"right(word, {half})").alias("key"), F.reverse("word").alias("text")))
    sided = vocabulary.select(F.explode(sides).alias("side"), "n").select("side.*", "n")
    # At most two rows for each combination of ``half`` letters, so this table stays small.
    parts = sided.groupBy("ends", "key").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    dealt = sided.join(F.broadcast(parts), ["ends", "key"]).withColumn("part", F.pmod(F.xxhash64("text"), "parts").cast("int"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    group = ["ends", "key", "low", "high"]
    met = dealt.select("ends", "key", F.explode(meetings).alias("at"), "text", "part", "n").select("ends", "key", "at.low", "at.high", "text", "part", "n")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found = []
        for (ends, _, low, high), members in groupby(rows, key=lambda row: row[:4]):
            texts, part, n = zip(*(row[4:] for row in members))
            for i, j in one_edit_pairs(list(texts)):
                a, b = texts[i], texts[j]
                # Pairs inside one part belong to its own meeting; those with equal beginnings were found by them.
                if {part[i], part[j]} == {low, high} and not (ends and a[::-1][:half] == b[::-1][:half]):
                    found.append((a[::-1], n[i], b[::-1], n[j]) if ends else (a, n[i], b, n[j]))
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "n_a", "b", "n_b"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["a", "n_a", "b", "n_b"])

    return met.repartition(*group).sortWithinPartitions(*group, "text").mapInPandas(scan, "a string, n_a long, b string, n_b long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each word with a form: the end of its chain of forms.

    Each pass doubles the steps taken.  Counts grow from form to form, so chains are short and never closed.
    """
    state = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        on = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if state.join(on, "root", "left_semi").isEmpty():
            return state
        state = cut_lineage(state.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``words`` (word, n) seen often enough.

    ``form`` is the most frequent word one edit away (of equals the first in code-point order), if
    it occurs at least ``ratio`` times as often; else null.  ``root`` is where the chain of forms
    ends, the word itself if it has none.  ``n_near`` counts all words one edit away.
    """
    vocabulary = cut_lineage(words.filter((F.col("n") >= min_count) & (F.length("word") >= min_length)).select("word", "n"))
    pair = lambda a, b: F.struct(F.col(a).alias("word"), (-F.col(f"n_{b}")).alias("rank"), F.col(b).alias("near"))
    near = near_words(vocabulary, min_length).select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("p")).select("p.*")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("rank", "near")).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    known = cut_lineage(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")))
    return known.join(_roots(known.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
