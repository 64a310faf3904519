"""Language identification: known words first, then ever shorter character n-grams.

Every word of a text adds, for each language, the log frequency of the word there.  A word the
model doesn't know is scored by its longest character n-grams that the model knows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample
from .tokens import text_slices

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequency in each language of every known word and n-gram (words' ends are marked)."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    word_scores: np.ndarray
    gram_scores: np.ndarray

    def unseen(self, word: str) -> np.ndarray:
        """Mean log frequencies of the word's known n-grams, of the greatest length that has any."""
        marked = f"<{word}>"
        for n in range(LONGEST, 0, -1):
            known = [self.grams[g] for g in (marked[i:i + n] for i in range(len(marked) - n + 1)) if g in self.grams]
            if known:
                return self.gram_scores[known].mean(axis=0)
        return np.zeros(len(self.languages))


class _Scorer(dict):
    """Word to row of ``table``; rows of unseen words are added when first met, up to a bound."""

    def __init__(self, model: LanguageModel, most: int = 300_000):
        super().__init__(model.words)
        self.model, self.most, self.used = model, most, len(model.words)
        self.table = np.vstack([model.word_scores, np.zeros((most, len(model.languages)))])

    def __missing__(self, word: str) -> int:
        self.table[self.used] = self.model.unseen(word)
        self[word] = self.used
        self.used += 1
        return self.used - 1

    def score(self, text: str) -> np.ndarray:
        total = np.zeros(len(self.model.languages))
        words = WORD.findall(text.lower())
        for a in range(0, len(words), 50_000):
            part = words[a:a + 50_000]
            if self.used + len(part) > len(self.table):
                self.clear()
                self.update(self.model.words)
                self.used = len(self.model.words)
            rows = [self[w] for w in part]
            total += self.table[rows].sum(axis=0)
        return total


def _count_words(batches):
    for batch in batches:
        for part in text_slices(batch, "text"):
            counts: dict[str, Counter] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist(), strict=True):
                counts.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
            rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else ((), (), ()), (pa.string(), pa.string(), pa.int64()), strict=True)],
                                             names=["lang", "word", "n"])


def _table(counts: DataFrame, key: str, languages: list[str], most: int) -> tuple[dict[str, int], np.ndarray]:
    """The ``most`` frequent keys and their smoothed log frequencies in each language."""
    seen = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    wide = counts.groupBy(key).agg(F.sum("n").alias("n"), *seen)
    rows = wide.filter("n > 1").orderBy(F.desc("n"), key).limit(most).toArrow()
    counted = np.stack([np.asarray(rows[f"n{i}"], dtype=float) for i in range(len(languages))], axis=1) if rows.num_rows else np.zeros((0, len(languages)))
    return {k: i for i, k in enumerate(rows[key].to_pylist())}, np.log((counted + 0.5) / (counted.sum(axis=0) + 0.5 * (len(counted) + 1)))


def train(labelled: DataFrame, max_documents: int = 10_000, max_words: int = 100_000, max_grams: int = 100_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``max_documents`` rows at most; rows with nulls are left out.

    The model keeps the most frequent words and n-grams, so its size is bounded.
    """
    rows = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    words = bounded_sample(rows, "doc_id", max_documents).select("text", "lang").mapInArrow(_count_words, "lang string, word string, n long")
    words = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).cache()
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)), np.zeros((0, 0)))
    marked = F.concat(F.lit("<"), "word", F.lit(">"))

    def runs(n: int) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.length(marked) - (n - 1)), lambda i: F.substring(marked, i, F.lit(n)))
        return F.when(F.length(marked) >= n, cut).otherwise(F.array().cast("array<string>"))

    grams = words.select("lang", "n", F.explode(F.concat(*map(runs, range(1, LONGEST + 1)))).alias("gram"))
    word_index, word_scores = _table(words, "word", languages, max_words)
    gram_index, gram_scores = _table(grams, "gram", languages, max_grams)
    words.unpersist()
    return LanguageModel(languages, word_index, gram_index, word_scores, gram_scores)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the chance of that language among those known.

    Texts that are null or have no letter are ``und`` with score 0, as is all text if the model
    knows no language.  Ties go to the first language in alphabetical order.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def guess(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        scorer = _Scorer(model)
        for text in texts:
            total = scorer.score(text.as_py())
            best = int(total.argmax())
            names.append(model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    worded = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    found = docs.select("doc_id", worded.alias("worded"), "text")
    known = found.filter("worded").select("doc_id", guess("text").alias("g")).select("doc_id", F.col("g.lang").alias("lang_pred"), F.col("g.score").alias("score")) if model.languages else None
    rest = found.filter("not worded").select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rest if known is None else known.unionByName(rest)
