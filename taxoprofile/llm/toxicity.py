"""Toxicity grades from a cumulative-link ordinal regression over sparse word features.

A text's severity ``s`` is a weighted count of its words and word beginnings.  All grades
share the weights; ordered thresholds turn ``s`` into the chance of reaching each grade:
P(grade >= k) = sigmoid(s - threshold_k).  The expected severity is the sum of these chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample
from .tokens import mix, prefix_hashes, text_slices

#: Features of a word: the whole word, and its first bytes, which inflected forms share.
PREFIXES = (0, 4, 5, 6)


@dataclass
class ToxicityModel:
    """Known features (sorted hashes), their weights, and one threshold for each grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, severity: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each text and k = 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - severity[:, None], -50, 50)))


def _features(texts: pa.Array):
    """For each kind of feature: hashes of all words of the texts, with the text each lies in."""
    kinds, offsets = prefix_hashes(texts, PREFIXES)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for k, hashes in enumerate(kinds):
        yield hashes + np.uint64(k), owner


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``hashes`` hold a known feature, and which one."""
    if not len(known) or not len(hashes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    seen = np.zeros(1 << 16, dtype=bool)
    seen[known >> np.uint64(48)] = True
    at = np.flatnonzero(seen[hashes >> np.uint64(48)])
    index = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    hit = known[index] == hashes[at]
    return at[hit], index[hit]


def _count_features(batches):
    """Partial document counts of each feature: all documents and toxic ones."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            toxic = np.asarray(part.column("toxic")).astype(bool)
            for hashes, owner in _features(part.column("text")):
                once = np.unique(mix(hashes ^ mix(owner.astype(np.uint64))), return_index=True)[1]
                found, inverse = np.unique(hashes[once], return_inverse=True)
                bad = np.bincount(inverse, weights=toxic[owner[once]], minlength=len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.bincount(inverse, minlength=len(found))), pa.array(bad.astype(np.int64))],
                    names=["feature", "docs", "toxic_docs"])


def telling_features(sample: DataFrame, limit: int = 4096, least_toxic: int = 3, least_share: float = 0.5) -> np.ndarray:
    """Features most of whose texts are toxic, the ``limit`` strongest of them.

    At least ``least_toxic`` toxic texts have the feature, and the share of toxic texts among all that
    have it, with one average text added, is over ``least_share``; neither depends on the sample's size.
    Strength is the root of the likelihood-ratio statistic of the feature against the label.  Words
    that are only somewhat more frequent in toxic texts would make long clean texts look toxic.
    """
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0)).alias("bad")).first()
    n, bad = max(totals["n"], 1), totals["bad"]
    with_bad, with_good = F.col("bad"), F.col("docs") - F.col("bad")
    cells = ((with_bad, F.col("docs") * bad / n), (with_good, F.col("docs") * (n - bad) / n),
             (bad - with_bad, (n - F.col("docs")) * bad / n), (n - bad - with_good, (n - F.col("docs")) * (n - bad) / n))
    ratio = sum(F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells)
    telling = (with_bad >= least_toxic) & ((with_bad + bad / n) / (F.col("docs") + 1) > least_share)
    rows = (
        sample.mapInArrow(_count_features, "feature long, docs long, toxic_docs long")
        .groupBy("feature").agg(F.sum("docs").alias("docs"), F.sum("toxic_docs").alias("bad"))
        .filter(telling).select("feature", F.sqrt(F.greatest(ratio, F.lit(0.0))).alias("strength"))
        .orderBy(F.desc("strength"), "feature").limit(limit).collect()
    )
    return np.sort(np.array([r["feature"] for r in rows], dtype=np.int64).view(np.uint64))


def _training_rows(known: np.ndarray):
    def read(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                marked, counts = [0] * part.num_rows, [{} for _ in range(part.num_rows)]
                hit_words = set()
                for hashes, owner in _features(part.column("text")):
                    at, index = _find(known, hashes)
                    for i, (word, text) in zip(index.tolist(), zip(at.tolist(), owner[at].tolist(), strict=True), strict=True):
                        counts[text][i] = counts[text].get(i, 0) + 1
                        if word not in hit_words:
                            hit_words.add(word)
                            marked[text] += 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(marked, pa.int64()), pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                     pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], names=["toxic", "marked", "features", "counts"])
    return read


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_features: int,
                steps: int = 600, rate: float = 0.1, penalty: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of ``grades`` (0, 1, ...), by Adam.

    ``penalty`` on squared weights counts once for the whole sample, so it holds back features of few texts.
    ``rows``, ``columns`` and ``values`` are the sparse feature matrix.  Grade k has probability
    F(t[k+1] - s) - F(t[k] - s), with F the logistic function; gaps between thresholds stay positive.
    """
    top = int(grades.max(initial=0))
    weights, first, gaps = np.full(n_features, 0.5), np.array([2.0]), np.zeros(max(top - 1, 0))
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, first, gaps)]
    n = len(grades)
    for step in range(1, steps + 1):
        t = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(np.exp(gaps))])[:max(top, 1)], [np.inf]])
        s = np.bincount(rows, weights=values * weights[columns], minlength=n)
        upper, lower = (1 / (1 + np.exp(np.clip(s - t[grades + k], -50, 50))) for k in (1, 0))
        p = np.maximum(upper - lower, 1e-9)
        by_s = (1 - upper - lower) / n
        by_t = np.bincount(grades + 1, weights=-upper * (1 - upper) / p / n, minlength=top + 2) + np.bincount(grades, weights=lower * (1 - lower) / p / n, minlength=top + 2)
        by_t = by_t[1:top + 1]
        slopes = (np.bincount(columns, weights=values * by_s[rows], minlength=n_features) + penalty / n * weights, np.array([by_t.sum()]),
                  np.array([by_t[k + 1:].sum() for k in range(top - 1)]) * np.exp(gaps) if top > 1 else gaps)
        for param, slope, (m, v) in zip((weights, first, gaps), slopes, state, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            param -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    return weights, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])[:max(top, 1)]


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, grade_steps: tuple[int, ...] = (4, 8)) -> ToxicityModel:
    """Fit the model on at most about ``max_labelled`` labelled documents.

    ``labels`` says for each ``doc_id`` whether it is ``toxic`` (0 or 1; rows with nulls are left
    out).  It doesn't say how badly, so toxic texts are graded by how many of their words are
    telling: grade 1, and one more for each of ``grade_steps`` reached.  Without toxic labels the
    model finds nothing toxic.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(bounded_sample(known, "doc_id", max_labelled)), "doc_id").select("text", "toxic")
    features = telling_features(sample)
    table = sample.mapInArrow(_training_rows(features), "toxic int, marked long, features array<int>, counts array<int>").toArrow() if len(features) else None
    if table is None or not table.num_rows:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([50.0]))
    toxic, marked = np.asarray(table["toxic"]), np.asarray(table["marked"])
    grades = np.where(toxic > 0, 1 + sum((marked >= step).astype(int) for step in grade_steps), 0)
    grades = np.unique(grades, return_inverse=True)[1] if grades.min() == 0 else grades
    lists = table["features"].combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
    values = np.asarray(table["counts"].combine_chunks().flatten()).astype(float)
    return ToxicityModel(features, *fit_ordinal(rows, np.asarray(lists.flatten()), values, grades, len(features)))


def severity(model: ToxicityModel, text: Column) -> Column:
    """Struct of a text: ``expected`` severity (0 to the top grade), ``grade`` (likeliest number of
    thresholds passed) and ``toxic_chance`` (of grade 1 or more).  Null and empty texts have no feature."""

    @F.arrow_udf("struct<expected: double, grade: int, toxic_chance: double>")
    def score(texts: pa.Array) -> pa.Array:
        total, at = np.zeros(len(texts)), 0
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            for hashes, owner in _features(part.column("text")):
                where, index = _find(model.features, hashes)
                total[at:at + part.num_rows] += np.bincount(owner[where], weights=model.weights[index], minlength=part.num_rows)
            at += part.num_rows
        chances = model.chances(total)
        return pa.StructArray.from_arrays(
            [pa.array(chances.sum(axis=1)), pa.array((chances >= 0.5).sum(axis=1).astype(np.int32)), pa.array(chances[:, 0])],
            names=["expected", "grade", "toxic_chance"])

    return score(text)


def grade_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, expected_severity, grade, toxic_chance, toxic (grade 1 or more)."""
    return docs.select("doc_id", severity(model, F.col("text")).alias("s")).select(
        "doc_id", F.col("s.expected").alias("expected_severity"), F.col("s.grade").alias("grade"), F.col("s.toxic_chance").alias("toxic_chance"), (F.col("s.grade") >= 1).alias("toxic"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents of grade 0, with all their columns."""
    return docs.filter(severity(model, F.col("text"))["grade"] == 0)
