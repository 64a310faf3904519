"""Fingerprints of texts built here: likeness follows what two texts share."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from taxoprofile.llm import rare_features

SCHEMA = "doc_id long, text string, fingerprint string"


def prose(seed: int, words: int) -> str:
    """Made-up text of random words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(words))


def test_window_levels_equal_each_windows_own_entropy():
    data = np.frombuffer((prose(1, 60) + " " * 50 + "éß" * 30).encode(), dtype=np.uint8)
    levels = rare_features.window_levels(data)
    assert len(levels) == len(data) - rare_features.WINDOW + 1
    for at, level in enumerate(levels):
        share = np.unique(data[at:at + rare_features.WINDOW], return_counts=True)[1] / rare_features.WINDOW
        assert abs(level - -(share * np.log2(share)).sum() / 5 * (rare_features.LEVELS - 1)) < 1.01


def test_likeness_follows_shared_text(spark):
    a, b = prose(2, 400), prose(3, 400)
    half = a[:len(a) // 2] + b[:len(b) // 2]
    texts = [(1, a), (2, a), (3, half), (4, b), (5, None), (6, ""), (7, "x"), (8, "x"), (9, prose(4, 60_000))]
    docs = spark.createDataFrame([(i, t, "other") for i, t in texts], SCHEMA)
    rarity = rare_features.learn_rarity(docs)
    assert sorted(rarity) == list(range(rare_features.LEVELS))
    marks = docs.select("doc_id", rare_features.fingerprint(F.col("text"), rarity).alias("mark"))
    pairs = marks.alias("a").crossJoin(marks.alias("b")).select("a.doc_id", F.col("b.doc_id").alias("other"), rare_features.likeness(F.col("a.mark"), F.col("b.mark")).alias("near"))
    near = {(r.doc_id, r.other): r.near for r in pairs.collect()}
    assert all(abs(near[i, j] - near[j, i]) < 1e-12 and 0 <= near[i, j] <= 1 for i, j in near)
    assert near[1, 2] == near[5, 6] == near[7, 8] == near[9, 9] == 1
    assert 0.3 < near[1, 3] < 0.7 and near[1, 4] < 0.05 and near[1, 6] == 0 and near[1, 9] < 0.05


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert docs.select(rare_features.fingerprint(F.col("text"), rare_features.learn_rarity(docs))).collect() == []
