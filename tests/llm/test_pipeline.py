"""The corpus pipeline on a small made-up corpus with repeated rows, nulls and columns that clash with results."""

from __future__ import annotations

import random

import pandas as pd
import pytest

import corpus_pipeline

LANGUAGES = {"en": "the and with for that was this have from they", "de": "und der die das nicht mit ist auf ein von"}


def write(folder, documents, labels, benchmark):
    pd.DataFrame(documents, columns=["doc_id", "text", "lang", "source", "n_chars", "quality"]).astype({"text": "string", "lang": "string", "source": "string"}).to_parquet(folder / "documents.parquet", index=False)
    pd.DataFrame(labels, columns=["doc_id", "quality", "toxic"]).astype("Int64").to_parquet(folder / "labels.parquet", index=False)
    pd.DataFrame(benchmark, columns=["item_id", "text"]).astype({"text": "string"}).to_parquet(folder / "benchmark.parquet", index=False)


@pytest.fixture
def corpus():
    """Clean documents 0 to 79, insulting ones 80 to 109 (made-up abuse of a few words), copies and a leaked passage."""
    rng = random.Random(2)
    prose = lambda lang, n: " ".join(rng.choices(LANGUAGES[lang].split(), k=2)[0] + " " + "".join(rng.choices("abcdefghijklmno", k=6)) for _ in range(n))
    rows = [(i, prose("de" if i % 4 == 0 else "en", 40) + "\nshared footer", "de" if i % 4 == 0 else "en") for i in range(80)]
    rows += [(i, " ".join(rng.choices(["moron", "scum", "worthless", "idiot"], k=12)) + " " + prose("en", 20), "en") for i in range(80, 110)]
    item = prose("en", 15)
    rows += [(200, rows[1][1], "en"), (201, rows[1][1] + " end", "en"), (202, prose("en", 30) + " " + item + " " + prose("en", 30), "en"), (203, None, None), (204, "", "en")]
    documents = [(i, text, lang, "made up", len(text or ""), 1.5) for i, text, lang in rows]
    return documents, [(i, 1, int(80 <= i < 110)) for i in range(0, 110)], [(1, item), (2, None)]


def test_every_stage_takes_effect(spark, corpus, tmp_path):
    write(tmp_path, *corpus)
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not any(80 <= i < 110 for i in kept), "toxic documents go"
    assert len({1, 200, 201} & kept.keys()) == 1, "one of the near copies stays"
    assert 202 not in kept and set(range(2, 80)) <= kept.keys()
    assert not any("shared footer" in r.text for r in kept.values() if r.text) and kept[2].quality == 1.5
    assert all(r.mix.rate >= 0 for r in kept.values())


def test_empty_tables(spark, tmp_path):
    write(tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
