"""Corpus operators on small tables built here, with nulls, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import argparse
import ast
import collections
import datetime
import decimal
import email.message
import inspect
import json
import logging
import os
import random
import re
import shutil
import string
import subprocess
import typing
import unittest.mock
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxoprofile.llm import decontamination, exact_dedup, language_id, license_scan, line_dedup, mixing, near_duplicates, secret_scan, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, score double, n_lines long"
PROSE = " ".join(f"word{i} leads to thing{i * 7 % 31}" for i in range(60))


def table(spark, *rows):
    """Documents whose extra columns have names that results use too."""
    return spark.createDataFrame([(i, t, None, 1.0, 2) for i, t in rows], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_copies_share_a_group(spark):
    edited = PROSE.replace("word30", "other")
    docs = table(spark, (1, PROSE), (2, edited), (3, PROSE), (3, PROSE), (4, "something else entirely is written here"), (5, None), (6, ""))
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.group_id) for r in found) == [(1, 1), (2, 1), (3, 1), (3, 1), (4, 4), (5, 5), (6, 6)]
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]


def test_links_in_one_crowded_bucket_connect_what_all_pairs_do(spark):
    rng, words = random.Random(3), [f"w{i}" for i in range(150)]
    texts = []
    for n in range(60):  # made-up copies of one text, each with 0 to 8 words replaced
        copy = list(words)
        for k in rng.sample(range(len(words)), n % 9):
            copy[k] = f"x{n}y{k}" if n % 2 else f"x{k}"
        texts.append(" ".join(copy[:150 - n % 4]))
    texts = sorted(set(texts))
    cut = [Counter(tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)) for t in texts]
    alike = {(i, j) for i in range(len(cut)) for j in range(i) if sum((cut[i] & cut[j]).values()) >= 0.8 * sum((cut[i] | cut[j]).values())}

    def groups(links):
        root = list(range(len(texts)))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == k) for k in set(root)}

    rows = spark.createDataFrame([((i, 0), t) for i, t in enumerate(texts)], "content struct<a: long, b: long>, text string")
    buckets = rows.select("content", F.struct(F.lit(0).alias("no"), F.lit(1).alias("key")).alias("band"))
    found = {(r.b.a, r.a.a) for r in near_duplicates.similar_links(buckets, rows, np.ones(1 << near_duplicates.CELL_BITS), 0.8).collect()}
    assert found <= alike and groups(found) == groups(alike) and 1 < len(groups(alike)) < len(texts)


def test_shared_lines_go_and_order_stays(spark):
    docs = table(spark, *((i, f"own {i}\n Menu\t\n\nend {i}") for i in range(3)), (7, None), (8, "menu"), (None, "x\nMENU"))
    found = by_id(line_dedup.drop_shared_lines(docs, min_documents=4))
    assert found[1].text == "own 1\n\nend 1" and (found[1].n_lines, found[1].n_dropped) == (4, 1)
    assert (found[8].text, found[8].n_dropped) == ("", 1) and found[None].text == "x" and found[7].n_lines == 1
    assert line_dedup.clean_documents(docs).columns == docs.columns


def test_exact_copies_keep_the_largest_id(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    table(spark, (1, "a"), (5, "a"), (3, "A"), (4, None), (2, ""), (5, "a")).write.parquet(path)
    found = exact_dedup.find_copies(spark, path).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [(1, 5, 3), (2, 4, 2), (3, 3, 1), (4, 4, 2), (5, 5, 3), (5, 5, 3)]
    assert sum(r.kept for r in found) == 3


def test_benchmark_passage_with_a_replaced_word(spark):
    item = " ".join(f"item{i}" for i in range(30))
    benchmark = spark.createDataFrame([(9, item), (10, None)], "item_id long, text string")
    docs = table(spark, (1, f"intro {item.replace('item11', 'changed')} outro"), (2, "item1 item2 item3 is short"), (3, None), (4, PROSE))
    found = decontamination.find_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.start, r.end, r.same_words) for r in found] == [(1, 9, 1, 31, 29)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [2, 3, 4]


def test_secrets_match_a_plain_search(spark):
    # All secrets here are made up for the test.
    texts = ["é password: 'abcdefgh12' x", "token=abc secret=token:abcdefgh", "AKIA" + "Z9" * 8 + " AKIA12", "f" * 24 + " " + "a1" * 11, "", None]
    found = by_id(secret_scan.find_secrets(table(spark, *enumerate(texts)), [0.0] * 128**2))
    for i, text in enumerate(texts):
        plain = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(secret_scan.PATTERNS)
                 for m in re.finditer(pattern.replace("((?i:", "(").replace("api_?key))", "api_?key)"), text or "") if len(m[group]) >= least]
        assert [(s.start, s.kind, s.end) for s in found[i].spans] == [(a, kind, b) for a, _, kind, b in sorted(plain)]


def test_random_strings_differ_from_words(spark):
    words = [(w, False) for w in ("configuration", "description", "environment", "application", "information") * 20]
    # Made-up random strings.
    noise = [(w, True) for w in ("x9Qz7LpT2vKd", "Zk4wR8sYb1Nc", "q7Hf3GjX9mVe") * 20]
    ratios = secret_scan.train(spark.createDataFrame(words + noise, "value string, random boolean"))
    docs = table(spark, (1, "see x9Qz7LpT2vKdZk4wR8sYb1Nc now"), (2, "the applicationconfigurationdescription"))
    found = by_id(secret_scan.find_secrets(docs, ratios))
    assert [(s.kind, s.start, s.end) for s in found[1].spans] == [("random", 4, 28)] and found[2].spans == []


def test_ordinary_identifiers_are_not_taken_for_secrets(spark):
    rng = random.Random(3)
    modules = [argparse, ast, collections, email.message, inspect, logging, subprocess, typing, unittest.mock]
    prose = [inspect.getdoc(value) or "" for module in modules for value in vars(module).values() if inspect.isclass(value) or inspect.isfunction(value)]
    # Made-up secrets to learn from, in a known format.
    docs = table(spark, *enumerate(prose + [f"token={rng.getrandbits(160):040x}" for _ in range(30)]))
    ratios = secret_scan.train(secret_scan.labelled_strings(docs))
    names = {f"{name}{joint}{part}" for module in (os, json, decimal, datetime, shutil) for name, value in vars(module).items() for part in dir(value) for joint in "_/-" if "__" not in part + name}
    ordinary = sorted(n for n in names if re.fullmatch(r"[A-Za-z0-9/_-]{20,}", n))
    ordinary += ["get_user_preferences_from_database", "src/main/java/org/apache/spark/sql"] + ["00000000-0000-0000-0000-00000000000" + str(i) for i in range(10)]
    noise = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))) for _ in range(1000)]
    found = by_id(secret_scan.find_secrets(table(spark, (1, " ".join(ordinary)), (2, " ".join(noise))), ratios))
    count = lambda i: sum(s.kind == "random" for s in found[i].spans)
    assert len(ordinary) > 1000 and count(1) < 0.01 * len(ordinary) and count(2) > 0.95 * len(noise)


def test_license_names_and_notices(spark):
    docs = table(spark, (1, "Licensed under the Apache License, Version 2.0."), (2, "apache the license; CC-BY"), (3, None), (4, "MIT License MIT license"))
    found = {i: [(p.label, p.start) for p in r.places] for i, r in by_id(license_scan.find_notices(docs)).items()}
    assert found == {1: [("apache", 3), ("apache-2.0", 3)], 2: [("cc-by", 3)], 3: [], 4: [("mit", 0), ("mit", 2)]}


def test_notices_are_found_wherever_their_key_phrase_stands(spark):
    rng, notices = random.Random(2), license_scan.NAMES + license_scan.NOTICES
    vocabulary = [w for n in notices for w in n.key.split()] + ["É", "KELVIN", "\u212aey", "x"]
    texts = [None, "", " ", "the", "gnu " * 50]
    for _ in range(80):  # made-up texts of whole, cut and mixed notices
        parts = []
        for _ in range(rng.randrange(12)):
            words = rng.choice(notices).words.split()
            parts += words[rng.choice([0, 0, 1]):] if rng.random() < 0.7 else rng.choices(vocabulary, k=9)
        texts.append("".join(rng.choice([w, w.upper(), w.title()]) + rng.choice([" ", ", ", "\n"]) for w in parts))
    found = by_id(license_scan.find_notices(table(spark, *enumerate(texts))))
    lowered = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    labels = set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lowered))
        plain = [(start, no, n.label) for no, n in enumerate(notices) for start in range(len(words)) if words[start:start + len(n.key.split())] == n.key.split()]
        assert [(p.start, p.label) for p in found[i].places] == [(start, label) for start, _, label in sorted(plain)]
        assert found[i].n_words == len(words) and all(0 < p.share <= 1 for p in found[i].places)
        labels |= {label for _, _, label in plain}
    assert labels == {n.label for n in notices}


def test_languages_with_unseen_words(spark):
    rows = [(i, "the house and the garden are nice", "en", None, None) for i in range(5)] + [(i, "das haus und der garten sind schön", "de", None, None) for i in range(5, 10)]
    model = language_id.train(spark.createDataFrame(rows, SCHEMA))
    found = by_id(language_id.identify(table(spark, (1, "The gardens"), (2, "gärten sind"), (3, "12 !"), (4, None)), model))
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert by_id(language_id.identify(table(spark, (1, "x")), language_id.train(table(spark))))[1].lang_pred == "und"


def test_toxicity_grades_by_labelled_words(spark):
    # "vilify" and "scoundrel" stand in for insults.
    docs = table(spark, *((i, f"plain text {i} about weather" + " vilify scoundrel" * (i % 2) * (1 + i % 5)) for i in range(80)), (99, None))
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (99, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert all(r.toxic == (r.doc_id % 2 == 1 and r.doc_id != 99) for r in toxicity.grade_texts(docs, model).collect())
    assert toxicity.drop_toxic(docs, model).count() == 41
    assert toxicity.drop_toxic(docs, toxicity.train(docs, labels.limit(0))).count() == 81


def test_few_labelled_texts_are_enough_to_find_insults(spark):
    rng, plain, insults = random.Random(7), [f"w{i}" for i in range(200)], ["moron", "scum", "clown"]
    # made-up texts: every eighth holds one of three insults
    rows = [(i, " ".join(rng.choices(plain, k=40) + ([insults[i // 8 % 3]] if i % 8 == 0 else []))) for i in range(192)]
    docs = table(spark, *rows)
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(96)], "doc_id long, toxic int")
    found = toxicity.grade_texts(docs.filter("doc_id >= 96"), toxicity.train(docs, labels)).collect()
    assert sum(r.toxic for r in found if r.doc_id % 8 == 0) >= 11 and sum(r.toxic for r in found if r.doc_id % 8) <= 2


def test_rates_reach_the_wanted_mix(spark):
    docs = table(spark, *((i, "!! wow !! now !!" if i % 4 else "the thing that they think") for i in range(40)), (50, None))
    labelled = docs.selectExpr("doc_id", "text", "if(doc_id % 4 = 0, 'calm', 'loud') domain").filter("doc_id < 40")
    model = mixing.train_domains(labelled)
    mixed = mixing.with_rates(docs, model, mixing.fit_rates(docs, model, {"calm": 0.5, "loud": 0.5}))
    chances = mixing.domain_chances(mixing.traits(F.coalesce("text", F.lit(""))), model)
    rows = mixed.select("mix.*", F.array(*chances).alias("chances")).collect()
    total = sum(r.n_tokens for r in rows)
    for domain in range(2):
        assert sum(r.rate * r.n_tokens * r.chances[domain] for r in rows) == pytest.approx(total / 2, rel=0.01)
    assert all(r.rate >= 0 for r in rows) and len(rows) == 41


def test_domains_are_learned_from_words_and_repetition(spark):
    rng, shared = random.Random(5), [f"w{i}" for i in range(300)]
    topics = {"law": ["court", "judge", "appeal"], "sea": ["harbour", "tide", "anchor"]}
    rows = []
    for n in range(300):  # made-up texts: two topics in the same letters and marks, and some that go on with one word
        domain = ("law", "sea", "dull")[n % 3]
        words = rng.choices(shared, k=60) + rng.choices(topics.get(domain, topics["law"] + topics["sea"]), k=8)
        rng.shuffle(words)
        rows.append((n, " ".join(words + [rng.choice(shared)] * (200 if domain == "dull" else 0)), domain))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    held_out = docs.filter("doc_id >= 200")
    model = mixing.train_domains(docs.filter("doc_id < 200"))
    wanted = {"law": 0.5, "sea": 0.4, "dull": 0.1}
    mixed = mixing.with_rates(held_out, model, mixing.fit_rates(held_out, model, wanted)).collect()
    assert sum(r.domain == r.mix.domain for r in mixed) >= 95
    total = sum(r.mix.rate * r.mix.n_tokens for r in mixed)
    for domain, share in wanted.items():
        assert sum(r.mix.rate * r.mix.n_tokens for r in mixed if r.domain == domain) / total == pytest.approx(share, abs=0.03)


def test_rates_are_searched_until_the_mix_is_met_or_out_of_reach(spark, caplog):
    words = {"a": "one two", "b": "three four", "c": "five six"}
    labelled = spark.createDataFrame([(i, words["abc"[i % 3]], "abc"[i % 3]) for i in range(60)], "doc_id long, text string, domain string")
    model = mixing.train_domains(labelled)
    docs = table(spark, *((i, words["a" if i % 50 else "b" if i % 100 else "c"]) for i in range(2000)))
    wanted = {"a": 0.2, "b": 0.5, "c": 0.3}

    def shares(docs):
        mixed = mixing.with_rates(docs, model, mixing.fit_rates(docs, model, wanted)).select("mix.*").collect()
        return {d: sum(r.rate * r.n_tokens for r in mixed if r.domain == d) / sum(r.n_tokens for r in mixed) for d in words}

    assert shares(docs) == pytest.approx(wanted, abs=0.01) and not caplog.records
    assert shares(docs.filter("doc_id % 100 != 0"))["b"] == pytest.approx(0.5, abs=0.01)
    assert [r.levelname for r in caplog.records] == ["ERROR"] and "c 0.0" in caplog.text


def test_spliced_counts_equal_whole_ones(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["it's  one\n\n two," * 300, "a" * 3000 + " b", "<|endoftext|>x " * 200, "", None]
    found = by_id(token_counts.count_tokens(table(spark, *enumerate(texts)), file, chunk_chars=1000, overlap=200))
    whole = Tokenizer.from_file(file)
    assert [found[i].n_tokens for i in range(len(texts))] == [len(whole.encode(t or "", add_special_tokens=False)) for t in texts]
