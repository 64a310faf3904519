"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from taxoprofile.llm import spelling_variants as variants

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def made_up_words(rng, n, letters="abé", low=6, high=9):
    return sorted({"".join(rng.choices(letters, k=rng.randint(low, high))) for _ in range(n)})


def test_scan_finds_the_pairs_of_one_edit():
    rng = random.Random(5)
    for _ in range(50):
        words = made_up_words(rng, 60, low=1, high=6)
        wanted = {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}
        assert set(variants.one_edit_pairs(words)) == wanted


def test_groups_equal_brute_force_even_when_dealt_into_parts(spark, monkeypatch):
    monkeypatch.setattr(variants, "PART", 7)
    rng = random.Random(6)
    counts = {word: 5 * 3 ** rng.randint(0, 6) for word in made_up_words(rng, 300)}
    words = spark.createDataFrame([*counts.items(), ("abaaba" * 2, 4), ("ab", 100)], "word string, n long")
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    forms = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs and max(counts[b] for b in bs) >= 5 * counts[a]}

    def root(word):
        return root(forms[word]) if word in forms else word

    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in variants.group_variants(words).collect()}
    assert found == {a: (forms.get(a), root(a), n, len(near[a]), counts.get(forms.get(a))) for a, n in counts.items()}
    assert any(root(a) != b for a, b in forms.items())


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße STRASSE straßen-Laterne", None, "", "laterne", "laterne", "É" * 7 + "x1" + "abcdef" * 5000, "short"]
    docs = spark.createDataFrame([(1, t, "x", 1) for t in texts], SCHEMA)
    found = {r.word: r.n for r in variants.count_words(docs).collect()}
    assert found == {"straße": 1, "strasse": 1, "straßen": 1, "laterne": 3, "É" * 7 + "x": 1, "abcdef" * 5000: 1}


def test_no_words(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert variants.group_variants(variants.count_words(docs)).collect() == []
