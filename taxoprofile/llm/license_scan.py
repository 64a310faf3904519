"""Search for licence notices with a positional index of their rare words.

Each notice has a key phrase that must be there.  The index holds, for the rarest words of each key
phrase in the corpus, the notices they are in and their positions there.  Every such word in a file
names places where a notice would begin.  Where all indexed words of a notice name one place, its key
phrase is verified word by word, and the whole notice is scored by the rarity of the words that agree.
"""

from __future__ import annotations

import functools
import json
import math
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, let, texts

#: What separates words, which are runs of digits, ASCII letters and non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    label: str
    words: str
    key: str


#: Names by which texts mention a licence; the whole name is the key phrase.
NAMES = tuple(Notice(label, name, name) for name, label in (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
))
#: Standard notices of common licences.  Key phrases have at least two different words.
NOTICES = (
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "may be used to endorse or promote products derived from this software"),
    Notice("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "any person or organization obtaining a copy of the software and accompanying documentation"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc0", "has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
    Notice("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("gpl-2.0", "gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version", "gnu general public license as published by the free software foundation either version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version", "gnu general public license as published by the free software foundation either version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee is hereby granted"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Notice("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
    Notice("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "in no event will the authors be held liable for any damages"),
)
#: Words of each key phrase that the index holds.
INDEXED = 3


def split_words(text: Column) -> Column:
    """All words of a text.  Only the first and the last piece between gaps can be empty."""
    return let(F.split(text, GAP, -1), lambda pieces: let(F.when(F.get(pieces, F.lit(0)) == "", 2).otherwise(1), lambda first: F.slice(
        pieces, first, F.greatest(F.size(pieces) - first + F.when(F.element_at(pieces, -1) == "", 0).otherwise(1), F.lit(0)))))


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency, over all documents, of every word of the notices."""
    words = sorted({w for n in notices for w in n.words.split()})
    found = F.array_intersect(F.split(F.lower("text"), GAP, -1), F.array(*map(F.lit, words)))
    n = docs.count()
    seen = {r["word"]: r["count"] for r in docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()}
    return {w: math.log((n + 1) / (seen.get(w, 0) + 0.5)) for w in words}


def _start(words: str, part: str) -> int:
    """Position of the words of ``part`` within ``words``."""
    return len(f" {words} ".split(f" {part} ")[0].split())


def _table(rows: list[dict], schema: str) -> Column:
    """The rows as one constant array of structs."""
    return F.from_json(F.lit(json.dumps(rows)), schema)


def rare_words(key: str, rarity: dict[str, float]) -> list[str]:
    """The words of a key phrase that the index holds, rarest first."""
    return sorted(set(key.split()), key=lambda w: (-rarity[w], w))[:INDEXED]


def _agreed(hits: Column, notices: tuple[Notice, ...], rarity: dict[str, float]) -> Column:
    """Places that all indexed words of a notice agree on, as start * number of notices + notice, in ascending order.

    Each word of ``hits`` (word, at) gives one place for each of its postings.  Sorted, equal places
    stand together, and a place is complete where as many are equal as the notice has postings.
    """
    many, postings = len(notices), {}
    for no, notice in enumerate(notices):
        for word in rare_words(notice.key, rarity):
            # A word that the key phrase repeats is indexed at its first position.
            postings.setdefault(word, []).append(no - notice.key.split().index(word) * many)
    words = sorted(postings)
    index = _table([{"shifts": postings[w]} for w in words], "array<struct<shifts: array<long>>>")
    number = F.array(*map(F.lit, words))
    needed = F.array(*(F.lit(len(rare_words(n.key, rarity))) for n in notices))
    named = F.flatten(F.transform(hits, lambda h: F.transform(F.get(index, (F.array_position(number, h["word"]) - 1).cast("int"))["shifts"], lambda shift: h["at"] * many + shift)))
    return let(F.sort_array(F.filter(named, lambda place: place >= 0)), lambda places: F.filter(
        places, lambda place, i: F.get(places, (i - F.get(needed, (place % many).cast("int")) + 1).cast("int")) == place))


def _verified(words: Column, places: Column, notices: tuple[Notice, ...], rarity: dict[str, float]) -> Column:
    """The agreed places whose key phrase is there in full: label, start, share."""
    rows = [{"label": n.label, "key": n.key, "size": len(n.key.split()), "before": _start(n.words, n.key), "words": n.words.split(),
             "weights": [rarity[w] / sum(rarity[v] for v in n.words.split()) for w in n.words.split()]} for n in notices]
    table = _table(rows, "array<struct<label: string, key: string, size: int, before: int, words: array<string>, weights: array<double>>>")

    def check(place: Column) -> Column:
        start = F.floor(place / len(notices)).cast("int")

        def compare(notice: Column) -> Column:
            whole = ascii_lower(F.array_join(F.slice(words, start + 1, notice["size"]), " ")) == notice["key"]
            agree = F.transform(notice["words"], lambda w, i: F.when(ascii_lower(F.get(words, start - notice["before"] + i)) == w, F.get(notice["weights"], i)).otherwise(0.0))
            share = F.least(F.aggregate(agree, F.lit(0.0), lambda a, b: a + b), F.lit(1.0))
            return F.when(whole, F.struct(notice["label"].alias("label"), start.cast("long").alias("start"), share.alias("share")))

        return let(F.get(table, (place % len(notices)).cast("int")), compare)

    return F.array_compact(F.transform(places, check))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words and ``places`` (label, start, share), in text order.

    ``start`` is the word, from 0, at which the key phrase begins, and ``share`` how much of the whole
    notice is there, words weighed by rarity.  Null and empty texts have no words.  Equal rows have
    equal results.  Places with one start come in the order of ``notices``.
    """
    docs = texts(docs)
    rarity = word_rarity(docs, notices)
    rare = [rare_words(n.key, rarity) for n in notices]
    every = sorted({w for words in rare for w in words})

    def search(words: Column) -> Column:
        marked = F.transform(words, lambda w, i: F.when(F.lower(w).isin(every), F.struct(ascii_lower(w).alias("word"), i.cast("long").alias("at"))))
        return let(F.array_compact(marked), lambda hits: _verified(words, _agreed(hits, notices, rarity), notices, rarity))

    possible = let(F.lower("text"), lambda t: functools.reduce(operator.or_, (functools.reduce(operator.and_, (F.contains(t, F.lit(w)) for w in words)) for words in rare)))
    none = F.array().cast("array<struct<label: string, start: long, share: double>>")
    found = let(split_words(F.col("text")), lambda words: F.struct(F.size(words).cast("long").alias("n_words"), F.when(possible, search(words)).otherwise(none).alias("places")))
    return docs.select("doc_id", found.alias("f")).select("doc_id", "f.n_words", "f.places")
