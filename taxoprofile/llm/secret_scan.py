"""Search for secrets: known formats by pattern, and strings that look random by a character model.

Two Markov models of adjacent characters, one of random strings and one of ordinary identifiers, are
learned from labelled samples.  A long string counts as random if the first model explains it better
by a wide margin for each of its characters.  Everything runs as built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample, let, running_sums, texts

#: Kind, pattern, group that holds the secret, and the least length of that group.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: Cheap test that a text can hold a match that is long enough.
HINTS = {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}
RANDOM = "random"
STRING = r"[A-Za-z0-9+/_=-]{20,}"
WORD = r"[A-Za-z]{2,}"
SYMBOLS = 128
#: Characters that may follow another, and the share of chance spread evenly over them.
FOLLOWERS = 64
EVEN = 0.1
SPANS = "array<struct<kind: string, start: int, end: int, rank: int>>"


def _matches(text: Column, kind: str, rank: int, pattern: str, keep) -> Column:
    """Spans (in characters) of the pattern's leftmost matches for which ``keep(index)`` holds."""
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def spans(sizes: Column) -> Column:
        ends = running_sums(F.zip_with(F.slice(gaps, F.lit(1), F.size(sizes)), sizes, lambda gap, size: gap + size))
        return F.zip_with(ends, sizes, lambda end, size: F.struct(F.lit(kind).alias("kind"), (end - size).alias("start"), end.alias("end"), F.lit(rank).alias("rank")))

    return let(lengths, lambda sizes: F.filter(spans(sizes), lambda _, i: keep(i))).cast(SPANS)


def _pairs(value: Column) -> Column:
    """Codes of adjacent characters of an ASCII string, first * 128 + second."""
    codes = F.transform(F.split(value, ""), F.ascii)
    return let(codes, lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * SYMBOLS + b))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of every pair of adjacent characters.

    ``samples`` has ASCII strings ``value`` and whether each is ``random``; rows with nulls are left
    out, and repeated ones count again.  A part of each model's chance is spread evenly over 64
    followers, so that no rare pair decides alone.  Without samples all ratios are 0 and nothing is
    found to be random.
    """
    pairs = samples.filter("value is not null and random is not null and length(value) > 1").select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    firsts: dict = {}
    for (random, pair), n in counts.items():
        firsts[random, pair // SYMBOLS] = firsts.get((random, pair // SYMBOLS), 0) + n

    def chance(random: bool, pair: int) -> float:
        seen = firsts.get((random, pair // SYMBOLS))
        return (1 - EVEN) * (counts.get((random, pair), 0) / seen if seen else 1 / FOLLOWERS) + EVEN / FOLLOWERS

    return [math.log(chance(True, pair) / chance(False, pair)) for pair in range(SYMBOLS * SYMBOLS)]


def _identifiers(text: Column) -> Column:
    """What a text's words look like in code: three at a time as names, paths and constants, then a number, a date and an id."""

    def styled(three: Column, at: Column) -> Column:
        low = F.transform(three, F.lower)
        style = (at / 3).cast("int") % 5
        return (F.when(style == 0, F.array_join(low, "_")).when(style == 1, F.array_join(F.transform(three, F.initcap), ""))
                .when(style == 2, F.array_join(low, "/")).when(style == 3, F.array_join(low, "-")).otherwise(F.upper(F.array_join(low, "_"))))

    names = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1)), F.lit(3)), lambda at: styled(F.slice(words, at, F.lit(3)), at)))
    digest = F.md5(text)
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    date = F.date_add(F.lit("2020-01-01").cast("date"), F.pmod(F.crc32(text), F.lit(3650)).cast("int")).cast("string")
    return F.concat(names, F.array(F.lpad(F.length(text).cast("string"), 12, "0"), date, F.concat_ws("-", *parts)))


def labelled_strings(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Samples from about ``max_documents`` texts at most: secrets of known formats, and their words as identifiers."""
    text = F.col("text")

    def known(kind: str, pattern: str, group: int, least: int) -> Column:
        values = F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda s: F.length(s) >= least)
        return F.when(text.rlike(HINTS[kind]), values).otherwise(F.array().cast("array<string>"))

    secrets = [known(*rule) for rule in PATTERNS]
    sample = bounded_sample(docs.filter("text is not null").select("doc_id", "text"), "doc_id", max_documents)
    found = sample.select(F.explode(F.array(F.struct(F.lit(True).alias("random"), F.concat(*secrets).alias("values")),
                                            F.struct(F.lit(False).alias("random"), _identifiers(text).alias("values")))).alias("s"))
    return found.select("s.random", F.explode("s.values").alias("value"))


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 0.6) -> DataFrame:
    """One row per document: doc_id and ``spans`` (kind, start, end; ends are exclusive) in text order.

    Kinds are those of ``PATTERNS``, and ``random`` for strings of 20 or more characters whose
    log-likelihood ratio is at least ``least_ratio`` for each pair of characters on average.  Spans of
    different kinds may overlap.  Null and empty texts have none; equal rows have equal results.
    """
    docs, text = texts(docs), F.col("text")
    nothing = F.array().cast(SPANS)
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")

    def known(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda s: _matches(text, kind, rank, pattern, lambda i: F.length(F.get(s, i)) >= least))
        return F.when(text.rlike(HINTS[kind]), spans).otherwise(nothing)

    found = [known(rank, *rule) for rank, rule in enumerate(PATTERNS)]
    strings = F.regexp_extract_all(text, F.lit(STRING), F.lit(0))
    ratio = lambda value: F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (F.length(value) - 1)
    scored = let(F.transform(strings, ratio), lambda s: F.when(F.exists(s, lambda r: r >= least_ratio), _matches(text, RANDOM, len(PATTERNS), STRING, lambda i: F.get(s, i) >= least_ratio)).otherwise(nothing))
    found.append(F.when(text.rlike(STRING), scored).otherwise(nothing))
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"])
    return docs.select("doc_id", F.concat(*found).alias("spans")).select("doc_id", F.when(F.size("spans") > 1, F.array_sort("spans", order)).otherwise(F.col("spans")).alias("spans"))
