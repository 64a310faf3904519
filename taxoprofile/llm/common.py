"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_STEPS = 1_000_000


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, null text as an empty one; other columns can't clash with results."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """All rows if there are at most ``limit``, else about ``limit`` of them, picked by a hash of ``key``.

    The same rows are picked on every run, wherever they are stored.
    """
    n = rows.count()
    if n <= limit:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(SAMPLE_STEPS)) < limit * SAMPLE_STEPS // n)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(values: Column) -> Column:
    """Sum of each element of an int array and all before it.

    Sums of blocks of about sqrt(n) elements are kept, so long arrays don't take quadratic time.
    """
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def within(v: Column, size: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), ((F.size(v) - 1) / size).cast("int")), lambda b: total(F.slice(v, b * size + 1, size)))
        block = lambda i: (i / size).cast("int")
        return let(blocks, lambda sums: F.transform(v, lambda _, i: total(F.slice(sums, F.lit(1), block(i))) + total(F.slice(v, block(i) * size + 1, i % size + 1))))

    return F.when(F.size(values) > 0, let(values, lambda v: let(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda size: within(v, size)))).otherwise(F.array().cast("array<int>"))
