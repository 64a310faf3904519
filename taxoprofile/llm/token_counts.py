"""Exact token counts of documents of any length.

Texts up to a chunk's size are encoded whole.  A longer one is cut into chunks that overlap, which
different tasks encode.  Where two chunks overlap, both show where words begin; from the first
place on where they agree, the later chunk's tokens are those of the whole text, because the
tokenizer splits text into words from left to right.  Counts are spliced there.  If no place
agrees (one word fills the overlap), the text is cut anew with a wider overlap.
"""

from __future__ import annotations

import functools
import itertools
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import texts
from .tokens import text_slices

#: Characters at a chunk's end whose words may go on, or be part of a special token, beyond it.
UNSURE = 64


#: What the splitting patterns of byte-level tokenizers count as white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the space before it, apart from punctuation after it; or any run up to the next space.
PIECE = re.compile(f"[{SPACE}]*+[a-zA-Z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff]++(?=[.,;:!?*%$&#|])|[{SPACE}]*+[^{SPACE}]++|[{SPACE}]++")
MOST_PIECES = 1_000_000


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _PieceCounts(dict):
    """Token counts of the pieces of text met so far, a word with the white space before it each.

    Byte-level tokenizers always begin a new word where white space follows another character, or
    punctuation a letter, so the counts of such pieces add up to that of the text.  Texts repeat
    most of their pieces.  Tokenizers with other rules encode whole texts.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = _tokenizer(definition)
        rules = json.loads(definition)
        words = rules.get("pre_tokenizer") or {}
        self.whole = rules.get("normalizer") is not None or words.get("type") != "ByteLevel" or words.get("add_prefix_space") or not words.get("use_regex", True)
        self.whole = bool(self.whole or any(re.search(f"^\\w|[{SPACE}]", t["content"]) or t.get("lstrip") or t.get("rstrip") for t in rules.get("added_tokens", [])))

    def count(self, texts: list[str]) -> list[int]:
        if self.whole:
            return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        pieces = [PIECE.findall(t) for t in texts]
        if len(self) > MOST_PIECES:
            self.clear()
        new = list(set(itertools.chain.from_iterable(pieces)).difference(self))
        self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        return [sum(map(self.__getitem__, found)) for found in pieces]


@functools.lru_cache(maxsize=2)
def _piece_counts(definition: str) -> _PieceCounts:
    return _PieceCounts(definition)


def whole_counts(text: Column, definition: str) -> Column:
    """Number of tokens of ``text``, encoded in one piece without added special tokens."""

    @F.arrow_udf("long")
    def count(batch: pa.Array) -> pa.Array:
        parts = text_slices(pa.RecordBatch.from_arrays([batch], names=["text"]), "text", 1 << 20)
        return pa.array([n for part in parts for n in _piece_counts(definition).count(part.column("text").to_pylist())], pa.int64())

    return count(text)


def _word_starts(encoding, skip: int = 0) -> dict[int, int]:
    """Character at which each word begins, with the number of tokens before it."""
    starts, previous, seen = {}, None, 0
    for i, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if i == 0 or word is None or word != previous:
            seen += 1
            if seen > skip:
                starts.setdefault(begin, i)
        previous = word
    return starts


def spliced_count(tokenizer, chunk: str, step: int, overlap: int) -> int | None:
    """Tokens that a chunk adds to its text's count; None if it can't be aligned with the next one.

    ``chunk`` has ``step`` characters of its own and an overlap, or less if it ends the text.  The
    result is the chunk's tokens up to the place agreed on, less what the next chunk has before it.
    """
    mine = tokenizer.encode(chunk, add_special_tokens=False)
    if len(chunk) < step + overlap:
        return len(mine)
    following = _word_starts(tokenizer.encode(chunk[step:], add_special_tokens=False), skip=2)
    own = _word_starts(mine)
    shared = [at for at in following if at + UNSURE < overlap and at + step in own]
    return own[min(shared) + step] - following[min(shared)] if shared else None


def _cut(text: Column, step: int, overlap: int) -> Column:
    """The overlapping chunks of a text; the last is shorter than ``step + overlap`` characters."""

    @F.arrow_udf("array<string>")
    def cut(batch: pa.Array) -> pa.Array:
        return pa.array([[t[a:a + step + overlap] for a in range(0, max(len(t) - overlap, 0) + 1, step)] for t in batch.to_pylist()], pa.list_(pa.string()))

    return cut(text)


def _long_counts(docs: DataFrame, definition: str, step: int, overlap: int) -> DataFrame:
    @F.arrow_udf("long")
    def count(batch: pa.Array) -> pa.Array:
        return pa.array([spliced_count(_tokenizer(definition), t.as_py(), step, overlap) for t in batch], pa.int64())

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("content"),
                       _cut(F.col("text"), step, overlap).alias("chunks"))
    chunks = rows.select("doc_id", "row", "n_bytes", "content", F.posexplode("chunks").alias("part", "chunk"))
    return (
        chunks.repartition("row", "part").withColumn("n", count("chunk"))
        .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_bytes").cast("long").alias("n_bytes"), F.first("content").alias("content"),
                            F.when(F.count("n") == F.count("*"), F.sum("n")).alias("n_tokens"))
    )


def count_tokens(docs: DataFrame, tokenizer_json: str, chunk_chars: int = 1 << 16, overlap: int = 1 << 10) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens, as encoding the whole text gives them.

    ``tokenizer_json`` is the file of a tokenizer that splits text into words from left to right.
    Null and empty texts have 0 tokens; each of several equal rows is counted.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()
    docs = texts(docs)
    fits = F.octet_length("text") <= chunk_chars
    counted = docs.filter(fits).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), whole_counts(F.col("text"), definition).alias("n_tokens"))
    rest = docs.filter(~fits)
    while True:
        found = cut_lineage(_long_counts(rest, definition, max(chunk_chars, 4 * overlap), overlap))
        counted = counted.unionByName(found.filter("n_tokens is not null").select(*counted.columns))
        failed = found.filter("n_tokens is null").select(F.col("doc_id").alias("id"), "content").distinct()
        if failed.isEmpty():
            return counted
        rest = rest.join(failed, rest["doc_id"].eqNullSafe(failed["id"]) & (F.xxhash64(rest["text"]) == failed["content"]), "left_semi")
        overlap *= 8
