"""Near-duplicate documents by weighted MinHash over TF-IDF weighted word shingles.

1. Document frequencies of shingles are counted over the whole corpus, in a table of hashed cells.
2. Improved consistent weighted sampling draws samples of each distinct text's shingles: two texts
   share a sample with a chance equal to their weighted Jaccard similarity.  Bands of samples make
   bucket keys.
3. Every member of a bucket is compared with the bucket's first text.  Where some are unlike it, members
   are also compared with the text that has most in common with others, and then with those texts, not
   connected yet, that share a shingle rare enough to allow for a similar pair.  Copies are never
   expanded into all pairs.
4. Documents linked directly or through others form one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import texts
from .tokens import mix, shingles, text_slices, word_hashes

WIDTH = 5
BANDS, ROWS = 12, 4
CELL_BITS = 16
#: Shingles are told apart by this many bits, which leaves room for the text's number in a 64-bit key.
ID_BITS = 44
_POOL_BITS = 16


def _distinct_shingles(texts_: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order of text, how often each occurs, and the text it is in."""
    found, owner = shingles(*word_hashes(texts_), WIDTH)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(ID_BITS)) | (found >> np.uint64(64 - ID_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first] & np.uint64((1 << ID_BITS) - 1), np.diff(np.append(first, len(keys))), (keys[first] >> np.uint64(ID_BITS)).astype(np.int64)


def _cells(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(ID_BITS - CELL_BITS)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of a shingle by cell: 2 if hardly any document has it, towards 1 if all have.

    The table has a fixed size, so rare shingles of a cell share their count; as both counts and
    documents grow with the corpus, that leaves weights as they are.  The narrow range keeps an edited
    word, whose shingles are rare, from outweighing all that two copies share.
    """

    def count(batches):
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                total += np.bincount(_cells(_distinct_shingles(part.column("text"))[0]), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], names=["cell", "docs"])

    table = docs.select("text").mapInArrow(count, "cell int, docs long").groupBy("cell").agg(F.sum("docs").alias("docs")).toArrow()
    n, seen = max(docs.count(), 1), np.zeros(1 << CELL_BITS)
    seen[np.asarray(table["cell"])] = np.asarray(table["docs"])
    return (1 + np.log((n + 1) / (np.minimum(seen, n) + 1)) / np.log(n + 1)).astype(np.float32)


def _pool() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random r and ln c (both Gamma(2, 1)) and beta (uniform) that shingles pick by hash."""
    rng = np.random.default_rng(5)
    size = 1 << _POOL_BITS
    return rng.gamma(2, 1, size).astype(np.float32) + np.float32(1e-3), np.log(rng.gamma(2, 1, size)).astype(np.float32), rng.random(size, dtype=np.float32)


def _band_keys(texts_: pa.Array, weights: np.ndarray, pool) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys, one row of ``BANDS`` for each text that has words, and the texts' numbers."""
    ids, counts, owner = _distinct_shingles(texts_)
    if not len(ids):
        return np.zeros((0, BANDS), dtype=np.int64), np.zeros(0, dtype=np.int64)
    log_weight = np.log(weights[_cells(ids)] * counts.astype(np.float32))
    starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    r_pool, c_pool, beta_pool = pool
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    spread = mix(ids)
    for k in range(BANDS * ROWS):
        drawn = spread * np.uint64(2 * k + 1)
        pick = (drawn >> np.uint64(64 - _POOL_BITS)).astype(np.int32)
        r, beta = r_pool[pick], beta_pool[pick]
        step = np.floor(log_weight / r + beta)
        value = c_pool[pick] - r * (step - beta) - r
        bits = value.view(np.int32)
        ordered = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64)
        name = (spread ^ (step.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) & np.uint64(0xFFFFFFFF)
        sample = np.minimum.reduceat((ordered << 32) | name.view(np.int64), starts)
        band = keys[:, k // ROWS]
        band[:] = mix(band + (sample & 0xFFFFFFFF).view(np.uint64) + np.uint64(k + 1))
    return keys.view(np.int64), owner[starts]


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, ``content`` (two hashes of the word sequence; null without words) and ``bands``."""

    @F.arrow_udf("struct<content: struct<a: long, b: long>, bands: array<long>>")
    def sign(batch: pa.Array) -> pa.Array:
        parts, pool = [], _pool()
        for part in text_slices(pa.RecordBatch.from_arrays([batch], names=["text"]), "text", 1 << 20):
            column = part.column("text")
            words, offsets = word_hashes(column)
            at = np.arange(len(words), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + at * np.uint64(salt)))]) for salt in (3, 0x5851F42D4C957F2D)]
            a, b = ((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums)
            keys, who = _band_keys(column, weights, pool)
            empty = np.diff(offsets) == 0
            lists = np.zeros((len(column), BANDS), dtype=np.int64)
            lists[who] = keys
            content = pa.StructArray.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"], mask=pa.array(empty))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * BANDS), pa.array(lists.ravel()))
            parts.append(pa.StructArray.from_arrays([content, bands], names=["content", "bands"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("content", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("bands", pa.list_(pa.int64()))]))

    return docs.select("doc_id", F.xxhash64("text").alias("raw"), sign("text").alias("s")).select("doc_id", "raw", "s.content", "s.bands")


def weighted_jaccard(one: Column, other: Column, weights: np.ndarray) -> Column:
    """Sum of the lesser weights over sum of the greater ones, a shingle's weight being count times rarity."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        result = []
        for part in text_slices(pa.RecordBatch.from_arrays([left, right], names=["a", "b"]), "a", 1 << 20):
            sides = []
            for name in ("a", "b"):
                ids, counts, owner = _distinct_shingles(part.column(name))
                weight = weights[_cells(ids)].astype(float) * counts
                sides.append(((owner.astype(np.uint64) << np.uint64(ID_BITS)) | ids, weight, np.bincount(owner, weights=weight, minlength=part.num_rows)))
            shared, i, j = np.intersect1d(sides[0][0], sides[1][0], assume_unique=True, return_indices=True)
            both = np.bincount((shared >> np.uint64(ID_BITS)).astype(np.int64), weights=np.minimum(sides[0][1][i], sides[1][1][j]), minlength=part.num_rows)
            result.append(both / np.maximum(sides[0][2] + sides[1][2] - both, 1e-12))
        return pa.array(np.concatenate(result) if result else np.zeros(0))

    return compare(one, other)


def _weighted_shingles(contents: DataFrame, weights: np.ndarray) -> DataFrame:
    """content, total (weight of the text), shingle and weight: one row for each distinct shingle of a text."""

    @F.arrow_udf("struct<total: double, shingles: array<struct<shingle: long, weight: double>>>")
    def weigh(batch: pa.Array) -> pa.Array:
        ids, counts, owner = _distinct_shingles(batch)
        weight = weights[_cells(ids)].astype(float) * counts
        offsets = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(ids.view(np.int64)), pa.array(weight)], names=["shingle", "weight"])
        return pa.StructArray.from_arrays([pa.array(np.bincount(owner, weights=weight, minlength=len(batch)).astype(float)), pa.ListArray.from_arrays(pa.array(offsets), rows)], names=["total", "shingles"])

    return contents.select("content", weigh("text").alias("w")).select("content", "w.total", F.inline("w.shingles"))


def rare_shingles(contents: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The shingles by which texts of ``contents`` can find similar ones: content, total, common, shingle, reach.

    ``reach`` is the weight of a shingle and all commoner ones of the text.  The rarest shingle that two
    similar texts share reaches at least ``threshold`` of either one's total, so only such shingles are
    listed.  ``common`` is the weight of all shingles that other texts have too.
    """
    found = _weighted_shingles(contents, weights)
    shared = found.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    text = Window.partitionBy("content")
    commoner = text.orderBy(F.desc("texts"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = found.join(shared, "shingle").withColumns({"reach": F.sum("weight").over(commoner) * (1 + 1e-9), "common": F.sum("weight").over(text)})
    return ranked.filter(F.col("reach") >= threshold * F.col("total")).select("content", "total", "common", "shingle", "reach")


def rare_partners(rare: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts that can be similar by their ``rare_shingles`` and aren't connected by ``roots``.

    No similar pair is lost, and texts that each differ from all others in many places meet nobody,
    however many there are.
    """
    rare = rare.join(roots.withColumnRenamed("node", "content"), "content", "left").withColumn("root", F.coalesce("root", "content"))
    several = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("shingle")
    rare = rare.join(several, "shingle", "left_semi")
    one, other = (rare.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("content", "root", "total", "reach"))) for side in "ab")
    enough = F.least("reach_a", "reach_b") >= (F.col("total_a") + F.col("total_b")) * (threshold / (1 + threshold))
    met = one.join(other, "shingle").filter((F.col("content_a") < F.col("content_b")) & (F.col("root_a") != F.col("root_b")) & enough)
    return met.select(F.col("content_a").alias("a"), F.col("content_b").alias("b")).distinct()


def similar_links(buckets: DataFrame, contents: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Pairs (a, b) of similar distinct texts, enough to connect all that share a bucket and are similar."""

    def similar(pairs: DataFrame) -> DataFrame:
        left, right = (contents.select(F.col("content").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
        return pairs.join(left, "a").join(right, "b").select("a", "b", (weighted_jaccard(F.col("text_a"), F.col("text_b"), weights) >= threshold).alias("similar"))

    first = buckets.groupBy("band").agg(F.min("content").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = buckets.withColumnRenamed("content", "b").join(first, "band").filter("a <> b")
    with_first = cut_lineage(similar(members.select("a", "b").distinct()))
    mixed = members.join(with_first, ["a", "b"]).groupBy("band").agg(F.count("*").alias("n"), F.bool_and("similar").alias("alike")).filter("n > 1 and not alike")
    loose = buckets.join(mixed, "band", "left_semi")
    rare = cut_lineage(rare_shingles(contents.join(loose.select("content").distinct(), "content", "left_semi"), weights, threshold))

    able = loose.join(rare.groupBy("content").agg(F.first(F.col("common") / F.col("total")).alias("share")), "content")
    central = able.groupBy("band").agg(F.max(F.struct("share", "content"))["content"].alias("a"))
    with_central = able.withColumnRenamed("content", "b").join(central, "band").filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = cut_lineage(with_first.unionByName(similar(with_central.join(with_first, ["a", "b"], "left_anti"))).filter("similar").select("a", "b"))
    rest = similar(rare_partners(rare, connected(links), threshold))
    return links.unionByName(rest.filter("similar").select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """Least node that each node of ``links`` (a, b) is connected with: node, root.

    Every round takes the least root among a node and its neighbours, then that root's own root, so
    rounds grow with the logarithm of a chain's length.
    """
    links = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = cut_lineage(links.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")))
    while True:
        near = links.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        after = cut_lineage(lower.join(above, "root", "left").select("node", "old", F.least("root", F.coalesce("top", "root")).alias("root")))
        roots = after.select("node", "root")
        if after.filter("old <> root").isEmpty():
            return roots


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, raw (hash of its text), group_id and kept.

    Documents of one group have the group's least doc_id as ``group_id``; one row of it is kept.  A
    text without words is like no other: it is its own group.  Null text counts as empty.  Equal rows
    are copies; of rows equal in doc_id and text, ``kept`` is true for each.
    """
    docs = texts(docs)
    weights = shingle_weights(docs)
    signed = cut_lineage(signatures(docs, weights))
    worded = signed.filter("content is not null")
    distinct = worded.groupBy("content").agg(F.min(F.struct("doc_id", "raw")).alias("first"), F.first("bands").alias("bands"))
    buckets = distinct.select("content", F.posexplode("bands").alias("no", "key")).select("content", F.struct("no", "key").alias("band"))
    crowded = buckets.groupBy("band").count().filter("count > 1").select("band")
    buckets = cut_lineage(buckets.join(crowded, "band", "left_semi"))
    met = distinct.join(buckets.select("content").distinct(), "content", "left_semi").select("content", F.col("first.doc_id").alias("id"), F.col("first.raw").alias("of"))
    contents = cut_lineage(docs.join(met, docs["doc_id"].eqNullSafe(met["id"]) & (F.xxhash64(docs["text"]) == met["of"])).select("content", "text").dropDuplicates(["content"]))
    roots = connected(similar_links(buckets, contents, weights, threshold)).select(F.col("node").alias("content"), "root")
    classes = distinct.join(roots, "content", "left").select("content", "first", F.coalesce("root", "content").alias("root"))
    heads = classes.groupBy("root").agg(F.min("first").alias("head"))
    grouped = worded.join(classes.join(heads, "root").select("content", "head"), "content")
    return grouped.select("doc_id", "raw", F.col("head.doc_id").alias("group_id"), F.struct("doc_id", "raw").eqNullSafe(F.col("head")).alias("kept")).unionByName(
        signed.filter("content is null").select("doc_id", "raw", F.col("doc_id").alias("group_id"), F.lit(True).alias("kept")))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each group, with all its columns; of rows equal in doc_id and text, one stays."""
    gone = group_near_duplicates(docs, threshold).filter("not kept").select(F.col("doc_id").alias("id"), F.col("raw").alias("of"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"))
    stay = rows.join(gone.distinct(), F.col("own").eqNullSafe(F.col("id")) & (F.col("content") == F.col("of")), "left_anti")
    return stay.dropDuplicates(["own", "content"]).select("row.*")
