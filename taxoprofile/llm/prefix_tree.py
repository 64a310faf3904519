"""Trie of conversations by their turns: which beginnings are shared, and what sharing them saves.

Distinct conversations are sorted, so that every node of the trie is a run of neighbours.  Each
batch of them is a shard: its trie is a string of balanced parentheses, one pair a node.  The
excess of open over closed ones is kept with its least value in every block, which finds a node's
closing parenthesis, and so its subtree, without a walk.  Counts of leaves and sums of bytes over
a subtree are differences of running totals.

Only the nodes on a shard's first and last path, its spines, can go on in other shards.  Their
parts are added up, less what both sides of a border counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Bytes of a turn's digest; a path is the digests of its turns end to end.
STEP = 16
#: Conversation ids that are joined into one text before hashing.
IDS = 10_000
#: Parentheses in a block.
BLOCK = 64

NODE = ("spine boolean, key binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_bytes long, ends_sha256 string")
#: Ends of a partition's paths: ``edge`` is 0 for its first path and 1 for its last.
EDGE = "edge int, path binary, sizes array<int>"
_COLUMNS = [field.split()[0] for field in f"{NODE}, {EDGE}".split(", ")]
NO_IDS = hashlib.sha256(b"").hexdigest()


def dialogues(conversations: DataFrame, *keys: str) -> DataFrame:
    """``conv_id, turns`` (and ``keys``) for each conversation; turns are (role, text) in order of ``turn``, null first.

    Null role or text becomes empty.  Rows of equal ``turn`` go by role, then text; repeated rows all stay.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(row)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.groupBy(*keys, "conv_id").agg(turns.alias("turns"))


def distinct_paths(talks: DataFrame) -> DataFrame:
    """``path, sizes, n, conv_id, ends_sha256`` for each distinct sequence of turns, among ``dialogues``.

    ``ends_sha256`` hashes the ascending ids of the conversations that are this sequence, joined by
    commas.  Ids are joined in blocks first, so that no row holds all ids of a very common one.
    """
    digest = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))
    paths = talks.select("conv_id", F.unhex(F.array_join(F.transform("turns", digest), "")).alias("path"), F.transform("turns", lambda t: F.octet_length(t["text"])).alias("sizes"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = paths.groupBy("path", "sizes", F.floor(F.col("conv_id") / IDS).alias("block")).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))

    def hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        found = []
        for path, parts in groupby(rows, key=lambda row: row.path):
            first = next(parts)
            digest, n = hashlib.sha256(first.ids.encode()), first.n
            for part in parts:
                digest.update(b"," + part.ids.encode())
                n += part.n
            found.append((path, first.sizes, n, first.conv_id, digest.hexdigest()))
            if len(found) == IDS:
                yield pd.DataFrame(found, columns=["path", "sizes", "n", "conv_id", "ends_sha256"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["path", "sizes", "n", "conv_id", "ends_sha256"])

    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInPandas(hash_ids, "path binary, sizes array<int>, n long, conv_id long, ends_sha256 string")


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths share from their start."""
    at = 0
    while at < min(len(a), len(b)) and a[at:at + STEP] == b[at:at + STEP]:
        at += STEP
    return at // STEP


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each one of ``opens``: the first later one where the excess is lower."""
    blocks = np.append(excess, np.full(-len(excess) % BLOCK, excess[-1])).reshape(-1, BLOCK)
    lows = blocks.min(axis=1)
    goal, block = excess[opens] - 1, opens // BLOCK
    low_enough = (blocks[block] <= goal[:, None]) & (np.arange(BLOCK) > (opens % BLOCK)[:, None])
    further = np.flatnonzero(~low_enough.any(axis=1))
    going = further
    while len(going):
        block[going] += 1
        going = going[lows[block[going]] > goal[going]]
    low_enough[further] = blocks[block[further]] <= goal[further, None]
    return block * BLOCK + low_enough.argmax(axis=1)


def _keys(path: bytes) -> list[bytes]:
    """Key of each node on a path, root first."""
    digest, keys = hashlib.md5(), []
    keys.append(digest.digest())
    for at in range(0, len(path), STEP):
        digest.update(path[at:at + STEP])
        keys.append(digest.digest())
    return keys


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of the trie over sorted, distinct paths, with the totals of their subtrees."""
    paths = rows["path"].tolist()
    depths = np.array([len(path) // STEP for path in paths])
    common = np.array([-1, *map(_common, paths, paths[1:])])
    opened = depths - common
    closed = np.append(np.append(0, depths[:-1] - common[1:]), depths[-1] + 1)
    signs = np.repeat(np.tile([-1, 1], len(paths) + 1)[:-1], np.stack([closed, np.append(opened, 0)], axis=1).ravel()[:-1])
    excess, opens = np.cumsum(signs), np.flatnonzero(signs == 1)
    closes = np.concatenate([find_close(excess, part) for part in np.array_split(opens, len(opens) // 100_000 + 1)])

    def within(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        totals = np.append(0, np.cumsum(values))
        return totals[end] - totals[start]

    node, depth = np.arange(len(opens)), excess[opens] - 1
    first = np.repeat(np.arange(len(paths)), opened)
    last_nodes = np.cumsum(opened) - 1
    after = np.searchsorted(opens[last_nodes], closes)
    node_after = np.searchsorted(opens, closes)
    n_convs = within(rows["n"].to_numpy(), first, after)
    sizes = np.concatenate([[0], *(size[max(shared, 0):] for size, shared in zip(rows["sizes"], common))]).astype(np.int64)
    ids = np.append(rows["conv_id"].to_numpy(), np.iinfo(np.int64).max)
    conv_id = np.minimum.reduceat(ids, np.stack([first, after], axis=1).ravel())[::2]
    by_depth = np.sort(depth * len(node) + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * len(node) + node) - 1] % len(node)
    parent[0] = 0
    ends = np.full(len(node), NO_IDS, dtype=object)
    ends[last_nodes] = rows["ends_sha256"]
    key = np.full(len(node), None, dtype=object)
    for path, end in ((paths[0], last_nodes[0]), (paths[-1], last_nodes[-1])):
        for name in reversed(_keys(path)):
            key[end], end = name, parent[end]
    return pd.DataFrame({
        "spine": pd.notna(key), "key": key, "parent": np.where(node > 0, key[parent], None), "conv_id": conv_id, "depth": depth,
        "parent_conv_id": conv_id[parent], "n_convs": n_convs, "n_children": np.bincount(parent[1:], minlength=len(node)),
        "n_leaves": within(signs[:-1] > signs[1:], opens, closes), "saved_bytes": within((n_convs - 1) * sizes, node, node_after), "ends_sha256": ends})


def _whole(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` with all columns of the stage's schema, those it lacks as nulls."""
    return rows.assign(**{c: None for c in _COLUMNS if c not in rows})[_COLUMNS]


def _border(before: bytes, path: bytes, sizes: np.ndarray) -> pd.DataFrame:
    """What to add to the nodes that two neighbouring paths share, as both their shards counted them."""
    shared = _common(before, path)
    keys, depth = _keys(path)[:shared + 1], np.arange(shared + 1)
    counted = np.append(0, sizes[:shared]).astype(np.int64)
    return _whole(pd.DataFrame({
        "spine": True, "key": keys, "parent": [None, *keys[:-1]], "depth": depth, "n_convs": 0, "n_children": -(depth < shared).astype(int),
        "n_leaves": -int(shared * STEP == len(before)), "saved_bytes": np.cumsum(counted[::-1])[::-1]}))


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    before = None
    for rows in batches:
        if rows.empty:
            continue
        if before is None:
            yield _whole(rows[:1][["path", "sizes"]].assign(edge=0))
        else:
            yield _border(before["path"].iloc[0], rows["path"].iloc[0], rows["sizes"].iloc[0])
        yield _whole(shard_nodes(rows))
        before = rows[-1:]
    if before is not None:
        yield _whole(before[["path", "sizes"]].assign(edge=1))


def _join_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for before, path, sizes in rows[["before", "path", "sizes"]].itertuples(index=False):
            yield _border(before, path, sizes)


def prefix_nodes(talks: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``talks`` (conv_id, turns), the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` its number of turns and
    ``parent_conv_id`` the same for the beginning one turn shorter.  ``n_convs`` counts the
    conversations, ``n_children`` the different next turns, ``n_leaves`` the beginnings below (or
    this one) that nothing continues.  ``saved_bytes`` is what storing each shared turn once saves,
    here and below.  ``ends_sha256`` hashes the ids of conversations that end here.
    """
    shards = distinct_paths(talks).repartitionByRange("path").sortWithinPartitions("path").mapInPandas(_encode, f"{NODE}, {EDGE}")
    stored = cut_lineage(shards)
    # Two rows a partition: each partition's last path next to the first one of the partition after it.
    order = Window.orderBy("path", "edge")
    edges = stored.filter("edge is not null").select("edge", "path", "sizes", F.lag("path").over(order).alias("before"))
    borders = edges.filter("edge = 0 and before is not null").mapInPandas(_join_edges, f"{NODE}, {EDGE}")
    nodes = stored.filter("edge is null")
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    real_ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_IDS, F.col("ends_sha256"))), F.lit(NO_IDS))
    spines = cut_lineage(nodes.filter("spine").unionByName(borders).groupBy("key", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *totals, real_ends.alias("ends_sha256")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    parents = spines.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.filter("not spine")
    below_spine = inner.filter("parent is not null").drop("parent_conv_id").join(parents, "parent")
    return (inner.filter("parent is null").select(columns)
            .unionByName(below_spine.select(columns)).unionByName(spines.join(parents, "parent", "left").select(columns)))
