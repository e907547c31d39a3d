"""Shared beginnings of conversations: the trie of their turns, one row per node.

A node of depth d is a distinct sequence of first d turns. Its members are the conversations that
start with it. Equal turns (role and text) have one key, so only keys and lengths are shuffled, not
texts. Conversations in the order of their keys are cut into shards of about `SHARD_TURNS` turns,
each packed into a double array: the child of node s by turn t is BASE[s] + t if CHECK there is s.
Neighbouring shards share upper nodes only, whose aggregates are merged over all shards. A very
common first turn thus spreads over many shards, and exact copies count as one weighted sequence.

Null roles and texts count as empty. Turns are in the order of `turn`, null first; turns with one
number are in the order of role and then of a hash, so that the result is always the same. Turns
without conv_id are left out. Repeated rows are turns of their own. Other columns are ignored. An
empty table has no nodes. One task holds the keys of one conversation, 20 bytes a turn, but not
its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.words import mixed, utf8
from creditlens.session import written

SHARD_TURNS = 1 << 18
#: Free cells that are tried for a node with several children before the array is extended.
TRIES = 64

NODES = (
    "shard bigint, node bigint, parent bigint, depth bigint, key_a bigint, key_b bigint, size bigint, "
    "members bigint, conv_id bigint, inner boolean, whole binary"
)
SUMS = (
    "key_a bigint, key_b bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, whole binary"
)
NO_IDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie over dense labels in two arrays; nodes are cells, the root is cell 0."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)  # -1: free
        self.check[0] = -2
        self.top = self.hole = 1

    def _extend(self, top: int) -> None:
        if top > len(self.check):
            more = max(top, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))

    def _place(self, parent: int, labels: np.ndarray) -> None:
        """Put all children of one node into the first free cells that fit, or behind all others."""
        spread = labels - labels[0]
        self._extend(self.top + int(spread[-1]) + 1)
        free = self.hole + np.flatnonzero(self.check[self.hole : min(self.hole + TRIES, self.top)] == -1)
        start = next((cell for cell in free.tolist() if (self.check[cell + spread] == -1).all()), self.top)
        if len(free) < TRIES // 8:
            self.hole = min(self.hole + TRIES, self.top)
        self.base[parent] = start - labels[0]
        self.check[start + spread] = parent
        self.top = max(self.top, start + int(spread[-1]) + 1)

    def add(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give nodes their children; pairs are distinct, in order, and hold all children of a node."""
        first = np.flatnonzero(np.concatenate(([True], parents[1:] != parents[:-1])))
        count = np.diff(np.append(first, len(parents)))
        single = first[count == 1]
        cells = self.top + np.arange(len(single))
        self._extend(self.top + len(single))
        self.base[parents[single]] = cells - labels[single]
        self.check[cells] = parents[single]
        self.top += len(single)
        for start, size in zip(first[count > 1].tolist(), count[count > 1].tolist(), strict=True):
            self._place(int(parents[start]), labels[start : start + size])

    def step(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The children of nodes by labels; all of them must exist."""
        cells = self.base[nodes] + labels
        assert (self.check[cells] == nodes).all()
        return cells


def _dense(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A small number for each distinct key, in the order of first places. Siblings are first seen
    side by side, so they get close numbers and pack well."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
    ids = np.empty(len(keys), np.int64)
    ids[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(places[order], np.flatnonzero(new)) if len(keys) else places
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    return rank[ids]


def shard_nodes(shard: int, sequences: pa.Table) -> pa.Table:
    """Pack the sequences (turns, whole, members, conv_id) of a shard and list the nodes they pass."""
    turns = sequences["turns"].combine_chunks()
    lengths = np.diff(turns.offsets.to_numpy()).astype(np.int64)
    flat = turns.flatten()
    keys = utf8(flat.field("key"))[0].view("<u8").reshape(-1, 2)
    sizes = flat.field("size").to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    weights, ids = sequences["members"].to_numpy(), sequences["conv_id"].to_numpy()
    whole = sequences["whole"].combine_chunks()

    depths = np.arange(len(keys)) - np.repeat(starts, lengths)
    places = np.empty(len(keys), np.int64)
    places[np.argsort(depths, kind="stable")] = np.arange(len(keys))
    labels = _dense(keys, places)
    kinds = int(labels.max(initial=0)) + 1

    trie, at = DoubleArray(), np.zeros(len(ids), np.int64)
    prefix = np.zeros((len(ids), 2), np.uint64)
    levels = []

    def level(depth: int, who: np.ndarray, first: np.ndarray, which: np.ndarray, parents: np.ndarray, size: np.ndarray) -> None:
        members, least = np.zeros(len(first), np.int64), np.full(len(first), np.iinfo(np.int64).max)
        np.add.at(members, which, weights[who])
        np.minimum.at(least, which, ids[who])
        inner, ends = np.zeros(len(first), bool), np.full(len(first), -1)
        inner[which[lengths[who] > depth]] = True
        done = lengths[who] == depth
        ends[which[done]] = who[done]
        key = prefix[who[first]].view(np.int64)
        levels.append([at[who[first]], parents, np.full(len(first), depth), key[:, 0], key[:, 1], size, members, least, inner, ends])

    who = np.arange(len(ids))
    zero = np.zeros(1, np.int64)
    level(0, who, zero, np.zeros(len(ids), np.int64), zero - 1, zero)
    for depth in range(int(lengths.max(initial=0))):
        who = who[lengths[who] > depth]
        place = starts[who] + depth
        nodes, label = at[who], labels[place]
        _, first, which = np.unique(nodes * kinds + label, return_index=True, return_inverse=True)
        trie.add(nodes[first], label[first])
        at[who] = trie.step(nodes, label)
        prefix[who] = mixed(prefix[who] * np.uint64(0x9E3779B97F4A7C15) + keys[place])
        level(depth + 1, who, first, which, nodes[first], sizes[place[first]])

    columns = [np.concatenate(parts) for parts in zip(*levels, strict=True)]
    ends = columns.pop()
    names = [field.split()[0] for field in NODES.split(", ")]
    found = whole.take(pa.array(ends, mask=ends < 0))
    return pa.table([pa.array(np.full(len(ends), shard)), *map(pa.array, columns), found], names=names)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, held, turns = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch["turns"].flatten())
        if turns >= SHARD_TURNS:
            yield from shard_nodes(shard, pa.Table.from_batches(held)).to_batches()
            shard, held, turns = shard + 1, [], 0
    if sum(len(batch) for batch in held):
        yield from shard_nodes(shard, pa.Table.from_batches(held)).to_batches()


def subtree_sums(nodes: pa.Table) -> pa.Table:
    """What the nodes that a shard owns add to themselves and to the nodes above them."""
    column = {name: nodes[name].to_numpy() for name in ("node", "parent", "depth", "size", "n_convs", "conv_id", "owned", "childless")}
    order = np.argsort(column["node"])
    parents = order[np.searchsorted(column["node"], np.maximum(column["parent"], 0), sorter=order)]
    owned, depth = column["owned"], column["depth"]
    children = np.zeros(len(depth), np.int64)
    leaves = (owned & column["childless"]).astype(np.int64)
    saved = np.where(owned, (column["n_convs"] - 1) * column["size"], 0)
    by_depth = np.argsort(depth, kind="stable")
    ends = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
    for level in range(int(depth.max()), 0, -1):
        here = by_depth[ends[level] : ends[level + 1]]
        np.add.at(children, parents[here], owned[here])
        np.add.at(leaves, parents[here], leaves[here])
        np.add.at(saved, parents[here], saved[here])
    above = pa.array(column["conv_id"][parents], mask=depth == 0)
    values = [nodes["key_a"], nodes["key_b"], nodes["conv_id"], nodes["depth"], above, nodes["n_convs"], children, leaves, saved, nodes["whole"]]
    return pa.table(values, names=[field.split()[0] for field in SUMS.split(", ")])


def _id_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's conversation ids; rows come sorted, so memory does not grow with copies."""
    current, digest = None, None
    for batch in batches:
        done = []
        for whole, conv_id in zip(batch["whole"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if whole == current:
                digest.update(b",%d" % conv_id)
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = whole, hashlib.sha256(b"%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in zip(*done, strict=True)], ["whole", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["whole", "ends_sha256"])


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation the keys and text lengths of its turns in order, and a key of them all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    item = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), role.alias("role"), key.alias("key"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", item.alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.array_sort(F.collect_list("item")), lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size")))
    grouped = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("turns"))
    return grouped.withColumn("whole", F.unhex(F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ""))))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations (conv_id, turn, role, text).

    `conversations` may name further ones by conv_id; they have no turns and belong to the root.

    Columns: conv_id, the smallest member, and depth, which together name the node; parent_conv_id,
    that of the node above (root: null); n_convs, the members; n_children; n_leaves, the nodes
    without children in the subtree; saved_tokens, the text bytes that need not be processed again
    if each node of the subtree is processed once for all its members; ends_sha256, the hash of the
    ids of members that end here, ascending and joined by commas.
    """
    sequences = written(turn_sequences(turns, conversations), "turn_sequences")
    distinct = sequences.groupBy("whole", "turns").agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id"))
    nodes = written(distinct.orderBy("turns").mapInArrow(_packed, NODES), "trie_nodes")

    same = Window.partitionBy("key_a", "key_b", "depth")
    least = F.min("conv_id").over(same)
    merged = nodes.select(
        "shard", "node", "parent", "depth", "key_a", "key_b", "size",
        F.sum("members").over(same).alias("n_convs"), least.alias("conv_id"), (F.col("conv_id") == least).alias("owned"),
        (~F.max("inner").over(same)).alias("childless"), "whole",
    )
    sums = merged.groupBy("shard").applyInArrow(subtree_sums, SUMS)
    whole = sums.groupBy("key_a", "key_b", "depth").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id", "n_convs")),
        *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")), F.max("whole").alias("whole"),
    )
    ids = sequences.select("whole", "conv_id").repartition("whole").sortWithinPartitions("whole", "conv_id")
    joined = whole.join(ids.mapInArrow(_id_hashes, "whole binary, ends_sha256 string"), "whole", "left")
    return joined.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
