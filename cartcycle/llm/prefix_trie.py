"""A trie of all conversations, to see which beginnings they share.

A turn is known by a hash of its role and text, so a conversation is a row of
hashes. Spark sorts all of them; a shard is a run of neighbours, so one common
beginning, or many copies of a conversation, spread over as many shards as they
need. Each shard packs its trie into two arrays (a double array, over dense turn
ids): the child of node ``s`` by turn ``t`` lies at ``BASE[s] + t``, and
``CHECK`` there names its parent. Only the nodes on a shard's first and last
conversation can occur in other shards too. Their sums are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcycle.llm.frames import stored

TURN = 16  # bytes of a turn's hash
FREE = -1
NO_ENDS = hashlib.sha256(b"").hexdigest()
#: How many places for a node's children are tried at once.
WINDOW = 1 << 12

PATHS = "conv_id long, path binary, sizes binary"
#: A node as a shard knows it. ``node`` and ``parent`` are keys of nodes that other shards may have too.
NODES = (
    "node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, size long, "
    "n_children long, n_leaves long, saved_tokens long, ends binary, ends_sha256 string, place long"
)
_NODE_FIELDS = pa.schema(
    [(n.split()[0], {"binary": pa.binary(), "string": pa.string()}.get(n.split()[1], pa.int64())) for n in NODES.split(", ")]
)

MERGED = "node binary, conv_id long, parent_conv_id long, depth long, n_convs long, size long, n_children long, n_leaves long, saved_tokens long"
_MERGED_FIELDS = pa.schema([_NODE_FIELDS.field(c.split()[0]) for c in MERGED.split(", ")])


class DoubleArray:
    """A trie over dense turn ids, in two arrays. Node 0 is the root."""

    def __init__(self):
        self.base = np.zeros(WINDOW, dtype=np.int64)
        self.check = np.full(WINDOW, FREE, dtype=np.int64)
        self.check[0] = 0
        self.first_free = 1

    def _reach(self, end: int) -> None:
        if end > len(self.check):
            more = max(end - len(self.check), len(self.check))
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, dtype=np.int64)])

    def _free(self, n: int) -> np.ndarray:
        """The first ``n`` free places."""
        width = 2 * n + WINDOW
        while True:
            self._reach(self.first_free + width)
            found = self.first_free + np.flatnonzero(self.check[self.first_free : self.first_free + width] == FREE)[:n]
            if len(found) == n:
                return found
            width *= 2

    def _fitting(self, turns: np.ndarray) -> int:
        """A base from which all of ``turns`` lead to free places."""
        offsets, first = turns - turns[0], self.first_free
        while True:
            self._reach(first + int(offsets[-1]) + WINDOW)
            fits = np.ones(WINDOW, dtype=bool)
            for offset in offsets:
                fits &= self.check[first + offset : first + offset + WINDOW] == FREE
            if fits.any():
                return first + int(fits.argmax()) - int(turns[0])
            first += WINDOW

    def add_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give nodes without children theirs, by distinct pairs in ascending order."""
        begins = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(begins, append=len(parents))
        for k in np.flatnonzero(sizes > 1).tolist():
            own = turns[begins[k] : begins[k] + sizes[k]]
            base = self._fitting(own)
            self.base[parents[begins[k]]] = base
            self.check[base + own] = parents[begins[k]]
        single = begins[sizes == 1]
        places = self._free(len(single))
        self.base[parents[single]] = places - turns[single]
        self.check[places] = parents[single]
        self.first_free = int(self._free(1)[0])

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``, or ``FREE`` where there is none."""
        found = self.base[nodes] + turns
        inside = (found > 0) & (found < len(self.check))
        return np.where(inside & (self.check[np.where(inside, found, 0)] == nodes), found, FREE)


@dataclass(frozen=True)
class Shard:
    """Conversations in ascending order of their paths, equal ones by conv_id."""

    conv_ids: np.ndarray
    depths: np.ndarray
    turns: np.ndarray  # dense ids of all their turns, one conversation after another
    sizes: np.ndarray  # bytes of each turn's text
    paths: list[bytes]

    @classmethod
    def of(cls, conv_ids: list[int], paths: list[bytes], sizes: list[bytes]) -> Shard:
        hashes = np.frombuffer(b"".join(paths), dtype=f"S{TURN}") if any(paths) else np.zeros(0, dtype=f"S{TURN}")
        depths = np.array([len(p) // TURN for p in paths], dtype=np.int64)
        # Turns are numbered as they first occur, level by level, so those that follow one node mostly have neighbouring ids.
        level = np.arange(len(hashes)) - np.repeat(np.cumsum(depths) - depths, depths)
        order = np.argsort(level, kind="stable")
        _, first, which = np.unique(hashes[order], return_index=True, return_inverse=True)
        rank, turns = np.empty(len(first), dtype=np.int64), np.empty(len(hashes), dtype=np.int64)
        rank[np.argsort(first)] = np.arange(len(first))
        turns[order] = rank[which]
        return cls(np.array(conv_ids, dtype=np.int64), depths, turns, np.frombuffer(b"".join(sizes), dtype="<u4").astype(np.int64), paths)

    def trie(self) -> DoubleArray:
        """Pack all conversations, one level after another."""
        trie, nodes = DoubleArray(), np.zeros(len(self.depths), dtype=np.int64)
        for _, at, turns in self.levels():
            edges = np.unique(np.stack([nodes[at], turns]), axis=1)
            trie.add_children(*edges)
            nodes[at] = trie.step(nodes[at], turns)
        return trie

    def levels(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each depth from 1, the conversations that reach it, and their turns there."""
        starts = np.cumsum(self.depths) - self.depths
        at = np.arange(len(self.depths))
        for depth in range(1, int(self.depths.max(initial=0)) + 1):
            at = at[self.depths[at] >= depth]
            yield depth, at, self.turns[starts[at] + depth - 1]


def path_keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    digest = hashlib.blake2b(digest_size=TURN)
    keys = [digest.digest()]
    for k in range(0, len(path), TURN):
        digest.update(path[k : k + TURN])
        keys.append(digest.digest())
    return keys


def shard_nodes(shard: Shard, place: int) -> pa.RecordBatch:
    """Walk a shard's trie and describe its nodes; ``place`` orders the shard among all."""
    trie, n = shard.trie(), len(shard.conv_ids)
    convs, size, depth_of = (np.zeros(len(trie.check), dtype=np.int64) for _ in range(3))
    least = np.full(len(trie.check), np.iinfo(np.int64).max)
    convs[0], least[0] = n, shard.conv_ids.min()
    starts, nodes = np.cumsum(shard.depths) - shard.depths, np.zeros(n, dtype=np.int64)
    met, branches = [np.zeros(1, dtype=np.int64)], {0: [0], n - 1: [0]}
    for depth, at, turns in shard.levels():
        nodes[at] = found = trie.step(nodes[at], turns)
        np.add.at(convs, found, 1)
        np.minimum.at(least, found, shard.conv_ids[at])
        size[found], depth_of[found] = shard.sizes[starts[at] + depth - 1], depth
        met.append(np.unique(found))
        for k, branch in branches.items():
            if shard.depths[k] >= depth:
                branch.append(int(nodes[k]))

    shared: dict[int, tuple[bytes, int]] = {}  # other shards may have these nodes too
    for which, (k, branch) in enumerate(branches.items()):
        for node, key in zip(branch, path_keys(shard.paths[k])):
            shared.setdefault(node, (key, 2 * place + which))
    is_shared = np.zeros(len(trie.check), dtype=bool)
    is_shared[list(shared)] = True
    children, leaves, saved = (np.zeros(len(trie.check), dtype=np.int64) for _ in range(3))
    for found in reversed(met):  # a node's sums are complete before its parent takes them
        own = found[~is_shared[found]]
        leaves[own] += children[own] == 0
        saved[own] += (convs[own] - 1) * size[own]
        for total, more in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, trie.check[own], more)

    begins = np.flatnonzero(np.diff(nodes, prepend=-1)).tolist()  # equal conversations are neighbours
    ends = {int(nodes[a]): ",".join(map(str, shard.conv_ids[a:b].tolist())).encode() for a, b in zip(begins, [*begins[1:], n])}
    every = np.concatenate(met)
    parents = trie.check[every]
    key, order = zip(*[shared.get(node, (None, None)) for node in every.tolist()])
    columns = [
        key,
        [None if k else shared.get(p, (None,))[0] for k, p in zip(key, parents.tolist())],
        least[every],
        pa.array(least[parents], mask=is_shared[parents]),
        *(v[every] for v in (depth_of, convs, size, children, leaves, saved)),
        [ends.get(node) if k else None for k, node in zip(key, every.tolist())],
        [None if k else hashlib.sha256(ends[node]).hexdigest() if node in ends else NO_ENDS for k, node in zip(key, every.tolist())],
        order,
    ]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _NODE_FIELDS)], schema=_NODE_FIELDS)


def conversation_paths(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text) as its turns' hashes and text sizes.

    Turns are ordered by number, null first; equal numbers by role and a hash of the text.
    A null role or text counts as empty. Turns without a conv_id belong to no
    conversation and are left out. Conversations of ``known`` (conv_id) count
    even if they have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
        F.octet_length(text).alias("size"),
    )
    if known is not None:  # a row without a size is no turn
        rows = rows.unionByName(known.select("conv_id", F.lit("").alias("role"), F.lit(0).alias("h1"), F.lit(0).alias("h2")), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "h1", "h2")

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, bytes, bytes]] = []
        held = 0
        for conv_id, own in groupby(_turns(batches), key=lambda row: row[0]):
            path = [(turn, size) for _, turn, size in own if size is not None]
            found.append((conv_id, b"".join([turn for turn, _ in path]), np.array([size for _, size in path], dtype="<u4").tobytes()))
            held += len(path) + 1
            if held > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*found)], names=["conv_id", "path", "sizes"])
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*found)], names=["conv_id", "path", "sizes"])

    return rows.select("conv_id", "h1", "h2", "size").mapInArrow(join, PATHS)


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes, int | None]]:
    """The conversation, hash and text size of each row."""
    for batch in batches:
        hashes = np.stack([batch.column(k).to_numpy() for k in (1, 2)], axis=1).astype(">i8").tobytes()
        sizes = batch.column(3).to_pylist()
        for k, conv_id in enumerate(batch.column(0).to_pylist()):
            yield conv_id, hashes[TURN * k : TURN * (k + 1)], sizes[k]


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the shared nodes, parents before their children, so only one branch is held at a time."""
    branch: list[dict] = []
    done: list[dict] = []

    def close() -> None:
        node = branch.pop()
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if branch:
            branch[-1]["n_children"] += 1
            for total in ("n_leaves", "saved_tokens"):
                branch[-1][total] += node[total]
        done.append(node)

    for rows in batches:
        for node in rows.to_pylist():
            while len(branch) > node["depth"]:
                close()
            node["parent_conv_id"] = branch[-1]["conv_id"] if branch else None
            branch.append(node)
        yield pa.RecordBatch.from_pylist(done, schema=_MERGED_FIELDS)
        done.clear()
    while branch:
        close()
    yield pa.RecordBatch.from_pylist(done, schema=_MERGED_FIELDS)


def _hashed_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of rows of a node, whose ends follow one another."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if node is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])
                node, digest = key, hashlib.sha256(ends)
            else:
                digest.update(b"," + ends)
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(paths: DataFrame, shard_turns: int = 1 << 18) -> DataFrame:
    """The nodes of the trie of all ``paths`` (see ``conversation_paths``): every distinct beginning.

    Returns conv_id (the smallest conversation with this beginning), depth,
    parent_conv_id (null for the root), n_convs (conversations with it),
    n_children, n_leaves (childless nodes below, or the node itself),
    saved_tokens (text bytes that need no second pass, below and with the node),
    ends_sha256 (of the conv_ids that end here, in order, comma-joined).
    No conversations give no nodes, not even a root.

    A shard holds ``shard_turns`` turns, or one longer conversation. At most two
    branches of it are merged with others, by one task that holds one branch at a time.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        columns: tuple[list, list, list] = [], [], []
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for column, value in zip(columns, row):
                    column.append(value)
                held += len(row[1]) // TURN + 1
                if held >= shard_turns:
                    yield shard_nodes(Shard.of(*columns), place)
                    place, held, columns = place + 1, 0, ([], [], [])
        if held:
            yield shard_nodes(Shard.of(*columns), place)

    order = ["path", "conv_id"]
    nodes = stored(paths, "conversation_paths").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(describe, NODES)
    nodes = stored(nodes, "trie_nodes")
    own, shared = nodes.where("node IS NULL"), nodes.where("node IS NOT NULL")
    # The places of shards and of their two branches put a node after its parent and before all that follows it.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = shared.groupBy("node", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.min("place").alias("place"), *sums)
    merged = stored(merged.repartition(1).sortWithinPartitions("place", "depth").drop("place").mapInArrow(_merged, MERGED), "trie_top")
    ends = shared.where("ends IS NOT NULL").select("node", "ends", "place").repartition("node").sortWithinPartitions("node", "place")
    ends = ends.select("node", "ends").mapInArrow(_hashed_ends, "node binary, ends_sha256 string")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    top = merged.join(ends, "node", "left").na.fill(NO_ENDS, ["ends_sha256"])
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below_top = own.where("parent IS NOT NULL").drop("parent_conv_id").join(above, "parent").withColumnRenamed("above", "parent_conv_id")
    return top.select(columns).union(below_top.select(columns)).union(own.where("parent IS NULL").select(columns))
