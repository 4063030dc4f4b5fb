"""The trie of conversations that begin alike: one node per distinct sequence of first turns.

Sorted by their turns, conversations that share a beginning stand side by side, and each pair
of neighbours is an edge as deep as the beginning that they share. Taken from the deepest
edge to the shallowest, every edge merges two sets of conversations, and each merge creates a
branching node. All nodes below it are complete by then.

The sorted conversations are split into ranges, and a task builds the forest of its range.
Only nodes on the way to the first or last conversation of a range can continue in the next
one. They are contracted to their sums, merged by what they stand for, and completed in one
pass over these few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.storage import staged

TURN_BYTES = 16  # of a turn's digest
IDS_PER_CHUNK = 2000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
# ``node`` names a node that other ranges may share, ``parent_node`` such a parent. A row with
# ``ids`` is no node, but lists conversations that end at one, from ``conv_id`` on.
PARTIAL = f"{NODE}, ends_sha256 string, node binary, parent_node binary, last_bytes long, part int, place long, ids string"
NAMES = [field.split()[0] for field in PARTIAL.split(", ")]


def _shared_turns(a: bytes, b: bytes) -> int:
    least = min(len(a), len(b)) // TURN_BYTES
    if a[: least * TURN_BYTES] == b[: least * TURN_BYTES]:
        return least
    depth = 0
    while a[depth * TURN_BYTES : (depth + 1) * TURN_BYTES] == b[depth * TURN_BYTES : (depth + 1) * TURN_BYTES]:
        depth += 1
    return depth


def _names(key: bytes) -> list[bytes]:
    """A name for each beginning of a conversation, from no turns to all."""
    running, names = blake2b(digest_size=TURN_BYTES), []
    for at in range(0, len(key) + 1, TURN_BYTES):
        names.append(running.digest())
        running.update(key[at : at + TURN_BYTES])
    return names


def _digest(ids: list[int]) -> str:
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


class _Forest:
    """The trie of one range of sorted conversations.

    Each set of merged conversations is known by its first one. For its topmost node so far,
    the lists below hold the depth, members, children, and sums over complete nodes beneath.
    """

    def __init__(self, ids: list[int], keys: list[bytes], sizes: list[list[int]], part: int):
        n = len(ids)
        self.ids, self.sizes, self.part = ids, sizes, part
        self.top = [len(key) // TURN_BYTES for key in keys]
        self.turns = self.top[0]
        self.last = list(range(n))
        self.count, self.least, self.ends = [1] * n, list(ids), [1] * n
        self.children, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        self.waiting: list[list[int]] = [[] for _ in range(n)]  # complete children without a parent yet
        self.rows: list[list] = []
        self.first_names, self.last_names = _names(keys[0]), _names(keys[-1])

        owner = list(range(n))

        def find(i: int) -> int:
            while owner[i] != i:
                owner[i] = owner[owner[i]]
                i = owner[i]
            return i

        shared = np.array([_shared_turns(a, b) for a, b in zip(keys[:-1], keys[1:])], np.int64)
        for edge in np.argsort(-shared, kind="stable").tolist():
            left, right, depth = find(edge), find(edge + 1), int(shared[edge])
            self._complete(left, depth)
            self._complete(right, depth)
            for sums in (self.count, self.ends, self.children, self.leaves, self.saved):
                sums[left] += sums[right]
            self.waiting[left] += self.waiting[right]
            self.least[left] = min(self.least[left], self.least[right])
            self.last[left] = self.last[right]
            owner[right] = left
        self._complete(0, -1)

    def _complete(self, c: int, depth: int) -> None:
        """Complete the nodes of a set that lie below ``depth``; it is then topped by a node there."""
        while self.top[c] > depth:
            at, mine = self.top[c], len(self.rows)
            members = self.ids[c : c + self.ends[c]]
            size = self.sizes[c][at - 1] if at else 0
            row = dict.fromkeys(NAMES) | {"conv_id": self.least[c], "depth": at, "n_convs": self.count[c]}
            row |= {"n_children": self.children[c], "n_leaves": self.leaves[c], "saved_tokens": self.saved[c]}
            border = c == 0 or self.last[c] == len(self.ids) - 1
            if border:
                names = self.first_names if c == 0 else self.last_names
                row |= {"node": names[at], "parent_node": names[at - 1] if at else None, "last_bytes": size}
                row |= {"part": self.part, "place": at if c == 0 else self.turns + 1 + at}
                self._list_ends(names[at], members)
                mine = len(self.rows)
            else:
                row["n_leaves"] = max(self.leaves[c], 1)
                row["saved_tokens"] += (self.count[c] - 1) * size
                row["ends_sha256"] = _digest(members)
            self.rows.append(row)
            for child in self.waiting[c]:
                self.rows[child]["parent_node" if border else "parent_conv_id"] = row["node" if border else "conv_id"]
            # A node that other ranges share reaches its parent later.
            self.waiting[c] = [] if border else [mine]
            self.children[c] = 0 if border else 1
            self.leaves[c] = 0 if border else row["n_leaves"]
            self.saved[c] = 0 if border else row["saved_tokens"]
            self.ends[c], self.top[c] = 0, at - 1

    def _list_ends(self, node: bytes, members: list[int]) -> None:
        for a in range(0, len(members), IDS_PER_CHUNK):
            ids = members[a : a + IDS_PER_CHUNK]
            self.rows.append(dict.fromkeys(NAMES) | {"conv_id": ids[0], "node": node, "ids": ",".join(map(str, ids))})


SCHEMA = pa.schema(
    [
        (name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[kind])
        for name, kind in (field.split() for field in PARTIAL.split(", "))
    ]
)
ROWS_AT_ONCE = 10_000


def _build_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = [b for b in batches if len(b)]
    if not table:
        return
    ids, keys, sizes = (pa.chunked_array([b.column(i) for b in table]).to_pylist() for i in range(3))
    rows = _Forest(ids, keys, sizes, TaskContext.get().partitionId()).rows
    for a in range(0, len(rows), ROWS_AT_ONCE):
        yield pa.RecordBatch.from_pylist(rows[a : a + ROWS_AT_ONCE], SCHEMA)


def _complete_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete shared nodes, which come in the order of a walk through the trie."""
    path: list[dict] = []
    done: list[dict] = []

    def leave() -> None:
        node = path.pop()
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("last_bytes")
        if path:
            node["parent_conv_id"] = path[-1]["conv_id"]
            path[-1]["n_children"] += 1
            path[-1]["n_leaves"] += node["n_leaves"]
            path[-1]["saved_tokens"] += node["saved_tokens"]
        done.append(node)

    schema = pa.schema([*list(SCHEMA)[:7], SCHEMA.field("node")])
    for batch in batches:
        for node in batch.to_pylist():
            while path and path[-1]["depth"] >= node["depth"]:
                leave()
            path.append(node | {"parent_conv_id": None})
        yield pa.RecordBatch.from_pylist(done, schema)
        done.clear()
    while path:
        leave()
    yield pa.RecordBatch.from_pylist(done, schema)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's list of conversations, which comes in order and in chunks."""
    node, running = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["node"] != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = row["node"], sha256(row["ids"].encode())
            else:
                running.update(f",{row['ids']}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "ends"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations, one per distinct sequence of first turns.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; ``conversations``
    may name further ones without any turn, by ``conv_id``. Turns are taken in order of
    ``turn``, null first, and those that share a number in an order that depends on their
    content alone; a repeated row is a turn of its own. A null role or text counts as empty. Rows
    without a ``conv_id`` are left out, and other columns are ignored.

    Per node: ``conv_id``, its smallest member; ``depth``, its number of turns; the parent's
    ``parent_conv_id`` (null for the root, which has no turns); ``n_convs`` members;
    ``n_children``; ``n_leaves``, nodes without children in its subtree, itself included;
    ``saved_tokens``, the UTF-8 bytes of last turns that its subtree stores once instead of
    once per member; ``ends_sha256``, a digest of the sorted, comma-joined ids of members that
    end here. A node's name is (``conv_id``, ``depth``). No conversations, no nodes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.md5(role), F.md5(text))))
    given = turns.select("conv_id", F.struct("turn", content.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        given = given.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("t"))
    sequences = given.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long")).agg(in_order.alias("t"))
    key = F.unhex(F.array_join(F.transform("t", lambda t: F.hex(t["digest"])), ""))
    sequences = staged(sequences.select("conv_id", key.alias("key"), F.col("t.size").alias("sizes")), "conversations")

    # Equal conversations are ordered by id, so a large group of them is split, too.
    ranges = sequences.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    built = staged(ranges.mapInArrow(_build_forest, PARTIAL), "trie-parts")

    shared = built.where("place IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.first("last_bytes").alias("last_bytes"),
        F.min(F.struct("part", "place")).alias("seen"),
    )
    # At most two conversations' nodes per range, and the walk holds one path at a time.
    walk = shared.repartition(1).sortWithinPartitions("seen").drop("seen")
    merged = walk.mapInArrow(_complete_shared, f"{NODE}, node binary")
    lists = built.where("ids IS NOT NULL").select("node", "conv_id", "ids")
    hashed = lists.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ends, "node binary, ends string")
    merged = staged(
        merged.join(hashed, "node", "left").withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))), "shared-nodes"
    )
    columns = [f.split()[0] for f in NODE.split(", ")] + ["ends_sha256"]
    parents = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("shared_parent"))
    inner = built.where("node IS NULL").join(parents, "parent_node", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    return inner.select(*columns).unionByName(merged.select(*columns))
