"""The trie of conversations that begin with the same turns.

Conversations are sorted by their turns, so that those with a common beginning
lie side by side. Within a part of that order, neighbours are joined by a
union-find in descending order of the turns they share; each merger is a node
where conversations part. All figures of a node are sums over its
conversations, each compared with the one before it. A node that reaches
over several parts is therefore summed up from its pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hinterland.llm.batches import bound_text_batches
from hinterland.session import materialize

DIGEST = 16

_NODES = "node binary, parent binary, depth long, conv {id}, n_convs long, n_children long, n_leaves long, saved_bytes long"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation as digests of its first one, two, three ... turns, with the bytes of its texts."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns"):
            running, path, size = hashlib.sha256(), [], []
            for turn in turns.as_py() or ():
                role, text = ((turn or {}).get(part) or "" for part in ("role", "text"))
                role, text = role.encode(), text.encode()
                running.update(b"%d %d %b%b" % (len(role), len(text), role, text))
                path.append(running.digest()[:DIGEST])
                size.append(len(text))
            paths.append(b"".join(path))
            sizes.append(size)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(paths, pa.binary()), pa.array(sizes, pa.list_(pa.int64()))], ["id", "path", "sizes"]
        )


def _shared_turns(one: bytes, other: bytes) -> int:
    """How many first turns two paths share. A digest covers all turns before it, so halving finds it."""
    low, high = 0, min(len(one), len(other)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        at = slice((middle - 1) * DIGEST, middle * DIGEST)
        low, high = (middle, high) if one[at] == other[at] else (low, middle - 1)
    return low


class _Forest:
    """Nodes over one sorted part; ``before`` is the path that precedes it, if any."""

    def __init__(self, before: bytes | None, ids: list, paths: list[bytes], sizes: list[list[int]]):
        self._paths, self._least = paths, list(ids)
        self._bytes = [np.cumsum([0, *size]) for size in sizes]
        self._depth = [len(path) // DIGEST for path in paths]
        others = [before, *paths[:-1]]
        self._shared = [-1 if a is None else _shared_turns(a, b) for a, b in zip(others, paths)]
        lengths = [-1 if a is None else len(a) // DIGEST for a in others]
        # A conversation that leaves the one before it ends in a leaf of its own.
        leaves = [shared < min(own, other) for shared, own, other in zip(self._shared, self._depth, lengths)]
        saved = [int(size[max(shared, 0)]) for size, shared in zip(self._bytes, self._shared)]
        self._leaves, self._saved = np.cumsum([0, *leaves]), np.cumsum([0, *saved])
        self._children = [0] * len(paths)
        self._last = list(range(len(paths)))
        self._root = list(range(len(paths)))

    def _find(self, i: int) -> int:
        while self._root[i] != i:
            self._root[i] = self._root[self._root[i]]
            i = self._root[i]
        return i

    def _rise(self, first: int, depth: int) -> Iterator[tuple]:
        """The component's nodes below ``depth``, from the deepest up."""
        end, shared, path = self._last[first] + 1, self._shared[first], self._paths[first]
        for at in range(self._depth[first], depth, -1):
            # The node starts here, or goes on from the part before.
            starts = shared < at
            inner = first + starts
            before = int(self._bytes[first][at - 1]) if at else 0
            yield (
                path[(at - 1) * DIGEST : at * DIGEST] if at else b"",
                path[max(at - 2, 0) * DIGEST : (at - 1) * DIGEST] if at else None,
                at,
                self._least[first],
                end - first,
                self._children[first] - (shared > at),
                int(self._leaves[end] - self._leaves[inner]) + starts,
                int(self._saved[end] - self._saved[inner]) - (end - inner) * before,
            )
            self._children[first] = 1
        self._depth[first] = depth

    def nodes(self) -> Iterator[tuple]:
        edges = sorted(range(1, len(self._paths)), key=lambda i: -self._shared[i])
        for depth, level in groupby(edges, key=lambda i: self._shared[i]):
            for i in level:
                left, right = self._find(i - 1), self._find(i)
                yield from self._rise(left, depth)
                yield from self._rise(right, depth)
                self._root[right] = left
                self._last[left] = self._last[right]
                self._children[left] += self._children[right]
                known = [c for c in (self._least[left], self._least[right]) if c is not None]
                self._least[left] = min(known, default=None)
        yield from self._rise(0, -1)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every part. A part's rows come in order, after the conversation before it."""
    held: list[dict] = []
    names = [column.split()[0] for column in _NODES.split(", ")]

    def finish(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        own = [row for row in held if row["own"]]
        if own:
            before = None if held[0]["own"] else held[0]["path"]
            forest = _Forest(before, *([row[c] for row in own] for c in ("id", "path", "sizes")))
            kinds = [pa.binary(), pa.binary(), pa.int64(), kind] + [pa.int64()] * 4
            rows = []
            for node in forest.nodes():
                rows.append(node)
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    kind = None
    for batch in batches:
        kind = batch.schema.field("id").type
        for row in batch.to_pylist():
            if held and row["part"] != held[-1]["part"]:
                yield from finish(kind)
                held.clear()
            held.append(row)
    yield from finish(kind)


def build_prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``conversations`` has one row each, with an array of turns (``role``,
    ``text``) in order. A node stands for one sequence of first turns, from the
    root, which has none. Nodes have ``node`` (a digest), ``parent``, ``depth``,
    ``conv`` (the smallest id of a conversation that begins so), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children below it or itself) and
    ``saved_bytes``: text that need not be read again if every common
    beginning below it is read once. The second table has ``id`` and ``node``.

    A null role or text counts as empty, a null turn as an empty one, a null
    array as no turns. Repeated rows count each. A null id is counted, but is
    never the smallest. Without conversations there is no node. Other columns
    are ignored.
    """
    bound_text_batches(conversations.sparkSession)
    rows = conversations.select(F.col(id_column).alias("id"), F.col(turns_column).alias("turns"))
    kind = rows.schema["id"].dataType.simpleString()
    paths = rows.mapInArrow(_paths, f"id {kind}, path binary, sizes array<long>")
    # Equal conversations are spread by their ids.
    parts = materialize(paths.repartitionByRange("path", "id").withColumn("part", F.spark_partition_id()), "conversation_paths")

    # One row for each part: the last path of the part before it.
    last = parts.groupBy("part").agg(F.max("path").alias("path"))
    before = last.select(F.lead("part").over(Window.orderBy("part")).alias("part"), "path").where("part is not null")
    rows = parts.withColumn("own", F.lit(True)).unionByName(before.withColumn("own", F.lit(False)), allowMissingColumns=True)
    pieces = rows.repartition("part").sortWithinPartitions("part", "own", "path", "id").mapInArrow(_nodes, _NODES.format(id=kind))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    nodes = pieces.groupBy("node", "parent", "depth").agg(F.min("conv").alias("conv"), *sums)
    ends = parts.select("id", F.expr(f"substring(path, greatest(length(path) - {DIGEST - 1}, 1), {DIGEST})").alias("node"))
    return nodes, ends


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, running = None, None
    for batch in batches:
        done = []
        for own, conversation in zip(batch.column("node").to_pylist(), batch.column("id").to_pylist()):
            if own != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = own, hashlib.sha256(str(conversation).encode())
            else:
                running.update(f",{conversation}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "sha256"])


def id_list_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids that end there, ascending and joined by commas.

    The ids are hashed as they stream by, so that a node may have any number.
    """
    ordered = ends.where("id is not null").repartition("node").sortWithinPartitions("node", "id")
    return ordered.mapInArrow(_digest_lists, "node binary, sha256 string")
