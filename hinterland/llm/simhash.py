"""Near-duplicate texts by SimHash, linked through a Gray-order index.

Fingerprints within a few bits of each other agree in at least one of
``distance + 1`` blocks of bits. The fingerprints are therefore sorted once
per block, with that block rotated to the top, by their rank in Gray order,
where neighbours share long bit patterns. The sorted runs become a hierarchy:
the shared block is the upper node, leaves of up to ``LEAF`` fingerprints lie
below it, and small nodes lie in each leaf. Every node keeps the bits that all
its fingerprints share. Two nodes whose shared bits already differ too much
are skipped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.llm.batches import bound_text_batches
from hinterland.llm.components import component_roots
from hinterland.session import materialize

HASH_SEED = 42
LEAF = 1024
NODE = 32
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles (zero without words)."""
    words = b" ".join((text or "").encode().lower().split())
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(words)]])
    size = min(shingle_words, len(starts))
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(words[s:e], HASH_SEED) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            codes = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), codes], ["id", "code"])

    return run


def _rotated(code: Column, by: int) -> Column:
    return F.shiftleft(code, by).bitwiseOR(F.shiftrightunsigned(code, 64 - by)) if by else code


def _gray_rank(code: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _shared(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per run of codes: the mask of bits that all share, and their values."""
    every, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
    return ~(every ^ some), every


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted codes into leaves that lie below one upper node each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rotation, top, codes = (batch.column(i).to_numpy() for i in range(3))
        changes = np.flatnonzero((np.diff(top) != 0) | (np.diff(rotation) != 0)) + 1
        runs = np.concatenate([[0], changes, [len(codes)]])
        starts = np.concatenate([np.arange(s, e, LEAF) for s, e in zip(runs[:-1], runs[1:])])
        mask, shared = _shared(codes, starts)
        packed = [part.tobytes() for part in np.split(codes, starts[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (rotation[starts], top[starts], codes[starts], mask, shared)] + [pa.array(packed, pa.binary())],
            ["rotation", "top", "leaf", "mask", "shared", "codes"],
        )


def _close_pairs(a: np.ndarray, b: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all codes within ``distance`` bits, nodes first."""
    at_a, at_b = np.arange(0, len(a), NODE), np.arange(0, len(b), NODE)
    (mask_a, shared_a), (mask_b, shared_b) = _shared(a, at_a), _shared(b, at_b)
    apart = np.bitwise_count((shared_a[:, None] ^ shared_b) & mask_a[:, None] & mask_b)
    left, right = [], []
    for i in range(len(at_a)):
        near = np.flatnonzero(apart[i] <= distance)
        if not len(near):
            continue
        others = (at_b[near, None] + np.arange(NODE)).ravel()
        others = others[others < len(b)]
        x, y = np.nonzero(np.bitwise_count(a[at_a[i] : at_a[i] + NODE, None] ^ b[others]) <= distance)
        left.append(x + at_a[i])
        right.append(others[y])
    return (np.concatenate(left), np.concatenate(right)) if left else (at_a[:0], at_b[:0])


def _spanning_edges(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the links ``x``-``y`` connect, at most one for each code."""
    codes, ends = np.unique(np.concatenate([x, y]), return_inverse=True)
    a, b = np.split(ends, 2)
    label = np.arange(len(codes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(codes))
    return codes[moved], codes[label[moved]]


def _links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.uint64),) * 2]
            for one, two in zip(batch.column(0), batch.column(1)):
                a, b = (np.frombuffer(side.as_py(), np.uint64) for side in (one, two))
                i, j = _close_pairs(a, b, distance)
                differ = a[i] != b[j]
                if differ.any():
                    found.append(_spanning_edges(a[i][differ], b[j][differ]))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def linked_codes(codes: DataFrame, distance: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct longs ``code`` within ``distance`` bits of each other."""
    blocks = distance + 1
    width = -(-64 // blocks)
    rotated = F.array(*[
        F.struct(F.lit(i).alias("rotation"), _rotated(F.col("code"), i * width).alias("turned")) for i in range(blocks)
    ])
    # The last block may be narrower; a shared upper node then asks for fewer bits.
    narrow = 64 - width * (blocks - 1)
    top = F.when(F.col("rotation") == blocks - 1, F.shiftrightunsigned("turned", 64 - narrow)).otherwise(
        F.shiftrightunsigned("turned", 64 - width)
    )
    ordered = (
        codes.select("code", F.explode(rotated).alias("r"))
        .select("code", "r.rotation", "r.turned")
        .select("rotation", top.alias("top"), "code", _gray_rank(F.col("turned")).alias("rank"))
        .repartitionByRange("rotation", "top", "rank")
        .sortWithinPartitions("rotation", "top", "rank")
        .select("rotation", "top", "code")
    )
    schema = "rotation int, top long, leaf long, mask long, shared long, codes binary"
    leaves = materialize(ordered.mapInArrow(_leaves, schema), "gray_leaves")
    a, b = leaves.alias("a"), leaves.alias("b")
    apart = F.expr("bit_count((a.shared ^ b.shared) & a.mask & b.mask)")
    alone = F.expr("a.leaf = b.leaf and octet_length(a.codes) = 8")
    pairs = a.join(
        b,
        F.expr("a.rotation = b.rotation and a.top = b.top and a.leaf <= b.leaf") & (apart <= distance) & ~alone,
    )
    return pairs.select("a.codes", F.col("b.codes").alias("others")).mapInArrow(_links(distance), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int, distance: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits. ``component_id`` is the smallest id reachable over
    links. Texts that are null or have no words have fingerprint zero and are
    linked like others. A null id is never a component's id unless it has no
    other. Repeated rows give repeated results. Other columns are ignored.
    """
    bound_text_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    coded = materialize(rows.mapInArrow(_fingerprints(shingle_words), f"id {id_type}, code long"), "simhash")
    nodes = materialize(coded.groupBy("code").agg(F.min("id").alias("least_id")), "simhash_nodes")
    roots = component_roots(linked_codes(nodes, distance))
    labelled = materialize(
        nodes.join(roots, nodes.code == roots.node, "left").select(
            "code", "least_id", F.coalesce("root", "code").alias("root")
        ),
        "simhash_roots",
    )
    components = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = labelled.join(components, "root").select("code", "component_id")
    return coded.join(labels, "code").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
