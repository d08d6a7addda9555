"""Exact duplicate texts, found by exchanging Golomb-coded fingerprints.

Texts are equal when they match after white space is deleted. Each task
sends the sorted 48-bit fingerprints of its texts, Golomb coded, to the
owners of the fingerprint ranges. An owner sends back a bitmap of the
fingerprints that occur more than once. Only those suspects are then
shuffled with their texts and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.llm import golomb
from hinterland.llm.sieve import build_sieve, mark
from hinterland.session import materialize

FINGERPRINT_BITS = 48
FINGERPRINTS_PER_OWNER = 500_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_BLOCK = "part long, owner long, n long, bits long, unary binary, low binary, repeats binary"


def _fingerprint(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")


Batches = Iterator[pa.RecordBatch]


def _encode_partition(owners: int, read: Callable[[Batches], Batches]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [batch.column(0).to_numpy(zero_copy_only=False) for batch in read(batches)]
        if not arrays:
            return
        values, counts = np.unique(np.concatenate(arrays), return_counts=True)
        owner = (values >> 16) * owners >> (FINGERPRINT_BITS - 16)
        part = TaskContext.get().partitionId()
        rows = []
        for one in np.unique(owner):
            own = owner == one
            bits, unary, low = golomb.encode(values[own])
            rows.append((part, int(one), int(own.sum()), bits, unary, low, np.packbits(counts[own] > 1).tobytes()))
        names = ["part", "owner", "n", "bits", "unary", "low", "repeats"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])

    return encode


def _values(block) -> np.ndarray:
    return golomb.decode(block.n, block.bits, block.unary, block.low)


def _duplicate_bitmaps(blocks: pd.DataFrame) -> pd.DataFrame:
    """For one owner: per sending task, a bitmap of the values that occur elsewhere or repeat in the task."""
    parts = [_values(block) for block in blocks.itertuples()]
    repeats = [np.unpackbits(np.frombuffer(b.repeats, np.uint8))[: b.n] for b in blocks.itertuples()]
    _, inverse, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    found = np.bincount(inverse, weights=np.concatenate(repeats)) + counts > 1
    hits = np.split(found[inverse], np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"part": blocks.part, "owner": blocks.owner, "hits": [np.packbits(h).tobytes() for h in hits]})


def _suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in batch.itertuples():
            hits = np.unpackbits(np.frombuffer(block.hits, np.uint8))[: block.n].astype(bool)
            yield pd.DataFrame({"fingerprint": _values(block)[hits]})


def repeated_fingerprints(rows: DataFrame, expected: int, read: Callable[[Batches], Batches] = iter) -> DataFrame:
    """The fingerprints (``fingerprint``) that occur more than once.

    ``read`` turns the Arrow batches of ``rows`` into batches of one long
    column of ``FINGERPRINT_BITS`` bits; by default ``rows`` has just that.
    ``expected`` is about the number of fingerprints; it sets how many owners
    share the work.
    """
    owners = expected // FINGERPRINTS_PER_OWNER + 1
    blocks = materialize(rows.mapInArrow(_encode_partition(owners, read), _BLOCK), "fingerprint_blocks")
    bitmaps = blocks.groupBy("owner").applyInPandas(_duplicate_bitmaps, "part long, owner long, hits binary")
    return blocks.join(bitmaps, ["part", "owner"]).mapInPandas(_suspects, "fingerprint long").distinct()


def text_sha256(text: Column) -> Column:
    """The SHA-256 of a text without its white space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). Of equal texts the one
    with the most characters stays, then the smallest id. A null text counts
    as empty. Rows repeated with one id all count in ``group_size`` and share
    ``kept``. A null id is the last choice. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.char_length(text).alias("length"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
    ).withColumn("digest", F.sha2("content", 256))
    keys = materialize(rows.select("id", "length", F.unhex("digest").alias("digest")), "text_digests")
    fingerprints = keys.select(_fingerprint(F.hex("digest")).alias("fingerprint"))
    suspects = repeated_fingerprints(fingerprints, keys.count())

    # Byte by byte: suspects are grouped by their whole content. Copies in one
    # task merge before the shuffle, so a very large group stays small.
    marked = mark(rows, build_sieve(suspects, F.col("fingerprint")), _fingerprint(F.col("digest")), "suspect")
    best = F.min(F.struct((-F.col("length")).alias("length"), F.isnull("id").alias("no_id"), "id"))
    groups = (
        marked.where("suspect")
        .groupBy("content")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("content", 256)).alias("digest"), F.col("best.id").alias("keep"), "group_size")
    )
    grouped = F.col("group_size").isNotNull()
    keep = F.when(grouped, F.col("keep")).otherwise(F.col("id"))
    return keys.join(groups, "digest", "left").select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
