"""A fixed-size bit set of hashes, so that joins on large texts move few rows.

Joining a corpus with a list of ids shuffles every text. The sieve first
tells, inside the scan, which rows can match at all. It has ``WORDS`` 64-bit
words whatever the corpus size, so it is always small enough to broadcast.
Rows may pass by accident but none that matches is lost; an exact join on
the rows that pass settles the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def _slot(hashed: Column, words: int = WORDS) -> Column:
    return F.pmod(hashed, F.lit(words * 64))


def build_sieve(rows: DataFrame, hashed: Column, words: int = WORDS) -> DataFrame:
    """At most ``words`` rows (``_word``, ``_bits``) holding the hashes of ``rows``."""
    slots = rows.select(_slot(hashed, words).alias("_slot"))
    return slots.groupBy(F.expr("_slot div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 as int))")).alias("_bits")
    )


def mark(rows: DataFrame, sieve: DataFrame, hashed: Column, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: false means that the hash is surely not in the sieve."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    marked = rows.withColumn("_slot", _slot(hashed)).withColumn("_word", F.expr("_slot div 64"))
    hit = F.expr("coalesce((shiftrightunsigned(_bits, cast(_slot % 64 as int)) & 1L) = 1L, false)")
    return marked.join(F.broadcast(sieve), "_word", "left").select(*columns, hit.alias(flag))


def without_ids(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``; only rows that may be dropped are shuffled."""
    ids = dropped.select(F.col(id_column).alias("_dropped"))
    marked = mark(docs, build_sieve(ids, F.xxhash64("_dropped")), F.xxhash64(id_column), "_maybe")
    unsure = marked.where("_maybe").join(ids, F.col(id_column) == F.col("_dropped"), "left_anti")
    return marked.where("not _maybe").unionByName(unsure).drop("_maybe")


def keep_first(docs: DataFrame, key: str, repeated: DataFrame, order: list[Column]) -> DataFrame:
    """``docs`` with one row of each ``key`` that ``repeated`` lists: the least by ``order``, then by all columns.

    Rows are told apart by their values alone, so ids may be null, shared or
    repeated. A null key is never listed. Copies in one task merge before the
    shuffle, so a very large group stays small.
    """
    marked = mark(docs, build_sieve(repeated, F.xxhash64(key)), F.xxhash64(key), "_maybe")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    least = F.min(F.struct(*[part.alias(f"by{i}") for i, part in enumerate(order)], row)).alias("least")
    listed = F.col("_maybe") & F.col(key).isNotNull()
    first = marked.where(listed).groupBy(F.col(key).alias("_key")).agg(least).select("least.row.*")
    return marked.where(~listed).drop("_maybe").unionByName(first)
