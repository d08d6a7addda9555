"""Remove the words of passages that an earlier document already has.

A passage repeats when a window of ``WINDOW`` consecutive words does. Repeated
windows are confirmed in two sweeps of fingerprints: first of one short gram
for each window, then of the windows themselves where that gram repeats.
What is left of a document are its recurring passages. Equal passages become
one row with the first document that has them, however many copies there are;
documents after the first lose them whole.

The distinct passages may still overlap. They are cut where the least gram of
their windows changes, and the parts with one gram are a shard. An
Aho-Corasick automaton of the shard's windows, each with its first document,
is run over the parts and locates every occurrence in a later document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.batches import bound_text_batches, text_slices
from hinterland.llm.exact_dedup import FINGERPRINT_BITS, repeated_fingerprints
from hinterland.llm.sieve import build_sieve, mark
from hinterland.session import materialize

WINDOW = 13
GRAM = 5
# Least and most 64-bit words of a bit set. Each Python worker holds a copy.
SIEVE_WORDS = (1 << 20, 1 << 25)
# Bytes of text for each word of the two bit sets.
TEXT_PER_GRAM_WORD = 1024
TEXT_PER_WINDOW_WORD = 512
PASSAGES_AT_ONCE = 1000

_FACTOR = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FINGERPRINT = np.uint64((1 << FINGERPRINT_BITS) - 1)


class _Slice:
    """Part of a text: the number of its first word, and where its words start and end."""

    def __init__(self, number: int, part: bytes):
        self.number, self.part = number, part
        space = np.ones(len(part) + 2, bool)
        data = np.frombuffer(part, np.uint8)
        space[1:-1] = _IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]

    def words(self) -> np.ndarray:
        """A name for every word: the sum of its bytes' codes, each times a power for its place."""
        powers, inverse = _powers(len(self.part) + 1)
        sums = np.zeros(len(self.part) + 1, np.uint64)
        np.cumsum(_CODES[np.frombuffer(self.part, np.uint8)] * powers[: len(self.part)], out=sums[1:])
        return (sums[self.ends] - sums[self.starts]) * inverse[self.starts]


@lru_cache(maxsize=2)
def _powers_up_to(bits: int) -> list[np.ndarray]:
    steps = (_FACTOR, pow(_FACTOR, -1, 1 << 64))
    return [np.multiply.accumulate(np.r_[np.uint64(1), np.full((1 << bits) - 1, step, np.uint64)]) for step in steps]


def _powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers of an odd number and of its inverse, modulo 2 to the power 64."""
    return _powers_up_to(max(size.bit_length(), 21))


def _slices(text: bytes) -> Iterator[_Slice]:
    """A text in slices of at least ``WINDOW`` words, such that every window lies in exactly one."""
    number, kept = 0, b""
    for part in text_slices(text):
        own = _Slice(number, kept + part)
        left = max(len(own.starts) - WINDOW + 1, 0)
        if left:
            yield own
        kept = own.part[own.starts[left] :] if len(own.starts) else b""
        number += left


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of word sequences from the names of their two parts."""
    names = left * np.uint64(0x9E3779B97F4A7C15)
    names += right
    names ^= names >> np.uint64(32)
    names *= np.uint64(0xD6E8FEB86659FD93)
    names ^= names >> np.uint64(29)
    return names


def _names(ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window: its least gram's name and its own name, from the names of the words."""
    twos = _pair(ones[:-1], ones[1:])
    fours = _pair(twos[:-2], twos[2:])
    eights = _pair(fours[:-4], fours[4:])
    least = _pair(fours[:-1], ones[GRAM - 1 :])
    width = 1
    while 2 * width <= WINDOW - GRAM + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = WINDOW - GRAM + 1 - width
    least = np.minimum(least[:-rest], least[rest:]) if rest else least
    return least & _FINGERPRINT, _pair(eights[: len(ones) - WINDOW + 1], eights[WINDOW - 8 :]) & _FINGERPRINT


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Positions where a value differs from the one before."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def _has(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    slots = names % np.uint64(len(bits) * 64)
    return bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) == 1


def _fingerprints(choose: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """Turn texts into the fingerprints that ``choose`` takes from the names of a slice."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column("bytes"):
                found += [choose(*_names(part.words())) for part in _slices(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64))], ["fingerprint"])

    return read


def _sieve_words(text_bytes: int, text_per_word: int) -> int:
    """Words of a bit set that grows with the text, so that as few other fingerprints pass in a large corpus as in a small one."""
    least, most = SIEVE_WORDS
    return min(max(text_bytes // text_per_word, least), most)


def _repeated(rows: DataFrame, expected: int, size: int, choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """A bit set, ``size`` words long, of the chosen fingerprints that occur more than once."""
    found = repeated_fingerprints(rows, expected, _fingerprints(choose))
    sieve = build_sieve(found, F.col("fingerprint"), size).toArrow()
    bits = np.zeros(size, np.uint64)
    bits[sieve["_word"].to_numpy()] = sieve["_bits"].to_numpy().view(np.uint64)
    return bits


def _passages(grams: np.ndarray, windows: np.ndarray):
    """Cut out the longest passages whose windows all recur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("bytes")):
                for part in _slices(text.as_py()):
                    least, own = _names(part.words())
                    edges = np.flatnonzero(np.diff(_has(grams, least) & _has(windows, own), prepend=False, append=False))
                    for start, end in zip(edges[::2].tolist(), (edges[1::2] + WINDOW - 1).tolist()):
                        passage = b" ".join(part.part[part.starts[start] : part.ends[end - 1]].split())
                        found.append((row, part.number + start, part.number + end, passage))
            rows, starts, ends, passages = zip(*found) if found else ((),) * 4
            own = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(own),
                    batch.column("tag").take(own),
                    pa.array(starts, pa.int64()),
                    pa.array(ends, pa.int64()),
                    pa.array(passages, pa.binary()),
                ],
                ["id", "tag", "start", "end", "passage"],
            )

    return run


def _by_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut passages at each change of the least gram of their windows."""
    for batch in (b.slice(at, PASSAGES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PASSAGES_AT_ONCE)):
        found = []
        for row, (start, passage) in enumerate(zip(batch.column("start").to_pylist(), batch.column("passage").to_pylist())):
            for part in _slices(passage):
                least, _ = _names(part.words())
                first = _run_starts(least)
                for at, end, gram in zip(first.tolist(), [*first[1:].tolist(), len(least)], least[first].tolist()):
                    text = part.part[part.starts[at] : part.ends[end + WINDOW - 2]].lstrip()
                    found.append((row, gram, start + part.number + at, text))
        rows, grams, starts, texts = zip(*found) if found else ((),) * 4
        own = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(grams, pa.int64()),
                batch.column("id").take(own),
                batch.column("tag").take(own),
                pa.array(starts, pa.int64()),
                pa.array(texts, pa.binary()),
            ],
            ["gram", "id", "tag", "start", "passage"],
        )


def _occurrences(passages: list[list[bytes]], firsts: list[int]) -> list[list[tuple[int, int]]]:
    """Word ranges of each passage that are windows of an earlier document.

    ``firsts`` ascends and numbers the first document of each passage.
    """
    numbers: dict[bytes, int] = {}
    keys = [tuple([numbers.setdefault(w, len(numbers)) for w in words]) for words in passages]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for key, first in zip(keys, firsts):
        for at in range(len(key) - WINDOW + 1):
            window = key[at : at + WINDOW]
            if not automaton.exists(window):
                automaton.add_word(window, first)
    automaton.make_automaton()
    return [
        [(end + 1 - WINDOW, end + 1) for end, owner in automaton.iter(key) if owner < first]
        for key, first in zip(keys, firsts)
    ]


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word ranges that occur in an earlier document. Parts come by gram and document."""
    names = ["id", "tag", "start", "end"]
    rows: list[dict] = []

    def finish() -> Iterator[tuple]:
        firsts = np.cumsum([a["id"] != b["id"] for a, b in zip(rows, [rows[0], *rows])]).tolist()
        if firsts[-1]:
            found = _occurrences([row["passage"].split(b" ") for row in rows], firsts)
            for row, ranges in zip(rows, found):
                yield from ((row["id"], row["tag"], row["start"] + start, row["start"] + end) for start, end in ranges)

    def table(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*found) if found else ((),) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [kind] + [pa.int64()] * 3)], names)

    kind = None
    for batch in batches:
        kind, found = batch.schema.field("id").type, []
        for row in batch.to_pylist():
            if rows and row["gram"] != rows[0]["gram"]:
                found += finish()
                rows.clear()
            rows.append(row)
        yield table(found, kind)
    if rows:
        yield table(list(finish()), kind)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out each document's ranges of words."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, ranges in zip(batch.column("bytes"), batch.column("ranges")):
            words, at, parts = text.as_py().split(), 0, []
            for start, end in sorted((r["start"], r["end"]) for r in ranges.as_py() or ()):
                parts += words[at:start]
                at = max(at, end)
            parts += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(parts))
            kept.append(b" ".join(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_phrases(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, ``n_words``, ``n_removed`` and ``kept``, the words left of its text joined by spaces.

    A word goes when it lies in ``WINDOW`` consecutive words that also follow
    each other in a document with a smaller id. Repeats within one document
    stay. A null text has no words. A null id is smaller than all others.
    Rows that share an id never remove words from each other; rows repeated
    with id and text give repeated results. Other columns are ignored.
    """
    bound_text_batches(docs.sparkSession)
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), data.alias("bytes")).withColumn("tag", F.xxhash64("bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    total = rows.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0

    grams = _repeated(rows, total // 30, _sieve_words(total, TEXT_PER_GRAM_WORD), lambda least, own: least[_run_starts(least)])
    windows = _repeated(rows, total // 20, _sieve_words(total, TEXT_PER_WINDOW_WORD), lambda least, own: own[_has(grams, least)])
    passages = materialize(
        rows.mapInArrow(_passages(grams, windows), f"id {kind}, tag long, start long, end long, passage binary")
        .withColumn("name", F.struct(F.xxhash64("passage"), F.xxhash64(F.lit(1), "passage"))),
        "recurring_passages",
        compression="zstd",
    )

    # The first document of each passage; a null id comes before all others.
    unknown = F.bool_or(F.isnull("id"))
    firsts = passages.groupBy("name").agg(F.when(~unknown, F.min("id")).alias("first"))
    is_first = F.col("id").eqNullSafe(F.col("first"))
    whole = passages.drop("passage").join(firsts, "name").where(~is_first).select("id", "tag", "start", "end")
    distinct = passages.join(firsts, "name").where(is_first).select("id", "tag", "start", "passage")
    parts = distinct.mapInArrow(_by_gram, f"gram long, id {kind}, tag long, start long, passage binary")
    shards = parts.repartition("gram").sortWithinPartitions("gram", "id")
    located = shards.mapInArrow(_locate, f"id {kind}, tag long, start long, end long")
    ranges = materialize(
        whole.unionByName(located).groupBy("id", "tag").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "phrase_ranges"
    )

    # Only documents that lose something are shuffled.
    identity = F.xxhash64("id", "tag")
    marked = mark(rows, build_sieve(ranges, identity), identity, "touched")
    other = ranges.select(F.col("id").alias("_id"), F.col("tag").alias("_tag"), "ranges")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag"))
    touched = marked.where("touched").join(other, same, "left").select("id", "bytes", "ranges")
    left = marked.where("not touched").select("id", "bytes").withColumn("ranges", F.lit(None).cast(touched.schema["ranges"].dataType))
    cut = touched.unionByName(left).mapInArrow(_without, f"id {kind}, n_words long, n_removed long, kept string")
    return cut.withColumnRenamed("id", id_column)
