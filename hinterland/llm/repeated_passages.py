"""Remove every byte that lies in a long string seen earlier in the corpus.

A full suffix array of the corpus would hold a tuple for each byte. Most
strings occur once, so they are set aside first, without loss: each string of
``LENGTH`` bytes is represented by the least of its shorter grams, and strings
can only be equal if this gram is. Only strings whose gram occurs more than
once are sent on. All strings with one gram meet in one shard, which Spark's
external sort puts in corpus order. There, the name of each string is induced
from the names of its parts, from 8 bytes up to the whole length. The first
string of a name stays. Shards that are larger than memory are dealt to
files by name and finished one file at a time.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.exact_dedup import FINGERPRINT_BITS, repeated_fingerprints
from hinterland.llm.sieve import build_sieve, mark
from hinterland.session import materialize

LENGTH = 100
GRAM = 32
GRAMS = LENGTH - GRAM + 1
SLICE = 1 << 16  # arrays of this many names stay in a core's cache
PIECES = 1000
SIEVE_WORDS = 1 << 22
STRINGS_IN_MEMORY = 5_000_000
FILES = 64

_PIECES = "gram long, id {id}, tag long, start long, bytes binary"


def _join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of strings from the names of their left and right parts."""
    names = left * np.uint64(0x9E3779B97F4A7C15)
    names += right
    names ^= names >> np.uint64(32)
    names *= np.uint64(0xD6E8FEB86659FD93)
    names ^= names >> np.uint64(29)
    return names


def _gram_names(data: bytes) -> np.ndarray:
    """A name for the ``GRAM`` bytes from each position."""
    size = len(data) - 7
    names = np.empty(size, np.uint64)
    for shift in range(min(8, size)):
        names[shift::8] = np.frombuffer(data, np.uint64, (size - shift + 7) // 8, shift)
    names = _join_names(names[:-8], names[8:])
    return _join_names(names[:-16], names[16:])


def _string_names(data: bytes) -> np.ndarray:
    """A name for the ``LENGTH`` bytes from each position."""
    names = _gram_names(data)
    names = _join_names(names[:-32], names[32:])
    return _join_names(names[: 64 - LENGTH], names[LENGTH - 64 :])


def _slices(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], bytes]]:
    """Texts in joined pieces of bounded size: their numbers, offsets in the text, and bytes.

    Every string of a text lies in exactly one piece.
    """
    numbers, offsets, parts, size = [], [], [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - LENGTH + 1, SLICE):
            part = text[offset : offset + SLICE + LENGTH - 1]
            if size + len(part) > 2 * SLICE:
                yield numbers, offsets, parts
                numbers, offsets, parts, size = [], [], [], 0
            numbers.append(number)
            offsets.append(offset)
            parts.append(part)
            size += len(part)
    if parts:
        yield numbers, offsets, parts


def _runs(parts: list[bytes], data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same least gram: first string, number of strings, the gram's fingerprint."""
    names = _gram_names(data)
    bits = np.uint64(len(names).bit_length())
    least = names >> bits << bits
    least |= np.arange(len(names), dtype=np.uint64)  # of equal grams, the first
    width = 1
    while 2 * width <= GRAMS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: width - GRAMS], least[GRAMS - width :])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    whole = np.zeros(len(place) + 1, np.int8)
    whole[ends - sizes] += 1
    whole[ends - LENGTH + 1] -= 1
    whole = np.cumsum(whole[:-1], dtype=np.int8) > 0
    place[~whole] = -1
    first = np.flatnonzero(np.diff(place, prepend=-2))
    count = np.diff(first, append=len(place))
    real = place[first] >= 0
    first, count = first[real], count[real]
    # Least names have small high bits; the low bits spread evenly over owners.
    return first, count, (names[place[first]] & np.uint64((1 << FINGERPRINT_BITS) - 1)).astype(np.int64)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, parts in _slices([t.as_py() for t in batch.column("bytes")]):
            _, _, grams = _runs(parts, b"".join(parts))
            yield pa.RecordBatch.from_arrays([pa.array(grams)], ["gram"])


def _candidates(bits: np.ndarray):
    """Cut out the strings whose gram is in the bit set, a run at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, offsets, parts in _slices([t.as_py() for t in batch.column("bytes")]):
                data = b"".join(parts)
                first, count, grams = _runs(parts, data)
                slots = grams % (len(bits) * 64)
                hit = bits[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1) == 1
                first, count, grams = first[hit], count[hit], grams[hit]
                starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
                part = np.searchsorted(starts, first, side="right") - 1
                row = pa.array(np.array(numbers, np.int64)[part])
                pieces = [data[s : s + n + LENGTH - 1] for s, n in zip(first.tolist(), count.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(grams),
                        batch.column("id").take(row),
                        batch.column("tag").take(row),
                        pa.array(first - starts[part] + np.array(offsets, np.int64)[part]),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["gram", "id", "tag", "start", "bytes"],
                )

    return run


def _later(names: np.ndarray) -> np.ndarray:
    """Which names, in corpus order, have occurred before."""
    order = np.argsort(names, kind="stable")
    ordered = names[order]
    later = np.zeros(len(names), bool)
    later[order[1:]] = ordered[1:] == ordered[:-1]
    return later


def _by_file(names: np.ndarray) -> list[np.ndarray]:
    """Positions of the names that belong to each file, in order."""
    file = (names % np.uint64(FILES)).astype(np.uint8)
    return np.split(np.argsort(file, kind="stable"), np.cumsum(np.bincount(file, minlength=FILES))[:-1])


class _Names:
    """The names of a shard in corpus order; beyond memory they are dealt to files by value."""

    def __init__(self, folder: Path):
        self._folder, self._held, self._size, self._spilled = folder, [], 0, 0

    def add(self, names: np.ndarray) -> None:
        self._held.append(names)
        self._size += len(names)
        if self._size >= STRINGS_IN_MEMORY:
            names = np.concatenate(self._held)
            for file, own in enumerate(_by_file(names)):
                with (self._folder / str(file)).open("ab") as out:
                    np.stack([names[own], (own + self._spilled).astype(np.uint64)], axis=1).tofile(out)
            self._spilled += len(names)
            self._held, self._size = [], 0

    def later(self) -> np.ndarray:
        held = np.concatenate(self._held) if self._held else np.empty(0, np.uint64)
        if not self._spilled:
            return _later(held)
        later = np.zeros(self._spilled + len(held), bool)
        for file, own in enumerate(_by_file(held)):
            names, places = np.fromfile(self._folder / str(file), np.uint64).reshape(-1, 2).T
            both = _later(np.concatenate([names, held[own]]))
            later[np.concatenate([places.astype(np.int64), own + self._spilled])] = both
        return later


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of one shard that repeat earlier strings. Pieces come in corpus order."""
    with tempfile.TemporaryDirectory() as folder:
        names, heads, last = _Names(Path(folder)), [], None
        for batch in (b.slice(at, PIECES) for b in batches for at in range(0, b.num_rows, PIECES)):
            keep = []
            columns = [batch.column(c).to_pylist() for c in ("gram", "id", "tag", "start")]
            for i, key in enumerate(zip(*columns)):
                if key != last:  # else the row of a repeated document
                    keep.append(i)
                last = key
            kept = batch.take(pa.array(keep, pa.int64()))
            pieces = kept.column("bytes").to_pylist()
            if not pieces:
                continue
            sizes = np.array([len(p) for p in pieces])
            found = _string_names(b"".join(pieces))
            counts = sizes - LENGTH + 1
            first = np.cumsum(sizes) - sizes
            inside = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
            names.add(found[inside])
            heads.append((kept.select(["id", "tag", "start"]), counts))
        later, at = names.later(), 0
        for head, counts in heads:
            own = later[at : at + counts.sum()].astype(np.int8)
            at += len(own)
            ends = np.cumsum(counts)
            # Ranges of repeated strings, broken at the ends of pieces.
            edge = np.diff(own, prepend=0)
            edge[(ends - counts)[own[ends - counts] == 1]] = 1
            starts = np.flatnonzero(edge == 1)
            stop = np.diff(own, append=0) == -1
            stop[(ends - 1)[own[ends - 1] == 1]] = True
            stops = np.flatnonzero(stop)
            piece = np.searchsorted(ends, starts, side="right")
            base = head.column("start").to_numpy()[piece] - (ends - counts)[piece]
            rows = pa.array(piece)
            yield pa.RecordBatch.from_arrays(
                [head.column("id").take(rows), head.column("tag").take(rows), pa.array(base + starts), pa.array(base + stops + LENGTH)],
                ["id", "tag", "start", "end"],
            )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's ranges and cut them out."""
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, ranges in zip(batch.column("bytes"), batch.column("ranges")):
            data, parts, at, count = text.as_py(), [], 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in ranges.as_py()):
                if start > at or not count:
                    parts.append(data[at:start])
                    count += 1
                at = max(at, end)
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), batch.column("bytes"), pa.array(kept, pa.binary())],
            ["id", "n_removed", "n_spans", "bytes", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left of its text.

    A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
    earlier: in a document with a smaller id, or before it in the same one.
    ``n_spans`` counts the maximal runs removed. A null text is empty. A null
    id comes before all others. Rows repeated with id and text count as one
    document and give repeated results; different texts with one id are
    ordered by a hash. Cutting may leave parts of a character, so ``kept`` is
    binary. Other columns are ignored.
    """
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), data.alias("bytes")).withColumn("tag", F.xxhash64("bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    total = rows.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0

    repeated = repeated_fingerprints(rows, 2 * total // (GRAMS + 1), _grams)
    sieve = build_sieve(repeated, F.col("fingerprint"), SIEVE_WORDS).toArrow()
    bits = np.zeros(SIEVE_WORDS, np.uint64)
    bits[sieve["_word"].to_numpy()] = sieve["_bits"].to_numpy().view(np.uint64)

    pieces = rows.mapInArrow(_candidates(bits), _PIECES.format(id=id_type))
    shards = pieces.repartition("gram").sortWithinPartitions("id", "tag", "start")
    found = shards.mapInArrow(_repeats, f"id {id_type}, tag long, start long, end long")
    ranges = materialize(
        found.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "repeated_ranges"
    )

    # Only documents that lose something are shuffled.
    identity = F.xxhash64("id", "tag")
    marked = mark(rows, build_sieve(ranges, identity), identity, "touched")
    other = ranges.select(F.col("id").alias("_id"), F.col("tag").alias("_tag"), "ranges")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag"))
    touched = marked.where("touched").join(other, same, "left")
    cut = touched.select("id", "bytes", F.coalesce("ranges", F.expr("cast(array() as array<struct<start:long,end:long>>)")).alias("ranges"))
    cut = cut.mapInArrow(_without, f"id {id_type}, n_removed long, n_spans long, bytes binary, kept binary")
    whole = marked.where("not touched").selectExpr("id", "0L as n_removed", "0L as n_spans", "bytes", "bytes as kept")
    return whole.unionByName(cut).select(
        F.col("id").alias(id_column), F.octet_length("bytes").cast("long").alias("n_bytes"), "n_removed", "n_spans", "kept"
    )
