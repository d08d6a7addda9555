"""Benchmark passages inside documents, found with an FM-index of each shard.

A shard is a batch of documents within a task. Its words become numbers. Only
stretches of benchmark words that are long enough to hold a phrase are
indexed, since no phrase can occur elsewhere. All phrases are searched
backwards at once, and their positions are merged into spans to remove.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructType

from hinterland.llm.batches import bound_text_batches
from hinterland.llm.fm_index import FmIndex

PHRASE_WORDS = 10
BENCHMARK_BYTES_AT_ONCE = 32_000_000
SHARD_BYTES = 4_000_000

# Digits, lower-case letters and everything beyond ASCII make words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = "n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>"


def words_of(text: str | bytes | None) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text or b"").translate(_WORD_BYTES).split()


class Phrases:
    """The distinct windows of the benchmark items as word numbers from 2, by length."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in words_of(text)]
            size = min(PHRASE_WORDS, len(words))
            for at in range(len(words) - size + 1) if size else ():
                owners[tuple(words[at : at + size])].add(item)
        lengths = sorted({len(p) for p in owners})
        self.by_length = {n: np.array([p for p in owners if len(p) == n], np.int64) for n in lengths}
        self.items = {n: [sorted(ids) for p, ids in owners.items() if len(p) == n] for n in lengths}
        self.shortest = lengths[0] if lengths else 0


def _search(texts: list[str | None], phrases: Phrases) -> tuple[list[int], np.ndarray, list[set[str]]]:
    """Words per text, which words of all texts are hit, and the items found in each text."""
    get = phrases.numbers.get
    numbers = [np.fromiter((get(w, 1) for w in words), np.int64, len(words)) for words in map(words_of, texts)]
    sizes = [len(n) for n in numbers]
    ends = np.cumsum([n + 1 for n in sizes])  # one separator follows each text
    words = np.ones(int(ends[-1]) if texts else 0, np.int64)
    for n, end in zip(numbers, ends):
        words[end - 1 - len(n) : end - 1] = n
    edges = np.flatnonzero(np.diff((words > 1).astype(np.int8), prepend=0, append=0))
    starts, stops = edges[::2], edges[1::2]
    long = stops - starts >= max(phrases.shortest, 1)
    keep = np.zeros(len(words) + 1, np.int64)
    keep[starts[long]] += 1
    keep[stops[long]] -= 1
    places = np.flatnonzero(np.cumsum(keep)[:-1] + np.isin(np.arange(len(words)), stops[long]))
    hit = np.zeros(len(words) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    if len(places) and phrases.shortest:
        index = FmIndex(words[places])
        for length, rows in phrases.by_length.items():
            phrase, position = index.locate(rows)
            at = places[position]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + length, -1)
            text = np.searchsorted(ends, at, side="right")
            for t, p in np.unique(np.stack([text, phrase], axis=1), axis=0).tolist():
                items[t].update(phrases.items[length][p])
    return sizes, np.cumsum(hit)[:-1] > 0, items


def _shards(lengths: list[int]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, length in enumerate(lengths):
        size += length
        if size >= SHARD_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(lengths):
        yield start, len(lengths)


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    return [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])]


def _find(phrases: Phrases, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column)
            lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
            earlier = list(zip(batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist()))
            n_words, spans, ids = [], [], []
            for start, end in _shards(lengths):
                sizes, hit, items = _search(texts[start:end].to_pylist(), phrases)
                at = 0
                for size, found, (old_spans, old_ids) in zip(sizes, items, earlier[start:end]):
                    own = hit[at : at + size]
                    for span in old_spans:
                        own[span["start"] : span["end"]] = True
                    at += size + 1
                    n_words.append(size)
                    spans.append(_spans(own) if own.any() else [])
                    ids.append(sorted(found | set(old_ids)))
            kept = [c for c in batch.schema.names if c not in ("n_words", "spans", "item_ids")]
            schema = batch.schema
            arrays = [batch.column(c) for c in kept] + [
                pa.array(n_words, pa.int64()),
                pa.array(spans, schema.field("spans").type),
                pa.array(ids, schema.field("item_ids").type),
            ]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, "n_words", "spans", "item_ids"])

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, the merged ``spans`` of hit words and the ``item_ids`` found.

    ``benchmark`` has ``item_id`` and ``text``. A word is hit when it lies in
    an occurrence of ten consecutive words of an item, or of the whole of a
    shorter item. Spans count words from 0, ends excluded. Null texts have no
    words; an item without an id is named by an empty string; repeated items
    count once. Columns of ``docs`` with the new names are replaced. A large
    benchmark is searched in blocks of bounded size, one pass each.
    """
    bound_text_batches(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BENCHMARK_BYTES_AT_ONCE + 1
    rows = docs.drop("n_words", "spans", "item_ids")
    schema = StructType(list(rows.schema.fields) + list(StructType.fromDDL(FOUND).fields))
    found = rows.selectExpr(
        "*", "0L as n_words", "cast(array() as array<struct<start:long,end:long>>) as spans", "cast(array() as array<string>) as item_ids"
    )
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        found = found.mapInArrow(_find(Phrases([tuple(r) for r in own.collect()]), text_column), schema)
    return found


@pandas_udf(StringType())
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str | None, hit) -> str | None:
        if text is None or not len(hit):
            return text
        words = [m.span() for m in _WORD.finditer(text)]
        kept, at = [], 0
        for span in hit:
            kept.append(text[at : words[span["start"]][0]])
            at = words[span["end"] - 1][1]
        return "".join([*kept, text[at:]])

    return pd.Series([cut(text, hit) for text, hit in zip(texts, spans)])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the benchmark passages in their texts.

    Texts without such passages stay as they are. A document of which no word
    is left goes. Columns are those of ``docs``.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_column).alias("_text"))
    found = find_benchmark_passages(rows, benchmark, "_text")
    left = F.col("n_words") - F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    kept = found.where((F.size("spans") == 0) | (left > 0))
    return kept.select(*[
        (_cut("_text", "spans") if c == text_column else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns
    ])
