"""Ranked lexical search with posting lists in blocks of similar documents.

The documents are counted once for the terms asked for, and the corpus
figures follow from the counts. Each task then indexes its documents in
shards. A term's posting list is cut into blocks of similar documents, each
with the greatest impact of every term that is asked for together with it. No
document of a block can score above the sum of these figures, so a block is
skipped when that sum is below the last score that still counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hinterland.llm.batches import bound_text_batches, text_slices
from hinterland.llm.decontamination import words_of
from hinterland.session import materialize

TOP = 50
SHARD_DOCUMENTS = 4096
BLOCK_DOCUMENTS = 64
TERMS_AT_ONCE = 8192


def _count_terms(numbers: dict[bytes, int]):
    """Per document: its words, and the asked terms with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                size, found = 0, Counter()
                for part in text_slices((text.as_py() or "").encode()):
                    words = words_of(part)
                    size += len(words)
                    found.update(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(size)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["id", "n", "terms", "counts"],
            )

    return count


class Shard:
    """Documents as rows of term impacts, with posting lists that are cut into blocks when first used."""

    def __init__(self, impacts: np.ndarray, together: list[np.ndarray]):
        """``impacts``: documents by terms. ``together``: per term, the terms that some query asks for with it."""
        self._impacts, self._together = impacts, together
        self._greatest = impacts.max(axis=0).astype(np.int64)
        self._lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents in order of their blocks, where blocks start, and the greatest impacts of each."""
        if term not in self._lists:
            members = np.flatnonzero(self._impacts[:, term])
            rows = self._impacts[np.ix_(members, self._together[term])]
            count = -(-len(members) // BLOCK_DOCUMENTS)
            if count > 1:
                # The block of a document is the most similar of some evenly spaced documents.
                vectors = rows / np.linalg.norm(rows.astype(np.float32), axis=1, keepdims=True)
                block = (vectors @ vectors[:: BLOCK_DOCUMENTS].T).argmax(axis=1)
                order = np.argsort(block, kind="stable")
                members, rows, block = members[order], rows[order], block[order]
                starts = np.flatnonzero(np.diff(block, prepend=-1))
            else:
                starts = np.zeros(1, np.int64)
            self._lists[term] = members, starts, np.maximum.reduceat(rows, starts, axis=0)
        return self._lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` (1 or more), with their scores.

        ``terms`` ascends. While more than ``TOP`` documents are found, ``least`` rises to the last score that counts.
        """
        bounds = self._greatest[terms] * weights
        seen = np.zeros(len(self._impacts), bool)
        found, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        left = bounds.sum()
        for at in np.argsort(-bounds, kind="stable"):
            if left < least:
                break  # a document in none of the lists before cannot reach the least score
            left -= bounds[at]
            if not bounds[at]:
                continue
            members, starts, summary = self._blocks(terms[at])
            columns = np.searchsorted(self._together[terms[at]], terms)
            reach = summary[:, columns].astype(np.int64) @ weights >= least
            open_rows = np.repeat(reach, np.diff(starts, append=len(members)))
            rows = members[open_rows & ~seen[members]]
            seen[rows] = True
            score = self._impacts[np.ix_(rows, terms)].astype(np.int64) @ weights
            found.append(rows[score >= least])
            scores.append(score[score >= least])
            if sum(map(len, scores)) > TOP:
                rows, score = np.concatenate(found), np.concatenate(scores)
                least = max(least, int(np.partition(score, -TOP)[-TOP]))
                found, scores = [rows[score >= least]], [score[score >= least]]
        return np.concatenate(found), np.concatenate(scores)


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int):
    """Each task's best documents for every query."""

    def key(hit: tuple) -> tuple:
        return -hit[0], hit[1] is None, hit[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [set() for _ in weights]
        for terms in queries:
            for term in terms.tolist():
                asked[term].update(terms.tolist())
        together = [np.array(sorted(terms), np.int64) for terms in asked]
        best: list[list[tuple]] = [[] for _ in queries]
        kind = None
        for batch in (b.slice(at, SHARD_DOCUMENTS) for b in batches for at in range(0, b.num_rows, SHARD_DOCUMENTS)):
            kind = batch.schema.field("id").type
            terms = batch.column("terms").flatten().to_numpy()
            counts = batch.column("counts").flatten().to_numpy()
            held = np.diff(batch.column("terms").offsets.to_numpy())
            rows = np.repeat(np.arange(batch.num_rows), held)
            length = 50 + 50 * batch.column("n").to_numpy() * documents // words
            impacts = np.zeros((batch.num_rows, len(weights)), np.int32)
            impacts[rows, terms] = 1_000_000_000 * counts // (1000 * counts + 20 * length[rows])
            shard, ids = Shard(impacts, together), batch.column("id")
            for number, asked_terms in enumerate(queries):
                least = best[number][-1][0] if len(best[number]) == TOP else 1
                found, scores = shard.search(asked_terms, weights[asked_terms], least)
                if len(found):
                    hits = zip(scores.tolist(), ids.take(pa.array(found)).to_pylist())
                    best[number] = sorted([*best[number], *hits], key=key)[:TOP]
        hits = [(number, *hit) for number, own in enumerate(best) for hit in own]
        if hits:
            numbers, scores, ids = zip(*hits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(ids, kind), pa.array(scores, pa.int64())], ["query", "id", "score"]
            )

    return search


def _blocks_of_queries(queries: DataFrame) -> Iterator[list[Row]]:
    """Distinct queries in blocks of about ``TERMS_AT_ONCE`` distinct terms."""
    block, terms = [], set()
    for row in queries.toLocalIterator():
        own = set(words_of(row.text))
        if block and len(terms | own) > TERMS_AT_ONCE:
            yield block
            block, terms = [], set()
        block.append(row)
        terms |= own
    if block:
        yield block


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``TOP`` best documents for each query: the query's id, ``rank``, the document's id and ``score``.

    Documents are scored by integer arithmetic: a rare term weighs more, and
    its repeats count less and less, the more so in long documents. Equal
    scores are ranked by the document's id, null last. Documents without any
    of a query's terms are left out, so queries without terms return no rows.
    All documents count in the corpus figures unless they have no term at all.
    Repeated document rows are ranked each, repeated query rows once. Other
    columns are ignored. Queries are answered in blocks, each with one pass
    over the documents.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id).alias("item"), F.col(query_text).alias("text")).distinct()
    kinds = {"doc": texts.schema["id"].dataType.simpleString(), "item": asked.schema["item"].dataType.simpleString()}
    out = spark.createDataFrame([], f"query long, item {kinds['item']}, id {kinds['doc']}, score long")
    for start, block in enumerate(_blocks_of_queries(asked)):
        numbers: dict[bytes, int] = {}
        terms = [np.unique([numbers.setdefault(w, len(numbers)) for w in words_of(row.text)]).astype(np.int64) for row in block]
        counted = texts.mapInArrow(
            _count_terms(numbers), f"id {kinds['doc']}, n long, terms array<int>, counts array<long>"
        )
        counted = materialize(counted, "term_counts")
        documents, words = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not words or not numbers:
            continue
        holding = np.zeros(len(numbers), np.int64)
        for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[term] = held
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)
        found = counted.where("n > 0").mapInArrow(
            _search(terms, weights, documents, words), f"query long, id {kinds['doc']}, score long"
        )
        names = spark.createDataFrame([(i, row.item) for i, row in enumerate(block)], f"query long, item {kinds['item']}")
        named = found.join(F.broadcast(names), "query").select((F.col("query") + (start << 32)).alias("query"), "item", "id", "score")
        out = out.unionByName(named)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("id").alias(id_column), "score")
