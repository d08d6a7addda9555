"""Language identification as a mixture of languages, fitted to each document.

A document may mix languages. Its letter trigrams are taken in short runs;
each run has a likelihood under every language. Expectation-maximisation
finds the language proportions that explain the runs best. The set of
languages starts with one and grows while a penalised likelihood improves, so
that a further language is only accepted when it explains enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from hinterland.llm.batches import bound_text_batches

UNKNOWN = "und"
BUCKETS = 1 << 16
RUN = 48
ROUNDS = 12
RESULTS = ["lang_pred", "score", "lang_shares"]
CHARACTERS_AT_ONCE = 1 << 18

# Letters stand for their lower case; everything else is a space.
_LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(1 << 16)], np.uint32)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, whether each has a letter, and where each text starts.

    A space is put before and two after each text, so every text has trigrams.
    """
    codes = np.frombuffer("".join(f" {t}  " for t in texts).encode("utf-32-le", "replace"), np.uint32)
    letters = _LETTERS[np.minimum(codes, (1 << 16) - 1)]
    rare = np.flatnonzero(codes >= 1 << 16)
    if len(rare):
        # Of the characters beyond the table, such as emoji, few are letters.
        found, which = np.unique(codes[rare], return_inverse=True)
        letters[rare] = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in found], np.uint32)[which]
    hashed = letters[:-2] * np.uint32(0x9E3779B1)
    hashed ^= letters[1:-1] * np.uint32(0x85EBCA77)
    hashed ^= letters[2:] * np.uint32(0xC2B2AE3D)
    hashed ^= hashed >> 15
    hashed *= np.uint32(0x27D4EB2F)
    used = (letters[:-2] != 32) | (letters[1:-1] != 32)
    starts = np.cumsum([0] + [len(t) + 3 for t in texts[:-1]])
    return hashed >> 16, used, starts


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of trigram buckets per language: ``log_p`` is languages x buckets."""

    languages: list[str]
    log_p: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], np.ndarray]:
        """The main language of each text and its share of the text."""
        return self.main_languages(self.mixtures(texts))

    def main_languages(self, shares: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language with the largest share in each row of ``shares``, and that share."""
        if not self.languages:
            return [UNKNOWN] * len(shares), np.zeros(len(shares))
        scores = np.clip(shares.max(axis=1), 0, 1)
        return [self.languages[i] if top > 0 else UNKNOWN for i, top in zip(shares.argmax(axis=1), scores)], scores

    def mixtures(self, texts: Iterable[str | None]) -> np.ndarray:
        """The share of every language in each text; all are 0 in a text without letters."""
        shares = [np.empty((0, len(self.languages)))]
        batch, size = [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= CHARACTERS_AT_ONCE:
                shares.append(self._mixtures(batch))
                batch, size = [], 0
        if batch:
            shares.append(self._mixtures(batch))
        return np.concatenate(shares)

    def _mixtures(self, texts: list[str]) -> np.ndarray:
        if not self.languages:
            return np.empty((len(texts), 0))
        grams, used, starts = _trigrams(texts)
        ends = np.append(starts[1:], len(grams))
        sizes = np.add.reduceat(used, starts, dtype=np.int64)
        per_text = -(-(ends - starts) // RUN)
        first = np.cumsum(per_text) - per_text
        owner = np.repeat(np.arange(len(texts)), per_text)
        runs = starts[owner] + RUN * (np.arange(len(owner)) - first[owner])
        weight = np.add.reduceat(used, runs, dtype=np.int64).astype(float)
        fits = np.stack([np.add.reduceat(np.where(used, row[grams], 0), runs) for row in self.log_p], axis=1)
        return np.where(sizes[:, None] > 0, self._shares(fits, weight, first, owner, sizes), 0.0)

    def _shares(self, fits, weight, first, owner, sizes) -> np.ndarray:
        top = fits.max(axis=1, keepdims=True)
        likely = np.exp(np.maximum(fits - top, -700))

        def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            shares = allowed / allowed.sum(axis=1, keepdims=True)
            total = np.maximum(np.add.reduceat(weight, first), 1)[:, None]
            for _ in range(ROUNDS):
                part = shares[owner] * likely
                part *= (weight / np.maximum(part.sum(axis=1), 1e-300))[:, None]
                shares = np.add.reduceat(part, first, axis=0) / total
            mixed = np.log(np.maximum((shares[owner] * likely).sum(axis=1), 1e-300)) + top[:, 0]
            return shares, np.add.reduceat(mixed, first)

        everything = np.ones((len(first), len(self.languages)))
        start, _ = fit(everything)
        order = np.argsort(np.argsort(-start, axis=1, kind="stable"), axis=1)
        # The single best language by likelihood, then sets of the largest shares.
        alone = np.add.reduceat(fits, first, axis=0)
        best = np.eye(len(self.languages))[alone.argmax(axis=1)]
        gain = alone.max(axis=1)
        penalty = 0.5 * np.log(np.maximum(sizes, 2))
        growing = np.ones(len(first), bool)
        for count in range(2, len(self.languages) + 1):
            shares, likelihood = fit((order < count).astype(float))
            score = likelihood - (count - 1) * 2 * penalty
            growing &= score > gain
            if not growing.any():
                break
            best[growing], gain[growing] = shares[growing], score[growing]
        return best


def _count_trigrams(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        index = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, used, _ = _trigrams([text.as_py()])
                counts[index[name]] += np.bincount(grams[used], minlength=BUCKETS)
        language, bucket = np.nonzero(counts)
        columns = [pa.array(x.astype(np.int64)) for x in (language, bucket, counts[language, bucket])]
        yield pa.RecordBatch.from_arrays(columns, ["language", "bucket", "n"])

    return run


def fit_language_model(labelled: DataFrame, texts_per_language: int = 2000) -> LanguageModel:
    """Learn trigram likelihoods from rows (``text``, ``lang``).

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of the text. Rows with a null text or language are left out.
    """
    bound_text_batches(labelled.sparkSession)
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.empty((0, BUCKETS)))
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / sizes[lang]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rates[F.col("lang")] * (1 << 20))
    counted = chosen.mapInArrow(_count_trigrams(languages), "language long, bucket long, n long")
    found = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[found["language"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_shares``.

    ``lang_shares`` maps each language of the text to its share; ``score`` is
    the share of ``lang_pred``, the largest. A text that is null or has no
    letter gets ``und``, 0 and an empty map. Existing columns of these names
    are replaced.
    """

    def predict(batches):
        for batch in batches:
            shares = model.mixtures(text.as_py() for text in batch.column(text_column))
            names, scores = model.main_languages(shares)
            parts = [[(model.languages[i], row[i]) for i in np.flatnonzero(row)] for row in shares]
            columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(parts, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *RESULTS])

    bound_text_batches(docs.sparkSession)
    rows = docs.drop(*RESULTS)
    schema = StructType(list(rows.schema.fields))
    for name, kind in zip(RESULTS, (StringType(), DoubleType(), MapType(StringType(), DoubleType()))):
        schema = schema.add(name, kind)
    return rows.mapInArrow(predict, schema)


def in_held_out_third(doc_id: Column) -> Column:
    """True for the ids whose CRC-32 (of the id as text) leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
