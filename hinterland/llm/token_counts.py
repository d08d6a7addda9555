"""Token counts through a cache keyed by text digest and tokenizer digest.

Texts already counted with the same tokenizer file are looked up. Of the
others, each distinct text is encoded once, in the task that reads it, and
the counts are appended to the cache table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.sieve import build_sieve, mark
from hinterland.session import materialize

CACHE_SCHEMA = "text_digest binary, tokenizer_digest string, n_tokens long"
WORDS_IN_MEMORY = 500_000
_SPACED = re.compile(" *[^ ]+| +")


class _SentencePiece:
    """Counts pieces word by word when the vocabulary allows it.

    If no piece has a space after another character, no merge crosses the
    start of a word, and a text has as many pieces as its words. Words repeat,
    so their counts are remembered.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        plain = self._model.encode("a \t b", out_type=str) == self._model.encode("a \t", out_type=str) + ["▁b"]
        self._by_word = plain and not any(re.search("[^▁]▁", piece) for piece in pieces)
        self._counts: dict[str, int] = {}

    def _word(self, word: str) -> int:
        count = self._counts.get(word)
        if count is None:
            if len(self._counts) >= WORDS_IN_MEMORY:
                self._counts.clear()
            # The model puts one space before what it is given.
            count = len(self._model.encode(word[1:], num_threads=1)) if word != " " else 1
            self._counts[word] = count
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self._by_word:
            return len(self._model.encode(text, num_threads=1))
        return sum(map(self._word, _SPACED.findall(" " + text.replace("▁", " "))))


class _Tokenizers:
    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(model.decode())
        self._model.no_truncation()
        self._model.no_padding()

    def count(self, text: str) -> int:
        return len(self._model.encode(text, add_special_tokens=False).ids)


def load_counter(model: bytes, suffix: str):
    """A counter for a ``.model`` (sentencepiece) or ``.json`` (tokenizers) file's bytes."""
    kinds = {".model": _SentencePiece, ".json": _Tokenizers}
    if suffix not in kinds:
        raise ValueError(f"no tokenizer library for {suffix!r}")
    return kinds[suffix](model)


def _encode(model: bytes, suffix: str, tokenizer_digest: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model, suffix)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            names = pa.array([tokenizer_digest] * len(counts), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_digest"), names, pa.array(counts, pa.int64())],
                ["text_digest", "tokenizer_digest", "n_tokens"],
            )

    return encode


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text: the id, ``n_bytes`` and ``n_tokens``.

    ``cache_path`` is a folder on shared storage; it is created when missing
    and only ever appended to. A null text counts as empty and has no tokens.
    Repeated rows give repeated results. Other columns are ignored.
    """
    spark = docs.sparkSession
    model = Path(tokenizer_path).read_bytes()
    version = hashlib.sha256(model).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def cached() -> DataFrame:
        counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer_digest") == version)
        return counts.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("text_digest"))
    keys = materialize(rows.select("id", "text_digest", F.octet_length("text").cast("long").alias("n_bytes")), "text_keys")

    # One document stands for each distinct missing text. The tasks that read
    # the documents encode those; no text is shuffled.
    misses = keys.groupBy("text_digest").agg(F.min("id").alias("id")).join(cached(), "text_digest", "left_anti")
    marked = mark(rows, build_sieve(misses, F.xxhash64("id")), F.xxhash64("id"), "missing")
    encoded = marked.where("missing").select("text", "text_digest")
    encoded.mapInArrow(_encode(model, Path(tokenizer_path).suffix, version), CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return keys.join(cached(), "text_digest").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
