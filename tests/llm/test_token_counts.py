"""Token counts equal the library's, with a cold and a warm cache."""

import os

import pytest
import sentencepiece

from hinterland.llm.token_counts import count_tokens

TEXTS = ["", None, " two  spaces ", "a\tb\nc", "The same text", "The same text", "é漢字 <s> ▁x", "   "]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_counts(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(TEXTS)}
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    cache = str(tmp_path / "cache")
    for _ in range(2):
        assert {r[0]: (r[1], r[2]) for r in count_tokens(docs, path, cache).collect()} == expected
    assert spark.read.parquet(cache).count() == len(set(t or "" for t in TEXTS))
