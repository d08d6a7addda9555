"""Ranked search against a score of every document, on small invented rows with odd cases."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hinterland.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
STEMS = "river stone amber cloud maple copper lantern meadow harbour winter signal velvet Öl été 42".split()
WORDS = [f"{a}{b}" for a in STEMS for b in ("", "s", "X", "9", "ing")]


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items):
    """(item, rank, doc, score) of the fifty best documents of every item."""
    counts = [(doc, Counter(terms_of(text))) for doc, text, *_ in docs]
    counts = [(doc, c, c.total()) for doc, c in counts if c]
    size, total = len(counts), sum(n for *_, n in counts)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c, n in counts:
            m, score = 50 + 50 * n * size // total, 0
            for term in set(terms_of(text)):
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * sum(term in d for _, d, _ in counts) + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:50], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard, block", [(4096, 64), (37, 3)])
def test_equals_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 60)
    draw = random.Random(4)
    docs = [(i, " ".join(draw.choices(WORDS, k=draw.randint(1, 60))), "clash", 1) for i in range(300)]
    docs += [(300, None, None, None), (301, "", None, None), (302, ".,-", None, None), (None, docs[0][1], None, None), docs[1], docs[1]]
    items = [(f"i{i}", " ".join(draw.choices(WORDS, k=draw.randint(1, 12)))) for i in range(12)]
    items += [items[0], ("none", None), ("blank", "?"), ("unknown", "absent"), ("twice", "river"), ("twice", "amber, AMBER")]
    found = lexical_search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string, score long"),
        spark.createDataFrame(items, "item_id string, text string"),
    )
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, items)


def test_long_text_and_empty_tables(spark):
    items = spark.createDataFrame([("a", "river")], "item_id string, text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.search_documents(none, items).count() == 0
    docs = [(1, "stone " * 400_000 + "river"), (2, "river")]
    made = spark.createDataFrame(docs, "doc_id long, text string")
    assert lexical_search.search_documents(made, items.where("false")).count() == 0
    assert sorted(map(tuple, lexical_search.search_documents(made, items).collect())) == expected(docs, [("a", "river")])


def test_blocks_are_skipped():
    """Lists are cut into blocks only when a query needs them."""
    impacts = np.zeros((200, 2), np.int32)
    impacts[:, 1] = 1
    impacts[:60, 0] = 1000
    shard = lexical_search.Shard(impacts, [np.array([0, 1])] * 2)
    found, scores = shard.search(np.array([0, 1]), np.array([10, 1]), 1)
    assert sorted(found.tolist()) == list(range(60)) and set(scores.tolist()) == {10_001}
    assert list(shard._lists) == [0]
