"""Removal of repeated phrases against brute force, on small invented rows with odd cases."""

import random
import re

from hinterland.llm import phrase_automata
from hinterland.llm.phrase_automata import WINDOW, remove_repeated_phrases

SCHEMA = "doc_id long, text string, n_words string, gram string"
WORDS = "river stone amber cloud maple copper lantern meadow harbour winter signal velvet Ärger été".split()


def expected(rows):
    """(id, number of words, removed, kept text) of every row, from all windows of all texts."""
    texts = [(doc, [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]) for doc, text, *_ in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - WINDOW + 1):
            key = tuple(words[i : i + WINDOW])
            order = (doc is not None, doc)
            first[key] = min(first.get(key, order), order)
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if first[tuple(words[i : i + WINDOW])] < (doc is not None, doc):
                gone.update(range(i, i + WINDOW))
        kept = [w for i, w in enumerate(words) if i not in gone]
        out.append((doc, len(words), len(gone), " ".join(kept)))
    return sorted(out, key=repr)


def check(spark, rows):
    found = remove_repeated_phrases(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_equals_brute_force(spark):
    draw = random.Random(5)

    def words(n):
        return draw.choices(WORDS, k=n)

    shared = [words(40) for _ in range(4)]
    texts = []
    for i in range(60):
        passage = draw.choice(shared)
        start = draw.randrange(20)
        # Passages overlap in different ways from text to text.
        parts = [*words(draw.randrange(20)), *passage[start : start + draw.randrange(5, 40)], *words(draw.randrange(9))]
        texts.append(draw.choice([" ", "\n", " \t "]).join(parts))
    texts += [texts[3], texts[3] + " ", None, "", " \n", "one", " ".join(["same"] * 50), " ".join(["same"] * 30)]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    rows += [rows[0], (None, texts[5], None, None), (rows[1][0], texts[7], None, None)]
    check(spark, rows)


def test_long_text_and_empty_table(spark):
    draw = random.Random(6)
    long = " ".join(draw.choices(WORDS, k=300_000))
    check(spark, [(2, long, "", ""), (1, long[1_000_000:1_100_000], "", "")])
    assert remove_repeated_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_few_unique_windows_pass_in_a_large_text(spark, monkeypatch):
    """Small bit sets stand for a corpus that is large for them."""
    monkeypatch.setattr(phrase_automata, "SIEVE_WORDS", (16, 1 << 25))
    draw, found = random.Random(7), []
    texts = [" ".join(f"w{draw.randrange(10**9)}" for _ in range(2000)) for _ in range(20)]
    texts += [" ".join(texts[i].split()[:1000]) for i in range(20)]

    def keep(df, label, **options):
        stored = materialize(df, label, **options)
        if label == "recurring_passages":
            found.append(stored.selectExpr("sum(end - start)").first()[0])
        return stored

    materialize = phrase_automata.materialize
    monkeypatch.setattr(phrase_automata, "materialize", keep)
    check(spark, [(i, t, "", "") for i, t in enumerate(texts)])
    assert 40_000 <= found[0] < 50_000
