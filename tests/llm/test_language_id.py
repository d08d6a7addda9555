"""Languages of mixed texts. The languages are invented: each has its own syllables."""

import random

import pytest

import corpus_pipeline
from hinterland.llm.language_id import fit_language_model, identify_languages

SYLLABLES = {"aa": "ka to mi", "bb": "sche über ung", "cc": "ploi gra wex", "dd": "ʒo ñi þu"}


def text_in(language, words, draw):
    return " ".join("".join(draw.choices(SYLLABLES[language].split(), k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(2)
    rows = [(i, text_in(lang, 40, draw), lang, -1.0) for i, lang in enumerate(list(SYLLABLES) * 30)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_shares_of_four_languages(spark, model):
    draw = random.Random(5)
    mixed = " ".join(text_in(lang, 50 * (i + 1), draw) for i, lang in enumerate(SYLLABLES))
    row = identify_languages(spark.createDataFrame([(mixed,)], "text string"), model).first()
    assert set(row["lang_shares"]) == set(SYLLABLES) and sum(row["lang_shares"].values()) == pytest.approx(1)
    lengths = {lang: len(part) for lang, part in zip(SYLLABLES, [text_in(x, 50 * (i + 1), draw) for i, x in enumerate(SYLLABLES)])}
    assert all(share == pytest.approx(lengths[x] / sum(lengths.values()), abs=0.06) for x, share in row["lang_shares"].items())
    assert row["lang_pred"] == max(row["lang_shares"], key=row["lang_shares"].get)


def test_only_letters_have_a_language(model):
    # Emoji and old numerals are no letters; the Gothic and Deseret ones are.
    names, scores = model.predict(["😀 🎉🎉", "𐄇𐄈", "12 … 😀", None, "𐌰𐌱", "𐐨"])
    assert names[:4] == ["und"] * 4 and not scores[:4].any()
    assert "und" not in names[4:]


def test_results_do_not_depend_on_neighbours_and_long_texts_are_whole(model):
    draw = random.Random(7)
    texts = [text_in("aa", 5, draw), text_in("bb", 60_000, draw) + " " + text_in("cc", 120_000, draw), text_in("dd", 1, draw)]
    together = model.mixtures(texts)
    for text, shares in zip(texts, together):
        assert model.mixtures([text])[0] == pytest.approx(shares)
    assert model.predict(texts)[0] == ["aa", "cc", "dd"]


def test_first_stage_keeps_the_corpus_columns(spark, labelled):
    odd = spark.createDataFrame([(900, "😀", None, 5.0), (901, None, "aa", 5.0)], labelled.schema)
    kept = corpus_pipeline.keep_known_languages(spark, labelled.union(odd), "")
    assert kept.columns == labelled.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, labelled.collect()))
