"""Pipeline stages on rows with repeated, null and shared ids. All texts are made up for these tests."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
RIVER = "the river ran past the old stone mill and under the copper bridge at dawn"
HARBOUR = "winter lanterns lit the harbour while amber clouds drifted slowly over maple hills"
SIGNAL = "a velvet signal rose above the quiet meadow when nobody expected any answer"


def document(doc_id, text, lang="en"):
    return (doc_id, text, lang, "web", len(text or ""))


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays(spark, stage):
    rows = [
        *[document(1, RIVER)] * 3,
        document(2, RIVER),
        # This id has two texts; one of them is a copy.
        document(2, HARBOUR),
        *[document(None, SIGNAL)] * 2,
        document(None, RIVER),
    ]
    kept = stage(spark, spark.createDataFrame(rows, COLUMNS).repartition(3), "")
    assert kept.columns == [part.split()[0] for part in COLUMNS.split(", ")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({document(1, RIVER), document(2, HARBOUR), document(None, SIGNAL)}, key=str)


def test_near_copies_with_one_id_leave_one_row(spark):
    long = " ".join([RIVER, HARBOUR, SIGNAL] * 20)
    rows = [document(5, long), document(5, long + " again"), document(5, HARBOUR), document(None, long.upper())]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    texts = [r["text"] for r in kept]
    assert len(texts) == 2 and HARBOUR in texts and all(r["doc_id"] == 5 for r in kept)


def test_unlabelled_texts_stay(spark):
    rows = [document(i, text, None) for i, text in enumerate([RIVER, "été", "123 …", "", None, HARBOUR])]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 5}
