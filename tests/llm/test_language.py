import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.language import (
    SuffixAutomaton,
    Windows,
    fit_languages,
    filter_identified_languages,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    assign_fold,
    read_sample_rows,
)
from tests.support import SAMPLE_DIR, make_df

TRAINING_ROWS = [
    (1, "The weather is nice today and the children are playing in the garden.", "en"),
    (2, "Das Wetter ist heute schön und die Kinder spielen draußen im Garten.", "de"),
    (None, "Сегодня хорошая погода, и дети играют в саду.", "ru"),
    (4, "This text has no label.", None),
    (5, None, "fr"),
    (6, "123", "es"),
]


@pytest.fixture(scope="module")
def lessons(spark):
    return make_df(spark, "doc_id long, text string, lang string", TRAINING_ROWS * 2)


def count_longest_matches(text: bytes, exemplar: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in exemplar:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def count_phrases(texts: list[bytes], exemplar: bytes) -> list[int]:
    windows = Windows.of(
        np.frombuffer(b"".join(texts), np.uint8), np.array([*map(len, texts)])
    )
    return SuffixAutomaton.of(exemplar).count_phrases(windows).tolist()


@pytest.mark.parametrize("longest", [50, 1500])
@pytest.mark.parametrize("length", [1, 7, 400])
def test_automaton_phrase_counts_match_substring_search(length, longest):
    rng = random.Random(length)
    exemplar = bytes(rng.choices(b"aab c", k=length))
    texts = [
        bytes(rng.choices(b"aaabb cz", k=rng.randint(0, longest))) for _ in range(200)
    ]
    assert count_phrases(texts, exemplar) == [
        count_longest_matches(text, exemplar) for text in texts
    ]


def test_phrase_counts_are_exact_for_long_matches_and_unsynchronized_parses():
    exemplar = b"aaaaaaa" + bytes(random.Random(1).choices(b"bcd ", k=2000))
    texts = [exemplar, b"a" * 7000, b"", exemplar[100:612], b"a" * 7001, exemplar * 3]
    assert count_phrases(texts, exemplar) == [1, 1000, 0, 1, 1001, 3]


def test_held_out_accuracy(spark):
    predictions = (
        jobs.language_predictions(spark, SAMPLE_DIR)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    pairs = list(zip(predictions, read_sample_rows("documents"), strict=True))
    assert all(
        pred["held_out"] == (assign_fold(doc["doc_id"], 5) == 0) for pred, doc in pairs
    )
    assert all(0 <= pred["score"] <= 1 for pred in predictions)
    test_pairs = [
        (pred, doc)
        for pred, doc in pairs
        if pred["held_out"] and doc["lang"] and doc["text"]
    ]
    assert (
        np.mean([pred["lang_pred"] == doc["lang"] for pred, doc in test_pairs]) > 0.98
    )


def test_only_texts_without_letters_are_undetermined(spark, lessons):
    texts = [
        "THE CHILDREN ARE NICE",
        "Die Kinder sind draußen",
        "ДЕТИ ИГРАЮТ",
        *EDGE_CASE_TEXTS,
    ]
    prediction = fit_languages(lessons).identify()
    predictions_df = documents(spark, texts).withColumn("lang", prediction["lang_pred"])
    languages = collect_ordered_by_id(predictions_df, "lang")
    assert languages[:3] == ["en", "de", "ru"] and set(languages) == {
        "en",
        "de",
        "ru",
        "und",
    }
    assert [t for t, lang in zip(texts, languages) if lang == "und"] == [
        *EDGE_CASE_TEXTS[:3],
        "12345 !!!",
    ]


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, lessons):
    docs = documents(spark, ["the garden", "今日はとても良い天気です", "1 2 3", None])
    filtered_df = filter_identified_languages(docs, fit_languages(lessons))
    assert filtered_df.columns == docs.columns and collect_ordered_by_id(
        filtered_df, "text"
    ) == ["the garden"]
    assert (
        filter_identified_languages(docs, fit_languages(lessons.limit(0))).count() == 2
    )


def test_ties_are_broken_alphabetically(spark):
    languages = F.lit(["b", "a"])
    docs = documents(spark, ["same text"] * 2).withColumn(
        "lang", F.get(languages, "doc_id")
    )
    prediction = docs.select(fit_languages(docs).identify()).first()[0]
    assert prediction.lang_pred == "a" and prediction.score < 0.5


def test_fit_raises_on_too_many_languages(lessons):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(lessons, max_languages=2)
