import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import jobs, sql
from tallyhouse.llm.corpus import BENCHMARK_SCHEMA
from tallyhouse.llm.decontamination import drop_contaminated, find_overlaps, winnow
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import (
    SAMPLE_DIR,
    assert_matches_sql,
    collect_multiset,
    make_df,
    collect_rows,
)

QUESTION = "Which river flows through the capital of the largest country in Europe?"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items: list, window: int) -> tuple:
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


def test_winnowing_keeps_the_rightmost_minimum_of_each_window():
    hashes = np.array([7, 3, 9, 3, 8, 6, 9, 1], np.uint64)
    positions, boundaries = winnow(hashes, np.arange(6), 3)
    assert (positions.tolist(), boundaries.tolist()) == ([1, 3, 5, 7], [0, 1, 4, 5, 6])


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (7, 2)])
def test_find_overlaps_matches_brute_force_on_repetitive_text(
    spark, any_scale, window, gram
):
    rng = random.Random(window)

    def generate_text(length: int) -> str:
        return " ".join(rng.choices(["a", "A,", "é"], k=length))

    items = [generate_text(length) for length in (5, 8, 9, 10, 11, 25, 40)] + [
        None,
        "?!",
        "x",
    ]
    texts = (
        [generate_text(rng.randint(0, 60)) for _ in range(80)] + items + EDGE_CASE_TEXTS
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [*enumerate(items)] * 2)
    overlaps_df = find_overlaps(
        documents(spark, texts), benchmark_df, window, gram
    ).orderBy("doc_id")
    expected = [
        (n, *brute_force_contamination(text, items, window))
        for n, text in enumerate(texts)
    ]
    assert collect_rows(overlaps_df) == expected


def test_job_matches_sql(spark):
    actual = jobs.benchmark_overlap(spark, SAMPLE_DIR).toArrow()
    assert_matches_sql(actual, sql.BENCHMARK_OVERLAP, SAMPLE_DIR)


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    contaminated = f"Quiz: {QUESTION.upper()}"
    nine_words = " ".join(QUESTION.split()[:9])
    docs_df = documents(
        spark,
        [contaminated, nine_words, contaminated, None, contaminated, contaminated],
        [1, 1, None, None, 2, 2],
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(None, QUESTION)])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        [(1, nine_words), (None, None)]
    )
    assert drop_contaminated(docs_df, make_df(spark, BENCHMARK_SCHEMA, [])).count() == 6


def test_repeated_ngrams_do_not_cause_join_explosion(spark):
    text = "la " * 20_000
    overlaps_df = find_overlaps(
        documents(spark, [text]), make_df(spark, BENCHMARK_SCHEMA, [(7, text)])
    )
    assert collect_rows(overlaps_df) == [(0, 20_000, list(range(20_000)), [7])]


def test_common_phrase_does_not_cause_cartesian_product(spark):
    phrase = "which of the following statements about this is true"
    count = 30_000
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(n, f"{phrase} {n}") for n in range(count)]
    )
    docs_df = documents(spark, [f"{phrase} {n + count - 2}" for n in range(count)])
    overlaps_df = (
        find_overlaps(docs_df, benchmark_df)
        .filter("size(hit_words) > 0")
        .orderBy("doc_id")
    )
    assert collect_rows(overlaps_df) == [
        (n, 10, list(range(10)), [n + count - 2]) for n in range(2)
    ]


def test_doc_id_does_not_collide_with_first_word_of_null_id_row(spark):
    docs_df = documents(spark, ["7 seas", "seas"], [None, 7])
    clean_df = drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, "7 seas")])
    )
    assert collect_multiset(clean_df, "doc_id", "text") == Counter([(7, "seas")])
