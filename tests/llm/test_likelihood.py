import math
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, sql
from tallyhouse.llm.corpus import DOCUMENTS_SCHEMA
from tallyhouse.llm.lattice import Lattice, Pieces
from tallyhouse.llm.likelihood import PieceModel, score_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    assign_fold,
    read_sample_rows,
)
from tests.support import SAMPLE_DIR, assert_matches_sql, assert_rows, write_input

PIECES = Pieces.of(
    {
        b" ": 3,
        b" a": 5,
        b"a": 4,
        b"b": 4,
        b"ab": 6,
        b"aba": 2,
        "é".encode(): 1,
        b"z": 0.01,
    }
)


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece_bytes in enumerate(PIECES.spellings):
        if word.startswith(piece_bytes):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(word[len(piece_bytes) :])
            )


@cache
def marginal(word: bytes, scale: float = 1.0) -> float:
    return sum(
        (scale * PIECES.probabilities[path]).prod()
        for path in iter_segmentations(b" " + word)
    )


def test_lattice_matches_brute_force_segmentation():
    words = ["ababab", "a", "éab", "漢", "baaba"]
    word_counts = np.array([2, 1, 5, 1, 3])
    lattice = Lattice(PIECES, pa.array(words))
    log_probs = np.log(PIECES.probabilities)
    expected = [math.log(marginal(word.encode())) for word in words]
    assert lattice.log_likelihoods(log_probs) == pytest.approx(expected)
    expected_counts = np.zeros(len(log_probs))
    for word, count in zip(map(str.encode, words), word_counts):
        for path in iter_segmentations(b" " + word):
            np.add.at(
                expected_counts,
                path,
                count * PIECES.probabilities[path].prod() / marginal(word),
            )
    assert lattice.expected_counts(log_probs, word_counts) == pytest.approx(
        expected_counts
    )


def test_million_byte_word_score_is_sum_of_segment_scores():
    lattice = Lattice(PIECES, pa.array(["z", "zababz", "z" + "ababz" * 200_000]))
    prefix_score, short_score, long_score = lattice.log_likelihoods(
        np.log(PIECES.probabilities)
    )
    assert short_score == pytest.approx(math.log(marginal(b"zababz")))
    assert long_score == pytest.approx(
        prefix_score + 200_000 * (short_score - prefix_score)
    )


@pytest.mark.parametrize("max_frequent_words", [0, 3, 1000])
def test_document_score_includes_words_and_end_token(spark, max_frequent_words):
    texts = ["AB aba ab", "AB aba ab", "é\tb ab", None, " "]
    ids = [1, 1, None, None, 2]
    docs = documents(spark, texts, ids)
    log_end = PieceModel.of(PIECES).log_end
    scored_df = score_documents(
        docs, F.lit(None), PIECES, 0, max_frequent_words=max_frequent_words
    )
    expected = []
    for doc_id, text in zip(ids, texts):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        log_probs = [math.log(marginal(word, 1 - math.exp(log_end))) for word in words]
        expected.append(
            (doc_id, len(words) + 1, 0, (sum(log_probs) + log_end) / math.log(10))
        )
    assert_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "lattice_score"), expected
    )


def test_training_improves_similar_text_scores_and_ignores_held_out_texts(spark):
    def compute_scores(last_text: str, passes: int) -> list[float]:
        docs = documents(
            spark, ["zz zzz " * 3000, "zzzz z", *EDGE_CASE_TEXTS, last_text]
        )
        return collect_ordered_by_id(
            score_documents(docs, F.col("doc_id") == 0, PIECES, passes), "lattice_score"
        )

    trained_scores = compute_scores("ab", 1)
    assert trained_scores[1] > compute_scores("ab", 0)[1] + 5
    assert trained_scores[:-1] == pytest.approx(compute_scores("bb " * 5000, 1)[:-1])
    assert all(-math.inf < score < 0 for score in trained_scores)


def test_job_word_counts_match_sql(spark, tmp_path):
    docs = read_sample_rows("documents")
    training_ids = [(doc["doc_id"],) for doc in docs if assign_fold(doc["doc_id"], 10)]
    write_input(tmp_path, "documents", DOCUMENTS_SCHEMA, docs)
    write_input(tmp_path, "training", "doc_id long", training_ids)
    actual = jobs.lattice_likelihoods(spark, SAMPLE_DIR).toArrow()
    assert actual["held_out"].to_pylist().count(False) == len(training_ids)
    assert_matches_sql(
        actual.drop_columns(["held_out", "score"]), sql.WORD_COUNT_SCORES, tmp_path
    )
