from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm.corpus import LABELS_SCHEMA, in_fold, read_documents, read_labels
from tallyhouse.llm.quality import fit_quality, forward_backward
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    assign_fold,
    read_sample_rows,
)
from tests.support import SAMPLE_DIR, make_df


@pytest.fixture(scope="module")
def model(spark):
    labels_df = read_labels(spark, SAMPLE_DIR).filter(~in_fold(5, 0))
    return fit_quality(read_documents(spark, SAMPLE_DIR), labels_df)


def test_forward_backward_matches_brute_force_enumeration():
    emission_scores = np.random.default_rng(3).normal(0, 2, 12)
    agreement_weight = 1.3
    offsets = np.array([0, 5, 6, 12])
    marginals = []
    expected_agreements = 0
    log_partition = 0
    for start, end in pairwise(offsets):
        label_sequences = np.array(list(product([0, 1], repeat=end - start)))
        agreement_counts = (np.diff(label_sequences) == 0).sum(axis=1)
        weights = np.exp(
            label_sequences @ emission_scores[start:end]
            + agreement_weight * agreement_counts
        )
        marginals += list(weights @ label_sequences / weights.sum())
        expected_agreements += weights @ agreement_counts / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(emission_scores, agreement_weight, offsets)
    assert [*actual.good, *actual[1:]] == pytest.approx(
        [*marginals, expected_agreements, log_partition]
    )


def test_held_out_accuracy(spark, model):
    docs = read_documents(spark, SAMPLE_DIR)
    scores = dict(docs.select("doc_id", model.assess()["score"]).collect())
    labeled_rows = [
        row for row in read_sample_rows("labels") if row["quality"] is not None
    ]
    test_rows = [row for row in labeled_rows if assign_fold(row["doc_id"], 5) == 0]
    assert (
        np.mean([(scores[row["doc_id"]] >= 0.3) == row["quality"] for row in test_rows])
        > 0.97
    )


def test_mixed_document_is_scored_per_line_and_weighted_by_length(spark, model):
    prose = [
        "The river rose through the night, and by morning it had reached the old mill."
    ] * 12
    spam = ["BUY!! NOW!! CLICK!! HERE!! " * 8 + "WIN!!"] * 4
    result = (
        documents(spark, ["\n".join(prose + spam)]).select(model.assess()).first()[0]
    )
    assert min(result.line_scores[:8]) > 0.5 > max(result.line_scores[-3:])
    lengths = [len(line) for line in prose + spam]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=lengths)
    )


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS)
    coalesced_scores, repartitioned_scores = (
        collect_ordered_by_id(df.withColumn("score", model.assess()["score"]), "score")
        for df in (docs.coalesce(1), docs.repartition(8))
    )
    assert coalesced_scores == pytest.approx(repartitioned_scores)
    assert coalesced_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in coalesced_scores
    )


def test_line_scores_default_to_half_without_usable_labels(spark):
    docs = documents(spark, ["some\ntext", None])
    untrained_model = fit_quality(
        docs, make_df(spark, LABELS_SCHEMA, [(0, None, 0), (None, 1, 0), (9, 1, 0)])
    )
    assert collect_ordered_by_id(
        docs.withColumn("score", untrained_model.assess()["score"]), "score"
    ) == [0.5, 0]
