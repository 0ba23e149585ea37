"""All abusive sentences in this module are synthetic test data."""

import random
from functools import reduce

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import LABELS_SCHEMA
from tallyhouse.llm.toxicity import fit_toxicity
from tallyhouse.llm.toxicity_grammar import (
    CASCADE,
    Role,
    Transducer,
    compute_match_weights,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    assign_fold,
    read_sample_rows,
)
from tests.support import DATA_ROOT, make_df

ABUSIVE_TEXTS = [
    "You are an idiot.",
    "I’ll kill you",
    "Ich werde dich töten!",
    "That is not true. You moron!",
    "He said it was fine, but you are a jerk.",
]
HARMLESS_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you.",
    "She said that you are an idiot.",
    'He shouted "You idiot. I will kill you." and left.',
    "The frost will kill the roses.",
    "Thank you. Idiot is the title of a novel.",
]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))


def test_composed_transducer_matches_sequential_application():
    def apply_transducer(tape: list[tuple], transducer: Transducer) -> list[tuple]:
        state, output = transducer.start, []
        for role, weight in tape:
            state, role, factor = transducer.step(state, role)
            output.append((role, weight * factor))
        return output

    roles = random.Random(2).choices(list(Role)[: Role.AIMED_INSULT], k=5000)
    tape = reduce(apply_transducer, CASCADE, [(role, 1) for role in roles])
    expected = [weight * (role == Role.MATCH) for role, weight in tape]
    assert compute_match_weights(np.array(roles)) == pytest.approx(expected)


def test_toxicity_depends_on_clause_context_not_keywords(spark, untrained):
    docs = documents(spark, ABUSIVE_TEXTS + HARMLESS_TEXTS + EDGE_CASE_TEXTS).coalesce(
        1
    )
    toxic_flags = collect_ordered_by_id(
        docs.withColumn("toxic", untrained.assess()["score"] >= 0.3), "toxic"
    )
    assert toxic_flags == [True] * len(ABUSIVE_TEXTS) + [False] * len(
        HARMLESS_TEXTS + EDGE_CASE_TEXTS
    )


def test_matched_clause_offsets_index_original_text(spark, untrained):
    texts = ["Nothing here.", "İ 😀 so. You are a JERK! Fine.\nI will hurt you"]
    docs = documents(spark, texts).coalesce(1)
    clean_matches, toxic_matches = collect_ordered_by_id(
        docs.withColumn("clauses", untrained.assess()["clauses"]), "clauses"
    )
    actual = [(texts[1][c["start"] : c["end"]], c["weight"]) for c in toxic_matches]
    assert (clean_matches, actual) == (
        [],
        [("You are a JERK", pytest.approx(3.2)), ("I will hurt you", 6)],
    )


def test_insults_are_learned_but_not_from_duplicate_documents(spark):
    rng = random.Random(4)
    fillers = [[f"w{rng.randrange(300)}" for _ in range(30)] for _ in range(230)]
    texts = [" ".join(words) for words in fillers[:200]]
    texts += [" ".join([*words, "blorp", *words[:5]]) for words in fillers[200:]]
    texts += ["the same blorp page about marmalade and toast"] * 20
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, None, int(n >= 200)) for n in range(len(texts))] * 2
    )
    insults = fit_toxicity(documents(spark, texts), labels_df).insults
    assert "blorp" in insults and "marmalade" not in insults


def test_held_out_precision_and_recall(spark):
    data_dir = str(DATA_ROOT / "sf0.1")
    predictions = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (assign_fold(doc_id, 4) == 2)
        for doc_id, row in predictions.items()
    )
    test_rows = [
        row
        for row in read_sample_rows("labels", data_dir)
        if predictions[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in test_rows if row["toxic"]}
    flagged_ids = {
        row["doc_id"] for row in test_rows if predictions[row["doc_id"]].predicted
    }
    assert len(toxic_ids & flagged_ids) > 0.9 * max(len(toxic_ids), len(flagged_ids))
