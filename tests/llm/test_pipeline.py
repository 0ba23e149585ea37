"""All texts and addresses in this module are synthetic test data."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.__main__ import JOBS
from tallyhouse.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    WORD_BPE,
    read_documents,
    resolve_tokenizer_path,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import materialize
from tests.llm.samples import CLASHING_NAMES, collect_ordered_by_id
from tests.support import write_input

STORY = " ".join(
    f"On day {day} the ferry crossed the bay {day + 2} times." for day in range(9)
)
QUESTION = "Which river flows through the capital of the largest country in Europe?"
TEXTS = {
    0: "12345 ???",
    1: None,
    2: STORY,
    3: STORY.upper(),
    4: STORY + " The end.",
    5: f"Our quiz asks: {QUESTION}",
    6: "Please write to ann@example.org about the garden.",
    7: "The garden was quiet in the morning.",
}


def write_corpus(data_dir, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, "en" if doc_id != 7 else None, None, text and len(text))
        for doc_id, text in texts
    ]
    write_input(data_dir, "labels", LABELS_SCHEMA, [])
    write_input(
        data_dir, "benchmark", BENCHMARK_SCHEMA, [(1, QUESTION)] if rows else []
    )
    return write_input(data_dir, "documents", DOCUMENTS_SCHEMA, rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [*TEXTS.items(), (7, TEXTS[7])])
    docs = read_documents(spark, data_dir).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit(1))
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    *filtered_dfs, redacted_df, encoded_df = results[1:]

    retained_ids = [sorted(row.doc_id for row in df.collect()) for df in filtered_dfs]
    assert retained_ids == [[2, 3, 4, 5, 6, 7, 7], [2, 5, 6, 7], [2, 6, 7]]
    assert all(df.dtypes == docs.dtypes for df in [*filtered_dfs, redacted_df])
    texts = [STORY, "Please write to [EMAIL] about the garden.", TEXTS[7]]
    assert collect_ordered_by_id(
        redacted_df, "text"
    ) == texts and collect_ordered_by_id(redacted_df, "n_chars") == list(
        map(len, texts)
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    assert collect_ordered_by_id(encoded_df, "ids") == [
        tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize(
    "texts", [[], [(1, None), (None, "")]], ids=["no_rows", "no_text"]
)
def test_all_jobs_handle_empty_corpus(spark, tmp_path, texts):
    data_dir = write_corpus(
        tmp_path, [(doc_id, text or None) for doc_id, text in texts]
    )

    def count_output_rows(job) -> int:
        return job(spark, data_dir).toArrow().num_rows

    all_jobs = [*JOBS.values(), corpus_pipeline.run]
    counts = run_concurrently(
        spark, [partial(count_output_rows, job) for job in all_jobs]
    )
    assert counts == [len(texts)] * len(JOBS) + [0]
