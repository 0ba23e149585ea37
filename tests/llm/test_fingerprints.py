import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    SIGNATURE_SLOTS,
    compare_versions,
    fingerprint,
    extract_lz78_phrases,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    read_sample_rows,
)
from tests.support import make_df


def test_lz78_phrases_are_shortest_unseen_substrings():
    assert extract_lz78_phrases("aababcabca") == {"a", "ab", "abc", "abca"}
    assert extract_lz78_phrases("aaaa") == {"a", "aa"}
    assert extract_lz78_phrases("") == set()


def test_fingerprints_are_deterministic_across_partitions(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2).repartition(3)
    actual = collect_ordered_by_id(
        docs_df.withColumn("fingerprint", fingerprint("text")), "fingerprint"
    )
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert actual[0] == actual[1] == bytes(2 * SIGNATURE_SLOTS)
    assert len(set(actual)) == len(EDGE_CASE_TEXTS) - 1


def test_similarity_approximates_jaccard_of_lz78_phrases(spark):
    texts = [row["text"] for row in read_sample_rows("documents")[:60] if row["text"]]
    pairs = [(a, a[: len(a) // 2] + b) for a, b in zip(texts, texts[1:])] + [
        *zip(texts, texts[1:])
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    docs_df = make_df(spark, "doc_id long, text string, `v.2` string", rows)
    estimated = collect_ordered_by_id(
        compare_versions(docs_df, {"second": "v.2"}), "near_second"
    )
    exact = [
        len(extract_lz78_phrases(a) & extract_lz78_phrases(b))
        / len(extract_lz78_phrases(a) | extract_lz78_phrases(b))
        for a, b in pairs
    ]
    assert estimated == pytest.approx(exact, abs=0.17)
    assert sum(estimated) == pytest.approx(sum(exact), abs=0.04 * len(pairs))


def test_similarity_of_identical_disjoint_and_empty_inputs(spark):
    rows = [(0, None, ""), (1, "same", "same"), (2, "", "text"), (3, "abc", "xyz")]
    docs_df = make_df(spark, "doc_id long, text string, fingerprint string", rows)
    assert collect_ordered_by_id(
        compare_versions(docs_df, {"other": "fingerprint"}), "near_other"
    ) == [1, 1, 0, 0]
    assert compare_versions(docs_df.limit(0), {"other": "fingerprint"}).count() == 0


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    df = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert df.select(fingerprint("text") == fingerprint(F.lit("a�b"))).first()[0]
