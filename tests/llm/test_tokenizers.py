"""Check that encoding, decoding and token counting match the ``tokenizers`` library."""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, jobs, token_transducer
from tallyhouse.llm.corpus import BYTE_BPE, WORD_BPE, resolve_tokenizer_path
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    read_sample_rows,
    generate_random_texts,
    sha256,
)
from tests.support import SAMPLE_DIR, assert_rows, collect_multiset, make_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    "ab" * 333,
    "-" * 777,
    "漢字" * 200,
    " " * 99,
    *generate_random_texts(400, 60),
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_reference(name: str, texts: list) -> list[list[int]]:
    tokenizer = load_reference_tokenizer(name)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def byte_bpe():
    return Vocabulary.load(resolve_tokenizer_path(BYTE_BPE))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@pytest.mark.parametrize("leaf_bytes", [7, 1 << 15])
def test_encode_and_decode_match_reference_for_any_leaf_size(spark, name, leaf_bytes):
    vocabulary = Vocabulary.load(resolve_tokenizer_path(name))
    encoded_df = bpe.encode(
        documents(spark, TEXTS), vocabulary, leaf_bytes, levels_per_shuffle=5
    )
    actual = (
        encoded_df.withColumn("text", bpe.decode("ids", vocabulary))
        .toArrow()
        .sort_by("doc_id")
    )
    expected_ids = encode_with_reference(name, TEXTS)
    assert actual["ids"].to_pylist() == expected_ids
    expected_texts = load_reference_tokenizer(name).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert actual["text"].to_pylist() == expected_texts
    if vocabulary.keeps_spaces:
        assert actual["text"].to_pylist() == [text or "" for text in TEXTS]


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(spark, byte_bpe):
    (letter_id,), (partial_char_id, *_) = encode_with_reference(BYTE_BPE, ["a", "😀"])
    rows = [
        (0, None),
        (1, []),
        (2, [letter_id, None, -1, 10**6, letter_id]),
        (3, [partial_char_id]),
    ]
    encoded_df = make_df(spark, "doc_id long, ids array<int>", rows)
    decoded_df = encoded_df.withColumn("text", bpe.decode("ids", byte_bpe))
    assert collect_ordered_by_id(decoded_df, "text") == ["", "", "aa", "�"]


@pytest.mark.parametrize(("chunk_chars", "fan_in"), [(3, 32), (50, 1024), (1 << 15, 2)])
def test_token_counts_match_reference_for_any_chunk_size(
    spark, byte_bpe, chunk_chars, fan_in
):
    counts_df = count_tokens(documents(spark, TEXTS), byte_bpe, chunk_chars, fan_in)
    expected = zip(TEXTS, encode_with_reference(BYTE_BPE, TEXTS))
    sizes = [(len((text or "").encode()), len(ids)) for text, ids in expected]
    assert_rows(counts_df, [(doc_id, *size) for doc_id, size in enumerate(sizes)])


def test_transducer_counts_each_token_once_and_handles_full_transition_table(
    byte_bpe, monkeypatch
):
    monkeypatch.setattr(token_transducer, "_MAX_TRANSITIONS", 5)
    transducer = token_transducer.CountingTransducer(byte_bpe)
    counts, _ = transducer.run(pa.array(byte_bpe.spellings[:-1]))
    assert set(counts) == {1}
    word = "antidisestablishmentarianism"
    count, _ = transducer.resume(token_transducer.START, word.encode())
    assert count == len(encode_with_reference(BYTE_BPE, [word])[0])


def test_rows_with_duplicate_or_null_ids_are_preserved(spark, byte_bpe):
    texts = ["one long text", "one long text", "a longer text", "without id"]
    ids = [1, 1, 1, None]
    docs = documents(spark, texts, ids)
    expected = encode_with_reference(BYTE_BPE, texts)
    encoded_rows = bpe.encode(docs, byte_bpe, leaf_bytes=4).collect()
    actual = Counter((doc_id, tuple(tokens)) for doc_id, tokens in encoded_rows)
    assert actual == Counter(zip(ids, map(tuple, expected)))
    counts_df = count_tokens(docs, byte_bpe, chunk_chars=4)
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        zip(ids, map(len, expected))
    )


def test_jobs_match_reference_on_sample_documents(spark):
    ids, texts = zip(
        *[(row["doc_id"], row["text"] or "") for row in read_sample_rows("documents")]
    )
    tokens = encode_with_reference(WORD_BPE, texts)
    decoded = load_reference_tokenizer(WORD_BPE).decode_batch(
        tokens, skip_special_tokens=False
    )
    token_hashes = [sha256(" ".join(map(str, token_ids))) for token_ids in tokens]
    digests = zip(ids, map(len, tokens), token_hashes, map(sha256, decoded))
    assert_rows(jobs.bpe_digests(spark, SAMPLE_DIR), digests)
    counts = [len(token_ids) for token_ids in encode_with_reference(BYTE_BPE, texts)]
    expected = [
        (i, len(text.encode()), n, n > 512) for i, text, n in zip(ids, texts, counts)
    ]
    assert_rows(jobs.token_counts(spark, SAMPLE_DIR), expected)


def test_unsupported_tokenizer_config_is_rejected(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_BPE)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a supported"):
        Vocabulary.load(str(tmp_path / "other.json"))
