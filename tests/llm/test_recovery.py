"""Document chunks must be reassembled correctly when shuffle files are lost mid-query."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.corpus import BENCHMARK_SCHEMA, BYTE_BPE, resolve_tokenizer_path
from tallyhouse.llm.decontamination import find_overlaps
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabulary import Vocabulary
from tests.llm.samples import documents
from tests.support import collect_multiset_with_shuffle_loss, make_df

# Synthetic texts with duplicate IDs, so only an operator's internal row keys distinguish them.
SENTENCE = "The ferry crossed the bay. "
ROWS = [(repeats % 3 or None, SENTENCE * repeats) for repeats in range(3, 27)]


@pytest.fixture
def docs(spark, at_scale):
    ids, texts = map(list, zip(*ROWS))
    return documents(spark, texts, ids).repartition(4)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="module")
def tokens():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    return [(doc_id, tokenizer.encode(text).ids) for doc_id, text in ROWS]


def test_bpe_encode_recovers_from_shuffle_loss(docs, vocabulary, tokens):
    encoded_df = bpe.encode(docs, vocabulary, leaf_bytes=64)
    actual = collect_multiset_with_shuffle_loss(
        encoded_df.select("doc_id", F.col("ids").cast("string"))
    )
    assert actual == Counter((doc_id, str(ids)) for doc_id, ids in tokens)


def test_count_tokens_recovers_from_shuffle_loss(docs, vocabulary, tokens):
    counts_df = count_tokens(docs, vocabulary, chunk_chars=64).select(
        "doc_id", "n_tokens"
    )
    assert collect_multiset_with_shuffle_loss(counts_df) == Counter(
        (doc_id, len(ids)) for doc_id, ids in tokens
    )


def test_find_overlaps_recovers_from_shuffle_loss(spark, docs):
    overlaps_df = find_overlaps(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(1, "crossed the bay")])
    )
    actual = collect_multiset_with_shuffle_loss(
        overlaps_df.select("doc_id", F.size("hit_words"))
    )
    assert actual == Counter(
        (doc_id, 3 * text.count(SENTENCE)) for doc_id, text in ROWS
    )
