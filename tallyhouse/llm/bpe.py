"""Distributed BPE encoding (by tree concatenation) and decoding that match ``tokenizers`` output.

Long texts are recursively split at the midpoint, regardless of word boundaries. The leaves are
repartitioned across the cluster and encoded independently, then adjacent nodes are merged
bottom-up: a window around each boundary is re-encoded and doubled until it matches both sides.
Texts that fit in one leaf are encoded without a shuffle. Within a task, very long words are split
the same way.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from tallyhouse.llm.bpe_encoder import Encoder, split_in_half
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.llm.workers import make_batch_udf, whole_text
from tallyhouse.sources.tables import materialize


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int = 1 << 15,
    levels_per_shuffle: int = 6,
) -> DataFrame:
    """Tokenize each row's full text and return its ``doc_id`` and token ``ids``.

    No special tokens are added, but any found in the text are encoded as their ids. Null text is
    treated as empty. Duplicate rows and rows with null ids each produce their own output row.
    ``leaf_bytes`` and ``levels_per_shuffle`` affect only performance: one task merges
    ``2 ** levels_per_shuffle`` adjacent nodes.
    """
    if leaf_bytes < 2 or levels_per_shuffle < 1:
        raise ValueError(
            "a leaf needs at least two bytes, and a shuffle at least one level"
        )
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    is_long = F.coalesce(F.octet_length("text") > leaf_bytes, F.lit(False))
    encode_texts_udf = make_batch_udf(partial(_encode_texts, encoder), "array<int>")
    short_docs = docs.filter(~is_long).select(
        "doc_id", encode_texts_udf(whole_text()).alias("ids")
    )

    split_udf = make_batch_udf(
        partial(_split_into_leaves, encoder, leaf_bytes), "array<binary>"
    )
    row_key = F.struct(F.monotonically_increasing_id().alias("key"), "doc_id")
    trees = docs.filter(is_long).select(
        row_key.alias("row"), split_udf(whole_text()).alias("leaves")
    )
    leaves = materialize(
        trees.select("row", F.posexplode("leaves").alias("place", "leaf")), "leaves"
    )
    max_leaf_index = leaves.agg(F.max("place")).first()[0]
    if max_leaf_index is None:
        return short_docs

    encode_leaves_udf = make_batch_udf(partial(_encode_leaves, encoder), "binary")
    merge_nodes_udf = make_batch_udf(partial(_merge_child_nodes, encoder), "binary")
    nodes = leaves.repartition("row", "place").withColumn(
        "codes", encode_leaves_udf("leaf")
    )
    for _ in range(0, max_leaf_index.bit_length(), levels_per_shuffle):
        nodes = (
            nodes.groupBy(
                "row", F.shiftright("place", levels_per_shuffle).alias("parent")
            )
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "codes"))).alias(
                    "children"
                )
            )
            .withColumns(
                {"place": F.col("parent"), "codes": merge_nodes_udf("children.codes")}
            )
        )
    ids = make_batch_udf(_unpack_ids, "array<int>")("codes")
    return short_docs.union(nodes.select("row.doc_id", ids))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A vocabulary that preserves spaces round-trips the text. One that drops them has no decoder, so
    its token names are joined with spaces. Unknown and null ids are skipped, and a null array
    decodes to an empty string.
    """
    separator = b"" if vocabulary.keeps_spaces else b" "
    names = map(str.encode, vocabulary.names)
    token_bytes = vocabulary.spellings if vocabulary.keeps_spaces else names
    lookup = SparkSession.active().sparkContext.broadcast(
        pa.array(
            [separator + token for token in token_bytes] + [b""], pa.large_binary()
        )
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        token_ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(lookup.value) - 1
        is_known = (token_ids >= 0) & (token_ids < unknown_id)
        data, offsets = flatten_bytes(
            lookup.value.take(np.where(is_known, token_ids, unknown_id))
        )
        return binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )

    decoded = F.substr(
        make_batch_udf(decode_batch, "binary")(ids), F.lit(len(separator) + 1)
    )
    return F.make_valid_utf8(decoded.cast("string"))


def _encode_texts(encoder: Broadcast, texts: pa.Array) -> pa.Array:
    codes, offsets = flatten_lists(encoder.value.encode(encoder.value.mark(texts)))
    return list_array(codes >> 1, offsets)


def _split_into_leaves(
    encoder: Broadcast, leaf_bytes: int, texts: pa.Array
) -> pa.Array:
    """Pre-tokenize each text and split it into the leaves of a complete binary tree."""
    trees = []
    for marked in encoder.value.mark(texts).to_pylist():
        leaves = [marked]
        while len(marked) > len(leaves) * leaf_bytes:
            leaves = [half for leaf in leaves for half in split_in_half(leaf)]
        trees.append(leaves)
    return pa.array(trees)


def _encode_leaves(encoder: Broadcast, leaves: pa.Array) -> pa.Array:
    codes, offsets = flatten_lists(encoder.value.encode(leaves))
    return binary_array(codes.view(np.uint8), codes.itemsize * offsets)


def _merge_child_nodes(encoder: Broadcast, families: pa.Array) -> pa.Array:
    """Merge each row's child nodes pairwise, batching each tree level across all rows."""
    trees = [
        [np.frombuffer(codes, np.int32) for codes in row]
        for row in families.to_pylist()
    ]
    while pending_trees := [nodes for nodes in trees if len(nodes) > 1]:
        level = [node for nodes in pending_trees for node in nodes]
        parents = iter(encoder.value.join(level[0::2], level[1::2]))
        for nodes in pending_trees:
            nodes[:] = [next(parents) for _ in nodes[0::2]]
    return pa.array([root.tobytes() for (root,) in trees])


def _unpack_ids(packed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed)
    codes = data.view(np.int32)
    return list_array(codes >> 1, offsets // codes.itemsize)
