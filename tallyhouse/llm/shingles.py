"""Word shingle sets, filtered to the shingles shared between documents.

A shingle unique to one document cannot appear in any intersection. A document's set size and its
*core* (the shingles that also occur elsewhere) therefore determine its similarity to any other.

Each shingle is a 60-bit hash. In a core, the four low bits store its document frequency, capped at
``FREQUENCY_CAP``.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    struct_array,
    segment_sums,
)
from tallyhouse.llm.words import hash_ngrams, split_words
from tallyhouse.llm.workers import make_batch_udf, map_batches, map_groups, whole_text
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.tables import materialize

FREQUENCY_BITS = 4
FREQUENCY_CAP = (1 << FREQUENCY_BITS) - 1

_SHINGLES_PER_BUCKET = 1 << 20
_MAX_TRACKED_SHINGLES = 1 << 20


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and their offsets.

    A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    words = split_words(texts)
    word_hashes = words.hashes()
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets)
    ngrams = hash_ngrams(word_hashes, width)
    for length in range(1, width):
        has_length = lengths == length
        short_text_hashes = word_hashes[
            concat_ranges(starts[has_length], lengths[has_length])
        ]
        ngrams[starts[has_length]] = hash_ngrams(short_text_hashes, length)[::length]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = mix64(ngrams[concat_ranges(starts, counts)]) << FREQUENCY_BITS
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(
        segment_sums(is_first[:-1], offsets, np.int64)
    )


def compute_set_stats(docs: DataFrame, width: int) -> DataFrame:
    """Materialize each row's ``doc_id`` with the ``size`` and ``checksum`` of its shingle set."""

    def compute_batch_stats(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, width)
        checksums = segment_sums(shingles.view(np.int64), offsets, np.int64)
        return struct_array(size=np.diff(offsets), checksum=checksums)

    set_stats = make_batch_udf(compute_batch_stats, "size long, checksum long")(
        whole_text()
    )
    return materialize(
        docs.select("doc_id", set_stats.alias("set")).select("doc_id", "set.*"), "sizes"
    )


def find_shared_shingles(
    docs: DataFrame, set_stats: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize ``doc_id``, ``size`` and sorted ``core`` for documents that could meet ``threshold``.

    ``docs`` must be materialized so that a retried task reads rows in the same order. ``set_stats``
    comes from ``compute_set_stats``. Null ids and ids with conflicting shingle sets are dropped.
    """
    spark = docs.sparkSession
    total_shingles = set_stats.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        math.ceil(total_shingles / _SHINGLES_PER_BUCKET),
        4 * get_shuffle_partitions(spark),
    )
    texts_df = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", whole_text().alias("text")
    )
    packed_df = map_batches(
        texts_df,
        _ShinglePartitioner(width, n_buckets),
        "bucket long, common boolean, ids binary, shingles binary",
    )
    shared_df = map_groups(
        packed_df, ["bucket"], _filter_shared_shingles, "doc_id long, shingle long"
    )
    # Materialize so that the join's largest shuffle finishes before the next one starts.
    shared_df = materialize(shared_df, "shared-shingles")
    consistent_sizes_df = (
        set_stats.groupBy("doc_id")
        .agg(
            F.max("size").alias("size"),
            (F.min("checksum") == F.max("checksum")).alias("alike"),
        )
        .where("alike")
    )
    cores_df = (
        shared_df.join(consistent_sizes_df.hint("merge"), "doc_id")
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.array_distinct(F.collect_list("shingle"))).alias("core"))
        .where(
            F.size("core").cast("long") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
    )
    return materialize(cores_df, "cores")


class _ShinglePartitioner:
    """Packs a task's (document, shingle) pairs into one row per batch and bucket.

    Pairs are hash-partitioned by shingle. Once a task has emitted a shingle ``FREQUENCY_CAP`` times,
    its count is saturated, so further pairs are flagged as common and salted by document id. This
    limits skew: a passage shared by a third of the corpus adds only a few pairs per task to its bucket.
    """

    def __init__(self, width: int, n_buckets: int):
        self._width, self._buckets = width, n_buckets
        self._sent = None

    def __call__(self, batch: pa.RecordBatch) -> dict:
        shingles, offsets = build_shingle_sets(batch["text"], self._width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        is_common = self._times_sent_before(shingles) >= FREQUENCY_CAP
        partition_keys = shingles >> FREQUENCY_BITS
        partition_keys[is_common] ^= mix64(doc_ids[is_common])
        group_keys = partition_keys % self._buckets * 2 + is_common
        group_keys = group_keys.astype(np.min_scalar_type(2 * self._buckets))
        order = np.argsort(group_keys, kind="stable")
        group_offsets = run_offsets(group_keys[order])
        first_idx = order[group_offsets[:-1]]
        # Delta-encode the ids, since deltas compress far better than raw ids.
        id_deltas = np.diff(doc_ids[order], prepend=0)
        id_deltas[group_offsets[:-1]] = doc_ids[first_idx]
        return {
            "bucket": group_keys[first_idx] // 2,
            "common": is_common[first_idx],
            "ids": binary_array(id_deltas.view(np.uint8), 8 * group_offsets),
            "shingles": binary_array(shingles[order].view(np.uint8), 8 * group_offsets),
        }

    def _times_sent_before(self, shingles: np.ndarray) -> np.ndarray:
        """Return a lower bound on how often this task has already emitted each shingle.

        Counts come from the current batch and a fixed-size hash table of repeated shingles.
        """
        if self._sent is None:
            self._sent = np.zeros(_MAX_TRACKED_SHINGLES, np.uint64)
        order = np.argsort(shingles)
        offsets = run_offsets(shingles[order])
        distinct = shingles[order[offsets[:-1]]]
        counts = np.diff(offsets)
        slots = (distinct >> FREQUENCY_BITS) % _MAX_TRACKED_SHINGLES
        entries = self._sent[slots] ^ distinct
        old_counts = np.where(entries <= FREQUENCY_CAP, entries, 0).astype(np.int64)
        new_counts = np.minimum(old_counts + counts, FREQUENCY_CAP).astype(np.uint64)
        self._sent[slots[new_counts > 1]] = (distinct | new_counts)[new_counts > 1]
        prior_occurrences = np.empty(len(shingles), np.int64)
        prior_occurrences[order] = concat_ranges(old_counts, counts)
        return prior_occurrences


def _filter_shared_shingles(parcels: pa.RecordBatch) -> dict:
    """Return a bucket's pairs whose shingle occurs more than once, with its frequency in the low bits."""
    data, byte_offsets = flatten_bytes(parcels["shingles"])
    shingles = data.view(np.int64)
    id_deltas = flatten_bytes(parcels["ids"])[0].view(np.int64)
    starts = byte_offsets[:-1] // 8
    lengths = np.diff(byte_offsets) // 8
    doc_ids = np.cumsum(id_deltas)
    doc_ids -= np.repeat(doc_ids[starts] - id_deltas[starts], lengths)
    codes, _ = pd.factorize(shingles)
    frequency = np.minimum(np.bincount(codes), FREQUENCY_CAP)[codes]
    frequency[np.repeat(parcels["common"].to_numpy(zero_copy_only=False), lengths)] = (
        FREQUENCY_CAP
    )
    is_shared = frequency > 1
    return {
        "doc_id": doc_ids[is_shared],
        "shingle": shingles[is_shared] | frequency[is_shared],
    }
