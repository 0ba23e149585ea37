"""Exact token counting with a finite-state transducer, without materializing tokens.

A text that fits in one chunk is counted without a shuffle. Longer texts are split into chunks at
arbitrary positions. Each chunk is converted, on any executor, into a state map from its entry state
to its exit state and token count. Map composition is associative, so a parallel prefix scan gives
the state and running count after every chunk.
"""

import math
import pickle
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from tallyhouse.llm.token_transducer import START, CountingTransducer, State
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.llm.words import Characters
from tallyhouse.llm.workers import make_batch_udf, whole_text
from tallyhouse.sources.tables import materialize


class StateMap(NamedTuple):
    """The transducer's transition function for a span of text.

    The transducer resets at each piece boundary, so the entry state only affects ``head``, the
    bytes before the first piece starts. The remaining bytes emit ``count`` and end in state
    ``exit``, which is None if no piece starts in the span.
    """

    head: bytes
    count: int
    exit: State | None


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 14,
    fan_in: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    No special tokens are added, but any in the text count as one token each. Null text is treated
    as empty, and duplicate rows and null ids each get their own result. ``chunk_chars`` and
    ``fan_in`` (the number of maps one task composes) only affect performance.
    """
    if chunk_chars < 1 or fan_in < 2:
        raise ValueError("chunk_chars must be positive, and fan_in at least 2")
    counter = docs.sparkSession.sparkContext.broadcast(_BatchTokenCounter(vocabulary))
    is_long = F.coalesce(F.octet_length("text") > chunk_chars, F.lit(False))
    n_bytes = F.octet_length(whole_text()).cast("long").alias("n_bytes")
    count_udf = make_batch_udf(lambda texts: counter.value.count(texts), "long")
    short_counts_df = docs.filter(~is_long).select(
        "doc_id", n_bytes, count_udf(whole_text()).alias("n_tokens")
    )

    split_udf = make_batch_udf(
        lambda texts: counter.value.cut(texts, chunk_chars),
        "array<struct<text: string, lead: int, trail: int>>",
    )
    row_key = F.monotonically_increasing_id().alias("key")
    long_docs_df = docs.filter(is_long).select(
        row_key, "doc_id", n_bytes, split_udf(whole_text()).alias("chunks")
    )
    row_metadata = F.struct(
        "key", "doc_id", "n_bytes", F.size("chunks").alias("n_chunks")
    )
    long_docs_df = long_docs_df.select(row_metadata.alias("row"), "chunks")
    chunks_df = materialize(
        long_docs_df.select("row", F.posexplode("chunks").alias("place", "chunk")),
        "chunks",
    )
    max_chunks = chunks_df.agg(F.max("row.n_chunks")).first()[0]
    if max_chunks is None:
        return short_counts_df

    map_chunks_udf = make_batch_udf(
        lambda *columns: counter.value.map_chunks(*columns), "binary"
    )
    maps_df = chunks_df.repartition("row", "place").select(
        "row",
        "place",
        map_chunks_udf("chunk.text", "chunk.lead", "chunk.trail").alias("map"),
    )
    prefixes_df = _prefix_scan(maps_df, max_chunks, fan_in, counter)
    totals_df = prefixes_df.filter(F.col("place") == F.col("row.n_chunks") - 1)
    return short_counts_df.union(
        totals_df.select("row.doc_id", "row.n_bytes", "running_count")
    )


def _prefix_scan(
    maps_df: DataFrame, max_maps: int, fan_in: int, counter: Broadcast
) -> DataFrame:
    """Return the exclusive prefix map (``before``) and inclusive count per ``row`` and ``place``.

    The up-sweep composes each group of maps. The down-sweep propagates each group's prefix to its
    members (Blelloch, 1990).
    """
    groups_df = (
        maps_df.groupBy("row", F.floor(F.col("place") / fan_in).alias("group"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "map")))["map"].alias("maps")
        )
        .withColumnRenamed("group", "place")
    )
    if max_maps <= fan_in:
        groups_df = groups_df.withColumn(
            "before", F.lit(pickle.dumps(StateMap(b"", 0, START)))
        )
    else:
        groups_df = materialize(groups_df, "state-maps")
        fold_udf = make_batch_udf(lambda groups: counter.value.fold(groups), "binary")
        composed_df = groups_df.select("row", "place", fold_udf("maps").alias("map"))
        prefixes_df = _prefix_scan(
            composed_df, math.ceil(max_maps / fan_in), fan_in, counter
        )
        groups_df = groups_df.join(
            prefixes_df.select("row", "place", "before").hint("merge"), ["row", "place"]
        )
    sweep_udf = make_batch_udf(
        lambda group_prefixes, groups: counter.value.sweep(group_prefixes, groups),
        "array<struct<before: binary, running_count: long>>",
    )
    steps_df = groups_df.select(
        "row", "place", F.posexplode(sweep_udf("before", "maps")).alias("at", "step")
    )
    return steps_df.select(
        "row", (F.col("place") * fan_in + F.col("at")).alias("place"), "step.*"
    )


class _BatchTokenCounter:
    """Batch operations for ``count_tokens``. State maps are pickled for transfer between tasks."""

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.keeps_spaces:
            raise ValueError(
                "only a vocabulary that keeps its text as it is can be compiled"
            )
        self._vocabulary = vocabulary
        self._transducer = CountingTransducer(vocabulary)

    def count(self, texts: pa.Array) -> pa.Array:
        chars = Characters.of(texts)
        boundaries = self._vocabulary.piece_cuts(chars)
        counts, _ = self._run(chars, boundaries[:-1], boundaries[1:])
        return pa.array(
            segment_sums(counts, boundaries.searchsorted(chars.offsets), np.int64)
        )

    def cut(self, texts: pa.Array, chunk_chars: int) -> pa.Array:
        """Split texts into chunks with enough ``lead`` and ``trail`` overlap to find piece boundaries."""
        overlap = max(map(len, self._vocabulary.special_ids), default=0) + 8
        rows = []
        for text in texts.to_pylist():
            boundaries = {
                self._past_special(text, pos)
                for pos in range(0, len(text), chunk_chars)
            }
            rows.append([])
            for start, end in pairwise(sorted(boundaries | {len(text)})):
                lead = min(overlap, start)
                trail = min(overlap, len(text) - end)
                rows[-1].append((text[start - lead : end + trail], lead, trail))
        chunk_type = pa.struct(
            {"text": pa.string(), "lead": pa.int32(), "trail": pa.int32()}
        )
        return pa.array(rows, pa.list_(chunk_type))

    def map_chunks(
        self, texts: pa.Array, leads: pa.Array, trails: pa.Array
    ) -> pa.Array:
        chars = Characters.of(texts)
        boundaries = self._vocabulary.piece_cuts(chars)
        starts = chars.offsets[:-1] + leads.to_numpy()
        ends = chars.offsets[1:] - trails.to_numpy()
        first_piece = boundaries.searchsorted(starts)
        n_pieces = boundaries.searchsorted(ends) - first_piece
        piece_idx = concat_ranges(first_piece, n_pieces)
        offsets = lengths_to_offsets(n_pieces)
        piece_ends = np.minimum(boundaries[piece_idx + 1], ends.repeat(n_pieces))
        counts, state_ids = self._run(chars, boundaries[piece_idx], piece_ends)
        head_spans = zip(
            chars.places[starts],
            chars.places[np.minimum(boundaries[first_piece], ends)],
        )
        exit_states = [
            self._transducer.state(state_ids[end - 1]) if end > start else None
            for start, end in pairwise(offsets)
        ]
        maps = zip(
            head_spans, segment_sums(counts, offsets, np.int64).tolist(), exit_states
        )
        return pa.array(
            [
                pickle.dumps(StateMap(chars.data[start:end].tobytes(), *rest))
                for (start, end), *rest in maps
            ]
        )

    def fold(self, groups: pa.Array) -> pa.Array:
        composed = (
            reduce(self._compose, map(pickle.loads, maps))
            for maps in groups.to_pylist()
        )
        return pa.array(map(pickle.dumps, composed))

    def sweep(self, group_prefixes: pa.Array, groups: pa.Array) -> pa.Array:
        rows = []
        for prefix, maps in zip(group_prefixes.to_pylist(), groups.to_pylist()):
            prefix_pairs = pairwise(
                accumulate(map(pickle.loads, [prefix, *maps]), self._compose)
            )
            steps = [
                {"before": pickle.dumps(prev), "running_count": curr.count}
                for prev, curr in prefix_pairs
            ]
            rows.append(steps)
        return pa.array(rows)

    def _compose(self, first: StateMap, second: StateMap) -> StateMap:
        if first.exit is None:
            return second._replace(head=first.head + second.head)
        emitted, state = self._transducer.resume(first.exit, second.head)
        return StateMap(
            first.head, first.count + emitted + second.count, second.exit or state
        )

    def _run(
        self, chars: Characters, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's token count and final state id. Duplicate pieces are processed once."""
        pieces = chars.words(starts, ends)
        counts, state_ids = self._transducer.run(pieces.vocabulary)
        special_tokens = pa.array(list(self._vocabulary.special_ids), pa.large_binary())
        counts[
            pc.is_in(pieces.vocabulary, special_tokens).to_numpy(zero_copy_only=False)
        ] = 1
        return counts[pieces.ids], state_ids[pieces.ids]

    def _past_special(self, text: str, pos: int) -> int:
        """Return ``pos``, or the end of the special token if ``pos`` would split one."""
        for token in self._vocabulary.special_ids:
            if (
                start := text.find(
                    token, max(pos - len(token) + 1, 0), pos + len(token) - 1
                )
            ) >= 0:
                return start + len(token)
        return pos
