"""Detect benchmark passages in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each window of words is kept as its fingerprint. Two texts that share a
window select the same k-gram from it, so joining on fingerprints finds every shared window. Each
candidate is then expanded in both directions into the windows that selected its k-gram, and
matches if a benchmark item expands to the same words. This verification is also a join, so a phrase
common to many items and documents never produces their cross product.

A size-bounded Bloom filter drops most fingerprints absent from the benchmark during the scan. Only
the rest are joined, each with a few words of context; the full texts are never shuffled.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    struct_array,
)
from tallyhouse.llm.words import (
    NOT_SPACE_OR_PUNCTUATION,
    TokenizedTexts,
    hash_ngrams,
    split_words,
)
from tallyhouse.llm.workers import make_batch_udf, whole_text
from tallyhouse.operators.skew import balanced_join, lookup, shuffle_join
from tallyhouse.sources.tables import materialize

_SEEDS_SCHEMA = """n_words long,
    seeds array<struct<span: int, fingerprint: long, start: int, context: array<string>>>"""

# The Bloom filter has at most this many 64-bit words (32 MB). Each key sets three bits in one word,
# indexed by the six key bits at each of these shifts.
_MAX_BLOOM_WORDS = 1 << 22
_BLOOM_SHIFTS = (26, 32, 38)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Find the words that each row of ``docs`` shares with the items in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    word matches if it is part of ``window`` consecutive words that also occur in an item; a shorter
    item must match in full. ``ngram_size`` only affects performance.

    Returns ``doc_id``, ``n_words``, the sorted zero-based positions ``hit_words``, and the sorted
    distinct ``item_ids``. Null texts have no words. Duplicate rows and null ids each get their own
    result; an item with a null id still matches words but is omitted from ``item_ids``.
    """
    scanned, matches = _find_matching_windows(
        docs, F.col("doc_id"), benchmark, window, ngram_size
    )
    word_positions = F.transform(
        "spans", lambda span: F.sequence(span["first"], span["last"])
    )
    overlaps = (
        matches.groupBy("row_key")
        .agg(
            F.collect_set(F.struct("first", "last")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "hit_words", F.sort_array(F.array_distinct(F.flatten(word_positions)))
        )
    )
    return shuffle_join(scanned, overlaps, ["row_key"], "left").select(
        F.col("name").alias("doc_id"),
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Return the rows in which ``find_overlaps`` finds no match, preserving all columns.

    The result depends only on the text, so null and duplicate ids are safe.
    """
    doc_key = F.unhex(F.md5(F.concat_ws(" ", F.xxhash64("doc_id"), "text")))
    # Use a constant item id so that a passage shared by many items joins to a document only once.
    _, matches = _find_matching_windows(
        docs, doc_key, benchmark.withColumn("item_id", F.lit(0)), window, ngram_size
    )
    contaminated = materialize(matches.select("name").distinct(), "contaminated")
    keyed_docs = docs.select(doc_key.alias("name"), F.struct("*").alias("row"))
    return lookup(keyed_docs, contaminated, ["name"], "left_anti").select("row.*")


def winnow(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions of the rightmost minimum in each window of ``width`` hashes.

    Windows begin at the ascending ``starts``. Also returns the offsets delimiting the runs of
    windows that select the same position.
    """
    min_hashes = hashes.copy()
    distances = np.zeros(len(hashes), np.int32)
    for distance in range(1, width):
        shifted = hashes[distance:]
        running_min = min_hashes[:-distance]
        np.putmask(distances[:-distance], shifted <= running_min, distance)
        np.minimum(running_min, shifted, out=running_min)
    min_positions = starts + distances[starts]
    run_bounds = run_offsets(min_positions)
    return min_positions[run_bounds[:-1]], run_bounds


def _find_matching_windows(
    docs: DataFrame, doc_key: Column, benchmark: DataFrame, window: int, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized per-document scan, and one row per window shared with an item."""
    if window < 1 or ngram_size < 1:
        raise ValueError("window and gram must be positive")

    def extract_item_seeds(texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_SPACE_OR_PUNCTUATION)
        item_spans = np.minimum(np.diff(words.offsets), window)
        return _extract_seeds(
            words,
            {span: item_spans == span for span in set(item_spans.tolist()) - {0}},
            ngram_size,
        )

    item_seeds = make_batch_udf(extract_item_seeds, _SEEDS_SCHEMA)(whole_text())[
        "seeds"
    ]
    # Deduplicate each item's windows to avoid join fan-out between repetitive items and documents.
    item_windows = (
        _extend(benchmark.select("item_id", F.inline(item_seeds)))
        .drop("first", "last")
        .distinct()
    )
    item_windows = materialize(item_windows, "item-windows")
    item_fingerprints = materialize(
        item_windows.select("span", "fingerprint").distinct(), "item-fingerprints"
    )
    counts = dict(item_fingerprints.groupBy("span").count().collect())
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, sum(counts.values()))
    )

    def extract_document_seeds(texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_SPACE_OR_PUNCTUATION)
        return _extract_seeds(
            words,
            dict.fromkeys(counts, True),
            ngram_size,
            lambda x: _might_contain(bloom.value, x),
        )

    doc_seeds = make_batch_udf(extract_document_seeds, _SEEDS_SCHEMA)(whole_text())
    keyed_seeds = docs.select(doc_key.alias("name"), doc_seeds.alias("found"))
    row_key = F.monotonically_increasing_id().alias("row_key")
    scanned = materialize(
        keyed_seeds.select(row_key, "name", "found.*"), "fingerprints"
    )
    exploded_seeds = scanned.select("row_key", "name", F.inline("seeds"))
    candidates = lookup(
        exploded_seeds, item_fingerprints, ["span", "fingerprint"], "left_semi"
    )
    matches = balanced_join(
        _extend(candidates), item_windows, ["span", "fingerprint", "words"]
    )
    return scanned, matches.select("row_key", "name", "item_id", "first", "last")


def _extract_seeds(
    words: TokenizedTexts,
    span_masks: dict[int, np.ndarray | bool],
    ngram_size: int,
    fingerprint_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.Array:
    """Extract each text's fingerprints, with the words of their source windows as ``context``.

    ``span_masks`` maps each window length to a mask of the texts to winnow at that length.
    """
    word_hashes = words.hashes()
    lengths = np.diff(words.offsets)
    all_seeds = [np.zeros((4, 0), np.int64)]
    for span, mask in span_masks.items():
        width = min(ngram_size, span)
        hashes = hash_ngrams(word_hashes, width)
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(lengths - span + 1, 0) * mask
        )
        min_positions, run_bounds = winnow(hashes, window_starts, span - width + 1)
        starts = window_starts[run_bounds[:-1]]
        ends = window_starts[run_bounds[1:] - 1] + span
        fingerprints = mix64(hashes[min_positions]).view(np.int64)
        seeds = np.stack(
            [starts, ends, fingerprints, np.full(len(min_positions), span)]
        )
        all_seeds.append(
            seeds
            if fingerprint_filter is None
            else seeds[:, fingerprint_filter(fingerprints)]
        )
    all_seeds = np.hstack(all_seeds)
    starts, ends, fingerprints, span = all_seeds[
        :, np.argsort(all_seeds[0], kind="stable")
    ]
    offsets = starts.searchsorted(words.offsets)
    context = words.vocabulary.take(words.ids[concat_ranges(starts, ends - starts)])
    seeds = struct_array(
        span=span,
        fingerprint=fingerprints,
        start=starts - words.offsets[:-1].repeat(np.diff(offsets)),
        context=list_array(context, lengths_to_offsets(ends - starts)),
    )
    return struct_array(n_words=lengths, seeds=list_array(seeds, offsets))


def _extend(seeds: DataFrame) -> DataFrame:
    """Explode each k-gram into its windows, with ``words`` and ``first``/``last`` positions."""
    shift, span = F.col("shift"), F.col("span")
    windows = seeds.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("context") - span))
    )
    return windows.withColumns(
        {
            "words": F.array_join(F.slice("context", shift + 1, span), " "),
            "first": F.col("start") + shift,
            "last": F.col("start") + shift + span - 1,
        }
    ).drop("start", "context", "shift")


def _build_bloom_filter(fingerprints: DataFrame, num_keys: int) -> np.ndarray:
    size = min(1 << (4 * num_keys).bit_length(), _MAX_BLOOM_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))" for shift in _BLOOM_SHIFTS
    )
    nonzero_words = (
        fingerprints.groupBy(F.col("fingerprint").bitwiseAND(size - 1).alias("place"))
        .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << (fingerprints >> shift & 63) for shift in _BLOOM_SHIFTS]
    )
    return bloom[fingerprints & (len(bloom) - 1)] & masks == masks
