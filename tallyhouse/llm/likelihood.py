"""Marginal likelihood of documents under a unigram subword model.

Pieces never cross whitespace, so a document's lattice is a chain of word lattices and its log
probability is the sum of theirs. Spark therefore counts the distinct words in the corpus, runs the
forward algorithm once per word, and aggregates the results by document. The most frequent words are
looked up in a size-limited broadcast table during the scan. Only rare words, which cannot create
hot keys, are shuffled.

Words are split on ASCII whitespace, with A-Z lowercased. Every text ends with an end-of-sequence
(EOS) token, stored in the tables as the empty string.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    list_array,
    lengths_to_offsets,
    struct_array,
    segment_sums,
)
from tallyhouse.llm.lattice import Lattice, Pieces
from tallyhouse.llm.words import TokenizedTexts, split_words
from tallyhouse.llm.workers import make_batch_udf, map_batches, whole_text
from tallyhouse.operators.skew import lookup, shuffle_join
from tallyhouse.sources.tables import materialize, ensure_min_parallelism

_SUMS = ("n_known", "word_score", "lattice_score")
_MAX_FREQUENT_WORD_BYTES = 64
# The vocabulary's original scores act as a prior with this total pseudocount of pieces.
_PRIOR_PIECES = 10_000


@dataclass(frozen=True)
class PieceModel:
    """Natural log probabilities of the pieces and the EOS token, normalized jointly."""

    pieces: Pieces
    log_probabilities: np.ndarray
    log_end: float

    @classmethod
    def of(
        cls, pieces: Pieces, piece_counts: np.ndarray | float = 0, n_eos: int = 0
    ) -> "PieceModel":
        """Build a model by updating the vocabulary prior with observed piece and EOS counts."""
        counts = np.append(
            piece_counts + _PRIOR_PIECES * pieces.probabilities, n_eos + 10
        )
        log_probs = np.log(counts / counts.sum())
        return cls(pieces, log_probs[:-1], float(log_probs[-1]))


def count_words(docs: DataFrame, is_train: Column) -> DataFrame:
    """Materialize the ``total`` and ``training`` occurrence counts of each ``word``."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = _split_words_with_eos(batch["text"])
        train_mask = (
            batch["training"]
            .to_numpy(zero_copy_only=False)
            .repeat(np.diff(words.offsets))
        )
        return {
            "word": words.vocabulary,
            "total": np.bincount(words.ids),
            "training": np.bincount(
                words.ids[train_mask], minlength=len(words.vocabulary)
            ),
        }

    texts = docs.select(
        whole_text().alias("text"), is_train.eqNullSafe(True).alias("training")
    )
    partial_counts = map_batches(
        texts, count_batch, "word string, total long, training long"
    )
    totals = [F.sum(name).alias(name) for name in ("total", "training")]
    return materialize(partial_counts.groupBy("word").agg(*totals), "words")


def adapt_scores(words: DataFrame, pieces: Pieces, iterations: int = 1) -> PieceModel:
    """Re-estimate piece scores on all training words using EM, keeping the vocabulary fixed."""
    model = PieceModel.of(pieces)
    n_eos = words.filter(F.col("word") == "").agg(F.sum("training")).first()[0] or 0
    train_words = ensure_min_parallelism(
        words.filter((F.col("word") != "") & (F.col("training") > 0))
    )
    for _ in range(iterations):
        model = PieceModel.of(pieces, _expected_piece_counts(train_words, model), n_eos)
    return model


def score_documents(
    docs: DataFrame,
    is_train: Column,
    pieces: Pieces,
    iterations: int = 1,
    smoothing: float = 0.1,
    max_frequent_words: int = 200_000,
) -> DataFrame:
    """Fit on all rows where ``is_train`` is true, then score every row.

    Returns ``doc_id``, ``n_tokens`` (words plus EOS), ``n_known`` (tokens seen in training),
    ``train_tokens``, and two base-10 log probabilities: ``lattice_score``, marginalized over all
    segmentations, and ``word_score``, a word-count baseline with additive ``smoothing``. If
    ``iterations`` is 0, the vocabulary's scores are used unchanged.

    Null or blank texts contain only EOS. Duplicate rows and rows with null IDs are each scored
    separately.
    """
    words = count_words(docs, is_train)
    model = adapt_scores(words, pieces, iterations)
    # Words are bucketed by log2 of their count, so this collects at most 63 rows.
    tiers = (
        words.groupBy(F.length(F.bin("total")).alias("tier"))
        .agg(
            F.count("*").alias("words"),
            F.count_if(F.col("training") > 0),
            F.sum("training"),
        )
        .orderBy(F.desc("tier"))
        .collect()
    )
    n_distinct, n_tokens = (sum(tier[i] for tier in tiers) for i in (2, 3))
    cum_sizes = accumulate(tier["words"] for tier in tiers)
    rare_tiers = [
        tier["tier"]
        for tier, size in zip(tiers, cum_sizes)
        if size > max_frequent_words
    ]

    normalizer = n_tokens + smoothing * (n_distinct + 1)
    scores = ensure_min_parallelism(words).select(
        "word",
        "total",
        (F.col("training") > 0).cast("double").alias("n_known"),
        F.log10((F.col("training") + smoothing) / normalizer).alias("word_score"),
        _lattice_score(words, model).alias("lattice_score"),
    )
    doc_scores = _sum_word_scores(
        docs, materialize(scores, "word-scores"), 1 << max(rare_tiers, default=0)
    )
    return doc_scores.withColumns(
        {
            "n_known": F.col("n_known").cast("long"),
            "train_tokens": F.lit(n_tokens).cast("long"),
        }
    )


def _split_words_with_eos(texts: pa.Array) -> TokenizedTexts:
    ids, offsets, vocabulary = split_words(texts)
    return TokenizedTexts(
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
        pa.concat_arrays([vocabulary, pa.array([b""], vocabulary.type)]),
    )


def _expected_piece_counts(words: DataFrame, model: PieceModel) -> np.ndarray:
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batch: pa.RecordBatch) -> dict:
        lattice = Lattice(broadcast_model.value.pieces, batch["word"])
        counts = lattice.expected_counts(
            broadcast_model.value.log_probabilities, batch["training"].to_numpy()
        )
        return {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}

    totals = (
        map_batches(words, run_e_step, "piece int, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, counts = map(np.asarray, totals.toArrow().columns)
    return np.bincount(piece_ids, counts, len(model.log_probabilities))


def _lattice_score(words: DataFrame, model: PieceModel) -> Column:
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.Array) -> pa.Array:
        lattice = Lattice(broadcast_model.value.pieces, batch)
        return pa.array(
            lattice.log_likelihoods(broadcast_model.value.log_probabilities)
        )

    word_log_prob = make_batch_udf(score_batch, "double")("word")
    return F.when(F.col("word") == "", model.log_end).otherwise(
        word_log_prob
    ) / math.log(10)


def _sum_word_scores(
    docs: DataFrame, scores: DataFrame, min_frequent_count: int
) -> DataFrame:
    """Sum the word scores for each row."""
    is_short = F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    frequent_words = scores.filter(
        (F.col("total") >= min_frequent_count) & is_short
    ).drop("total")
    table = docs.sparkSession.sparkContext.broadcast(
        frequent_words.toArrow().combine_chunks()
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        ids, offsets, vocabulary = _split_words_with_eos(texts)
        vocabulary = vocabulary.cast(pa.string())
        indices = pc.index_in(vocabulary, table.value["word"])
        is_rare = indices.is_null().to_numpy(zero_copy_only=False)[ids]
        values = {
            name: table.value[name].take(indices).fill_null(0).to_numpy()
            for name in _SUMS
        }
        return struct_array(
            n_tokens=np.diff(offsets),
            **{name: segment_sums(values[name][ids], offsets) for name in _SUMS},
            rare=list_array(
                vocabulary.take(ids[is_rare]),
                lengths_to_offsets(segment_sums(is_rare, offsets, np.int64)),
            ),
        )

    schema = f"n_tokens long, {' double, '.join(_SUMS)} double, rare array<string>"
    rows = docs.select(
        "doc_id", make_batch_udf(scan_batch, schema)(whole_text()).alias("found")
    )
    row_key = F.monotonically_increasing_id().alias("row_key")
    partial_sums = materialize(rows.select(row_key, "doc_id", "found.*"), "rare-words")
    rare_words = partial_sums.select("row_key", F.explode("rare").alias("word"))
    rare_sums = lookup(rare_words, scores.drop("total"), ["word"], "inner").groupBy(
        "row_key"
    )
    rare_sums = rare_sums.agg(*[F.sum(name).alias(f"rare_{name}") for name in _SUMS])
    totals = [
        (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))).alias(name)
        for name in _SUMS
    ]
    return shuffle_join(partial_sums, rare_sums, ["row_key"], "left").select(
        "doc_id", "n_tokens", *totals
    )
