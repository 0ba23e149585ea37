"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. A label sequence scores the sum of its good lines' emission scores
plus a transition score for each adjacent pair with the same label. Emission scores are linear in the
features of the previous, current and next lines. Forward-backward gives each line's marginal
probability of being good, and the document score is their mean, weighted by line length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    iter_lockstep,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    struct_array,
    segment_sums,
)
from tallyhouse.llm.corpus import sample_labelled_documents
from tallyhouse.llm.fitting import minimize, sigmoid
from tallyhouse.llm.words import byte_class, split_words, translate
from tallyhouse.llm.workers import make_batch_udf, map_batches, whole_text

# Character classes whose per-line ratios are features: uppercase letters, digits, prose
# punctuation, exclamation marks, and symbols typical of markup and menus.
_CHARACTER_CLASSES = [
    byte_class(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:?'\"()-]",
        rb"!",
        rb"[#$%&*+/<=>@\[-`{-~]",
    )
]
_SENTENCE_END = byte_class(rb"[.?!\"]")
_NUM_FEATURES = 2 * (len(_CHARACTER_CLASSES) + 2) + 4


class LineFeatures(NamedTuple):
    """One row of ``features`` per line for a batch of texts, with text boundaries in ``offsets``."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class Posterior(NamedTuple):
    """Result of forward-backward inference over a batch of chains."""

    good: np.ndarray
    expected_agreements: float
    log_partition: float


@dataclass(frozen=True)
class QualityModel:
    """CRF feature weights in three columns (previous, current, next line) and the transition score."""

    weights: np.ndarray
    agreement: float

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the full text's ``score`` and ``line_scores``, all in [0, 1].

        Lines are split on line feeds and count as good if they score above 0.5. Null, empty or
        whitespace-only text scores 0.
        """
        assess_udf = make_batch_udf(
            self._assess, "score double, line_scores array<double>"
        )
        return assess_udf(whole_text(text))

    def _assess(self, texts: pa.Array) -> pa.Array:
        features, lengths, offsets = extract_line_features(texts)
        emissions = _shift_neighbour_columns(features @ self.weights, offsets).sum(
            axis=1
        )
        line_scores = forward_backward(emissions, self.agreement, offsets).good
        doc_scores = segment_sums(line_scores * lengths, offsets) / np.maximum(
            segment_sums(lengths, offsets), 1
        )
        return struct_array(
            score=doc_scores.clip(0, 1), line_scores=list_array(line_scores, offsets)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_chains: int = 10_000,
    chain_lines: int = 32,
    regularization: float = 0.1,
) -> QualityModel:
    """Fit the CRF by maximum conditional likelihood. Lines inherit ``labels.quality`` (1 is good).

    At most ``max_chains`` labelled documents are split into chains of ``chain_lines`` lines, and at
    most ``max_chains`` distinct chains are used for training. With no chains, every line scores 0.5.
    """

    def split_into_chains(batch: pa.RecordBatch) -> dict:
        features, _, offsets = extract_line_features(batch["text"])
        doc_idx = offsets_to_sequence_ids(offsets)
        starts = np.flatnonzero(
            (np.arange(len(doc_idx)) - offsets[doc_idx]) % chain_lines == 0
        )
        byte_offsets = np.append(starts, len(doc_idx)) * features[0].nbytes
        chains = binary_array(features.ravel().view(np.uint8), byte_offsets)
        return {"label": batch["label"].take(doc_idx[starts]), "lines": chains}

    sample_df = sample_labelled_documents(docs, labels, "quality", max_chains)
    chains_df = map_batches(
        sample_df, split_into_chains, "label int, lines binary"
    ).distinct()
    train_chains = (
        chains_df.orderBy(F.xxhash64("lines"), "label").limit(max_chains).toArrow()
    )
    data, byte_offsets = flatten_bytes(train_chains["lines"].combine_chunks())
    features = data.view(np.float32).reshape(-1, _NUM_FEATURES).astype(float)
    offsets = byte_offsets // (_NUM_FEATURES * np.float32().nbytes)
    line_labels = train_chains["label"].to_numpy()[offsets_to_sequence_ids(offsets)]
    n_agreements = len(features) - len(train_chains)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1].reshape(_NUM_FEATURES, 3)
        agreement = params[-1]
        emissions = _shift_neighbour_columns(features @ weights, offsets).sum(axis=1)
        posterior = forward_backward(emissions, agreement, offsets)
        loss = (
            posterior.log_partition - emissions @ line_labels - agreement * n_agreements
        )
        # The gradient of the previous-line weights uses the next line's error, and vice versa.
        errors = _shift_neighbour_columns(
            np.tile((posterior.good - line_labels)[:, None], 3), offsets
        )[:, ::-1]
        gradient = np.append(
            features.T @ errors, posterior.expected_agreements - n_agreements
        )
        return (
            loss + regularization * (params @ params) / 2,
            gradient + regularization * params,
        )

    params = minimize(objective, np.zeros(3 * _NUM_FEATURES + 1))
    return QualityModel(params[:-1].reshape(_NUM_FEATURES, 3), float(params[-1]))


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract language-independent line features: character classes, repetition and shape."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(lines_per_text.flatten())
    lengths = pc.utf8_length(lines).to_numpy()
    data, byte_offsets = flatten_bytes(lines)
    class_counts = [
        segment_sums(translate(data, table), byte_offsets, np.int32)
        for table in _CHARACTER_CLASSES
    ]
    ends_sentence = np.append(False, translate(data, _SENTENCE_END))[
        byte_offsets[1:]
    ] & (lengths > 0)

    words = split_words(lines)
    n_words = np.maximum(np.diff(words.offsets), 1)
    line_word_keys = offsets_to_sequence_ids(words.offsets) << 32 | words.ids
    adjacent_repeat_ratio, repeat_ratio = (
        segment_sums(np.diff(keys, prepend=-1) == 0, words.offsets, np.int32) / n_words
        for keys in (line_word_keys, np.sort(line_word_keys))
    )

    # Ratios are more informative on longer lines, so include each both raw and scaled by log length.
    ratios = np.column_stack(
        [
            *np.sqrt(class_counts / np.maximum(lengths, 1)),
            adjacent_repeat_ratio,
            repeat_ratio,
        ]
    )
    log_length = np.log1p(lengths) / 5
    log_word_length = np.log1p(lengths / n_words) / 2
    columns = [
        np.ones(len(lines)),
        log_length,
        log_word_length,
        ends_sentence,
        ratios,
        ratios * log_length[:, None],
    ]
    offsets = lengths_to_offsets(lines_per_text.value_lengths().to_numpy())
    return LineFeatures(np.column_stack(columns).astype(np.float32), lengths, offsets)


def forward_backward(
    emissions: np.ndarray, agreement: float, offsets: np.ndarray
) -> Posterior:
    """Run exact inference over non-empty chains. Labels are binary, so messages are log odds."""
    forward = _forward_pass(emissions, agreement, offsets)
    backward = _forward_pass(emissions[::-1], agreement, offsets[-1] - offsets[::-1])[
        ::-1
    ]
    last_idx = offsets[1:] - 1
    edge_starts = np.delete(np.arange(len(emissions)), last_idx)
    left = forward[edge_starts]
    right = backward[edge_starts + 1]
    agreement_probs = sigmoid(
        agreement + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    log_partition = (
        np.logaddexp(left, agreement).sum() + np.logaddexp(forward[last_idx], 0).sum()
    )
    return Posterior(
        sigmoid(forward + backward - emissions), agreement_probs.sum(), log_partition
    )


def _forward_pass(
    emissions: np.ndarray, agreement: float, offsets: np.ndarray
) -> np.ndarray:
    """Return the log odds that each line is good, given the lines up to and including it."""
    beliefs = np.empty(len(emissions))
    messages = np.zeros(len(offsets) - 1)
    for chains, positions in iter_lockstep(offsets):
        beliefs[positions] = belief = emissions[positions] + messages[chains]
        messages[chains] = np.logaddexp(belief + agreement, 0) - np.logaddexp(
            belief, agreement
        )
    return beliefs


def _shift_neighbour_columns(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag the first of three columns and lead the last by one line, zero-filling at chain boundaries."""
    shifted = np.column_stack(
        [np.roll(values[:, 0], 1), values[:, 1], np.roll(values[:, 2], -1)]
    )
    shifted[offsets[:-1], 0] = shifted[offsets[1:] - 1, 2] = 0
    return shifted
