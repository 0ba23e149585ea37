"""PII detection and redaction using weak supervision, with no hand-labeled data.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
vote patterns, from which expectation-maximization estimates each labeler's reliability and the PII
rate of each candidate kind (Dawid and Skene, 1979). The resulting soft labels train a naive Bayes
classifier that combines the votes with a span's shape, first word and preceding word, so it can
also classify spans on which every labeler abstains.
"""

import codecs
import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.fitting import sigmoid
from tallyhouse.llm.pii_candidates import (
    BASE_KINDS,
    CANDIDATES_SCHEMA,
    KINDS,
    find_candidates,
)
from tallyhouse.llm.pii_labelers import LABELERS
from tallyhouse.llm.workers import make_batch_udf, whole_text
from tallyhouse.sources.tables import materialize

# Priors for labeler reliability and the PII rate of candidates, and the strength of each prior as
# a pseudocount of spans.
_PRIOR_RELIABILITY = 0.9
_PRIOR_SHARE = 0.3
_PRIOR_SPANS = 20
_NUM_HASHED_FEATURES = 1 << 14


@dataclass(frozen=True)
class SpanClassifier:
    """A PII classifier with per-kind log odds, labeler reliabilities and hashed feature weights."""

    kind_log_odds: list[float]
    reliabilities: dict[str, float]
    feature_weights: list[float]

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array of the PII spans in the full text, sorted by start, then ``KINDS`` order.

        Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and
        ``probability``. Spans of a ``base`` kind are rule-based and always included. Null text
        yields an empty array.
        """

        def classify(candidate: Column) -> Column:
            weights = [
                F.get(_array_literal(self.feature_weights), index)
                for index in _hash_features(candidate)
            ]
            log_odds = self._vote_log_odds(
                candidate["kind"], _apply_labelers(candidate)
            ) + sum(weights)
            is_base = candidate["kind"] < len(BASE_KINDS)
            return F.struct(
                F.get(F.lit(list(KINDS)), candidate["kind"]).alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                is_base.alias("base"),
                F.when(is_base, 1.0).otherwise(_sigmoid(log_odds)).alias("probability"),
            )

        return F.filter(
            F.transform(_extract_candidates(text), classify),
            lambda s: s["probability"] > 0.5,
        )

    def _vote_log_odds(self, kind: Column, votes: list[Column]) -> Column:
        weights = _logit(np.array(list(self.reliabilities.values()))).tolist()
        weighted_votes = (
            vote * weight for vote, weight in zip(votes, weights, strict=True)
        )
        return sum(weighted_votes, F.get(F.lit(self.kind_log_odds), kind))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on all candidates. Only votes and hashes are persisted, never span text."""
    span = F.col("span")
    # A plain explode would add a filter that runs candidate extraction a second time.
    span_votes = docs.select(F.explode_outer(_extract_candidates("text")).alias("span"))
    span_votes = span_votes.filter(span.isNotNull()).select(
        span["kind"].alias("kind"),
        F.array(*_apply_labelers(span)).alias("votes"),
        F.array(*_hash_features(span)).alias("features"),
    )
    span_votes = materialize(span_votes, "span-votes").filter(
        F.exists("votes", lambda vote: vote != 0)
    )

    # This collects at most 3 ** len(LABELERS) rows per kind.
    patterns = sorted(span_votes.groupBy("kind", "votes").count().collect())
    pii_rates, reliabilities = estimate_reliabilities(
        np.array([row["kind"] for row in patterns], int),
        np.array([row["votes"] for row in patterns], int).reshape(-1, len(LABELERS)),
        np.array([row["count"] for row in patterns], float),
    )
    # The rates only cover spans that got a vote. Other spans must qualify on their features.
    kind_log_odds = _logit(np.minimum(pii_rates, _PRIOR_SHARE)).clip(min=-2).tolist()
    label_model = SpanClassifier(
        kind_log_odds, dict(zip(LABELERS, reliabilities.tolist())), []
    )

    votes = [F.col("votes")[i] for i in range(len(LABELERS))]
    soft_labels = span_votes.select(
        F.explode("features").alias("slot"),
        _sigmoid(label_model._vote_log_odds(F.col("kind"), votes)).alias("label"),
        _sigmoid(F.get(F.lit(kind_log_odds), F.col("kind"))).alias("usual"),
    )
    stats = (
        soft_labels.groupBy("slot")
        .agg(F.count("*"), F.sum("label"), F.avg("usual"))
        .toArrow()
    )
    indices, counts, pii_counts, prior_rates = map(np.asarray, stats.columns)
    weights = np.zeros(_NUM_HASHED_FEATURES)
    smoothed_rates = (pii_counts + _PRIOR_SPANS * prior_rates) / (counts + _PRIOR_SPANS)
    # A span's features are highly correlated, so average their contributions.
    weights[indices] = (_logit(smoothed_rates) - _logit(prior_rates)) / len(
        _hash_features(span)
    )
    return SpanClassifier(
        kind_log_odds, label_model.reliabilities, weights.round(4).tolist()
    )


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the PII rate of each kind and the accuracy of each labeler using EM."""
    pii_rates = np.full(len(KINDS), _PRIOR_SHARE)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(iterations):
        pii_counts = counts * sigmoid(
            _logit(pii_rates)[kinds] + votes @ _logit(reliabilities)
        )
        pii_rates = (
            np.bincount(kinds, pii_counts, len(KINDS)) + _PRIOR_SPANS * _PRIOR_SHARE
        )
        pii_rates /= np.bincount(kinds, counts, len(KINDS)) + _PRIOR_SPANS
        n_correct = pii_counts @ (votes > 0) + (counts - pii_counts) @ (votes < 0)
        n_votes = counts @ (votes != 0)
        prior_correct = _PRIOR_SPANS * _PRIOR_RELIABILITY
        reliabilities = np.maximum(
            (n_correct + prior_correct) / (n_votes + _PRIOR_SPANS), 0.5
        )
    return pii_rates, reliabilities


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. All rows and columns are preserved,
    and nulls and texts without PII are unchanged.
    """
    annotated = docs.select(
        F.struct("*").alias("row"), classifier.spans().alias("spans")
    )
    redacted = _replace(whole_text("row.text"), F.col("spans"))
    text = F.when(F.size("spans") > 0, redacted).otherwise(F.col("row.text"))
    return annotated.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _replace(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders.

    Starts and ends are sorted independently, and the text from each end to the next start is kept.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)

    def splice(encoded: Column) -> Column:
        def render_segment(gap_start: Column, span: Column) -> Column:
            length = F.coalesce(
                4 * (span["start"] - gap_start), F.octet_length(encoded)
            )
            gap_bytes = F.substr(
                encoded, (4 * gap_start + 1).cast("int"), length.cast("int")
            )
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            decoded = F.decode(
                F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32"
            )
            return F.when(length >= 0, F.concat_ws("", decoded, placeholder))

        return F.array_join(F.zip_with(gap_starts, spans, render_segment), "")

    # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
    return F.transform(F.array(F.encode(text, "UTF-32")), splice)[0]


def _extract_candidates(text: Column | str) -> Column:
    return make_batch_udf(find_candidates, CANDIDATES_SCHEMA)(whole_text(text))


def _apply_labelers(candidate: Column) -> list[Column]:
    return [labeler(candidate) for labeler in LABELERS.values()]


def _hash_features(candidate: Column) -> list[Column]:
    """Return hashed feature indices for the span's shape, first word and preceding word."""
    shape = F.regexp_replace(
        F.regexp_replace(candidate["value"], r"\p{L}", "a"), "[0-9]", "0"
    )
    first_word = F.substring_index(candidate["value"], " ", 1)
    prev_word = F.regexp_extract(F.lower(candidate["before"]), r"(\p{L}++)\P{L}*+$", 1)
    return [
        F.pmod(F.hash(candidate["kind"], F.lit(i), feature), _NUM_HASHED_FEATURES)
        for i, feature in enumerate([shape, first_word, prev_word])
    ]


def _array_literal(values: list[float]) -> Column:
    """Build a large array literal, sent to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
