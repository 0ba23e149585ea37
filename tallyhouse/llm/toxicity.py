"""Toxicity scoring with a weighted clause grammar and an insult lexicon learned from labels.

Spark computes the toxic and clean document frequency of each word and word stem. Terms strongly
associated with the toxic label form the insult lexicon for ``toxicity_grammar``, so the grammar
works in any language that the labels cover. The weights of a document's matched clauses are then
calibrated to a probability.
"""

import math
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    list_array,
    mix64,
    offsets_to_sequence_ids,
    run_offsets,
    struct_array,
    segment_sums,
)
from tallyhouse.llm.corpus import sample_labelled_documents
from tallyhouse.llm.fitting import fit_logistic, sigmoid
from tallyhouse.llm.toxicity_grammar import ROLE_WORDS, Role, compute_match_weights
from tallyhouse.llm.words import Characters, TokenizedTexts, hash_ngrams, runs
from tallyhouse.llm.workers import make_batch_udf, map_batches, whole_text
from tallyhouse.sources.tables import materialize

# Common insults that seed the lexicon. Labelled data can override their default weight.
SEED_INSULTS = (
    "idiot moron imbecile jerk scumbag bastard dummkopf trottel crétin idiota".split()
)
_SEED_WEIGHT = 0.8

_STEM_LENGTHS = (4, 5, 6)
# A document counts toward a stem once per distinct word with that stem, up to this cap.
_MAX_WORD_FORMS = 8
# Expected number of insults among all terms, used to set the significance threshold.
_EXPECTED_INSULTS = 100
_MIN_TOXIC_DOCS, _MIN_LEAN = 2, 1 / 3
_PRIOR_CALIBRATION = (-4.0, 2.0, 2.0)

_ROLES = {word: role for role, words in ROLE_WORDS.items() for word in words.split()}
_ROLES["\n"] = Role.LINE_END
_GAP, _WORD_CHARACTER, _MARK = range(3)


class _Tokens(NamedTuple):
    words: TokenizedTexts
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Insult lexicon with weights in [0, 1] (stems end in ``*``) and three logistic coefficients."""

    insults: dict[str, float]
    calibration: tuple[float, ...] = _PRIOR_CALIBRATION

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct with the text's overall ``score``, from 0 to 1, and supporting evidence.

        ``clauses`` lists each matched clause with its code point range (end exclusive) and weight.
        ``weight`` is their sum, and ``density`` is that sum per 100 words, or per text if shorter.
        Texts with no match, including null and empty ones, get the lowest score.
        """
        assess_udf = make_batch_udf(
            self._assess,
            "score double, weight double, density double,"
            " clauses array<struct<start: long, end: long, weight: double>>",
        )
        return assess_udf(whole_text(text))

    def _assess(self, texts: pa.Array) -> pa.Array:
        words, starts, ends, text_starts = _tokenize(texts)
        vocab_roles, vocab_weights = self._look_up(words.vocabulary)
        is_abusive = np.isin(vocab_roles, [Role.INSULT, Role.VIOLENCE])[words.ids]
        # Every match requires an insult or a violent verb, so skip texts that have neither.
        token_indices = np.flatnonzero(
            segment_sums(is_abusive, words.offsets, bool).repeat(np.diff(words.offsets))
        )
        roles = vocab_roles[words.ids[token_indices]]
        clause_offsets = np.append(
            0, np.flatnonzero(np.isin(roles, [Role.STOP, Role.LINE_END])) + 1
        )
        weights = segment_sums(
            compute_match_weights(roles) * vocab_weights[words.ids[token_indices]],
            clause_offsets,
        )

        matched = np.flatnonzero(weights)
        first_tokens = token_indices[clause_offsets[matched]]
        last_tokens = token_indices[clause_offsets[matched + 1] - 2]
        offsets = first_tokens.searchsorted(words.offsets)
        base_offsets = text_starts[offsets_to_sequence_ids(offsets)]
        clauses = struct_array(
            start=starts[first_tokens] - base_offsets,
            end=ends[last_tokens] - base_offsets,
            weight=weights[matched],
        )
        weight = segment_sums(weights[matched], offsets)
        density = weight / np.maximum(np.diff(words.offsets) / 100, 1)
        score = sigmoid(_build_features(weight, density) @ self.calibration)
        return struct_array(
            score=score,
            weight=weight,
            density=density,
            clauses=list_array(clauses, offsets),
        )

    def _look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's role and weight. Insults take the maximum weight of their terms."""
        term_weights = _lookup_values(_expand_with_stems(vocabulary), self.insults, 0.0)
        word_weights = term_weights.reshape(-1, len(vocabulary)).max(axis=0)
        roles = _lookup_values(vocabulary.cast(pa.string()), _ROLES, Role.WORD)
        is_insult = (roles == Role.WORD) & (word_weights > 0)
        return np.where(is_insult, Role.INSULT, roles), np.where(
            is_insult, word_weights, 1
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 30_000,
    max_insults: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels.toxic``, using at most ``max_docs`` documents.

    Without labels, the model falls back to the seed insults and a prior calibration under which one
    targeted insult or threat is likely toxic and an isolated rude word is not.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_docs)
    model = ToxicityModel(_learn_insults(sample, max_insults))
    scored_df = sample.select("label", model.assess().alias("found"))
    feature_counts = scored_df.groupBy("found.weight", "found.density", "label").count()
    weight, density, label, count = map(np.asarray, feature_counts.toArrow().columns)
    calibration = fit_logistic(
        _build_features(weight, density),
        label,
        count,
        np.array(_PRIOR_CALIBRATION),
        pull=2.0,
    )
    intercept, *slopes = calibration.round(6).tolist()
    return replace(
        model, calibration=(intercept, *(max(slope, 0.0) for slope in slopes))
    )


def _learn_insults(sample: DataFrame, max_insults: int) -> dict[str, float]:
    """Learn weights for terms significantly associated with toxicity, given multiple testing."""
    partial_counts = map_batches(
        sample, _count_terms, "term string, family long, toxic long, clean long"
    )
    family_counts = partial_counts.groupBy("term", "family").agg(
        F.max("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    term_counts = family_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.count("family").alias("docs"),
    )
    term_counts = materialize(term_counts, "terms")
    n_terms, total_toxic, total_clean = term_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    insults = dict.fromkeys(SEED_INSULTS, _SEED_WEIGHT)
    if not total_toxic or not total_clean:
        return insults

    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    precision = (toxic + base_rate) / (toxic + clean + 1)
    log_likelihood_ratio = toxic * F.log(precision / base_rate) + clean * F.log(
        (1 - precision) / (1 - base_rate)
    )
    association = (precision - base_rate) / (1 - base_rate)
    is_significant = (
        (F.col("docs") >= _MIN_TOXIC_DOCS)
        & (association > _MIN_LEAN)
        & (log_likelihood_ratio >= math.log(max(n_terms / _EXPECTED_INSULTS, 100)))
    )
    is_seed = F.col("term").isin(SEED_INSULTS)
    seed_posterior = (toxic + 2 * _SEED_WEIGHT) / (toxic + clean + 2)
    selected_terms = (
        term_counts.filter(is_significant | is_seed)
        .orderBy(is_seed.desc(), log_likelihood_ratio.desc(), "term")
        .limit(max_insults)
        .select("term", F.when(is_seed, seed_posterior).otherwise(association**2))
    )
    return insults | dict(selected_terms.collect())


def _count_terms(batch: pa.RecordBatch) -> dict:
    """Count terms: clean counts per batch, toxic counts keyed by near-duplicate ``family``.

    Counting each family once prevents the rare words of a heavily duplicated toxic page from being
    learned as insults.
    """
    words = _tokenize(batch["text"]).words
    minhashes = np.minimum.reduceat(_hash_trigrams(words), words.offsets[:-1]).view(
        np.int64
    )
    terms = _expand_with_stems(words.vocabulary).dictionary_encode()
    term_ids = terms.indices.fill_null(-1).to_numpy().reshape(-1, len(words.vocabulary))
    doc_word_keys, _ = _count_values(
        offsets_to_sequence_ids(words.offsets) << 32 | words.ids
    )
    doc, word = np.divmod(doc_word_keys, 1 << 32)
    doc_term_keys, form_counts = _count_values(
        (doc << 32 | term_ids[:, word])[term_ids[:, word] >= 0]
    )
    (doc, term), form_counts = np.divmod(doc_term_keys, 1 << 32), np.minimum(
        form_counts, _MAX_WORD_FORMS
    )

    is_toxic = batch["label"].to_numpy()[doc] == 1
    clean_counts = np.bincount(term[~is_toxic], form_counts[~is_toxic]).astype(np.int64)
    clean_term_ids = np.flatnonzero(clean_counts)
    n_toxic = is_toxic.sum()
    return {
        "term": terms.dictionary.take(np.append(term[is_toxic], clean_term_ids)),
        "family": pa.concat_arrays(
            [pa.array(minhashes[doc[is_toxic]]), pa.nulls(len(clean_term_ids), "int64")]
        ),
        "toxic": np.pad(form_counts[is_toxic], (0, len(clean_term_ids))),
        "clean": np.pad(clean_counts[clean_term_ids], (n_toxic, 0)),
    }


def _hash_trigrams(words: TokenizedTexts) -> np.ndarray:
    """Return a trigram hash per word, such that each text's MinHash is independent of other texts."""
    hashes = words.hashes()
    last_tokens = words.offsets[1:] - 1
    trigram_hashes = mix64(hash_ngrams(hashes, 3))
    trigram_hashes[last_tokens - 1] = mix64(hashes[last_tokens - 1])
    trigram_hashes[last_tokens] = np.iinfo(np.uint64).max
    return trigram_hashes


def _count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def _tokenize(texts: pa.Array) -> _Tokens:
    """Split texts into lowercase words and single punctuation marks, plus a trailing newline."""
    normalized = pc.replace_substring(pc.utf8_lower(texts), "’", "'")
    empty, newline = pa.array(["", "\n"], texts.type)
    chars = Characters.of(pc.binary_join_element_wise(normalized, empty, newline))
    char_classes = _build_character_class_table()[chars.points]
    punctuation_indices = np.flatnonzero(char_classes == _MARK)
    starts, ends = runs(
        char_classes != _GAP, np.append(punctuation_indices, punctuation_indices + 1)
    )
    return _Tokens(chars.words(starts, ends), starts, ends, chars.offsets)


@cache
def _build_character_class_table() -> np.ndarray:
    char_classes = np.strings.isalnum(
        np.arange(0x110000, dtype=np.uint32).view("U1")
    ).astype(np.uint8)
    char_classes[ord("'")] = _WORD_CHARACTER
    char_classes[[ord(word) for word in _ROLES if len(word) == 1]] = _MARK
    return char_classes


def _expand_with_stems(vocabulary: pa.Array) -> pa.Array:
    """Return all words followed by their stems of each length, null where a word is too short."""
    words = vocabulary.cast(pa.string())
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "", "*"
            ),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _lookup_values(keys: pa.Array, mapping: dict, default: float) -> np.ndarray:
    indices = pc.index_in(keys, pa.array(list(mapping), pa.string())).fill_null(
        len(mapping)
    )
    return np.array([*mapping.values(), default])[indices.to_numpy()]


def _build_features(weight: np.ndarray, density: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(density)])
