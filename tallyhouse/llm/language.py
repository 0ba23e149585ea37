"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has an exemplar text and a suffix automaton that accepts exactly its substrings. A
document is greedily parsed into the longest phrases that each automaton accepts. A phrase costs the
number of bits needed to reference it in the exemplar, which normalizes for exemplar length. The
predicted language is the one that encodes the document in the fewest bits.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    struct_array,
    segment_sums,
)
from tallyhouse.llm.words import byte_class, translate
from tallyhouse.llm.workers import make_batch_udf, map_batches, whole_text

UNDETERMINED = "und"

# Parsing is vectorized over fixed-size windows. Each window's start state is estimated by a warm-up
# parse of the previous window's tail. Both sizes affect performance only, not results.
_WINDOW_BYTES, _RUN_UP_BYTES = 256, 96

_PHRASE_LENGTH_BITS = 8
# Greedy code lengths, and their differences, are several times those of an optimal encoding.
_BITS_PER_DOUBLED_ODDS = 8
# Number of salt buckets. Each language's excerpts are sampled per bucket, then across buckets.
_NUM_TEMPERATURES = 512
_SPACE, _PADDING = 0x20, 0
_LETTERS_OR_SPACE = bytes(
    byte if is_letter else _SPACE
    for byte, is_letter in enumerate(byte_class(rb"[a-z\x80-\xFF]"))
)


class Windows(NamedTuple):
    """A byte matrix with one padded window per column, plus the column offsets of each text."""

    matrix: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, lengths: np.ndarray) -> "Windows":
        """Split concatenated texts with the given byte lengths into padded windows."""
        padding = -lengths % _WINDOW_BYTES
        is_data = np.repeat(
            np.tile([True, False], len(lengths)), np.ravel([lengths, padding], "F")
        )
        padded = np.full(len(is_data), _PADDING, np.uint8)
        padded[is_data] = data
        matrix = np.ascontiguousarray(padded.reshape(-1, _WINDOW_BYTES).T)
        return cls(matrix, lengths_to_offsets((lengths + padding) // _WINDOW_BYTES))


@dataclass(frozen=True)
class SuffixAutomaton:
    """State transitions for an exemplar of ``length`` bytes. State 0 is the initial state."""

    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, exemplar: bytes) -> "SuffixAutomaton":
        """Build the automaton byte by byte in linear time (Blumer et al., 1985)."""
        transitions = [{}]
        suffix_link = [-1]
        max_len = [0]
        last = 0
        for byte in exemplar:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_len.append(max_len[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = next_state = transitions[state][byte]
            if max_len[next_state] > max_len[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[next_state]))
                suffix_link.append(suffix_link[next_state])
                max_len.append(max_len[state] + 1)
                suffix_link[next_state] = suffix_link[last] = clone
                while state >= 0 and transitions[state].get(byte) == next_state:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, out in enumerate(transitions)
            for edge in out.items()
        ]
        return cls(len(exemplar), *np.array(edges, np.int32).reshape(-1, 3).T)

    def count_phrases(self, windows: Windows) -> np.ndarray:
        """Count the longest-match phrases in each text, exactly as a sequential parse would.

        Parses from different offsets converge quickly, so the warm-up almost always finds a
        window's true start state. Windows with a wrong start state are reparsed sequentially.
        """
        byte_to_column, table = self._parsing_table()
        symbols = translate(windows.matrix, byte_to_column, np.uint8)
        is_continuation = np.ones(symbols.shape[1] + 1, bool)
        is_continuation[windows.offsets] = False
        warmup_states, _ = _run_automaton(table.take, symbols[-_RUN_UP_BYTES:], 0)
        start_states = np.roll(warmup_states, 1) * is_continuation[:-1]
        end_states, counts = _run_automaton(table.take, symbols, start_states)
        for i in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while is_continuation[i] and start_states[i] != end_states[i - 1]:
                start_states[i] = state = end_states.item(i - 1)
                end_states[i], counts[i] = _run_automaton(
                    table.item, symbols[:, i].tolist(), state
                )
                i += 1
        return segment_sums(counts, windows.offsets, np.int64)

    def _parsing_table(self) -> tuple[bytes, np.ndarray]:
        """Build the byte-to-column mapping and the flattened transition table.

        Each entry is the next state's row offset, negated if the match fails and the byte starts a
        new phrase. Column 0 is for padding. Column 1 is for unknown bytes, which lead to a dead
        state in the last row, where no phrase can be extended.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        byte_to_column = np.ones(256, np.uint8)
        byte_to_column[_PADDING], byte_to_column[alphabet] = 0, np.arange(
            2, len(alphabet) + 2
        )
        width = len(alphabet) + 2
        dead_state = int(self.targets.max()) + 1
        is_initial = self.sources == 0
        restart_row = np.zeros(width, np.int32)
        restart_row[1] = -dead_state * width
        restart_row[byte_to_column[self.symbols[is_initial]]] = (
            -self.targets[is_initial] * width
        )
        table = np.tile(restart_row, (dead_state + 1, 1))
        table[self.sources, byte_to_column[self.symbols]] = self.targets * width
        table[0] = restart_row
        return byte_to_column.tobytes(), table.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for the full text.

        The score, from 0 to 1, is the predicted language's normalized odds times the fraction of
        bytes that extend a phrase, so it is low for both ambiguous texts and unknown scripts. Ties
        resolve to the first language by name. Null texts and texts without letters get ``und`` with
        score 0, as do all texts if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        predict_udf = make_batch_udf(
            lambda texts: broadcast_model.value._predict(texts),
            "lang_pred string, score double, bits_per_byte double",
        )
        return predict_udf(F.when(_has_letter(text), whole_text(text)).otherwise(""))

    def _predict(self, texts: pa.Array) -> pa.Array:
        valid = (pc.binary_length(texts).to_numpy() > 0) & bool(self.automata)
        lang_id, score, entropy = np.full(len(texts), len(self.automata)), *np.zeros(
            (2, len(texts))
        )
        if valid.any():
            lang_id[valid], score[valid], entropy[valid] = self._compete(
                texts.filter(valid)
            )
        return struct_array(
            lang_pred=pa.array([*self.automata, UNDETERMINED]).take(lang_id),
            score=score,
            bits_per_byte=pa.array(entropy, mask=~valid),
        )

    def _compete(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, lengths = normalize_texts(texts)
        windows = Windows.of(data, lengths)
        automata = self.automata.values()
        phrase_counts = np.column_stack(
            [dfa.count_phrases(windows) for dfa in automata]
        )
        bits = phrase_counts * [
            math.log2(dfa.length) + _PHRASE_LENGTH_BITS for dfa in automata
        ]
        lang_id = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        total_odds = np.exp2((min_bits[:, None] - bits) / _BITS_PER_DOUBLED_ODDS).sum(
            axis=1
        )
        continuation_rate = 1 - phrase_counts[np.arange(len(texts)), lang_id] / lengths
        return lang_id, continuation_rate / total_odds, min_bits / lengths


def fit_languages(
    docs: DataFrame,
    docs_per_language: int = 256,
    excerpt_chars: int = 192,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language's exemplar concatenates one excerpt, at a hash-derived offset, from each of up to
    ``docs_per_language`` documents. Every task applies that limit before the shuffle, so a dominant
    language does not cause skew. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    doc_hash = F.xxhash64("doc_id", "text")
    start = (
        F.pmod(doc_hash, F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))) + 1
    )
    excerpts = docs.filter(F.col("lang").isNotNull() & _has_letter("text")).select(
        F.col("lang").cast("string"),
        doc_hash.alias("draw"),
        whole_text(F.substring("text", start.cast("int"), excerpt_chars)).alias(
            "excerpt"
        ),
    )
    excerpts = excerpts.withColumn("heat", F.spark_partition_id() % _NUM_TEMPERATURES)
    for partition_keys in (["lang", "heat"], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy("draw", "excerpt")
        )
        excerpts = excerpts.withColumn("place", rank).filter(
            F.col("place") <= docs_per_language
        )
    exemplar_text = F.array_join(F.sort_array(F.collect_set("excerpt")), " ")
    exemplars = excerpts.groupBy("lang").agg(exemplar_text.alias("text"))
    automata = map_batches(
        exemplars, _build_automata, "lang string, length long, edges binary"
    )
    rows = automata.orderBy("lang").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    return LanguageModel(
        {
            lang: SuffixAutomaton(
                length, *np.frombuffer(edges, np.int32).reshape(3, -1)
            )
            for lang, length, edges in rows
        }
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Keep rows identified as a known language with at least ``min_score``, with all columns.

    If the model has no languages, every text that contains a letter is kept.
    """
    if not model.automata:
        return docs.filter(_has_letter("text"))
    pred = model.identify()
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and surround each word with single spaces. Return the bytes and lengths."""
    space = pa.scalar(" ", texts.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(texts))
    )
    data = translate(data, _LETTERS_OR_SPACE, np.uint8)
    keep_mask = data != _SPACE
    keep_mask[1:] |= data[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], segment_sums(keep_mask, offsets, np.int32)


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _build_automata(exemplars: pa.RecordBatch) -> dict:
    data, lengths = normalize_texts(exemplars["text"])
    automata = [
        SuffixAutomaton.of(part.tobytes())
        for part in np.split(data, np.cumsum(lengths)[:-1])
    ]
    edges = [
        np.stack([dfa.sources, dfa.symbols, dfa.targets]).tobytes() for dfa in automata
    ]
    return {"lang": exemplars["lang"], "length": lengths, "edges": edges}


def _run_automaton(
    transition_fn: Callable, symbols: Iterable, state: np.ndarray | int
) -> tuple:
    """Return the final state and number of phrases started, for one window or an array of them."""
    phrase_count = 0
    for symbol in symbols:
        state = transition_fn(abs(state) + symbol)
        phrase_count += state < 0
    return abs(state), phrase_count
