"""Batched BPE encoding: pre-tokenize into pieces, apply merges, and join encoded halves.

A *marked* text is normalized UTF-8 with an ``END_MARKER`` byte after each piece and one reserved
byte for each special token. It can be split before any byte except ``END_MARKER``, even inside a
word or character. A *code* is ``2 * token_id``, plus one if the token ends a piece.

Joining relies on a property of BPE: a token sequence is the encoding of its text if and only if
every adjacent token pair is the encoding of that pair's text. If a re-encoded window around a split
boundary starts and ends with the same tokens as before, every pair in the spliced sequence comes
from a valid encoding.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.vocabulary import SPACE, Vocabulary, classify_code_points
from tallyhouse.llm.words import Characters, runs

# Bytes 0xF5 and above never occur in valid UTF-8, so they are safe to use as markers.
END_MARKER = 0xFF
_FIRST_SPARE_BYTE = 0xF5

# Merging is worst-case quadratic in piece length, so longer pieces are split in half first.
_MAX_UNSPLIT_BYTES = 96
_NO_MERGE = np.iinfo(np.int32).max


def split_in_half(marked: bytes) -> tuple[bytes, bytes]:
    """Split a marked text at its midpoint, keeping an ``END_MARKER`` with the preceding byte."""
    midpoint = len(marked) // 2
    midpoint += marked[midpoint : midpoint + 1] == bytes([END_MARKER])
    return marked[:midpoint], marked[midpoint:]


class Encoder:
    """Vectorized BPE encoder backed by lookup tables for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        special_ids = list(vocabulary.special_ids.values())
        reserved_bytes = range(_FIRST_SPARE_BYTE, _FIRST_SPARE_BYTE + len(special_ids))
        if END_MARKER in reserved_bytes:
            raise ValueError(
                f"at most {END_MARKER - _FIRST_SPARE_BYTE} special tokens are supported"
            )
        self._vocabulary = vocabulary
        self._special_marks = pa.array(
            [bytes([byte, END_MARKER]) for byte in reserved_bytes], pa.large_binary()
        )
        self._byte_ids = vocabulary.byte_ids.astype(np.int32)
        self._byte_ids[:, reserved_bytes] = special_ids
        self._pairs = pd.Index(
            vocabulary.merges[:, 0].astype(int) << 32 | vocabulary.merges[:, 1]
        )
        bytes_by_id = dict(enumerate(vocabulary.spellings))
        bytes_by_id |= {
            token_id: bytes([byte])
            for token_id, byte in zip(special_ids, reserved_bytes)
        }
        self._code_spellings = pa.array(
            [
                token + suffix
                for token in bytes_by_id.values()
                for suffix in (b"", bytes([END_MARKER]))
            ]
        )

    def mark(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize texts into marked texts, processing each distinct word once per batch."""
        chars = Characters.of(texts)
        if self._vocabulary.keeps_spaces:
            piece_boundaries = self._vocabulary.piece_cuts(chars)
            words = chars.words(piece_boundaries[:-1], piece_boundaries[1:])
            data, offsets = flatten_bytes(words.vocabulary)
            marked = binary_array(
                np.insert(data, offsets[1:], END_MARKER),
                offsets + np.arange(len(offsets)),
            )
        else:
            forced_boundaries = np.concatenate(
                [chars.offsets, *self._vocabulary.find_special(chars)]
            )
            words = chars.words(
                *runs(classify_code_points(chars.points) != SPACE, forced_boundaries)
            )
            marked = self._mark_words(words.vocabulary)
        special_tokens = pa.array(list(self._vocabulary.special_ids), pa.large_binary())
        indices = pc.index_in(words.vocabulary, special_tokens).fill_null(-1).to_numpy()
        indices = np.where(
            indices < 0, np.arange(len(marked)) + len(special_tokens), indices
        )
        marked = pa.concat_arrays([self._special_marks, marked])
        data, offsets = flatten_bytes(marked.take(indices[words.ids]))
        return binary_array(data, offsets[words.offsets])

    def encode(self, marked: pa.Array) -> pa.Array:
        """Encode marked texts, or chunks of them, as lists of codes."""
        return self._by_distinct_piece(marked, self._encode_pieces)

    def join(
        self, lefts: list[np.ndarray], rights: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Concatenate each pair of code sequences, re-encoding a window around the boundary."""
        joined, pending, radius = {}, range(len(lefts)), 1
        while pending:
            windows = [
                np.append(lefts[i][-radius:], rights[i][:radius]) for i in pending
            ]
            data, offsets = flatten_bytes(
                self._code_spellings.take(np.concatenate(windows))
            )
            decoded = binary_array(
                data, offsets[lengths_to_offsets([len(window) for window in windows])]
            )
            reencoded = self._by_distinct_piece(decoded, self._merge).to_numpy(
                zero_copy_only=False
            )
            for i, old, new in zip(pending, windows, reencoded):
                prefix = lefts[i][:-radius]
                suffix = rights[i][radius:]
                if (not len(prefix) or old[0] == new[0]) and (
                    not len(suffix) or old[-1] == new[-1]
                ):
                    joined[i] = np.concatenate([prefix, new, suffix])
            pending, radius = [i for i in pending if i not in joined], 2 * radius
        return [joined[i] for i in range(len(lefts))]

    def _mark_words(self, words: pa.Array) -> pa.Array:
        """Normalize and pre-tokenize whitespace-free words as one space-delimited string."""
        data, offsets = flatten_bytes(words)
        line = str(np.insert(data, offsets[1:], ord(" ")), "utf-8")
        if self._vocabulary.normalizer:
            line = self._vocabulary.normalizer.normalize_str(line)
        chars = Characters.of(pa.array([line], pa.large_string()))
        boundaries = chars.places[
            self._vocabulary.piece_cuts(chars, special=False)[1:-1]
        ]
        inside_word = (chars.data[boundaries - 1] != ord(" ")) & (
            chars.data[boundaries] != ord(" ")
        )
        data = np.insert(chars.data, boundaries[inside_word], END_MARKER)
        spaces = np.flatnonzero(data == ord(" "))
        if len(spaces) != len(words):
            raise ValueError(
                "a normalizer that adds or removes white space is not supported"
            )
        data[spaces] = END_MARKER
        return binary_array(data, np.append(0, spaces + 1))

    def _by_distinct_piece(
        self, marked: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        data, offsets = flatten_bytes(marked)
        boundaries = np.append(True, data == END_MARKER)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        pieces = binary_array(data, boundaries).dictionary_encode()
        codes, code_offsets = flatten_lists(
            encode(pieces.dictionary).take(pieces.indices)
        )
        return list_array(codes, code_offsets[boundaries.searchsorted(offsets)])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_long = pc.binary_length(pieces).to_numpy() > _MAX_UNSPLIT_BYTES
        if not is_long.any():
            return self._merge(pieces)
        halves = [
            half
            for piece in pieces.filter(is_long).to_pylist()
            for half in split_in_half(piece)
        ]
        codes = list(
            self._encode_pieces(pa.array(halves)).to_numpy(zero_copy_only=False)
        )
        joined = pa.array(self.join(codes[0::2], codes[1::2]))
        short_first = pa.concat_arrays([self._merge(pieces.filter(~is_long)), joined])
        return short_first.take(np.argsort(np.argsort(is_long, kind="stable")))

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Run standard BPE on all pieces at once, applying each one's lowest-rank merge per step."""
        data, offsets = flatten_bytes(pieces)
        is_terminated = data[offsets[1:] - 1] == END_MARKER
        content_positions = np.flatnonzero(data != END_MARKER)
        is_last = np.append(data == END_MARKER, False)[content_positions + 1]
        tokens = self._byte_ids[is_last.astype(np.intp), data[content_positions]]
        piece_ids = offsets_to_sequence_ids(offsets)[content_positions].astype(np.int32)
        ranks = self._ranks(tokens, piece_ids, np.arange(len(tokens)))
        finished = [np.zeros((2, 0), np.int32)]
        while len(tokens):
            boundaries = run_offsets(piece_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, boundaries[:-1]), np.diff(boundaries)
            )
            active = min_ranks != _NO_MERGE
            finished.append(np.stack([piece_ids[~active], tokens[~active]]))
            merge_positions = np.flatnonzero(active & (ranks == min_ranks))
            # When pairs overlap, as in "aaaa", merge every other pair starting from the left.
            run_lengths = np.diff(
                run_offsets(merge_positions - np.arange(len(merge_positions)))
            )
            merge_positions = merge_positions[
                concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
            ]
            tokens[merge_positions] = self._vocabulary.merges[ranks[merge_positions], 2]
            active[merge_positions + 1], ranks[merge_positions] = False, -1
            active = np.flatnonzero(active)
            tokens = tokens[active]
            piece_ids = piece_ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero((ranks < 0) | np.roll(ranks < 0, -1))
            ranks[stale] = self._ranks(tokens, piece_ids, stale)
        piece_ids, tokens = np.hstack(finished)
        codes = 2 * tokens[np.argsort(piece_ids, kind="stable")]
        code_offsets = lengths_to_offsets(np.bincount(piece_ids, minlength=len(pieces)))
        codes[code_offsets[1:][is_terminated] - 1] += 1
        return list_array(codes, code_offsets)

    def _ranks(
        self, tokens: np.ndarray, piece_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the token at each position and the next token in its piece."""
        next_positions = np.minimum(positions + 1, len(tokens) - 1)
        ranks = self._pairs.get_indexer(
            tokens[positions].astype(int) << 32 | tokens[next_positions]
        )
        can_merge = (
            (ranks >= 0)
            & (next_positions > positions)
            & (piece_ids[positions] == piece_ids[next_positions])
        )
        return np.where(can_merge, ranks, _NO_MERGE).astype(np.int32)
