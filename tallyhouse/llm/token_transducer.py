"""A BPE vocabulary compiled into a deterministic transducer from bytes to token counts.

A token sequence is the BPE encoding of its text if and only if no merge applies across the boundary
of two adjacent tokens. A state therefore only needs the last token of the encoding so far and the
few longer, partially matched tokens that may still replace it. Each transition emits a token count
delta: usually 0 or 1, or negative when a long token replaces several short ones.

The state space is finite but large, so states are compiled lazily and kept in a bounded cache.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import flatten_bytes, iter_lockstep
from tallyhouse.llm.vocabulary import Vocabulary

# The cache is cleared above this many transitions, which costs time but does not affect results.
_MAX_TRANSITIONS = 1 << 19
_TABLE_SLOTS = 2_097_143
_COUNT_BITS = 16
_COUNT_ZERO = 1 << (_COUNT_BITS - 1)


class State(NamedTuple):
    """The ``last`` token so far and the partial matches (``under_way``), indexed lexicographically.

    Partial matches are grouped by their matched prefix of ``depth`` bytes, as tuples of
    ``(first, depth, bitmap, delta)``. Bit 0 of ``bitmap`` corresponds to token ``first``, and
    ``delta`` is the change in the token count if a token in the group is fully matched.
    """

    last: int | None
    under_way: tuple[tuple[int, int, int, int], ...]


START = State(None, ())


class CountingTransducer:
    """Counts tokens in pre-tokenized pieces. Every piece begins in ``START``, which has state id 0."""

    def __init__(self, vocabulary: Vocabulary):
        sorted_ids = sorted(
            {*vocabulary.byte_ids[0].tolist(), *vocabulary.merges[:, 2].tolist()},
            key=vocabulary.spellings.__getitem__,
        )
        id_to_index = np.zeros(len(vocabulary.spellings), int)
        id_to_index[sorted_ids] = np.arange(len(sorted_ids))
        self._spellings = [vocabulary.spellings[token] for token in sorted_ids]
        self._initials = [
            *id_to_index[vocabulary.byte_ids[0]].tolist(),
            len(sorted_ids),
        ]
        self._made_by = {}
        self._merges_by_left = defaultdict(list)
        self._merges_by_border = defaultdict(list)
        for rank, (left, right, token) in enumerate(
            id_to_index[vocabulary.merges].tolist()
        ):
            self._made_by[token] = rank, right
            self._merges_by_left[left].append((rank, token))
            self._merges_by_border[left << 8 | self._spellings[right][0]].append(
                (rank, right)
            )
        self._exposed = {}
        self._clear()

    def run(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's token count and final state id. Ids are valid until the next call."""
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._clear()
        if self._table is None:
            self._table = np.full((2, _TABLE_SLOTS), -1)
        data, offsets = flatten_bytes(pieces)
        counts, state_ids = np.zeros((2, len(pieces)), np.int64)
        for active, positions in iter_lockstep(offsets):
            transitions = self._moves(state_ids[active] << 8 | data[positions])
            state_ids[active] = transitions >> _COUNT_BITS
            counts[active] += transitions % (1 << _COUNT_BITS) - _COUNT_ZERO
        return counts, state_ids

    def state(self, state_id: int) -> State:
        """Look up a state by id. Unlike its id, the state is portable across processes."""
        return self._states[state_id]

    def resume(self, state: State, data: bytes) -> tuple[int, State]:
        """Consume more bytes of a piece from ``state`` and return the emitted count and final state."""
        count, state_id = 0, self._number(state)
        for byte in data:
            state_id, biased_count = divmod(
                self._move(state_id << 8 | byte), 1 << _COUNT_BITS
            )
            count += biased_count - _COUNT_ZERO
            if len(self._transitions) > _MAX_TRANSITIONS:
                state = self._states[state_id]
                self._clear()
                state_id = self._number(state)
        return count, self._states[state_id]

    def _clear(self) -> None:
        self._states, self._numbers, self._transitions, self._table = (
            [START],
            {START: 0},
            {},
            None,
        )

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Vectorized ``_move``, backed by a direct-mapped cache that keeps the latest key per slot."""
        cached_keys, cached_transitions = self._table
        slots = keys % _TABLE_SLOTS
        transitions = cached_transitions[slots]
        misses = np.flatnonzero(cached_keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_transitions = np.array([self._move(key) for key in new_keys.tolist()])
            transitions[misses] = new_transitions[inverse]
            new_slots, first_idx = np.unique(new_keys % _TABLE_SLOTS, return_index=True)
            self._table[:, new_slots] = new_keys[first_idx], new_transitions[first_idx]
        return transitions

    def _move(self, key: int) -> int:
        """Map a packed (state id, byte) key to its packed (next state id, count) transition."""
        if key not in self._transitions:
            emitted, state = self._compile(self._states[key >> 8], key & 0xFF)
            self._transitions[key] = (
                self._number(state) << _COUNT_BITS | emitted + _COUNT_ZERO
            )
        return self._transitions[key]

    def _compile(self, state: State, byte: int) -> tuple[int, State]:
        token_bytes = self._spellings
        groups = [(self._initials[byte], 1, self._followers(state.last, byte), 1)]
        for first, depth, bitmap, delta in state.under_way:
            prefix, limit = (
                token_bytes[first][:depth] + bytes([byte]),
                first + bitmap.bit_length(),
            )
            start = bisect_left(token_bytes, prefix, first, limit)
            end = bisect_right(
                token_bytes, prefix, start, limit, key=lambda s: s[: len(prefix)]
            )
            if bitmap := bitmap >> start - first & (1 << end - start) - 1:
                groups.append((start, depth + 1, bitmap, delta))
        ((last_token, emitted),) = [
            (first, delta)
            for first, depth, bitmap, delta in groups
            if bitmap & 1 and len(token_bytes[first]) == depth
        ]
        partial_matches = [
            (first, depth, remaining, delta - emitted)
            for first, depth, bitmap, delta in groups
            if (
                remaining := bitmap & ~1 if len(token_bytes[first]) == depth else bitmap
            )
        ]
        return emitted, State(last_token, tuple(partial_matches))

    def _followers(self, token: int | None, byte: int) -> int:
        """Return a bitmap of the tokens that start with ``byte`` and may follow ``token``.

        As merges build a token, its rightmost subtoken grows from a single byte to longer suffixes.
        Each subtoken can merge across the boundary only until the merge that consumes it.
        """
        first = self._initials[byte]
        end = self._initials[byte + 1]
        allowed = (1 << end - first) - 1
        rank_limit = len(self._made_by)
        while token is not None:
            for rank, right in self._merges_by_border.get(token << 8 | byte, ()):
                if rank >= rank_limit:
                    break
                allowed &= ~(self._exposing(right, rank) << right - first)
            rank_limit, token = self._made_by.get(token, (0, None))
        return allowed

    def _exposing(self, part: int, rank: int) -> int:
        """Return a bitmap of tokens whose leftmost subtoken at ``rank`` is ``part``. Bit 0 is ``part``."""
        if (part, rank) not in self._exposed:
            self._exposed[part, rank] = 1 + sum(
                self._exposing(merged_token, 0) << merged_token - part
                for merge_rank, merged_token in self._merges_by_left.get(part, ())
                if merge_rank >= rank
            )
        return self._exposed[part, rank]
