"""Word tokenization and n-gram hashing for batches of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import binary_array, flatten_bytes

# Base of the polynomial hash that combines word hashes. Any odd number works.
NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``translate`` lookup table with 1 for bytes that match ``pattern``, else 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
NOT_SPACE_OR_PUNCTUATION = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def translate(data: np.ndarray, table: bytes, dtype=bool) -> np.ndarray:
    """Map each byte through a 256-byte lookup table."""
    return np.frombuffer(data.tobytes().translate(table), dtype).reshape(data.shape)


class TokenizedTexts(NamedTuple):
    """A batch of texts as indices into ``vocabulary``, with ``offsets`` marking text boundaries."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, stable across batches and processes."""
        vocab_hashes = map(
            xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]


class Characters(NamedTuple):
    """A batch of texts as code points, with ``offsets`` marking text boundaries.

    ``data`` holds the UTF-8 bytes, and ``places`` each character's byte offset plus the end offset.
    """

    points: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Decode an array of non-null strings."""
        data, offsets = flatten_bytes(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        return cls(
            code_points, np.searchsorted(byte_offsets, offsets), data, byte_offsets
        )

    def words(self, starts: np.ndarray, ends: np.ndarray) -> TokenizedTexts:
        """Extract the words at the given ascending character ranges."""
        byte_offsets = self.places
        return extract_words(
            self.data,
            byte_offsets[self.offsets],
            byte_offsets[starts],
            byte_offsets[ends],
        )


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def extract_words(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> TokenizedTexts:
    """Extract the words at ascending byte ranges of ``data``. ``offsets`` marks text boundaries."""
    words_and_gaps = binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = words_and_gaps.take(np.arange(0, 2 * len(starts), 2)).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(), np.searchsorted(starts, offsets), encoded.dictionary
    )


def split_words(
    texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split each text into runs of ``word_bytes``, lowercasing ASCII letters if ``lower`` is set."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts) if lower else texts)
    return extract_words(data, offsets, *runs(translate(data, word_bytes), offsets))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, ignoring text boundaries."""
    ngram_hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= NGRAM_HASH_BASE
        ngram_hashes[:-offset] += word_hashes[offset:]
    return ngram_hashes
