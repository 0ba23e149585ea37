"""Byte-level BPE vocabularies in the ``tokenizers`` JSON format, and their pre-tokenization.

Before applying merges, a tokenizer splits text into *pieces* (pre-tokens) with a regex. For the two
supported patterns, a piece boundary depends only on a few surrounding characters. This allows
splitting a whole batch at once, or any chunk of a long text independently.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import Split

from tallyhouse.llm.arrays import concat_ranges
from tallyhouse.llm.words import Characters

_UNSEEN, LETTER, DIGIT, SPACE, OTHER = range(5)

# Contraction suffixes that both patterns split off, and the pattern that drops whitespace.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT_KEEPING_SPACES = {**_BYTE_LEVEL, "use_regex": True}
_SPLIT_INTO_WORDS = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL, "use_regex": False},
    ],
}

_character_class_cache = np.full(0x110000, _UNSEEN, np.uint8)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary, with token strings (``names``) and their bytes (``spellings``) by id.

    ``merges`` has one row of left, right and merged id per merge, in rank order. ``byte_ids`` has
    the id of each byte inside a piece (row 0) and at its end (row 1).
    """

    names: list[str]
    spellings: list[bytes]
    merges: np.ndarray
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    keeps_spaces: bool
    normalizer: Normalizer | None

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file, rejecting unsupported settings that would change tokenization."""
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        if not _is_supported(config):
            raise ValueError(f"{path} is not a supported byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        names = sorted(ids | special_ids, key=(ids | special_ids).get)
        alphabet = _build_byte_alphabet()
        byte_decoder = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        return cls(
            names=names,
            spellings=[
                (
                    name.encode()
                    if name in special_ids
                    else name.removesuffix(suffix)
                    .translate(byte_decoder)
                    .encode("latin-1")
                )
                for name in names
            ],
            merges=merges,
            byte_ids=np.array(
                [[ids[char + end] for char in alphabet] for end in ("", suffix)]
            ),
            special_ids=special_ids,
            keeps_spaces=config["pre_tokenizer"] == _SPLIT_KEEPING_SPACES,
            normalizer=config["normalizer"] and Tokenizer.from_str(content).normalizer,
        )

    def find_special(self, chars: Characters) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all special token occurrences."""
        boundary_mask = _positions_to_mask(len(chars.points), chars.offsets)
        spans = [np.zeros((2, 0), np.int64)]
        for token in self.special_ids:
            starts = _filter_literal_matches(
                np.flatnonzero(chars.points == ord(token[0])),
                token,
                chars,
                boundary_mask,
            )
            spans.append(np.stack([starts, starts + len(token)]))
        return tuple(np.hstack(spans))

    def piece_cuts(self, chars: Characters, special: bool = True) -> np.ndarray:
        """Return each piece's start offset, plus the end offset. A special token is one piece."""
        char_classes = classify_code_points(chars.points)
        special_starts, special_ends = (
            self.find_special(chars) if special else np.zeros((2, 0), int)
        )
        boundary_mask = _positions_to_mask(
            len(char_classes), chars.offsets, special_starts, special_ends
        )
        split_mask = boundary_mask.copy()
        split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
        if self.keeps_spaces:
            # Split off the last whitespace character before a word. A plain space joins the word.
            is_last_space = (
                (char_classes[:-1] == SPACE)
                & (char_classes[1:] != SPACE)
                & ~boundary_mask[1:-1]
            )
            split_mask[:-2] |= is_last_space
            split_mask[1:-1] &= ~(is_last_space & (chars.points[:-1] == ord(" ")))
        else:
            split_mask[:-1] |= char_classes == DIGIT
        apostrophes = np.flatnonzero((chars.points == ord("'")) & split_mask[:-1])
        for contraction in _CONTRACTIONS:
            starts = _filter_literal_matches(
                apostrophes, contraction, chars, boundary_mask
            )
            split_mask[starts + 1], split_mask[starts + len(contraction)] = False, True
        split_mask[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return np.flatnonzero(split_mask)


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class, using the Unicode tables of ``tokenizers``."""
    char_classes = _character_class_cache[code_points]
    if char_classes.all():
        return char_classes
    uncached = np.unique(code_points[char_classes == _UNSEEN])
    uncached_text = "".join(map(chr, uncached.tolist()))
    new_classes = np.full(len(uncached), OTHER)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (DIGIT, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        for _, (start, end) in Split(Regex(pattern), "removed", True).pre_tokenize_str(
            uncached_text
        ):
            new_classes[start:end] = char_class
    _character_class_cache[uncached] = new_classes
    return _character_class_cache[code_points]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    decoder = config["decoder"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_lossless = not config["normalizer"] and decoder.get("type") == "ByteLevel"
    return (
        model["type"] == "BPE"
        and not any(map(model.get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        and (
            (pre_tokenizer == _SPLIT_KEEPING_SPACES and is_lossless)
            or (pre_tokenizer == _SPLIT_INTO_WORDS and not decoder)
        )
    )


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    visible_mask = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return "".join(
        chr(byte) if is_visible else next(fallback_chars)
        for byte, is_visible in enumerate(visible_mask)
    )


def _positions_to_mask(length: int, *positions: np.ndarray) -> np.ndarray:
    mask = np.zeros(length + 1, bool)
    mask[np.concatenate(positions)] = True
    return mask


def _filter_literal_matches(
    starts: np.ndarray, literal: str, chars: Characters, boundary_mask: np.ndarray
) -> np.ndarray:
    """Keep the start offsets where the rest of ``literal`` matches without crossing a boundary."""
    for offset, char in enumerate(literal[1:], 1):
        starts = starts[~boundary_mask[starts + offset]]
        starts = starts[chars.points[starts + offset] == ord(char)]
    return starts
