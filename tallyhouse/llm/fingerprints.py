"""Lempel-Ziv phrase fingerprints, which measure how well one text would compress another.

Texts are parsed with LZ78: each phrase is the shortest substring not yet in the dictionary. The
phrase set is reduced to a one-permutation MinHash signature: each phrase hashes to one of
``SIGNATURE_SLOTS`` slots, and each slot stores 16 bits derived from its minimum hash, or 0 if it is
empty. The fraction of matching slots estimates the Jaccard similarity of two dictionaries.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.functions.names import column
from tallyhouse.llm.arrays import list_array
from tallyhouse.llm.workers import make_batch_udf, whole_text

SIGNATURE_SLOTS = 128

_NO_HASH = np.iinfo(np.uint64).max
_EMPTY_SLOT = bytes(2)


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text. An incomplete final phrase is already an entry."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint of ``2 * SIGNATURE_SLOTS`` bytes. Null is treated as empty."""
    return _compute_fingerprints(text)[0]


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute the similarity of two fingerprints, from 0 to 1. Two empty texts score 1."""
    slot_matches = F.zip_with(
        _split_signature(left),
        _split_signature(right),
        lambda x, y: F.when(x != y, 0).when(x != F.lit(_EMPTY_SLOT), 1),
    )
    # Pack both counts into one integer: occupied slots in the high bits, matches in the low bits.
    radix = 2 * SIGNATURE_SLOTS
    return F.aggregate(
        slot_matches,
        F.lit(0),
        lambda acc, x: acc + F.coalesce(radix + x, F.lit(0)),
        lambda acc: F.coalesce(
            F.try_divide(acc % radix, F.floor(acc / radix)), F.lit(1.0)
        ),
    )


def compare_versions(docs: DataFrame, versions: Mapping[str, str]) -> DataFrame:
    """Compare each row's ``text`` with other texts in the same row, without a shuffle.

    ``versions`` maps each version name to its text column. Keeps every row and adds
    ``fingerprint`` and, for each name, ``<name>_fingerprint`` and ``near_<name>``, overwriting any
    existing columns with those names. Null is treated as empty.
    """
    signatures = _compute_fingerprints("text", *map(column, versions.values()))
    output_cols = ["fingerprint", *(f"{name}_fingerprint" for name in versions)]
    fingerprinted = docs.withColumns(
        {name: signatures[i] for i, name in enumerate(output_cols)}
    )
    return fingerprinted.withColumns(
        {
            f"near_{name}": fingerprint_similarity(
                F.col("fingerprint"), column(f"{name}_fingerprint")
            )
            for name in versions
        }
    )


def _split_signature(signature: Column) -> Column:
    positions = F.sequence(F.lit(1), F.lit(2 * SIGNATURE_SLOTS), F.lit(2))
    return F.transform(positions, lambda pos: F.substring(signature, pos, 2))


def _compute_fingerprints(*texts: Column | str) -> Column:
    return make_batch_udf(_compute_batch_signatures, "array<binary>")(
        *map(whole_text, texts)
    )


def _compute_batch_signatures(*texts: pa.Array) -> pa.Array:
    """Compute a batch's signatures, parsing each distinct text once across all columns."""
    encoded = pa.concat_arrays(texts).dictionary_encode()
    signatures = pa.array(
        map(_compute_signature, encoded.dictionary.to_pylist()), pa.binary()
    )
    row_major_indices = encoded.indices.to_numpy().reshape(len(texts), -1).T.ravel()
    return list_array(
        signatures.take(row_major_indices),
        np.arange(0, len(row_major_indices) + 1, len(texts)),
    )


def _compute_signature(text: str) -> bytes:
    dictionary = extract_lz78_phrases(text)
    hashes = np.fromiter(map(xxh3_64_intdigest, dictionary), np.uint64, len(dictionary))
    min_hashes = np.full(SIGNATURE_SLOTS, _NO_HASH, np.uint64)
    np.minimum.at(min_hashes, (hashes % SIGNATURE_SLOTS).astype(np.intp), hashes)
    return (
        np.where(min_hashes == _NO_HASH, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .tobytes()
    )
