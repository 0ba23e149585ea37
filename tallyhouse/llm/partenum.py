"""PartEnum signatures for set similarity joins (Arasu, Ganti and Kaushik, 2006).

Similar sets are guaranteed to share a signature. Sets are bucketed into size bands so that two
similar sets fall in the same or adjacent bands. They are compared in the larger set's band, where
the similarity threshold bounds their Hamming distance ``k``. Each band partitions the domain into
more than ``k / 2`` groups of three cells. At least one group then contains at most one difference,
so the sets agree on two of its cells. The signatures enumerate these subsets: each is a hash of a
set's elements in two cells of one group.

Standard PartEnum would pair all sets with two cells that are empty or contain only boilerplate. To
avoid this, extra groups are added and prefix filtering is applied: each set keeps just enough
signatures, rarest first, that ``k`` differences cannot invalidate them all. The ordering is global,
so two similar sets both keep their first shared signature.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    flatten_lists,
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    concat_ranges,
)
from tallyhouse.llm.shingles import FREQUENCY_CAP, FREQUENCY_BITS

_CELLS_PER_GROUP = 3
# Groups per allowed difference (0.5 is the minimum), plus a few extra for small sets.
_GROUPS_PER_DIFFERENCE = 0.75
_EXTRA_GROUPS = 4


def compute_band_limits(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return each band's upper size limit, covering all possible matches of a ``max_size`` set."""
    limits = [0]
    while limits[-1] * threshold < max_size:
        limits.append((limits[-1] + 1) // threshold)
    return np.array(limits)


def sign_cores(cores: pa.RecordBatch, threshold: Fraction) -> dict:
    """Expand rows of ``doc_id``, ``size`` and ``core`` into one row per ``signature``."""
    numer = threshold.numerator
    denom = threshold.denominator
    sizes = cores["size"].to_numpy()
    shingles, offsets = flatten_lists(cores["core"])
    lengths = np.diff(offsets)
    limits = compute_band_limits(int(sizes.max()), threshold)
    max_match_size = sizes * denom // numer
    own_band = limits[limits.searchsorted(sizes)]
    upper_band = limits[limits.searchsorted(max_match_size)]

    # One entry per (set, band). Elements outside the core count as differences from any other set.
    rows = np.append(np.arange(len(sizes)), np.flatnonzero(upper_band != own_band))
    bands = np.append(own_band, upper_band[upper_band != own_band])
    combined_sizes = sizes[rows] + np.minimum(bands, max_match_size[rows])
    max_diffs = (
        combined_sizes * (denom - numer) // (denom + numer) - (sizes - lengths)[rows]
    )
    band_max_diffs = 2 * bands * (denom - numer) // (denom + numer)
    group_offsets = lengths_to_offsets(
        (band_max_diffs * _GROUPS_PER_DIFFERENCE).astype(int) + _EXTRA_GROUPS
    )

    elements = shingles[concat_ranges(offsets[rows], lengths[rows])].view(np.uint64)
    signatures, ranks = _enumerate_signatures(
        elements,
        offsets_to_sequence_ids(lengths_to_offsets(lengths[rows])),
        group_offsets,
        bands,
    )
    prefix_indices = _select_prefix_signatures(ranks, group_offsets, max_diffs)
    source_rows = rows[
        offsets_to_sequence_ids(group_offsets)[prefix_indices // _CELLS_PER_GROUP]
    ]
    return {
        "signature": signatures.ravel()[prefix_indices].view(np.int64),
        "doc_id": cores["doc_id"].take(source_rows),
        "size": sizes[source_rows],
    }


def _enumerate_signatures(
    elements: np.ndarray,
    entry_ids: np.ndarray,
    group_offsets: np.ndarray,
    bands: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a signature and rank for each pair of cells in a group. Lower ranks are rarer.

    A signature is no more frequent than its rarest element. Ties favor those with more elements.
    """
    cell_counts = _CELLS_PER_GROUP * np.diff(group_offsets)
    cell_ids = (elements >> FREQUENCY_BITS).view(np.int64) % cell_counts[
        entry_ids
    ] + _CELLS_PER_GROUP * group_offsets[entry_ids]
    cell_hashes = np.zeros(_CELLS_PER_GROUP * group_offsets[-1], np.uint64)
    np.add.at(cell_hashes, cell_ids, elements)
    min_freqs = np.full(len(cell_hashes), FREQUENCY_CAP + 1, np.int16)
    np.minimum.at(min_freqs, cell_ids, (elements & FREQUENCY_CAP).astype(np.int16))
    cell_sizes = np.minimum(
        np.bincount(cell_ids, minlength=len(cell_hashes)), 7
    ).astype(np.int16)

    def combine_cell_pairs(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        by_group = values.reshape(-1, _CELLS_PER_GROUP)
        return combine(np.roll(by_group, 1, axis=1), np.roll(by_group, 2, axis=1))

    salts = mix64(concat_ranges(mix64(bands).view(np.int64), cell_counts)).reshape(
        -1, _CELLS_PER_GROUP
    )
    ranks = 16 * combine_cell_pairs(np.minimum, min_freqs) - combine_cell_pairs(
        np.add, cell_sizes
    )
    return combine_cell_pairs(np.add, cell_hashes) + salts, ranks


def _select_prefix_signatures(
    ranks: np.ndarray, group_offsets: np.ndarray, max_diffs: np.ndarray
) -> np.ndarray:
    """Return the flat indices of the signatures that pass the prefix filter.

    A signature is kept if ``max_diffs`` differences could invalidate all those ranked before it.
    One difference invalidates two signatures in its group; the third needs a second difference.
    """
    costs = np.ones(ranks.shape, np.int8)
    np.put_along_axis(costs, ranks.argsort(axis=1, kind="stable")[:, 1:2], 0, axis=1)
    entry_ids = offsets_to_sequence_ids(_CELLS_PER_GROUP * group_offsets)
    order = np.argsort(entry_ids << 16 | ranks.ravel(), kind="stable")
    cum_costs = lengths_to_offsets(costs.ravel()[order])
    return order[
        cum_costs[:-1] - cum_costs[_CELLS_PER_GROUP * group_offsets][entry_ids]
        <= max_diffs[entry_ids]
    ]
