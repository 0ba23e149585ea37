"""K-means that fits multiple models in shared passes over the data.

Choosing k or comparing initializations takes dozens of fits. MLlib would scan the points separately
for each fit, and it supports neither custom initial centroids nor k = 1. Here one Spark aggregation
updates the centroids of all unconverged models, so a whole sweep takes as many scans as its slowest
fit. Every pass reads all points, and only centroids are collected to the driver.

Uses Lloyd's algorithm (1982). ``SPREAD`` initialization is k-means++ (Arthur and Vassilvitskii,
2007).
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import columns
from tallyhouse.operators.distance import cluster_tallies
from tallyhouse.operators.vectors import nearest
from tallyhouse.sources.tables import ensure_min_parallelism

logger = logging.getLogger(__name__)

RANDOM, SPREAD = "random", "spread"

# A fit has converged once updating its centroids would reduce its cost by at most this fraction.
DEFAULT_TOLERANCE = 1e-3
DEFAULT_MAX_ITERATIONS = 300

# Candidates kept per requested sample. For distinct rows, the chance of too few is about 1e-12.
_OVERSAMPLING_MARGIN = 30


class KMeansConfig(NamedTuple):
    """Model settings: ``k`` clusters initialized by ``start``, keeping the best of ``runs``."""

    k: int
    start: str = SPREAD
    runs: int = 1


@dataclass(frozen=True)
class Clustering:
    """Fitted centroids, with each cluster's point count and sum of squared distances.

    ``settled`` is False if the fit reached the iteration limit before converging.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    settled: bool = True

    @property
    def cost(self) -> float:
        """The sum of squared distances from all points to their centroids."""
        return float(self.costs.sum())


@contextmanager
def held_for_passes(points: DataFrame) -> Iterator[DataFrame]:
    """Cache the points within the context. Spark recomputes partitions lost with an executor."""
    cached = ensure_min_parallelism(points).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def fit(
    points: DataFrame, configs: Sequence[KMeansConfig], seed: int
) -> dict[KMeansConfig, Clustering]:
    """Fit all configs together and return the lowest-cost run of each, or ``{}`` for empty input.

    Initialization depends on the seed and row contents, not on row order or partitioning. Include
    an id column in ``points`` so that identical vectors remain distinct rows.
    """
    unknown = {config.start for config in configs} - {RANDOM, SPREAD}
    if unknown:
        raise ValueError(f"a start is either {RANDOM} or {SPREAD}, not {unknown.pop()}")
    samples = _sample_points(
        points, sum(config.k * config.runs for config in configs), seed
    )
    if len(samples) == 0:
        return {}

    # Any prefix of a k-means++ sequence is a valid initialization, so all values of k share them.
    kmeans_pp_configs = [config for config in configs if config.start == SPREAD]
    kmeans_pp_runs = max((config.runs for config in kmeans_pp_configs), default=0)
    sequences = [samples[[run % len(samples)]] for run in range(kmeans_pp_runs)]
    for _ in range(1, max((config.k for config in kmeans_pp_configs), default=0)):
        sequences = _add_kmeans_pp_centroid(points, sequences, seed)

    rng = np.random.default_rng(seed)
    unique_samples = np.unique(samples, axis=0)
    runs = [(config, run) for config in configs for run in range(config.runs)]
    initial_centroids = [
        (
            sequences[run][: config.k]
            if config.start == SPREAD
            else rng.choice(
                unique_samples, config.k, replace=config.k > len(unique_samples)
            )
        )
        for config, run in runs
    ]
    best: dict[KMeansConfig, Clustering] = {}
    for (config, _), result in zip(
        runs, refine_centroids(points, initial_centroids, reseed_with=seed)
    ):
        if config not in best or result.cost < best[config].cost:
            best[config] = result
    return best


def refine_centroids(
    points: DataFrame,
    initial_centroids: Sequence[np.ndarray],
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
    reseed_with: int | None = None,
) -> list[Clustering]:
    """Run Lloyd's algorithm on each set of centroids until convergence or ``max_iterations``.

    An empty cluster keeps its centroid, unless ``reseed_with`` provides a seed for reinitializing
    it at a distant point. Sizes and costs always correspond to the returned centroids.
    """
    results: dict[int, Clustering] = {}
    active = dict(enumerate(initial_centroids))
    for iteration in range(max_iterations + 1):
        if not active:
            break
        cluster_stats = _compute_cluster_stats(points, list(active.values()))
        current, active, to_reseed = active, {}, {}
        for (model_idx, centroids), stats in zip(current.items(), cluster_stats):
            sizes = stats[:, 0]
            costs = stats[:, 1]
            sums = stats[:, 2:]
            results[model_idx] = Clustering(centroids, sizes.astype(np.int64), costs)
            non_empty = sizes > 0
            means = np.divide(
                sums, sizes[:, None], out=centroids.copy(), where=non_empty[:, None]
            )
            cost_reduction = sizes @ np.square(means - centroids).sum(axis=1)
            if _has_zero_cost(results[model_idx]):
                continue
            if reseed_with is not None and not non_empty.all():
                to_reseed[model_idx] = np.delete(means, np.argmin(non_empty), axis=0)
            elif iteration == 0 or cost_reduction > tolerance * costs.sum():
                active[model_idx] = means
        if to_reseed:
            active.update(
                zip(
                    to_reseed,
                    _add_kmeans_pp_centroid(
                        points, list(to_reseed.values()), reseed_with
                    ),
                )
            )
    if active:
        logger.warning(
            "%d fits had not settled after %d iterations", len(active), max_iterations
        )
    return [
        replace(results[i], settled=i not in active)
        for i in range(len(initial_centroids))
    ]


def _has_zero_cost(clustering: Clustering) -> bool:
    """Return whether every point equals its centroid, within floating-point error."""
    magnitude = clustering.sizes @ np.square(clustering.centroids).sum(axis=1)
    return clustering.cost <= 1e-28 * magnitude


def _compute_cluster_stats(
    points: DataFrame, models: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute each model's point count, cost and coordinate sums per centroid in one pass."""
    partials = points.select("features").mapInArrow(
        partial(cluster_tallies, models=models), "slot bigint, amount double"
    )
    totals = [
        total for _, total in sorted(partials.groupBy("slot").sum("amount").collect())
    ]
    end_offsets = np.cumsum([len(centroids) for centroids in models])
    return np.split(np.reshape(totals, (end_offsets[-1], -1)), end_offsets[:-1])


def _deterministic_uniform(points: DataFrame, *seeds: int) -> Column:
    """Hash the seeds and the row into a deterministic, uniformly distributed value in (0, 1)."""
    bits = F.shiftrightunsigned(
        F.xxhash64(*map(F.lit, seeds), *columns(points.columns)), 12
    )
    return (bits + 0.5) / 2**52


def _sample_points(points: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Return the feature vectors of ``sample_size`` uniformly sampled rows."""
    sample_key = _deterministic_uniform(points, seed)
    # Filter out high sample keys first so that each task does not emit its own full top-k.
    prefiltered = points.filter(
        sample_key * points.count() < _OVERSAMPLING_MARGIN * sample_size
    )
    # Duplicate rows share a sample key, so with few distinct rows the filter may remove them all.
    candidates = points if prefiltered.isEmpty() else prefiltered
    samples = (
        candidates.orderBy(sample_key).limit(sample_size).select("features").collect()
    )
    return np.array([row.features for row in samples])


def _add_kmeans_pp_centroid(
    points: DataFrame, models: Sequence[np.ndarray], seed: int
) -> list[np.ndarray]:
    """Add one k-means++ centroid to each model in a single pass.

    Points are weighted by squared distance to the nearest centroid, and sampled by taking the
    smallest exponential variate with that weight as its rate. If all points already coincide with
    centroids, the last centroid is repeated.
    """
    sample_aggs = []
    for model_idx, centroids in enumerate(models):
        exp_variate = -F.log(
            _deterministic_uniform(points, seed, model_idx, len(centroids))
        )
        sample_key = F.try_divide(exp_variate, nearest(centroids)["squared_distance"])
        sample_aggs.append(F.min_by("features", sample_key))
    return [
        np.vstack([centroids, centroids[-1] if sample is None else sample])
        for centroids, sample in zip(models, points.agg(*sample_aggs).first())
    ]
