"""Nearest-centroid computations that run on executors, over Arrow batches of vectors."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_centroids(
    vectors: pa.Array, centroids: np.ndarray, cluster_ids: np.ndarray
) -> pa.StructArray:
    """Return the id of each vector's nearest centroid and the squared distance to it."""
    assignments, distances = _nearest(
        _to_feature_major(vectors, centroids.shape[1]), centroids
    )
    fields = [pa.array(cluster_ids[assignments], pa.int32()), pa.array(distances)]
    return pa.StructArray.from_arrays(fields, ["cluster_id", "squared_distance"])


def cluster_tallies(
    batches: Iterator[pa.RecordBatch], models: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's cluster statistics for several sets of centroids in one pass.

    Each centroid has a row of point count, cost and coordinate sums. The rows of all sets are
    flattened and emitted as ``(slot, amount)`` pairs for Spark to sum across partitions.
    """
    n_features = models[0].shape[1]
    stats_by_model = [
        np.zeros((len(centroids), 2 + n_features)) for centroids in models
    ]
    for batch in batches:
        coordinates = _to_feature_major(batch.column(0), n_features)
        for centroids, stats in zip(models, stats_by_model):
            assignments, distances = _nearest(coordinates, centroids)
            for stat_index, weights in enumerate([None, distances, *coordinates]):
                stats[:, stat_index] += np.bincount(
                    assignments, weights, len(centroids)
                )
    flat_stats = np.concatenate(stats_by_model).ravel()
    yield pa.record_batch({"slot": np.arange(len(flat_stats)), "amount": flat_stats})


def _to_feature_major(vectors: pa.Array, n_features: int) -> np.ndarray:
    """Convert vectors to a matrix with one contiguous row per feature."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), n_features).T)


def _nearest(
    coordinates: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and squared distance. Ties go to the lowest index.

    Differences are squared directly so that identical points have a distance of exactly 0.
    """
    assignments = np.zeros(coordinates.shape[1], np.intp)
    min_distances = np.full(coordinates.shape[1], np.inf)
    for index, centroid in enumerate(centroids):
        deltas = coordinates - centroid[:, None]
        distances = np.einsum("ij,ij->j", deltas, deltas)
        np.putmask(assignments, distances < min_distances, index)
        np.minimum(min_distances, distances, out=min_distances)
    return assignments, min_distances
