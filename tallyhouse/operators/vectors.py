"""Feature scaling and nearest-centroid assignment.

A points DataFrame has a ``features`` column containing equal-length arrays of finite doubles.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import columns
from tallyhouse.operators.distance import find_nearest_centroids
from tallyhouse.sources.folders import checkpoint

# Maximum number of coordinates (8 MB) to broadcast to every task or pack into one row.
MAX_BROADCAST_VALUES = 1_000_000


@dataclass(frozen=True)
class Scaling:
    """Per-feature centering and scaling parameters."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame) -> "Scaling":
        """Fit a scaling to zero mean and unit population variance. Constant features scale to 0."""
        is_constant = F.min("value") == F.max("value")
        moments = (
            points.select(F.posexplode("features").alias("feature_no", "value"))
            .groupBy("feature_no")
            .agg(
                F.when(is_constant, F.min("value"))
                .otherwise(F.avg("value"))
                .alias("mean"),
                F.when(is_constant, 1.0)
                .otherwise(F.stddev_pop("value"))
                .alias("deviation"),
            )
        )
        stats = sorted(moments.collect())
        return cls(
            np.array([row.mean for row in stats]),
            np.array([row.deviation for row in stats]),
        )

    def apply(self, points: DataFrame) -> DataFrame:
        """Replace the ``features`` column with its scaled values."""
        means, deviations = (
            _array_literal(values) for values in (self.means, self.deviations)
        )
        scaled = F.transform(
            "features", lambda value, i: (value - means[i]) / deviations[i]
        )
        return points.withColumn("features", scaled)

    def revert(self, scaled: np.ndarray) -> np.ndarray:
        """Convert scaled vectors, such as centroids, back to the original units."""
        return scaled * self.deviations + self.means


def nearest(centroids: np.ndarray, ids: Sequence[int] | None = None) -> Column:
    """Return a struct of ``cluster_id`` and ``squared_distance`` for each point's nearest centroid.

    IDs default to the centroid indices. Ties go to the earlier centroid.
    """
    cluster_ids = np.arange(len(centroids)) if ids is None else np.array(ids)

    @F.arrow_udf("cluster_id int, squared_distance double")
    def nearest_centroid(vectors: pa.Array) -> pa.Array:
        return find_nearest_centroids(vectors, centroids, cluster_ids)

    return nearest_centroid("features")


def assign_clusters(
    points: DataFrame, centroids: np.ndarray, ids: Sequence[int] | None = None
) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance``; see :func:`nearest`."""
    return points.withColumn("_nearest", nearest(centroids, ids)).select(
        *columns(points.columns), "_nearest.*"
    )


def assign_clusters_from_table(
    points: DataFrame,
    centroids: DataFrame,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Like :func:`assign_clusters`, with centroids in a ``(cluster_id, features)`` DataFrame.

    Each point produces one row and is never shuffled. Ties go to the lowest ID. Centroids are sent
    to the tasks in blocks of about ``max_broadcast_values`` coordinates, with one pass over the
    points per block. The result is empty if there are no centroids.
    """
    num_values = centroids.agg(F.sum(F.size("features"))).first()[0] or 0
    num_blocks = math.ceil(num_values / max_broadcast_values)
    unassigned = F.lit(None).cast("struct<squared_distance: double, cluster_id: int>")
    assigned = points.withColumn("_best", unassigned)
    for block_id in range(num_blocks):
        block_centroids = centroids.filter(
            F.pmod(F.hash("cluster_id"), num_blocks) == block_id
        )
        if rows := sorted(block_centroids.select("cluster_id", "features").collect()):
            ids, vectors = zip(*rows)
            block_nearest = nearest(np.array(vectors), ids)
            candidate = F.struct(
                *[block_nearest[n].alias(n) for n in ("squared_distance", "cluster_id")]
            )
            previous = checkpoint(assigned) if block_id else assigned
            assigned = previous.withColumn("_best", F.least("_best", candidate))
    assignment_cols = ["_best.cluster_id", "_best.squared_distance"]
    return assigned.filter(F.lit(num_blocks > 0)).select(
        *columns(points.columns), *assignment_cols
    )


def compute_cluster_costs(assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute ``point_count`` and ``cost`` per cluster, plus ``score``, the negated total cost."""
    distance = F.col("squared_distance")
    costs = (
        assigned.unionByName(centroids.select("cluster_id"), allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            F.count(distance).alias("point_count"),
            F.zeroifnull(F.sum(distance)).alias("cost"),
        )
    )
    costs = checkpoint(costs)
    return costs.withColumn("score", 0.0 - costs.agg(F.sum("cost")).scalar())


def _assign_clusters_by_blocks(
    points: DataFrame, centroids: DataFrame, num_blocks: int
) -> DataFrame:
    blocks = centroids.groupBy(
        F.pmod(F.hash("cluster_id"), num_blocks).alias("_block")
    ).agg(F.collect_list(F.struct("cluster_id", "features")).alias("_centroids"))

    def build_candidate(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "features", centroid["features"], lambda a, b: (a - b) * (a - b)
        )
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        cluster_id = centroid["cluster_id"].alias("cluster_id")
        return F.struct(distance.alias("squared_distance"), cluster_id)

    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    return (
        lookup(points.withColumn("_block", all_block_ids), blocks, ["_block"], "inner")
        .groupBy(*columns(points.columns))
        .agg(
            F.min(F.array_min(F.transform("_centroids", build_candidate))).alias(
                "_nearest"
            )
        )
        .select(
            *columns(points.columns), "_nearest.cluster_id", "_nearest.squared_distance"
        )
    )


def _array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<double>")
