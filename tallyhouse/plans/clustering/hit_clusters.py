"""Cluster home runs with k-means and compare the clusters with the scorer's three hit classes."""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import abs_diff, is_finite
from tallyhouse.operators import kmeans
from tallyhouse.operators.agreement import find_best_label_mapping, confusion_report
from tallyhouse.operators.distributions import value_counts
from tallyhouse.operators.kmeans import RANDOM, SPREAD, Clustering, KMeansConfig
from tallyhouse.operators.reshape import union_tagged
from tallyhouse.operators.vectors import (
    Scaling,
    assign_clusters,
    assign_clusters_from_table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.tables import create_local_df

# Maps each feature column to the name of its centroid column.
FEATURES = {
    "exit_velocity": "c_velocity",
    "elevation_angle": "c_angle",
    "apex": "c_apex",
    "true_distance": "c_distance",
}
CENTROID_COLUMNS = list(FEATURES.values())

# The scorer's classes: low drive, high and short, long.
HIT_CLASSES = [0, 1, 2]

# A single SPREAD initialization can pick an outlier; keeping the best of several runs avoids this
# without extra passes over the data.
_NUM_RUNS = 4

_CENTROID_SCHEMA = ", ".join(f"{name} double" for name in CENTROID_COLUMNS)
_CLUSTER_SCHEMA = f"cluster_id int, point_count bigint, cost double, {_CENTROID_SCHEMA}"


def build_hit_features(home_runs: DataFrame) -> DataFrame:
    """Return ``record_id``, ``hit_class`` and ``features`` for hits with valid measurements.

    All four features must be finite and nonzero.
    """
    validity_checks = [is_finite(F.col(name)) & (F.col(name) != 0) for name in FEATURES]
    hits = home_runs.filter(reduce(operator.and_, validity_checks))
    return hits.select("record_id", "hit_class", F.array(*FEATURES).alias("features"))


def fit_and_assign(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit k-means and return each hit's cluster, squared distance and centroid coordinates."""
    centroids = _fit_centroids(points, k, seed)
    centroid = F.lit(centroids.tolist())[F.col("cluster_id")]
    coordinates = [
        centroid[position].alias(name) for position, name in enumerate(CENTROID_COLUMNS)
    ]
    assigned = assign_clusters(points, centroids)
    return assigned.select("record_id", "cluster_id", "squared_distance", *coordinates)


def compute_elbow_curve(
    points: DataFrame, k_values: Sequence[int], seed: int
) -> DataFrame:
    """Return the clusters for each k, with that fit's ``score`` and its ``gain`` over k - 1."""
    summary = _build_fit_summary(
        points, [KMeansConfig(k, SPREAD, _NUM_RUNS) for k in k_values], seed
    )
    gains = _compute_score_gains(summary, [(k - 1, k) for k in k_values]).select(
        F.col("to_k").alias("k"), "gain"
    )
    curve = summary.join(gains, "k", "left")
    return curve.select(
        "k", "cluster_id", "point_count", *CENTROID_COLUMNS, "score", "gain"
    )


def compute_elbow_gains(
    points: DataFrame, steps: Sequence[tuple[int, int]], seed: int
) -> DataFrame:
    """Compute the score gain for each ``(from_k, to_k)`` step. Gains diminish after the elbow."""
    k_values = sorted({k for step in steps for k in step})
    return _compute_score_gains(
        _build_fit_summary(
            points, [KMeansConfig(k, SPREAD, _NUM_RUNS) for k in k_values], seed
        ),
        steps,
    )


def compare_initializations(
    points: DataFrame, k_values: Sequence[int], random_runs: int, seed: int
) -> DataFrame:
    """Compare the best of several random initializations with one ``SPREAD`` run for each k."""
    configs = [
        config
        for k in k_values
        for config in (KMeansConfig(k, RANDOM, random_runs), KMeansConfig(k, SPREAD))
    ]
    return _build_fit_summary(points, configs, seed).drop("cost")


def fit_from_class_means(points: DataFrame, iterations: int) -> DataFrame:
    """Fit k-means deterministically, using the class means as initial centroids."""
    with kmeans.held_for_passes(points) as training_points:
        means = dict(sorted(_compute_class_means(training_points).collect()))
        initial_centroids = [np.array(list(means.values()))] if means else []
        clusterings = kmeans.refine_centroids(
            training_points, initial_centroids, iterations, tolerance=0
        )
    rows = [
        row
        for clustering in clusterings
        for row in _to_cluster_rows(clustering, list(means))
    ]
    return create_local_df(points.sparkSession, rows, _CLUSTER_SCHEMA)


def evaluate_nearest_mean_classifier(points: DataFrame) -> DataFrame:
    """Evaluate a nearest-class-mean classifier as a baseline for clustering."""
    labelled = points.filter(F.col("hit_class").isin(HIT_CLASSES))
    means = checkpoint(_compute_class_means(labelled))
    predictions = assign_clusters_from_table(labelled, means).select(
        F.col("hit_class").alias("actual"), F.col("cluster_id").alias("predicted")
    )
    classes = sorted(row.cluster_id for row in means.collect())
    return confusion_report(
        value_counts(predictions, predictions.columns, "point_count"), classes
    )


def compare_raw_and_standardized(points: DataFrame, seed: int) -> DataFrame:
    """Return the confusion matrices for clustering on raw and on standardized features."""
    identity = Scaling(np.zeros(len(FEATURES)), np.ones(len(FEATURES)))
    fitted = Scaling.fit(points)
    scalings = {
        "raw": identity,
        "standardized": fitted if len(fitted.means) else identity,
    }
    evaluations = [
        partial(_evaluate_clusters_against_classes, points, scaling, seed)
        for scaling in scalings.values()
    ]
    return union_tagged(
        dict(zip(scalings, run_concurrently(points.sparkSession, evaluations))),
        "scaling",
    )


def _fit(
    points: DataFrame, configs: Sequence[KMeansConfig], seed: int
) -> Mapping[KMeansConfig, Clustering]:
    with kmeans.held_for_passes(points.drop("hit_class")) as unlabelled:
        return kmeans.fit(unlabelled, configs, seed)


def _fit_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Fit k-means and return the centroids, or zero vectors if there are no points."""
    config = KMeansConfig(k, SPREAD, _NUM_RUNS)
    clusterings = _fit(points, [config], seed)
    return (
        clusterings[config].centroids if clusterings else np.zeros((k, len(FEATURES)))
    )


def _build_fit_summary(
    points: DataFrame, configs: Sequence[KMeansConfig], seed: int
) -> DataFrame:
    rows = [
        (config.start, config.k, *row, -clustering.cost)
        for config, clustering in _fit(points, configs, seed).items()
        for row in _to_cluster_rows(clustering, range(config.k))
    ]
    schema = f"start_kind string, k int, {_CLUSTER_SCHEMA}, score double"
    return create_local_df(points.sparkSession, rows, schema)


def _to_cluster_rows(clustering: Clustering, ids: Sequence[int]) -> list[tuple]:
    column_values = [clustering.sizes, clustering.costs, *clustering.centroids.T]
    return list(zip(ids, *[values.tolist() for values in column_values]))


def _compute_score_gains(
    summary: DataFrame, steps: Sequence[tuple[int, int]]
) -> DataFrame:
    scores = summary.filter(F.col("cluster_id") == 0).select("k", "score")
    return (
        create_local_df(summary.sparkSession, steps, "from_k int, to_k int")
        .join(scores.toDF("from_k", "from_score"), "from_k")
        .join(scores.toDF("to_k", "to_score"), "to_k")
        .withColumn("gain", abs_diff(F.col("from_score"), F.col("to_score")))
        .select("from_k", "to_k", "from_score", "to_score", "gain")
    )


def _compute_class_means(points: DataFrame) -> DataFrame:
    means = [F.avg(F.col("features")[position]) for position in range(len(FEATURES))]
    return (
        points.filter(F.col("hit_class").isin(HIT_CLASSES))
        .groupBy(F.col("hit_class").alias("cluster_id"))
        .agg(F.array(*means).alias("features"))
    )


def _evaluate_clusters_against_classes(
    points: DataFrame, scaling: Scaling, seed: int
) -> DataFrame:
    """Cluster the scaled features, map each cluster to a class, and return a confusion report."""
    scaled = scaling.apply(points)
    centroids = _fit_centroids(scaled, len(HIT_CLASSES), seed)
    assigned = assign_clusters(
        scaled.filter(F.col("hit_class").isin(HIT_CLASSES)), centroids
    )
    counts = checkpoint(
        value_counts(assigned, ["cluster_id", "hit_class"], "point_count")
    )

    overlaps = {(cluster, actual): count for cluster, actual, count in counts.collect()}
    labelled_centroids = zip(
        find_best_label_mapping(overlaps, HIT_CLASSES),
        scaling.revert(centroids).tolist(),
    )
    clusters = create_local_df(
        points.sparkSession,
        [
            (cluster, label, *centroid)
            for cluster, (label, centroid) in enumerate(labelled_centroids)
        ],
        f"cluster_id int, predicted int, {_CENTROID_SCHEMA}",
    )
    prediction_counts = counts.withColumnRenamed("hit_class", "actual").join(
        clusters, "cluster_id"
    )
    report = confusion_report(prediction_counts, HIT_CLASSES).join(
        clusters, "predicted"
    )
    return report.select(
        "actual", "predicted", "point_count", "recall", "accuracy", *CENTROID_COLUMNS
    )
