"""Clustering jobs over the ``home_runs`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.clustering import hit_clusters, labelled_vectors
from tallyhouse.plans.home_runs.hits import read_home_runs
from tallyhouse.sources.tables import read_table

SEED = 146
EMBEDDING_DIMENSIONS = 64

# The (from_k, to_k) pairs used to check whether the elbow is at k = 3.
ELBOW_STEPS = [(2, 3), (3, 4), (3, 10)]


def kmeans_fit_and_assign(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Fit k-means on the home-run features and assign each hit to a cluster."""
    return hit_clusters.fit_and_assign(_read_hit_features(spark, data_dir), k, seed)


def kmeans_elbow_curve(
    spark: SparkSession, data_dir: str, max_k: int = 10, seed: int = SEED
) -> DataFrame:
    """Fit k-means for each k up to ``max_k`` and return the elbow curve's scores and gains."""
    return hit_clusters.compute_elbow_curve(
        _read_hit_features(spark, data_dir), range(1, max_k + 1), seed
    )


def kmeans_elbow_gains(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compare the score gain from k = 2 to k = 3 with the gains for larger k."""
    return hit_clusters.compute_elbow_gains(
        _read_hit_features(spark, data_dir), ELBOW_STEPS, seed
    )


def kmeans_compare_starts(
    spark: SparkSession,
    data_dir: str,
    max_k: int = 10,
    random_runs: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Compare the best random initialization with one ``SPREAD`` run for each k up to ``max_k``."""
    k_values = range(1, max_k + 1)
    return hit_clusters.compare_initializations(
        _read_hit_features(spark, data_dir), k_values, random_runs, seed
    )


def kmeans_raw_vs_standardized(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compare how well clusters of raw and standardized features match the known classes."""
    return hit_clusters.compare_raw_and_standardized(
        _read_hit_features(spark, data_dir), seed
    )


def kmeans_from_given_start(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Run k-means from the class means for ``iterations`` steps, giving deterministic clusters."""
    return hit_clusters.fit_from_class_means(
        _read_hit_features(spark, data_dir), iterations
    )


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hit by the nearest class mean and report the confusion matrix and accuracy."""
    return hit_clusters.evaluate_nearest_mean_classifier(
        _read_hit_features(spark, data_dir)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each vector feature to zero mean and unit population variance."""
    return labelled_vectors.standardize_vectors(_read_vectors(spark, data_dir))


def assign_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to the nearest label centroid."""
    return labelled_vectors.assign_to_label_centroids(_read_vectors(spark, data_dir))


def score_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the label centroids by the sum of squared distances to their assigned vectors."""
    return labelled_vectors.compute_centroid_scores(_read_vectors(spark, data_dir))


def align_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map clusters one-to-one to labels, greedily by largest overlap."""
    return labelled_vectors.align_clusters_to_labels(_read_vectors(spark, data_dir))


def _read_hit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_clusters.build_hit_features(read_home_runs(spark, data_dir))


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = read_table(
        spark, data_dir, "embeddings", labelled_vectors.EMBEDDINGS_SCHEMA
    )
    return labelled_vectors.filter_valid_vectors(embeddings, EMBEDDING_DIMENSIONS)
