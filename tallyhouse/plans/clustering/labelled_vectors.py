"""Jobs on vectors with known labels, where each label's first vector serves as its centroid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.agreement import match_greedily
from tallyhouse.operators.distributions import value_counts
from tallyhouse.operators.vectors import (
    Scaling,
    assign_clusters_from_table,
    compute_cluster_costs,
)
from tallyhouse.sources.folders import checkpoint

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Return ``vec_id``, ``label`` and ``features`` for finite vectors of length ``dimensions``."""
    is_valid = (F.size("embedding") == dimensions) & F.forall("embedding", is_finite)
    features = F.col("embedding").cast("array<double>").alias("features")
    return embeddings.filter(is_valid).select("vec_id", "label", features)


def get_label_centroids(points: DataFrame) -> DataFrame:
    """Return each label's lowest-ID vector as its centroid, using the label as ``cluster_id``."""
    by_label = points.dropna(subset="label").groupBy(F.col("label").alias("cluster_id"))
    return checkpoint(by_label.agg(F.min_by("features", "vec_id").alias("features")))


def standardize_vectors(points: DataFrame) -> DataFrame:
    """Return one row per vector and feature, scaled to zero mean and unit population variance."""
    values = F.posexplode_outer("features").alias("feature_no", "scaled_value")
    return Scaling.fit(points).apply(points).select("vec_id", values)


def assign_to_label_centroids(points: DataFrame) -> DataFrame:
    """Return each vector's nearest label centroid and the squared distance to it."""
    assigned = assign_clusters_from_table(
        points.drop("label"), get_label_centroids(points)
    )
    return assigned.drop("features")


def compute_centroid_scores(points: DataFrame) -> DataFrame:
    """Compute the vector count and cost for each centroid, plus the overall score."""
    centroids = get_label_centroids(points)
    return compute_cluster_costs(
        assign_clusters_from_table(points, centroids), centroids
    )


def align_clusters_to_labels(points: DataFrame) -> DataFrame:
    """Return each cluster's matched label, overlap count and number of labelled rows."""
    centroids = get_label_centroids(points)
    assigned = assign_clusters_from_table(points.dropna(subset="label"), centroids)
    overlaps = checkpoint(
        value_counts(assigned, ["cluster_id", "label"], "overlap_count")
    )
    labels = centroids.withColumnRenamed("cluster_id", "label")
    matches = match_greedily(overlaps, centroids, labels)
    cluster_sizes = overlaps.groupBy("cluster_id").agg(
        F.sum("overlap_count").alias("labelled_count")
    )
    aligned = matches.join(cluster_sizes, "cluster_id", "left").fillna(
        0, "labelled_count"
    )
    return aligned.withColumnRenamed("label", "matched_label")
