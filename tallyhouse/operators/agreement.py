"""Cluster-to-label matching and evaluation of predictions against ground-truth classes."""

from collections.abc import Mapping, Sequence
from itertools import permutations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.tables import create_empty_df, create_local_df

_MATCHES_SCHEMA = "cluster_id int, label int, overlap_count bigint"

# Brute-force search over all permutations is exact, and fast for up to this many classes.
_MAX_BRUTE_FORCE_CLASSES = 8


def find_best_label_mapping(
    overlaps: Mapping[tuple[int, int], int], classes: Sequence[int]
) -> list[int]:
    """Return the class for each cluster 0, 1, ... that maximizes the number of matching points.

    ``overlaps`` counts points by ``(cluster, class)``. For many classes see :func:`match_greedily`.
    """
    if len(classes) > _MAX_BRUTE_FORCE_CLASSES:
        raise ValueError(
            f"use match_greedily for more than {_MAX_BRUTE_FORCE_CLASSES} classes"
        )

    def count_matches(mapping: Sequence[int]) -> int:
        return sum(overlaps.get(pair, 0) for pair in enumerate(mapping))

    return list(max(permutations(classes), key=count_matches))


def match_greedily(
    overlaps: DataFrame,
    clusters: DataFrame,
    labels: DataFrame,
    batch_size: int = 100_000,
) -> DataFrame:
    """Match each ``cluster_id`` to one ``label``, largest ``overlap_count`` first.

    Ties are broken by lowest cluster, then lowest label. ``overlaps`` may be sparse: unmatched
    clusters and labels are paired in order with a count of 0. Each iteration collects only the top
    ``batch_size`` unmatched pairs to the driver, so any number of classes can be matched.
    """
    spark = overlaps.sparkSession
    matches = create_empty_df(spark, _MATCHES_SCHEMA)
    n_unmatched = min(clusters.count(), labels.count())
    while n_unmatched:
        candidates = overlaps.join(matches, "cluster_id", "left_anti").join(
            matches, "label", "left_anti"
        )
        ranked = candidates.orderBy(F.desc("overlap_count"), "cluster_id", "label")
        top_pairs = ranked.select(*matches.columns).limit(batch_size).collect()
        new_matches = _match_greedily(top_pairs)
        matches = matches.unionByName(
            create_local_df(spark, new_matches, _MATCHES_SCHEMA)
        )
        n_unmatched -= len(new_matches)
        if len(top_pairs) < batch_size:
            break
        matches = checkpoint(matches)
    if not n_unmatched:
        return matches

    unmatched_clusters, unmatched_labels = (
        number_rows(
            df.select(key).join(matches, key, "left_anti"), [F.col(key)], "_turn"
        )
        for df, key in ((clusters, "cluster_id"), (labels, "label"))
    )
    fallback_matches = unmatched_clusters.join(unmatched_labels, "_turn").withColumn(
        "overlap_count", F.lit(0)
    )
    return matches.unionByName(fallback_matches.drop("_turn"))


def confusion_report(counts: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Build a dense confusion matrix over ``classes`` from ``(actual, predicted, point_count)``.

    Each row also gets its actual class's ``recall`` and the overall ``accuracy`` and ``error_count``.
    """
    zero_rows = [(*cell, 0) for cell in product(classes, classes)]
    zeros_df = create_local_df(
        counts.sparkSession, zero_rows, "actual int, predicted int, point_count bigint"
    )
    is_known_class = F.col("actual").isin(list(classes)) & F.col("predicted").isin(
        list(classes)
    )
    matrix_df = checkpoint(
        zeros_df.unionByName(counts.filter(is_known_class).select(*zeros_df.columns))
        .groupBy("actual", "predicted")
        .agg(F.sum("point_count").alias("point_count"))
    )
    total = F.sum("point_count")
    correct = F.sum(
        F.when(F.col("actual") == F.col("predicted"), F.col("point_count")).otherwise(0)
    )
    class_window = Window.partitionBy("actual")
    return matrix_df.withColumns(
        {
            "recall": ratio(correct.over(class_window), total.over(class_window)),
            "accuracy": matrix_df.agg(ratio(correct, total)).scalar(),
            "error_count": matrix_df.agg(total - correct).scalar(),
        }
    )


def _match_greedily(
    pairs: Sequence[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    matches = []
    matched_clusters = set()
    matched_labels = set()
    for cluster, label, count in pairs:
        if cluster not in matched_clusters and label not in matched_labels:
            matches.append((cluster, label, count))
            matched_clusters.add(cluster)
            matched_labels.add(label)
    return matches
