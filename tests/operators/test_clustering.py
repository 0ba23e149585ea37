from itertools import product

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from tallyhouse.operators import agreement, kmeans, vectors
from tallyhouse.operators.kmeans import RANDOM, SPREAD, KMeansConfig
from tests.support import assert_rows, make_df, collect_rows

CENTERS = np.array([[0.0, 0.0], [50.0, 0.0], [0.0, 80.0]])
BLOBS = np.repeat(CENTERS, 60, axis=0) + np.random.default_rng(3).normal(size=(180, 2))


def make_points_df(spark, array):
    return make_df(
        spark, "id int, features array<double>", enumerate(np.asarray(array).tolist())
    )


def test_parameter_sweep_recovers_mean_and_blobs_and_matches_mllib_cost(spark):
    points_df = make_points_df(spark, BLOBS)
    configs = [KMeansConfig(1), KMeansConfig(3, SPREAD, 2), KMeansConfig(3, RANDOM, 10)]
    single_cluster_model, spread_model, random_model = kmeans.fit(
        points_df, configs, seed=1
    ).values()
    np.testing.assert_allclose(single_cluster_model.centroids, [BLOBS.mean(axis=0)])
    mllib_model = KMeans(k=3, seed=1).fit(
        points_df.select(array_to_vector("features").alias("features"))
    )
    for model in (spread_model, random_model):
        assert model.sizes.tolist() == [60, 60, 60]
        assert model.cost == pytest.approx(mllib_model.summary.trainingCost, rel=1e-3)


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    points_df = make_points_df(spark, BLOBS)
    config = KMeansConfig(2)
    input_dfs = [
        points_df.coalesce(1),
        points_df.orderBy(points_df["id"].desc()).repartition(3),
    ]
    first, second = (kmeans.fit(df, [config], seed=5)[config] for df in input_dfs)
    np.testing.assert_allclose(first.centroids, second.centroids)


def test_no_empty_clusters_with_enough_distinct_points(spark):
    points_df = make_points_df(spark, [[0.1, 0.7]] * 500 + [[5.0, 5.0], [9.0, 1.0]])
    k3_model, k4_model = kmeans.fit(
        points_df, [KMeansConfig(3, RANDOM), KMeansConfig(4)], seed=2
    ).values()
    assert sorted(k3_model.sizes) == [1, 1, 500]
    assert sorted(k4_model.sizes) == [0, 1, 1, 500]
    assert kmeans.fit(points_df.limit(0), [KMeansConfig(2)], seed=2) == {}


def test_initialization_handles_duplicate_points_without_ids(spark):
    points_df = spark.range(100_000).selectExpr("array(double(id % 2)) AS features")
    (model,) = kmeans.fit(points_df, [KMeansConfig(2)], seed=3).values()
    assert sorted(model.centroids.tolist()) == [[0.0], [1.0]]


def test_refine_respects_max_iterations_and_keeps_empty_cluster_centroid(spark):
    points_df = make_points_df(spark, [[0.0], [2.0], [3.0], [9.0]])
    initial_centroids = np.array([[0.0], [0.0], [4.0]])
    (model,) = kmeans.refine_centroids(
        points_df, [initial_centroids], max_iterations=1, tolerance=0
    )
    assert model.centroids.tolist() == [[1.0], [0.0], [6.0]]
    assert (model.sizes.tolist(), model.costs.tolist()) == ([2, 1, 1], [5.0, 0.0, 9.0])


def test_near_optimal_initial_centroid_converges_to_mean(spark):
    (model,) = kmeans.refine_centroids(
        make_points_df(spark, [[-100.0], [3.0], [100.0]]), [np.array([[3.0]])]
    )
    assert model.centroids.tolist() == [[1.0]]


def test_scaling_uses_population_stddev_and_zeroes_constant_features(spark):
    points_df = make_points_df(spark, [[0.0, 0.1], [2.0, 0.1]] * 3)
    scaler = vectors.Scaling.fit(points_df)
    assert [f for _, f in sorted(collect_rows(scaler.apply(points_df)))] == [
        [-1.0, 0.0],
        [1.0, 0.0],
    ] * 3
    assert scaler.revert(np.array([[1.0, 0.0]])).tolist() == [[2.0, 0.1]]


@pytest.mark.parametrize("max_shared_values", [vectors.MAX_BROADCAST_VALUES, 6])
def test_assignment_is_exact_for_any_number_of_centroids(
    spark, at_scale, max_shared_values
):
    centroids = np.concatenate([BLOBS[::20], BLOBS[::20]])
    points_df = make_points_df(spark, BLOBS)
    centroids_df = make_points_df(spark, centroids).withColumnRenamed(
        "id", "cluster_id"
    )
    assigned_df = vectors.assign_clusters_from_table(
        points_df.union(points_df), centroids_df, max_shared_values
    )
    distances = np.square(BLOBS[:, None] - centroids).sum(axis=2)
    expected = zip(range(len(BLOBS)), distances.argmin(axis=1), distances.min(axis=1))
    assert_rows(assigned_df.drop("features"), [*expected] * 2)


def test_refine_reports_convergence(spark):
    points_df = make_points_df(spark, BLOBS)
    initial_centroids = BLOBS[:3] + 1000
    assert not kmeans.refine_centroids(
        points_df, [initial_centroids], max_iterations=0
    )[0].settled
    assert kmeans.refine_centroids(points_df, [initial_centroids])[0].settled


def test_best_label_mapping_outperforms_greedy_matching():
    assert agreement.find_best_label_mapping(
        {(0, 7): 10, (0, 8): 9, (1, 7): 9}, [7, 8]
    ) == [8, 7]


@pytest.mark.parametrize("pairs_per_step", [100, 2])
def test_greedy_matching_agrees_with_reference_implementation(spark, pairs_per_step):
    counts = {(0, 1): 5, (1, 1): 5, (1, 4): 3, (0, 4): 4, (3, 1): 2, (4, 2): 1}
    candidates, expected = set(product(range(5), range(5))), []
    while candidates:
        cluster, label = min(candidates, key=lambda pair: (-counts.get(pair, 0), pair))
        expected.append((cluster, label, counts.get((cluster, label), 0)))
        candidates = {
            pair for pair in candidates if pair[0] != cluster and pair[1] != label
        }

    schema = "cluster_id int, label int, overlap_count bigint"
    overlaps_df = make_df(
        spark, schema, [(*pair, count) for pair, count in counts.items()]
    )
    ids_df = make_df(spark, "cluster_id int, label int", [(n, n) for n in range(5)])
    assert_rows(
        agreement.match_greedily(overlaps_df, ids_df, ids_df, pairs_per_step), expected
    )


def test_confusion_report_fills_in_zeros(spark):
    schema = "actual int, predicted int, point_count bigint"
    counts_df = make_df(spark, schema, [(0, 0, 3), (0, 1, 1), (7, 0, 50)])
    assert_rows(
        agreement.confusion_report(counts_df, [0, 1]),
        [
            (0, 0, 3, 0.75, 0.75, 1),
            (0, 1, 1, 0.75, 0.75, 1),
            (1, 0, 0, None, 0.75, 1),
            (1, 1, 0, None, 0.75, 1),
        ],
    )
