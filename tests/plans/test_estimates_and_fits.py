"""Check approximate aggregation and k-means jobs against brute-force computations."""

import math
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans.clustering import jobs as clustering
from tallyhouse.plans.clustering.hit_clusters import CENTROID_COLUMNS, FEATURES
from tallyhouse.plans.emissions.jobs import approx_emissions_quartiles
from tallyhouse.plans.emissions.records import MEASURES
from tallyhouse.plans.store.jobs import approx_monthly_customers
from tallyhouse.plans.store.sql import EXACT_MONTHLY_CUSTOMERS
from tallyhouse.session import run_concurrently
from tests.support import SAMPLE_DIR, arrow_to_rows, collect_rows, run_duckdb

FIT_JOBS = [
    clustering.kmeans_fit_and_assign,
    clustering.kmeans_elbow_curve,
    clustering.kmeans_elbow_gains,
    clustering.kmeans_compare_starts,
    clustering.kmeans_raw_vs_standardized,
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, awkward_dir):
    return SAMPLE_DIR if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def fitted(spark, folder):
    actions = [lambda job=job: job(spark, folder).toPandas() for job in FIT_JOBS]
    return dict(zip(FIT_JOBS, run_concurrently(spark, actions)))


@pytest.fixture(scope="module")
def hits(folder):
    home_runs = pd.read_parquet(f"{folder}/home_runs.parquet").sort_values("record_id")
    features = home_runs[list(FEATURES)]
    return home_runs[(np.isfinite(features) & (features != 0)).all(axis=1)]


def squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def check_converged(points, centroids):
    """Assert another iteration lowers cost by at most 0.2%; return per-point labels and costs."""
    distances = squared_distances(points, centroids)
    labels = distances.argmin(axis=1)
    costs = distances.min(axis=1)
    assert len(set(labels)) == min(len(centroids), len(np.unique(points, axis=0)))
    clusters = [points[labels == label] for label in set(labels)]
    updated_cost = sum(
        np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters
    )
    assert updated_cost >= 0.998 * costs.sum()
    return labels, costs


def check_fit_rows(points, rows):
    rows = rows.sort_values("cluster_id")
    labels, costs = check_converged(points, rows[CENTROID_COLUMNS].to_numpy())
    assert rows.cluster_id.tolist() == list(range(rows.k.iloc[0]))
    assert (
        rows.point_count.tolist() == np.bincount(labels, minlength=len(rows)).tolist()
    )
    np.testing.assert_allclose(rows.score, -costs.sum(), atol=1e-9)
    if len(rows) == 1:
        np.testing.assert_allclose(rows[CENTROID_COLUMNS].iloc[0], points.mean(axis=0))


def compute_class_means_cost(points, classes):
    means = np.array(
        [points[classes == class_id].mean(axis=0) for class_id in range(3)]
    )
    return squared_distances(points, means).min(axis=1).sum()


def test_assigns_each_hit_to_nearest_centroid(fitted, hits):
    result = fitted[clustering.kmeans_fit_and_assign].sort_values("record_id")
    points = hits[list(FEATURES)].to_numpy()
    centroids = result.groupby("cluster_id")[CENTROID_COLUMNS].first().to_numpy()
    labels, costs = check_converged(points, centroids)
    assert result.record_id.tolist() == hits.record_id.tolist()
    assert result.cluster_id.tolist() == labels.tolist()
    np.testing.assert_allclose(result.squared_distance, costs, atol=1e-9)
    assert costs.sum() <= 1.1 * compute_class_means_cost(points, hits.hit_class)


def test_elbow_curve_and_gains(fitted, hits):
    curve = fitted[clustering.kmeans_elbow_curve]
    for _, rows in curve.groupby("k"):
        check_fit_rows(hits[list(FEATURES)].to_numpy(), rows)
    per_k = curve.drop_duplicates(["k", "score", "gain"]).sort_values("k")
    assert per_k.k.tolist() == list(range(1, 11))
    np.testing.assert_allclose(
        per_k.gain, per_k.score.diff().abs(), rtol=0, atol=0.00501
    )

    gains = fitted[clustering.kmeans_elbow_gains]
    assert sorted(zip(gains.from_k, gains.to_k)) == clustering.ELBOW_STEPS
    np.testing.assert_allclose(
        gains.gain, gains.to_score - gains.from_score, rtol=0, atol=0.00501
    )
    np.testing.assert_allclose(
        gains.to_score, per_k.set_index("k").score[gains.to_k], atol=1e-9
    )


def test_both_initialization_methods_converge(fitted, hits):
    fits = fitted[clustering.kmeans_compare_starts].groupby(["start_kind", "k"])
    assert set(fits.groups) == {
        (method, k) for method in ("random", "spread") for k in range(1, 11)
    }
    for _, rows in fits:
        check_fit_rows(hits[list(FEATURES)].to_numpy(), rows)


@pytest.mark.parametrize("scaling", ["raw", "standardized"])
def test_cluster_to_class_mapping_maximizes_accuracy(fitted, hits, scaling):
    rows = fitted[clustering.kmeans_raw_vs_standardized].query("scaling == @scaling")
    points = hits[list(FEATURES)].to_numpy()
    centroids = rows.groupby("predicted")[CENTROID_COLUMNS].first().to_numpy()
    if scaling == "standardized":
        mean = points.mean(axis=0)
        std = points.std(axis=0)
        points = (points - mean) / std
        centroids = (centroids - mean) / std
    labels, costs = check_converged(points, centroids)
    assert costs.sum() <= 1.1 * compute_class_means_cost(points, hits.hit_class)

    confusion_matrix = np.array(
        [np.bincount(labels[hits.hit_class == n], minlength=3) for n in range(3)]
    )
    rows = rows.sort_values(["actual", "predicted"])
    assert rows.point_count.tolist() == confusion_matrix.ravel().tolist()
    assert confusion_matrix.trace() == max(
        confusion_matrix[:, order].trace() for order in permutations(range(3))
    )
    np.testing.assert_allclose(
        rows.recall,
        np.repeat(confusion_matrix.diagonal() / confusion_matrix.sum(axis=1), 3),
    )
    np.testing.assert_allclose(
        rows.accuracy, confusion_matrix.trace() / confusion_matrix.sum()
    )


@pytest.mark.parametrize("job", FIT_JOBS)
def test_kmeans_jobs_handle_empty_input(spark, empty_dir, job):
    is_confusion_matrix = job is clustering.kmeans_raw_vs_standardized
    assert job(spark, empty_dir).count() == (18 if is_confusion_matrix else 0)


def test_monthly_estimates_are_within_five_percent(spark, folder):
    approx_rows = sorted(collect_rows(approx_monthly_customers(spark, folder)))
    exact_rows = sorted(arrow_to_rows(run_duckdb(EXACT_MONTHLY_CUSTOMERS, folder)))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, folder):
    emissions = pd.read_parquet(f"{folder}/unit_emissions.parquet")
    emissions["fuel"] = emissions.primary_fuel_type.fillna("none")
    groups = emissions.melt("fuel", MEASURES).dropna().groupby(["fuel", "variable"])
    summaries = approx_emissions_quartiles(spark, folder).fillna("none").collect()
    assert len(summaries) == len(groups)
    for fuel, measure, count, min_value, *quartiles, max_value in summaries:
        values = sorted(groups.get_group((fuel, measure)).value)
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
