import math

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.operators import quantiles
from tests.awkward_tables import INF, NAN
from tests.support import assert_rows, make_df, collect_rows


def make_numbers_df(spark, values):
    return make_df(spark, "`x.y` double", [(value,) for value in values])


def test_describe_numeric_matches_numpy(spark, any_scale):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(1e9, 3, 400), np.full(201, 1e9)])
    summary_df = quantiles.describe_numeric(
        make_numbers_df(spark, [*values, None, NAN]), ["x.y"]
    )
    order_statistics = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert_rows(
        summary_df, [("x.y", 601, values.mean(), values.std(ddof=1), *order_statistics)]
    )


def test_quantiles_use_linear_interpolation(spark, any_scale):
    values = np.random.default_rng(2).integers(0, 90, 77)
    probabilities = [0, 0.1, 0.33, 0.9, 1]
    actual = quantiles.quantiles(
        make_numbers_df(spark, values.astype(float)), ["x.y"], probabilities
    )
    np.testing.assert_allclose(actual["x.y"], np.quantile(values, probabilities))


def test_describe_numeric_handles_single_value_and_all_missing_columns(
    spark, any_scale
):
    df = make_df(spark, "one int, none double", [(4, None), (None, NAN)])
    assert_rows(
        quantiles.describe_numeric(df, ["one", "none"]),
        [("one", 1, 4, None, 4, 4, 4, 4, 4), ("none", 0, *[None] * 7)],
    )


def test_infinite_values_do_not_affect_finite_quantiles(spark):
    actual = quantiles.quantiles(
        make_numbers_df(spark, [1.0, 2.0, 3.0, INF, INF]), ["x.y"], [0.5, 0.9]
    )
    assert actual == {"x.y": [3.0, INF]}


def test_boundary_value_is_assigned_to_lower_tier(spark):
    df = make_numbers_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    tiers_df = quantiles.assign_quantile_tiers(df, "x.y", "abcd", "tier")
    assert [tier for _, tier in sorted(collect_rows(tiers_df))] == list("aabcd")


def test_box_plot_whiskers_end_at_last_values_within_iqr_fences(spark):
    df = make_df(spark, "n int", [(n,) for n in (-20, 1, 4, 5, 5, 5, 6, 9, 10, None)])
    assert_rows(quantiles.box_plot_stats(df, "n"), [(9, 25 / 9, 4, 5, 6, 1, 9, 2)])


def test_approx_quartiles_are_within_rank_error(spark):
    count, relative_error = 50_000, 0.001
    df = spark.range(count, numPartitions=7).select(
        F.lit(None).cast("string").alias("group"),
        (F.col("id") * 7919 % count + 1).alias("rank"),
    )
    (summary,) = quantiles.describe_approximately(
        df, ["group"], ["rank"], relative_error
    ).collect()
    assert (summary.value_count, summary.min_value, summary.max_value) == (
        count,
        1,
        count,
    )
    for name, probability in quantiles.QUARTILES.items():
        assert (
            abs(summary[name] - probability * count)
            <= math.ceil(relative_error * count) + 1
        )
