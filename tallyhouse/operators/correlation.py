"""Pearson correlations over a join, without materializing the joined rows."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.skew import shuffle_join
from tallyhouse.sources.folders import checkpoint


def correlate_over_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Correlate each pair of non-key columns over the inner join of both sides on ``join_key``.

    Returns one row per pair: ``measure_a``, ``measure_b``, the number of ``observations`` in which
    both are finite, and their ``correlation``, which is null unless both vary. Each side is
    pre-aggregated to moments per key, so a many-to-many key costs the sum of its row counts rather
    than their product.
    """
    measures = [name for name in [*left.columns, *right.columns] if name != join_key]
    pairs = list(combinations(measures, 2))
    moment_dfs = [
        df.groupBy(column(join_key)).agg(
            *[
                _aggregate_moments(df, pair).alias(f"{prefix}{i}")
                for i, pair in enumerate(pairs)
            ]
        )
        for prefix, df in (("_left", left), ("_right", right))
    ]
    moment_cols = [
        _combine_moments(F.col(f"_left{i}"), F.col(f"_right{i}")).alias(f"_pair{i}")
        for i in range(len(pairs))
    ]
    moments_by_key = checkpoint(
        shuffle_join(*moment_dfs, [join_key]).select(*moment_cols)
    )
    moment_cols = [
        F.when(F.col(name)["n"] > 0, F.col(name)) for name in moments_by_key.columns
    ]

    # Center the sums of squares on the global means for numerical stability.
    means = moments_by_key.agg(
        *[
            F.array(
                *[
                    F.try_divide(F.sum(c["n"] * c[v]["mean"]), F.sum(c["n"]))
                    for v in "xy"
                ]
            )
            for c in moment_cols
        ]
    ).first()
    results = [_correlation(*args) for args in zip(pairs, moment_cols, means)]
    return moments_by_key.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def _aggregate_moments(df: DataFrame, pair: tuple[str, str]) -> Column:
    """Aggregate the moments of the ``pair`` columns in ``df``, over rows where they are finite."""
    values = [
        column(name).cast("double") if name in df.columns else None for name in pair
    ]
    is_valid = F.lit(True)
    for value in values:
        is_valid &= F.lit(True) if value is None else is_finite(value)
    x, y = (F.when(is_valid, value).cast("double") for value in values)

    def summarize(value: Column) -> Column:
        agg_funcs = {"mean": F.avg, "variance": F.var_pop, "low": F.min, "high": F.max}
        moments = F.struct(
            *[agg_func(value).alias(name) for name, agg_func in agg_funcs.items()]
        )
        return F.when(F.count(value) > 0, moments)

    return F.struct(
        F.count_if(is_valid).alias("n"),
        summarize(x).alias("x"),
        summarize(y).alias("y"),
        F.covar_pop(x, y).alias("covariance"),
    )


def _combine_moments(left: Column, right: Column) -> Column:
    """Return the moments of one key's joined rows. Within a key, the two sides are independent."""
    return F.struct(
        (left["n"] * right["n"]).alias("n"),
        *[F.coalesce(left[name], right[name]).alias(name) for name in "xy"],
        F.coalesce(left["covariance"], right["covariance"], F.lit(0.0)).alias(
            "covariance"
        ),
    )


def _correlation(
    pair: tuple[str, str], moments: Column, means: list[float | None]
) -> Column:
    """Aggregate per-key moments into the correlation result for one column pair."""
    x, y = moments["x"], moments["y"]
    dx, dy = (v["mean"] - F.lit(mean).cast("double") for v, mean in zip((x, y), means))
    sum_squares_x, sum_squares_y, sum_products = (
        F.sum(moments["n"] * moment)
        for moment in (
            x["variance"] + dx**2,
            y["variance"] + dy**2,
            moments["covariance"] + dx * dy,
        )
    )
    both_vary = (F.min(x["low"]) < F.max(x["high"])) & (
        F.min(y["low"]) < F.max(y["high"])
    )
    denominator = F.greatest(
        F.sqrt(sum_squares_x) * F.sqrt(sum_squares_y), F.abs(sum_products)
    )
    return F.struct(
        F.lit(pair[0]).alias("measure_a"),
        F.lit(pair[1]).alias("measure_b"),
        F.coalesce(F.sum(moments["n"]), F.lit(0)).alias("observations"),
        F.when(both_vary, F.try_divide(sum_products, denominator)).alias("correlation"),
    )
