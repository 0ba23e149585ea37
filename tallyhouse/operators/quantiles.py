"""Exact, linearly interpolated quantiles and the summary statistics built on them.

Spark's ``percentile`` collects all distinct values of a column in one task, regardless of
cardinality. This module computes value frequencies, accumulates them in value order, and selects
the two values around each target rank with a regular aggregation. Nulls and NaNs are ignored.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.functions.numbers import Bin, classify_ranges, nan_to_null, ratio
from tallyhouse.operators.ordering import cumulative_sum
from tallyhouse.operators.skew import lookup, get_min_rows_per_salt
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.tables import materialize, create_local_df

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Whiskers extend at most this many interquartile ranges beyond the box.
_WHISKER_IQR_MULTIPLIER = 1.5


def value_frequencies(
    df: DataFrame, value_cols: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute ``(column_name, value, frequency)`` for numeric columns in one scan.

    Rows are weighted by ``weight`` if given. Every column also gets a null placeholder with
    frequency 0, so that it appears in summaries even if it has no values.
    """
    frequency = (F.lit(1) if weight is None else weight).alias("frequency")
    frequencies = (
        _unpivot_values(
            df.select(frequency, *columns(value_cols)), ["frequency"], value_cols
        )
        .groupBy("column_name", "value")
        .agg(F.sum("frequency").alias("frequency"))
    )
    placeholders = create_local_df(
        df.sparkSession,
        [(name, 0) for name in value_cols],
        "column_name string, frequency bigint",
    )
    return frequencies.unionByName(placeholders, allowMissingColumns=True)


def describe_frequencies(
    frequencies: DataFrame,
    keys: Sequence[str] = ("column_name",),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, named quantiles and max per key.

    ``frequencies`` has one row per key and value. It is read several times, so pass a
    checkpointed DataFrame.
    """
    value = F.col("value")
    frequency = F.col("frequency")
    count = F.col("value_count")
    sum_of_squares = F.sum(frequency * (value - F.col("mean_value")) ** 2)
    return (
        _add_cumulative_rank(frequencies, keys)
        .withColumn("mean_value", ratio(F.col("_value_sum"), count))
        .groupBy(*columns(keys), "value_count", "mean_value")
        .agg(
            F.when(count > 1, F.sqrt(ratio(sum_of_squares, count - 1))).alias(
                "std_value"
            ),
            F.min(value).alias("min_value"),
            *[
                _quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ],
            F.max(value).alias("max_value"),
        )
    )


def describe_numeric(
    df: DataFrame,
    value_cols: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row of summary statistics per column; see :func:`describe_frequencies`."""
    frequencies = checkpoint(value_frequencies(df, value_cols))
    return describe_frequencies(frequencies, probabilities=probabilities)


def quantiles(
    df: DataFrame, value_cols: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute the quantiles of each given column and collect them to the driver."""
    aliases = {
        f"p{position}": probability
        for position, probability in enumerate(probabilities)
    }
    summary = describe_numeric(df, value_cols, aliases)
    return dict(summary.select("column_name", F.array(*aliases)).collect())


def assign_quantile_tiers(
    df: DataFrame, value_col: str, labels: Sequence[str], output_col: str
) -> DataFrame:
    """Bin rows by the quantiles of ``value_col``, e.g. into quartiles for four labels.

    A value on a bin edge goes to the lower tier, so equal values always share a tier, unlike with
    ``ntile``.
    """
    probabilities = [i / len(labels) for i in range(1, len(labels))]
    edges = quantiles(df, [value_col], probabilities)[value_col]
    bins = [
        Bin(label, F.lit(edge).cast("double")) for label, edge in zip(labels, edges)
    ]
    return df.withColumn(
        output_col, classify_ranges(column(value_col), bins, above=labels[-1])
    )


def box_plot_stats(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row of box plot statistics: count, mean, quartiles, whiskers and outlier count."""
    frequencies = checkpoint(value_frequencies(df, [value_col]))
    summary = describe_frequencies(frequencies).select(
        "value_count", "mean_value", *QUARTILES
    )
    stats = {
        field.name: F.lit(stat).cast(field.dataType)
        for field, stat in zip(summary.schema, summary.first())
    }
    fence_offset = _WHISKER_IQR_MULTIPLIER * (stats["q3"] - stats["q1"])
    is_inlier = F.col("value").between(
        stats["q1"] - fence_offset, stats["q3"] + fence_offset
    )
    inlier_value = F.when(is_inlier, F.col("value").cast(df.schema[value_col].dataType))
    return frequencies.agg(
        *[stat.alias(stat_name) for stat_name, stat in stats.items()],
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        F.sum(F.when(~is_inlier, F.col("frequency")).otherwise(0)).alias(
            "outlier_count"
        ),
    )


def describe_approximately(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles per key and non-empty column.

    Runs in one pass and shuffles only quantile sketches. Each quartile's rank is off by at most
    ``rank_error`` times the count.
    """
    accuracy = math.ceil(1 / rank_error)
    approx_quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        _unpivot_values(df, keys, value_cols)
        .groupBy(*columns(keys), "column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *[
                approx_quartiles[position].alias(name)
                for position, name in enumerate(QUARTILES)
            ],
            F.max("value").alias("max_value"),
        )
    )


def _add_cumulative_rank(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's cumulative frequency as ``_rank``, plus the value count and sum per key."""
    value = F.col("value")
    frequency = F.col("frequency")
    totals = {"value_count": F.sum(frequency), "_value_sum": F.sum(value * frequency)}
    if frequencies.count() <= get_min_rows_per_salt(frequencies.sparkSession):
        key_window = Window.partitionBy(*columns(keys))
        totals = {name: total.over(key_window) for name, total in totals.items()}
        rank = F.sum(frequency).over(key_window.orderBy(value))
        return frequencies.withColumns({**totals, "_rank": rank})
    key_totals = frequencies.groupBy(*columns(keys)).agg(
        *[t.alias(n) for n, t in totals.items()]
    )
    ranked = cumulative_sum(frequencies, keys, [value], frequency, "_rank")
    return lookup(ranked, materialize(key_totals, "totals"), keys, null_equal=True)


def _unpivot_values(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    measures = [
        nan_to_null(column(name).cast("double")).alias(name) for name in value_cols
    ]
    wide = df.select(*columns(id_cols), *measures)
    long = wide.unpivot(columns(id_cols), columns(value_cols), "column_name", "value")
    return long.filter(F.col("value").isNotNull())


def _quantile(probability: float) -> Column:
    """Build an aggregate that interpolates a quantile from the cumulative counts in ``_rank``."""
    position = (F.col("value_count") - 1) * probability
    lower = F.min(F.when(F.col("_rank") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("_rank") > F.ceil(position), F.col("value")))
    interpolated = lower + (position - F.floor(position)) * (upper - lower)
    return F.when(lower == upper, lower).otherwise(interpolated)
