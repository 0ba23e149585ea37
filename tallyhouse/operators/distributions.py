"""Frequencies, proportions, histograms and comparisons between distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns, quote
from tallyhouse.functions.numbers import bin_lower_edge, bin_center, ratio
from tallyhouse.operators.joins import align_on_key
from tallyhouse.sources.folders import checkpoint


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str = "value_count",
    dropna: bool = True,
) -> DataFrame:
    """Count rows per distinct value of ``keys``. ``dropna`` excludes rows with a null key."""
    if dropna:
        df = df.dropna(subset=[quote(key) for key in keys])
    return df.groupBy(*columns(keys)).agg(F.count("*").alias(output_col))


def proportions(
    df: DataFrame,
    key: str,
    output_col: str,
    scale: float = 1.0,
    weight: str | None = None,
) -> DataFrame:
    """Return each value's proportion of the rows with a non-null ``key``, multiplied by ``scale``.

    If ``weight`` is given, rows are weighted by that column.
    """
    count_expr = F.count("*") if weight is None else F.sum(column(weight))
    counts = checkpoint(
        df.dropna(subset=[quote(key)])
        .groupBy(column(key))
        .agg(count_expr.alias(output_col))
    )
    total = counts.agg(F.sum(column(output_col))).scalar()
    return counts.withColumn(
        output_col, ratio(float(scale) * column(output_col), total)
    )


def compare_distributions(
    left: DataFrame,
    right: DataFrame,
    key: str,
    output_cols: tuple[str, str],
    top: int | None = None,
    weights: tuple[str | None, str | None] = (None, None),
) -> DataFrame:
    """Return each value's percentage in both DataFrames (``output_cols``) and the ``difference``.

    ``top`` keeps each side's largest percentages after they are computed, breaking ties by the
    smaller value. A value missing from one side has a null percentage there and a null difference.
    """
    distributions = []
    for df, output_col, weight in zip((left, right), output_cols, weights):
        percentages = proportions(df, key, output_col, scale=100, weight=weight)
        if top is not None:
            percentages = percentages.orderBy(
                column(output_col).desc(), column(key)
            ).limit(top)
        distributions.append(percentages)
    return align_on_key(distributions, [key]).withColumn(
        "difference", column(output_cols[0]) - column(output_cols[1])
    )


def histogram(
    df: DataFrame, measure: str, bin_width: int, output_col: str
) -> DataFrame:
    """Count rows per ``bin_center``, in right-closed bins centered on multiples of ``bin_width``."""
    centers = df.select(bin_center(column(measure), bin_width).alias("bin_center"))
    return value_counts(centers, ["bin_center"], output_col, dropna=False)


def binned_summary(
    df: DataFrame, measure: str, bin_edges: range, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate per ``band_low``, the lower edge of right-open bins starting at ``bin_edges``.

    Values outside all bins form one group with a null ``band_low``.
    """
    lower_edge = bin_lower_edge(
        column(measure), bin_edges.start, bin_edges.stop, bin_edges.step
    )
    return df.groupBy(lower_edge.alias("band_low")).agg(*aggregates)
