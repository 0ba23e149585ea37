"""Pivots, unions and column name cleanup."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns, normalize_name, unique_headers
from tallyhouse.functions.numbers import nan_to_null, infer_narrowest_type
from tallyhouse.functions.text import empty_to_null


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column that identifies each row's source."""
    return union_all(
        [df.select(F.lit(label).alias(tag_col), "*") for label, df in dfs.items()]
    )


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    labels: Mapping[object, str],
    aggregates: Column | Mapping[str, Column],
) -> DataFrame:
    """Pivot to one row per key, with a column for each ``pivot_col`` value listed in ``labels``.

    Columns are named by label for a single aggregate, or ``<name>_<label>`` for named aggregates.
    Combinations with no rows are null. Listing the values avoids an extra pass to discover them.
    """
    if isinstance(aggregates, Column):
        aggs_by_prefix = {"": aggregates}
    else:
        aggs_by_prefix = {
            f"{name}_": aggregate for name, aggregate in aggregates.items()
        }
    aggregated = df.groupBy(*columns([*keys, pivot_col])).agg(
        *[
            aggregate.alias(f"_cell_{prefix}")
            for prefix, aggregate in aggs_by_prefix.items()
        ]
    )
    pivot_exprs = [
        F.max(F.when(column(pivot_col) == value, column(f"_cell_{prefix}"))).alias(
            prefix + label
        )
        for prefix in aggs_by_prefix
        for value, label in labels.items()
    ]
    return aggregated.groupBy(*columns(keys)).agg(*pivot_exprs)


def crosstab(
    df: DataFrame, keys: Sequence[str], pivot_col: str, labels: Mapping[object, str]
) -> DataFrame:
    """Count rows by key and pivot value. Combinations with no rows are null, not 0."""
    return pivot(df, keys, pivot_col, labels, F.count("*"))


def with_row_total(
    df: DataFrame, value_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the row-wise sum of ``value_cols``, ignoring nulls."""
    return df.withColumn(
        output_col, sum(F.coalesce(col, F.lit(0)) for col in columns(value_cols))
    )


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values are always null."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: nan_to_null(column(name)) for name in float_cols})


def normalize_names(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`normalize_name` to all columns. Raise ``ValueError`` if the names collide."""
    names = [normalize_name(name, drop) for name in df.columns]
    name_counts = Counter(names)
    colliding = [old for old, new in zip(df.columns, names) if name_counts[new] > 1]
    if colliding:
        raise ValueError(f"these column names collide once normalized: {colliding}")
    return df.toDF(*names)


def get_header_names(header_row: DataFrame) -> list[str] | None:
    """Return unique column names from the first row's values, or None if there are no rows."""
    header_values = F.array(
        *[empty_to_null(col.cast("string")) for col in columns(header_row.columns)]
    )
    first_row = header_row.select(unique_headers(header_values)).first()
    return None if first_row is None else first_row[0]


def promote_header(df: DataFrame, row_number_col: str) -> DataFrame:
    """Use the lowest-numbered row as the header and drop it. ``row_number_col`` must be unique."""
    min_row_number = df.agg(F.min(column(row_number_col))).first()[0]
    if min_row_number is None:
        return df
    header_row = df.filter(column(row_number_col) == min_row_number).drop(
        row_number_col
    )
    renames = dict(zip(header_row.columns, get_header_names(header_row)))
    return df.filter(column(row_number_col) != min_row_number).toDF(
        *[renames.get(old, old) for old in df.columns]
    )


def infer_types(df: DataFrame, keep_text: Sequence[str] = ()) -> DataFrame:
    """Cast each string column to the narrowest type that fits all of its values.

    Inference scans every row. List columns with leading zeros, such as ZIP codes, in ``keep_text``.
    """
    string_cols = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in keep_text
    ]
    if not string_cols:
        return df
    inferred_types = df.agg(
        *[infer_narrowest_type(col) for col in columns(string_cols)]
    ).first()
    return df.withColumns(
        {
            name: column(name).cast(t)
            for name, t in zip(string_cols, inferred_types)
            if t
        }
    )
