"""Deduplication, null filling and counting within groups.

These use aggregations and lookup joins rather than window functions: a window would move each
group to one task, whereas partial aggregation reduces a skewed group before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.operators.ordering import number_within
from tallyhouse.operators.skew import lookup


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``. Null keys compare equal.

    Ties are broken by the remaining columns, so the result never depends on row order. The
    aggregation sorts by the keys, which is fastest with the most selective key first.
    """
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest ``order_by`` row; see :func:`first_per_key`."""
    return _extreme_per_key(df, keys, order_by, F.max)


def find_duplicate_rows(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the rows that deduplicating to the lowest ``row_id`` per key would remove.

    Adds ``kept_id``, the id of the retained row, and ``copy_no``, which numbers the duplicates
    from 2 in ``row_id`` order.
    """
    duplicate_keys = (
        df.groupBy(*columns(keys))
        .agg(F.min(column(row_id)).alias("kept_id"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
        .drop("_copies")
    )
    duplicate_rows = lookup(df, duplicate_keys, keys, "inner", null_equal=True)
    numbered = number_within(duplicate_rows, ["kept_id"], [column(row_id)], "copy_no")
    return numbered.filter(F.col("copy_no") > 1)


def fill_nulls_from_group(
    df: DataFrame, key: str, target: str, row_id: str
) -> DataFrame:
    """Fill nulls in ``target`` with the first non-null value, by ``row_id``, for the same ``key``.

    Only rows with a null ``target`` and a non-null ``key`` are joined; the others pass through
    without a shuffle.
    """
    needs_fill = column(target).isNull() & column(key).isNotNull()
    fill_values = (
        df.filter(column(target).isNotNull())
        .groupBy(column(key))
        .agg(F.min_by(column(target), column(row_id)).alias(target))
    )
    filled = lookup(df.filter(needs_fill).drop(target), fill_values, [key])
    return df.filter(~needs_fill).unionByName(filled)


def attach_group_count(
    df: DataFrame, keys: Sequence[str], output_col: str, where: Column | None = None
) -> DataFrame:
    """Add the group's row count to every row, counting only rows that match ``where`` if given.

    The count is null for groups with no matching rows and for rows with a null key.
    """
    filtered = df if where is None else df.filter(where)
    return lookup(
        df, filtered.groupBy(*columns(keys)).agg(F.count("*").alias(output_col)), keys
    )


def get_latest_period(df: DataFrame, period_cols: Sequence[str]) -> tuple | None:
    """Return the maximum value of ``period_cols`` as a tuple, or None if ``df`` is empty."""
    latest = df.agg(F.max(F.struct(*columns(period_cols)))).first()[0]
    return None if latest is None else tuple(latest)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    deduped = df.groupBy(*columns(keys)).agg(
        agg_fn(F.struct(*columns(sort_cols))).alias("_row")
    )
    return deduped.select(*columns(keys), "_row.*").select(*columns(df.columns))
