"""Row numbers, running sums and rankings that never sort a whole table or key in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.operators.skew import lookup, row_salt
from tallyhouse.sources.folders import checkpoint

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_BITS = 33

# A page that ends within this many rows uses a top-k scan instead of a full sort.
_TOP_K_ROWS = 1_000


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort with a salt to avoid skew. A plain sort would send all tied rows to one task."""
    return df.orderBy(*order_by, row_salt(df))


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "row_no"
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive row numbers starting at 1.

    The sorted rows are checkpointed to fix the range partition boundaries. A row's number is its
    position in its partition plus the sizes of all preceding partitions. Only the partition sizes
    are collected to the driver.
    """
    indexed = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(column(output_col), _POSITION_BITS).cast("int")
    position = column(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    prior_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    ]
    offsets = F.from_json(
        F.lit(json.dumps([*accumulate(prior_sizes, initial=1)])), "array<long>"
    )
    return indexed.withColumn(output_col, F.get(offsets, partition_id) + position)


def cumulative_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of a non-null ``amount`` per key, including the current row.

    ``order_by`` should be unique within a key. Range partitioning splits a large key into segments;
    each segment is summed independently and then offset by the total of the preceding segments.
    """
    ranged = df.repartitionByRange(*columns(keys), *order_by)
    ranged = checkpoint(
        ranged.withColumns({"_range": F.spark_partition_id(), output_col: amount})
    )
    segment_key = F.struct("_range", *columns(keys))

    prior_segments = Window.partitionBy(*columns(keys)).orderBy("_range")
    prior_segments = prior_segments.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range", *columns(keys))
        .agg(F.sum(column(output_col)).alias("_total"))
        .select(
            segment_key.alias("_piece"),
            F.sum("_total").over(prior_segments).alias("_carried"),
        )
        .dropna(subset="_carried")
    )

    within_segment = Window.partitionBy("_range", *columns(keys)).orderBy(*order_by)
    within_segment = within_segment.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_sums = ranged.withColumn(
        output_col, F.sum(column(output_col)).over(within_segment)
    )
    # Only one key can span each partition boundary, so there are fewer offsets than partitions.
    return (
        partial_sums.join(F.broadcast(offsets), segment_key == F.col("_piece"), "left")
        .withColumn(output_col, column(output_col) + F.coalesce("_carried", F.lit(0)))
        .drop("_range", "_piece", "_carried")
    )


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str = "row_no",
) -> DataFrame:
    """Add row numbers starting at 1 within each key. Safe for skewed keys."""
    return cumulative_sum(df, keys, order_by, F.lit(1), output_col)


def running_total(
    df: DataFrame, keys: Sequence[str], time_col: str, amount: Column, output_col: str
) -> DataFrame:
    """Add the running total of ``amount`` per key, up to and including each row's time.

    Rows with the same time share a total. Nulls are skipped, and the total is null until the
    first non-null amount.
    """
    totals = totals_to_date(df, keys, time_col, amount, output_col)
    return lookup(df, totals, [*keys, time_col], null_equal=True)


def totals_to_date(
    df: DataFrame, keys: Sequence[str], time_col: str, amount: Column, output_col: str
) -> DataFrame:
    """Return the values of :func:`running_total`, with one row per key and time.

    Amounts are first summed per time. One window then runs across months and a second within each
    month, so neither processes all rows of a key. Nothing is checkpointed, so the result can be
    used as a view.
    """
    increments = (
        df.groupBy(*columns([*keys, time_col]))
        .agg(F.sum(amount).alias("_step"))
        .withColumn("_month", F.trunc(column(time_col).cast("date"), "month"))
    )
    prior_months = Window.partitionBy(*columns(keys)).orderBy("_month")
    prior_months = prior_months.rowsBetween(Window.unboundedPreceding, -1)
    opening_balances = (
        increments.groupBy(*columns(keys), "_month")
        .agg(F.sum("_step").alias("_step"))
        .withColumns(
            {"_step": F.sum("_step").over(prior_months), "_opening": F.lit(True)}
        )
    )
    # An opening balance has a null time, so it sorts before that month's increments.
    within_month = Window.partitionBy(*columns(keys), "_month").orderBy(
        column(time_col)
    )
    return (
        increments.unionByName(opening_balances, allowMissingColumns=True)
        .withColumn(output_col, F.sum("_step").over(within_month))
        .filter(F.col("_opening").isNull())
        .select(*columns([*keys, time_col, output_col]))
    )


def top_ranked(
    df: DataFrame, order_by: Sequence[Column], k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows with their ranks. Each task emits only its local top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).withColumn(output_col, rank)


def slice_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    limit: int,
    offset: int = 0,
    output_col: str = "row_no",
) -> DataFrame:
    """Return one sorted page of rows, each with its global row number."""
    end = offset + limit
    if end <= _TOP_K_ROWS:
        ranked = top_ranked(df, order_by, end, output_col)
    else:
        ranked = number_rows(df, order_by, output_col)
    return ranked.filter(column(output_col).between(offset + 1, end)).orderBy(
        column(output_col)
    )


def top_and_bottom(df: DataFrame, sort_col: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top and bottom ``k`` rows by ``sort_col`` descending, ``tiebreaker`` ascending.

    Nulls sort last. Adds ``list_end`` (``top`` or ``bottom``) and the rank as ``place``. With fewer
    than ``2 * k`` rows, some appear in both lists. ``df`` is read three times, so pass a
    materialized or checkpointed DataFrame.
    """
    top_order = [
        column(sort_col).desc_nulls_last(),
        column(tiebreaker).asc_nulls_last(),
    ]
    bottom_order = [
        column(sort_col).asc_nulls_first(),
        column(tiebreaker).desc_nulls_first(),
    ]
    row_count = df.agg(F.count("*")).scalar()
    top = top_ranked(df, top_order, k, "place").withColumn("list_end", F.lit("top"))
    bottom = top_ranked(df, bottom_order, k, "place").withColumns(
        {"place": row_count + 1 - F.col("place"), "list_end": F.lit("bottom")}
    )
    return top.unionByName(bottom)
