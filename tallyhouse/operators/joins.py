"""Joins with match indicators, alignment of results by key, and reports of missing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.functions.numbers import int_divide
from tallyhouse.operators.ordering import number_rows, number_within
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.skew import balanced_join, lookup
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.tables import materialize

# Items are grouped into blocks so that each block's bitmask fits in one bigint.
_BLOCK_ITEMS = 64


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    right_on: Sequence[str] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_equal: bool = False,
    indicator: str | None = None,
) -> DataFrame:
    """Perform a skew-safe inner, left, right or full join.

    Join keys appear once, under their left-side names. Other columns present on both sides get
    ``suffixes``. ``indicator`` names an added column containing ``both``, ``left_only`` or
    ``right_only``, which distinguishes an unmatched row from a match whose columns are all null.
    """
    right = right.withColumnsRenamed(dict(zip(right_on or on, on, strict=True)))
    shared = [name for name in left.columns if name in right.columns and name not in on]
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in shared}).withColumn(
            flag, F.lit(1)
        )
        for side, suffix, flag in zip(
            (left, right), suffixes, ("_in_left", "_in_right")
        )
    )

    if how == "right":
        merged = balanced_join(right, left, on, "left", null_equal=null_equal)
    elif how == "full":
        left_keys = left.select(*columns(on)).distinct()
        right_only = lookup(right, left_keys, on, "left_anti", null_equal=null_equal)
        merged = balanced_join(left, right, on, "left", null_equal=null_equal)
        merged = merged.unionByName(right_only, allowMissingColumns=True)
    else:
        merged = balanced_join(left, right, on, how, null_equal=null_equal)

    merged = merged.select(*columns(dict.fromkeys(left.columns + right.columns)))
    if indicator:
        match_type = (
            F.when(F.col("_in_right").isNull(), "left_only")
            .when(F.col("_in_left").isNull(), "right_only")
            .otherwise("both")
        )
        merged = merged.withColumn(indicator, match_type)
    return merged.drop("_in_left", "_in_right")


def align_on_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine DataFrames that each have one row per key, as a null-safe full outer join would.

    A key missing from an input gets nulls in that input's columns. The inputs are unioned and
    grouped, which takes a single shuffle regardless of how many there are.
    """
    value_cols = [name for df in dfs for name in df.columns if name not in keys]
    if len(set(value_cols)) < len(value_cols):
        raise ValueError(
            f"aligned frames may share key columns only, not any of {value_cols}"
        )
    value_aggs = [F.max(column(name)).alias(name) for name in value_cols]
    return union_all(dfs).groupBy(*columns(keys)).agg(*value_aggs)


def not_in(
    df: DataFrame, key: str, excluded: DataFrame, null_aware: bool = False
) -> DataFrame:
    """Return the rows whose ``key`` has no match in ``excluded``, using an anti join.

    With ``null_aware`` this follows SQL's ``NOT IN``: any null key in ``excluded`` empties the
    result, and a null key is kept only if ``excluded`` is empty. Spark's built-in null-aware anti
    join broadcasts ``excluded`` regardless of its size; this implementation does not.
    """
    excluded_keys = excluded.select(column(key)).distinct()
    unmatched = lookup(df, excluded_keys, [key], "left_anti")
    if not null_aware:
        return unmatched
    has_null = excluded_keys.agg(F.bool_or(column(key).isNull())).scalar()
    return unmatched.filter(has_null.isNull() | (~has_null & column(key).isNotNull()))


def join_siblings(
    df: DataFrame, key: str, row_id: str, where: Column, carry: Sequence[str]
) -> DataFrame:
    """Self-join each row that matches ``where`` to every other row with the same non-null ``key``.

    The other row's id and ``carry`` columns are prefixed with ``sibling_``. The result has one row
    per pair, so this is meant for inspecting a small selection. To fill missing values, use
    :func:`tallyhouse.operators.groups.fill_nulls_from_group`, which scales linearly.
    """
    sibling_cols = [column(name).alias(f"sibling_{name}") for name in (row_id, *carry)]
    pairs = balanced_join(
        df.filter(where), df.select(column(key), *sibling_cols), [key]
    )
    return pairs.filter(column(row_id) != column(f"sibling_{row_id}"))


def join_by_position(
    df: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    position_col: str,
    label_order: Sequence[Column],
) -> DataFrame:
    """Join each row to the n-th label with the same keys, where n is its 1-based ``position_col``.

    Rows whose position exceeds the number of labels get nulls, and extra labels are ignored.
    """
    numbered = number_within(labels, keys, label_order, position_col)
    return lookup(df, numbered, [*keys, position_col])


def find_missing_combinations(
    observed: DataFrame, keys: Sequence[str], items: DataFrame, item_col: str
) -> DataFrame:
    """For each key in ``observed``, return the rows of ``items`` that never occur with it.

    ``items`` has one row per ``item_col``. The result has the key columns, ``block`` and
    ``missing``, an array of up to 64 item structs. Blocks and arrays ascend by ``item_col``, so a
    caller can sort the compact result before expanding the arrays with ``inline``.

    Keys are never cross-joined with individual items. Each key has one bitmask per block of 64
    items, so no group, array or broadcast grows with the number of items or keys.
    """
    items = materialize(items, "items")
    index = F.col("_item_no") - 1
    numbered = number_rows(items, [column(item_col)], "_item_no").withColumns(
        {
            "block": int_divide(index, _BLOCK_ITEMS),
            "_bit": (index % _BLOCK_ITEMS).cast("int"),
        }
    )
    item_row = F.struct(*columns(dict.fromkeys([item_col, *items.columns])))
    blocks = numbered.groupBy("block").agg(
        F.sort_array(F.collect_list(item_row)).alias("_items")
    )

    bit_positions = numbered.select(column(item_col), "block", "_bit")
    item_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))
    observed_masks = checkpoint(
        lookup(observed.select(*columns([*keys, item_col])), bit_positions, [item_col])
        .groupBy(*columns(keys), "block")
        .agg(F.bit_or(item_mask).alias("_mask"))
    )

    last_block = max(items.count() - 1, 0) // _BLOCK_ITEMS
    block_ids = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last_block)))
    key_blocks = (
        observed_masks.select(*columns(keys)).distinct().withColumn("block", block_ids)
    )
    masks = (
        observed_masks.unionByName(key_blocks.withColumn("_mask", F.lit(0)))
        .groupBy(*columns(keys), "block")
        .agg(F.bit_or("_mask").alias("_mask"))
    )
    missing = F.filter("_items", lambda _, bit: F.getbit("_mask", bit) == 0).alias(
        "missing"
    )
    return lookup(masks, blocks, ["block"], "inner").select(
        *columns(keys), "block", missing
    )
