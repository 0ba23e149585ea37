from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tests.support import (
    assert_rows,
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
)

LEFT = [("a", "1"), ("a", "2"), ("b", "3"), (None, "4")]
RIGHT_ROWS = [("a", None), ("c", "6"), (None, "7"), (None, "8")]


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_null_safe_merge_matches_pandas(spark, any_scale, how):
    left_df = make_df(spark, "k string, v string", LEFT)
    right_df = make_df(spark, "r string, v string", RIGHT_ROWS)
    merged_df = joins.merge(
        left_df, right_df, ["k"], how, right_on=["r"], null_equal=True, indicator="m"
    )
    expected = pd.DataFrame(LEFT, columns=["k", "v"]).merge(
        pd.DataFrame(RIGHT_ROWS, columns=["k", "v"]),
        how.replace("full", "outer"),
        "k",
        indicator="m",
    )
    assert merged_df.columns == list(expected.columns)
    assert_rows(merged_df, expected.astype(object).where(expected.notna(), None).values)


def test_null_keys_do_not_match_by_default(spark):
    left_df = make_df(spark, "k string, v string", LEFT)
    right_df = make_df(spark, "k string, w string", RIGHT_ROWS)
    merged_df = joins.merge(left_df, right_df, ["k"], "full", indicator="m").where(
        "k IS NULL"
    )
    assert collect_multiset(merged_df, "m") == {("left_only",): 1, ("right_only",): 2}


def test_align_on_key_matches_null_keys(spark):
    first_df = make_df(spark, "k string, a int", [("x", 1), (None, 2)])
    second_df = make_df(spark, "k string, b int", [("y", 3), (None, 4)])
    aligned_df = joins.align_on_key([first_df, second_df], ["k"])
    assert_rows(aligned_df, [("x", 1, None), ("y", None, 3), (None, 2, 4)])
    with pytest.raises(ValueError, match="key columns only"):
        joins.align_on_key([first_df, first_df], ["k"])


@pytest.mark.parametrize("excluded", [[], [(1,)], [(1,), (None,)]])
def test_null_aware_not_in_matches_sql(spark, excluded):
    df = make_df(spark, "k int", [(1,), (2,), (None,)])
    excluded_df = make_df(spark, "k int", excluded)
    expected_df = spark.sql(
        "SELECT k FROM {a} WHERE k NOT IN (SELECT k FROM {b})", a=df, b=excluded_df
    )
    assert collect_multiset(
        joins.not_in(df, "k", excluded_df, null_aware=True)
    ) == collect_multiset(expected_df)
    assert {(2,), (None,)} <= set(collect_rows(joins.not_in(df, "k", excluded_df)))


def test_join_siblings_excludes_self_matches_and_null_keys(spark):
    df = make_df(spark, "k string, id string", [*LEFT, (None, "5")])
    pairs_df = joins.join_siblings(df, "k", "id", where=F.col("id") != "2", carry=[])
    assert_rows(pairs_df, [("a", "1", "2")])


def test_join_by_position_returns_null_for_out_of_range_positions(spark, any_scale):
    df = make_df(
        spark, "list string, at int", [("x", 1), ("x", 2), ("x", 3), (None, 1)]
    )
    labels_df = make_df(
        spark, "list string, label string", [("x", "b"), ("x", "B"), (None, "c")]
    )
    joined_df = joins.join_by_position(df, labels_df, ["list"], "at", [F.col("label")])
    assert_rows(
        joined_df, [("x", 1, "B"), ("x", 2, "b"), ("x", 3, None), (None, 1, None)]
    )


def test_finds_missing_combinations_across_multiple_blocks(spark, any_scale):
    item_ids = range(-5, 1400, 10)
    observed = {
        (owner, n) for owner, n in product([1, 3, 7], item_ids) if n % owner == 0
    } | {(9, 4)}
    items_df = make_df(spark, "name string, item int", [(f"#{n}", n) for n in item_ids])
    observed_df = make_df(spark, "owner int, item int", [*observed, *observed])
    missing_df = joins.find_missing_combinations(
        observed_df, ["owner"], items_df, "item"
    )
    pairs_df = missing_df.orderBy("owner", "block").select("owner", F.inline("missing"))
    expected = [
        (o, n, f"#{n}")
        for o, n in product([1, 3, 7, 9], item_ids)
        if (o, n) not in observed
    ]
    assert collect_rows(pairs_df) == expected
    assert "NestedLoop" not in get_physical_plan(
        pairs_df
    ) and "Cartesian" not in get_physical_plan(pairs_df)
