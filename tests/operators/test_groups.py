from pyspark.sql import functions as F

from tallyhouse.operators import groups
from tests.support import assert_rows, make_df, get_physical_plan

SCHEMA = "`id ` int, `the.key` string, value string"
ROWS = [
    (3, "p", "B"),
    (1, "p", None),
    (2, "p", "A"),
    (5, None, "C"),
    (4, None, None),
    (6, "q", None),
]


def test_first_and_last_per_key_group_nulls_together(spark):
    df = make_df(spark, SCHEMA, ROWS)
    first_df = groups.first_per_key(df, ["the.key"], ["id "])
    assert_rows(first_df, [(1, "p", None), (4, None, None), (6, "q", None)])
    assert_rows(
        groups.last_per_key(df, ["the.key"], ["id "]), [ROWS[0], ROWS[3], ROWS[5]]
    )
    assert "partial_min" in get_physical_plan(
        first_df
    ) and "Window" not in get_physical_plan(first_df)


def test_find_duplicate_rows_returns_rows_dropped_by_first_per_key(spark, any_scale):
    duplicates_df = groups.find_duplicate_rows(
        make_df(spark, SCHEMA, ROWS), ["the.key"], "id "
    )
    assert_rows(
        duplicates_df.select("`id `", "kept_id", "copy_no"),
        [(2, 1, 2), (3, 1, 3), (5, 4, 2)],
    )


def test_fill_nulls_uses_first_non_null_in_group_and_skips_null_keys(spark, any_scale):
    filled_df = groups.fill_nulls_from_group(
        make_df(spark, SCHEMA, ROWS), "the.key", "value", "id "
    )
    assert_rows(filled_df, [(1, "p", "A"), *(row for row in ROWS if row[0] != 1)])


def test_group_count_is_null_for_null_keys_or_no_matching_rows(spark, any_scale):
    df = make_df(spark, SCHEMA, ROWS)
    counts_df = groups.attach_group_count(
        df, ["the.key"], "n", F.col("value").isNotNull()
    )
    expected = [(1, 2), (2, 2), (3, 2), (4, None), (5, None), (6, None)]
    assert_rows(counts_df.select("`id `", "n"), expected)


def test_latest_period_compares_columns_in_order(spark):
    months_df = make_df(
        spark, "year int, month int", [(2023, 12), (2024, 2), (2024, 1)]
    )
    assert groups.get_latest_period(months_df, ["year", "month"]) == (2024, 2)
    assert groups.get_latest_period(months_df.limit(0), ["year", "month"]) is None
