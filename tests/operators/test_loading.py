from pyspark.sql import functions as F

from tallyhouse.operators.loading import (
    TouchedMonths,
    find_new_rows,
    assign_surrogate_keys,
    validate_against,
)
from tests.support import assert_rows, make_df


def test_validation_reports_first_failed_check(spark, any_scale):
    sales = [(1, 1, 5), (None, 9, 9), (1, 1, 6), (1, None, 5)]
    sales_df = make_df(spark, "qty int, id int, price int", sales)
    products_df = make_df(
        spark, "id int, price int", [(1, 5), (1, 5), (2, 6), (None, 5)]
    )
    validated_df = validate_against(
        sales_df, {"quantity": F.col("qty") > 0, "product": products_df}
    )
    assert_rows(
        validated_df,
        [
            (1, 1, 5, None),
            (None, 9, 9, "quantity"),
            (1, 1, 6, "product"),
            (1, None, 5, "product"),
        ],
    )


def test_find_new_rows_skips_existing_keys_including_null(spark):
    existing_df = make_df(spark, "k int, v string", [(1, "old"), (None, "old")])
    batch_df = make_df(
        spark, "k int, v string", [(1, "new"), (None, "new"), (2, "new")]
    )
    assert_rows(find_new_rows(batch_df, existing_df, ["k"]), [(2, "new")])


def test_history_is_pruned_to_high_volume_months_and_batch_keys_in_low_volume_months(
    spark,
):
    schema = "year int, month int, key string"
    existing_df = make_df(
        spark, schema, [(2024, month, key) for month in (1, 2, 3) for key in "ab"]
    )
    batch_df = make_df(
        spark, schema, [(2024, 1, "a"), *[(2024, 3, key) for key in "axy"]]
    )
    affected_months = TouchedMonths.of(batch_df, max_quiet_rows=3)
    assert affected_months == ([(2024, 3)], [(2024, 1)])
    candidates_df = affected_months.candidates(existing_df, batch_df, ["key"])
    assert_rows(candidates_df, [(2024, 1, "a"), (2024, 3, "a"), (2024, 3, "b")])


def test_surrogate_keys_continue_from_existing_max_in_arrival_order(spark, any_scale):
    existing_df = make_df(spark, "id bigint, name string", [(1, "B"), (7, "A")])
    batch_df = make_df(spark, "name string, seen int", [("C", 3), ("B", 2), ("D", 1)])
    assignment = assign_surrogate_keys(batch_df, existing_df, ["name"], "id", ["seen"])
    assert_rows(assignment.rows, [("D", 1, 8), ("B", 2, 1), ("C", 3, 9)])
    assert_rows(assignment.new_rows, [("D", 1, 8), ("C", 3, 9)])
    assert assignment.last_id == 9
