import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import numbers
from tallyhouse.functions.numbers import Bin
from tallyhouse.session import configured
from tests.awkward_tables import INF, NAN
from tests.support import assert_maps, make_df, collect_rows


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_integer_accepts_only_ascii_integers_in_bigint_range(spark):
    valid_cases = {"7": 7, "  -007 ": -7, "+3": 3, "9223372036854775807": 2**63 - 1}
    invalid_inputs = [
        "",
        "n/a",
        "12.0",
        "1e3",
        "1,000",
        "\t7",
        "7\n",
        "- 7",
        "٣",
        "9223372036854775808",
        None,
    ]
    assert_maps(
        spark,
        "string",
        numbers.parse_integer,
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_parse_count_strips_commas_and_maps_special_values(spark):
    cases = {
        "61,250": 61250,
        "Bye": 0,
        "bye": None,
        "7*": None,
        "-1": None,
        "3000000000": None,
    }
    assert_maps(
        spark,
        "string",
        lambda text: numbers.parse_count(text, "int", {"Bye": 0}),
        cases,
    )


def test_invalid_division_returns_null(spark):
    cases = {200.0: 2.5, 0.0: None, NAN: None, None: None}
    assert_maps(spark, "double", lambda total: numbers.percent(F.lit(5), total), cases)
    cases = {100: 19, -100: -19, 0: None}
    assert_maps(
        spark, "bigint", lambda divisor: numbers.int_divide(F.lit(1999), divisor), cases
    )
    assert_maps(
        spark, "bigint", lambda n: numbers.int_divide(n, -1), {7: -7, -(2**63): None}
    )


def test_classify_ranges_respects_inclusive_and_exclusive_bounds(spark):
    bins = [Bin("low", 10, includes_upper=False), Bin("mid", 25)]
    cases = {9.9: "low", 10.0: "mid", 25.0: "mid", 25.1: "high", NAN: None, None: None}
    assert_maps(
        spark,
        "double",
        lambda value: numbers.classify_ranges(value, bins, "high"),
        cases,
    )


def test_bin_center_is_right_closed_and_bin_lower_edge_is_left_closed(spark):
    centers = {20.0: 20, 22.5: 20, 22.6: 25, -2.5: -5, -2.4: 0, INF: None, 1e300: None}
    assert_maps(spark, "double", lambda value: numbers.bin_center(value, 5), centers)
    edges = {
        59.9: None,
        60.0: 60,
        64.9: 60,
        65.0: 65,
        150.0: None,
        INF: None,
        NAN: None,
    }
    assert_maps(
        spark, "double", lambda value: numbers.bin_lower_edge(value, 60, 150, 5), edges
    )


def test_is_finite_is_never_null(spark):
    cases = {0.0: True, INF: False, -INF: False, NAN: False, None: False}
    assert_maps(spark, "double", numbers.is_finite, cases)


def test_sum_as_decimal_avoids_intermediate_overflow(spark):
    df = make_df(
        spark, "n bigint", [(2**63 - 1,), (2**63 - 1,), (-(2**63),)]
    ).coalesce(1)
    assert collect_rows(df.agg(numbers.sum_as_decimal(F.col("n")))) == [(2**63 - 2,)]
