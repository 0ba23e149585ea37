from datetime import date, datetime

from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.dates import Month
from tallyhouse.functions.geo import BoundingBox, in_bounding_box, make_point
from tallyhouse.session import configured
from tests.support import assert_maps


def test_parsing_requires_valid_dates_and_timestamps_in_exact_format(spark):
    invalid_inputs = [
        "2023-02-29 10:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29 23:59:60",
        "2024-02-29T10:00:00",
        "2024-02-29 10:00:00.5",
        "2024-02-29 10:00:00\n",
        "2024-2-29 10:00:00",
        "0000-01-01 00:00:00",
        "2024-02-29",
    ]
    valid_cases = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    assert_maps(
        spark,
        "string",
        dates.parse_timestamp,
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )
    date_cases = {
        "2013-06-30": date(2013, 6, 30),
        "2013-06-31": None,
        "2013/06/30": None,
        "2013": None,
    }
    assert_maps(spark, "string", dates.parse_date, date_cases)


def test_date_parts_preserves_time_in_session_timezone_dst_gap(spark):
    def build_date_parts_struct(timestamp):
        return F.struct(*dates.date_parts(timestamp).values())

    cases = {datetime(2024, 3, 10, 2, 30, 5, 120): (2024, 3, 10, "02:30:05")}
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_maps(spark, "timestamp_ntz", build_date_parts_struct, cases)


def test_month_start_returns_null_for_invalid_month(spark):
    cases = {12: date(2022, 12, 1), 13: None, 0: None, None: None}
    assert_maps(
        spark, "int", lambda month: dates.month_start(F.lit(2022), month), cases
    )


def test_in_month_excludes_start_of_next_month(spark):
    cases = {date(2022, 12, 1): True, date(2022, 12, 31): True, date(2023, 1, 1): False}
    assert_maps(spark, "date", lambda day: dates.in_month(day, Month(2022, 12)), cases)


def test_in_months_matches_exact_year_month_pairs(spark):
    months = [Month(2000, 8), Month(2022, 8), Month(2010, 1)]
    cases = {
        (2000, 8): True,
        (2022, 8): True,
        (2010, 1): True,
        (2010, 8): False,
        (2000, 1): False,
    }
    assert_maps(
        spark,
        "array<int>",
        lambda pair: dates.in_months(pair[0], pair[1], months),
        cases,
    )


def test_points_require_both_coordinates_and_bounding_boxes_are_inclusive(spark):
    point_cases = {(-80.0, 40.0): (-80.0, 40.0), (-80.0, None): None}
    assert_maps(
        spark, "array<double>", lambda pair: make_point(pair[0], pair[1]), point_cases
    )
    box = BoundingBox(west=-85, east=-65, south=30, north=50)
    box_cases = {(-85.0, 50.0): True, (85.0, 40.0): False, (-70.0, 29.9): False}
    assert_maps(
        spark,
        "array<double>",
        lambda pair: in_bounding_box(pair[0], pair[1], box),
        box_cases,
    )
