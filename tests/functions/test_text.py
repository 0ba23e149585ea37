from pyspark.sql import functions as F

from tallyhouse.functions import text
from tallyhouse.functions.names import normalize_name, unique_headers
from tests.support import assert_maps


def test_split_first_preserves_whitespace_and_remaining_commas(spark):
    cases = {
        "1 Elm St, Avon, TN": ["1 Elm St", " Avon, TN"],
        "1 Elm St": ["1 Elm St", None],
        "É,": ["É", ""],
        None: [None, None],
    }
    assert_maps(spark, "string", lambda value: F.array(*text.split_first(value)), cases)


def test_part_from_right_splits_on_commas_and_periods(spark):
    cases = {
        "1 N. Elm, Avon, TN": " Elm",
        "Avon, TN": None,
        ",Avon,TN": None,
        "a.b.c,d,e": None,
    }
    assert_maps(spark, "string", lambda value: text.part_from_right(value, 3), cases)
    commas_only = {"1 N. Elm, Avon, TN": "1 N. Elm"}
    assert_maps(
        spark, "string", lambda value: text.part_from_right(value, 3, ","), commas_only
    )


def test_recode_can_swap_values(spark):
    cases = {1: 2, 2: 1, 3: 3, None: None}
    assert_maps(spark, "int", lambda value: text.recode(value, {1: 2, 2: 1}), cases)


def test_decode_marker_preserves_unknown_markers_unless_default_is_set(spark):
    def decode_with_and_without_default(marker):
        without_default = text.decode_marker(marker, "home", {"@": "away"})
        return F.array(
            without_default, text.decode_marker(marker, "home", {"@": "away"}, "away")
        )

    cases = {None: ["home", "home"], "@": ["away", "away"], "N": ["N", "away"]}
    assert_maps(spark, "string", decode_with_and_without_default, cases)


def test_is_repeated_header_and_is_digits(spark):
    cases = {"Tm": True, "Tm.1": True, "tm": False, None: False}
    assert_maps(
        spark, "string", lambda cell: text.is_repeated_header(cell, "Tm"), cases
    )
    assert_maps(
        spark,
        "string",
        text.is_digits,
        {"17": True, "": False, "1\n": False, "²": False},
    )


def test_normalize_name_removes_substrings_in_order():
    substrings = ("/mmbtu", "_1000_lb", "_lbs")
    assert normalize_name("NOx Rate (lbs/mmBtu)", substrings) == "nox_rate"
    assert normalize_name("Steam Load (1000 lb)", substrings) == "steam_load"
    assert normalize_name("Owner's Name, Full", substrings) == "owners_name_full"


def test_unique_headers_fills_blanks_and_suffixes_duplicates(spark):
    cases = {
        ("Opp", None, "Opp", "opp", "Opp"): [
            "Opp",
            "Unnamed: 1",
            "Opp.1",
            "opp",
            "Opp.2",
        ]
    }
    assert_maps(spark, "array<string>", unique_headers, cases)
