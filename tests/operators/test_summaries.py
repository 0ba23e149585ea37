from pyspark.sql import functions as F

from tallyhouse.operators import distributions
from tallyhouse.operators.rates import outcome_counts, with_rate_gap
from tests.support import assert_rows, make_df


def make_letters_df(spark, text):
    return make_df(
        spark,
        "letter string",
        [(None if letter == "-" else letter,) for letter in text],
    )


def test_value_counts_and_proportions_exclude_nulls_by_default(spark):
    df = make_letters_df(spark, "aaab-")
    assert_rows(distributions.value_counts(df, ["letter"]), [("a", 3), ("b", 1)])
    with_nulls_df = distributions.value_counts(df, ["letter"], dropna=False)
    assert_rows(with_nulls_df, [("a", 3), ("b", 1), (None, 1)])
    assert_rows(
        distributions.proportions(df, "letter", "share"), [("a", 0.75), ("b", 0.25)]
    )


def test_compare_distributions_computes_percentages_before_top_n(spark):
    first_df = make_letters_df(spark, "aabc-")
    second_df = make_letters_df(spark, "dddab")
    comparison_df = distributions.compare_distributions(
        first_df, second_df, "letter", ("p", "q"), top=2
    )
    assert_rows(
        comparison_df, [("a", 50, 20, 30), ("b", 25, None, None), ("d", None, 60, None)]
    )


def test_out_of_range_values_are_grouped_in_null_bin(spark):
    df = make_df(spark, "x double", [(59.0,), (60.0,), (64.0,), (70.0,)])
    summary_df = distributions.binned_summary(df, "x", range(60, 70, 5), [F.avg("x")])
    assert_rows(summary_df, [(None, 64.5), (60, 62.0)])
    assert_rows(distributions.histogram(df, "x", 10, "n"), [(60, 3), (70, 1)])


def test_win_rate_with_no_losses_is_defined_unless_absent_as_null(spark):
    games_df = make_df(spark, "side string, result string", zip("hhaaa", "WWWLT"))
    side_filters = {side: F.col("side") == side for side in "ha"}
    aggregates = outcome_counts(
        side_filters, F.col("result") == "W", F.col("result") == "L"
    )
    counts_df = games_df.agg(*[count.alias(name) for name, count in aggregates.items()])
    assert_rows(with_rate_gap(counts_df, "h", "a"), [(2, 0, 1, 1, 1.0, 0.5, 0.5)])
    absent_as_null_df = with_rate_gap(counts_df, "h", "a", absent_as_null=True)
    assert_rows(absent_as_null_df, [(2, 0, 1, 1, None, 0.5, None)])
