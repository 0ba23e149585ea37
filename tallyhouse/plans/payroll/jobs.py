"""Jobs that read the ``pitcher_sheets`` and ``teams`` tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import count_duplicates, profile_columns
from tallyhouse.operators.quantiles import describe_numeric
from tallyhouse.operators.reshape import union_all, union_tagged
from tallyhouse.plans.payroll import reports
from tallyhouse.plans.payroll.sheets import STATISTICS, Sheets, read_sheets

# The league's minimum salary for the season, in dollars.
MINIMUM_SALARY = 570_500


def profile_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of every column in the four sources."""
    return _for_each_sheet(read_sheets(spark, data_dir), profile_columns)


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each of the four sources."""
    return _for_each_sheet(read_sheets(spark, data_dir), count_duplicates)


def describe_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize salaries and pitching statistics, with exact quartiles."""
    sheets = read_sheets(spark, data_dir)
    return describe_numeric(
        union_all([sheets.salary, sheets.performance]), ["salary", *STATISTICS]
    )


def team_sheet_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the codes on the team sheet against the team lookup."""
    return reports.match_team_codes(read_sheets(spark, data_dir))


def merged_player_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four sources into one row per combination of salary, performance and team rows."""
    return reports.merge_sheets(read_sheets(spark, data_dir))


def payroll_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams by pitcher payroll, split by position."""
    return reports.payroll_by_team(read_sheets(spark, data_dir))


def payroll_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's pitcher payroll by league."""
    return reports.payroll_by_league(read_sheets(spark, data_dir))


def pay_by_position_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum salary by position and league."""
    return reports.summarize_pay_by_position_league(read_sheets(spark, data_dir))


def pay_vs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each non-null salary to the player's pitching statistics."""
    return reports.join_pay_and_performance(read_sheets(spark, data_dir))


def pitcher_pay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between salary, velocity, spin and runs allowed."""
    return reports.compute_pay_correlations(read_sheets(spark, data_dir))


def minimum_pay_count(
    spark: SparkSession, data_dir: str, floor: int = MINIMUM_SALARY
) -> DataFrame:
    """Count players on the minimum salary, most of whom have a null salary in the source."""
    return reports.count_minimum_pay(read_sheets(spark, data_dir), floor)


def _for_each_sheet(
    sheets: Sheets, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_tagged(
        {name: check(sheet) for name, sheet in sheets._asdict().items()}, "sheet"
    )
