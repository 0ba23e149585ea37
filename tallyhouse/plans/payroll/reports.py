"""Payroll reports on the joined sheets.

The join fans out each salary across the player's performance and team rows, so a traded player
counts in full for each team. The summaries avoid materializing this fan-out by pre-aggregating
each sheet per player and using the row counts as weights.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.text import recode
from tallyhouse.operators.correlation import correlate_over_join
from tallyhouse.operators.distributions import value_counts
from tallyhouse.operators.joins import merge
from tallyhouse.operators.reshape import pivot, with_row_total
from tallyhouse.operators.skew import lookup, shuffle_join
from tallyhouse.plans.payroll.sheets import Sheets
from tallyhouse.sources.folders import checkpoint

# The pitching positions: l or r is the throwing hand, and -s marks a starter.
POSITION_COLUMNS = {
    "lhp": "reliever_left",
    "lhp-s": "starter_left",
    "rhp": "reliever_right",
    "rhp-s": "starter_right",
}
POSITION_LABELS = {
    "lhp": "Reliever (L)",
    "lhp-s": "Starter (L)",
    "rhp": "Reliever (R)",
    "rhp-s": "Starter (R)",
}
LEAGUE_COLUMNS = {"American": "american", "National": "national"}

# Dollars per unit of scaled salary, which is used as the marker size in scatter plots.
SALARY_UNIT = 100_000
KEY_STATISTICS = ["velocity_mean", "spin_mean", "runs_scored"]


def merge_sheets(sheets: Sheets) -> DataFrame:
    """Join salaries to statistics, teams and leagues to produce the summaries' detail rows.

    Player names are spelled differently across sheets, so the performance sheet's is also kept.
    """
    suffixes = ("", "_in_statistics")
    merged = merge(sheets.salary, sheets.performance, ["player_id"], suffixes=suffixes)
    merged = merge(merged, sheets.team.drop("player_name"), ["player_id"])
    return lookup(merged, sheets.team_names, ["team_code"])


def payroll_by_team(sheets: Sheets) -> DataFrame:
    """Return each team's pitcher payroll by position and in total, sorted by ascending total."""
    payrolls = _aggregate_payroll_by_position(_get_pitcher_pay(sheets))
    with_totals = with_row_total(
        payrolls, list(POSITION_COLUMNS.values()), "total_salary"
    )
    return with_totals.orderBy("total_salary", "team_name")


def payroll_by_league(sheets: Sheets) -> DataFrame:
    """Return pitcher payroll by team name and position, repeated for each league with that team."""
    pitcher_pay = checkpoint(_get_pitcher_pay(sheets))
    league_teams = pitcher_pay.select("league", "team_name").dropna().distinct()
    return (
        league_teams.join(_aggregate_payroll_by_position(pitcher_pay), "team_name")
        .select("league", "team_name", *POSITION_COLUMNS.values())
        .orderBy("league", "team_name")
    )


def summarize_pay_by_position_league(sheets: Sheets) -> DataFrame:
    """Compute the mean and maximum salary per position, pivoted by league."""
    league_pay = _aggregate_pay_by_team(sheets).filter(
        F.col("league").isin(*LEAGUE_COLUMNS)
    )
    label = recode(F.col("player_position"), POSITION_LABELS)
    labelled = league_pay.withColumn("position_label", label).dropna(
        subset="position_label"
    )
    aggregations = {
        "mean": ratio(F.sum("payroll"), F.sum("paid")),
        "max": F.max("highest"),
    }
    return pivot(labelled, ["position_label"], "league", LEAGUE_COLUMNS, aggregations)


def count_minimum_pay(sheets: Sheets, floor: float) -> DataFrame:
    """Return the lowest salary and counts of joined rows whose salary is ``floor`` or null."""
    salary = F.col("salary")
    team_counts = value_counts(sheets.team, ["player_id"], "teams")
    players = sheets.salary.groupBy("player_id").agg(
        F.min(salary).alias("lowest"),
        F.count_if(salary == floor).alias("at_floor"),
        F.count_if(salary.isNull()).alias("no_salary"),
    )
    players = shuffle_join(
        players, _count_performance_rows(sheets), ["player_id"], "left"
    )
    weight = F.coalesce("performances", F.lit(1)) * F.coalesce("teams", F.lit(1))
    totals = shuffle_join(players, team_counts, ["player_id"], "left").agg(
        F.min("lowest").alias("min_salary"),
        F.coalesce(F.sum(weight * F.col("at_floor")), F.lit(0)).alias("at_floor"),
        F.coalesce(F.sum(weight * F.col("no_salary")), F.lit(0)).alias("no_salary"),
    )
    return totals.withColumn("on_minimum", F.col("at_floor") + F.col("no_salary"))


def join_pay_and_performance(sheets: Sheets) -> DataFrame:
    """Join scaled, non-null salaries to each player's pitching statistics."""
    statistics = sheets.performance.select("player_id", *KEY_STATISTICS)
    return merge(_scale_salaries(sheets), statistics, ["player_id"])


def compute_pay_correlations(sheets: Sheets) -> DataFrame:
    """Correlate salary and statistics over the rows of :func:`join_pay_and_performance`."""
    salaries = _scale_salaries(sheets).select("player_id", "salary_scaled")
    statistics = sheets.performance.select("player_id", *KEY_STATISTICS)
    return correlate_over_join(salaries, statistics, "player_id")


def match_team_codes(sheets: Sheets) -> DataFrame:
    """Join the team sheet to the team lookup, flagging unmatched codes as ``right_only``."""
    joined = merge(
        sheets.team_names, sheets.team, ["team_code"], "right", indicator="match_type"
    )
    return joined.select(*sheets.team.columns, "team_name", "league", "match_type")


def _scale_salaries(sheets: Sheets) -> DataFrame:
    scaled = (F.col("salary") / SALARY_UNIT).alias("salary_scaled")
    return sheets.salary.dropna(subset="salary").select(
        "player_id", "player_name", scaled
    )


def _count_performance_rows(sheets: Sheets) -> DataFrame:
    return value_counts(sheets.performance, ["player_id"], "performances")


def _aggregate_pay_by_team(sheets: Sheets) -> DataFrame:
    """Compute the sum, count and maximum of joined salaries per known team and position."""
    player_pay = sheets.salary.groupBy("player_id", "player_position").agg(
        F.sum("salary").alias("payroll"),
        F.count("salary").alias("paid"),
        F.max("salary").alias("highest"),
    )
    stint_counts = value_counts(sheets.team, ["player_id", "team_code"], "stints")
    joined = shuffle_join(
        player_pay, _count_performance_rows(sheets), ["player_id"], "left"
    )
    weight = F.coalesce("performances", F.lit(1)) * F.col("stints")
    team_pay = (
        shuffle_join(joined, stint_counts, ["player_id"])
        .groupBy("team_code", "player_position")
        .agg(
            F.sum(weight * F.col("payroll")).alias("payroll"),
            F.sum(weight * F.col("paid")).alias("paid"),
            F.max("highest").alias("highest"),
        )
    )
    return shuffle_join(team_pay, sheets.team_names, ["team_code"])


def _get_pitcher_pay(sheets: Sheets) -> DataFrame:
    is_pitcher = F.col("player_position").isin(*POSITION_COLUMNS)
    pay = _aggregate_pay_by_team(
        sheets._replace(salary=sheets.salary.filter(is_pitcher))
    )
    return pay.dropna(subset="team_name")


def _aggregate_payroll_by_position(pitcher_pay: DataFrame) -> DataFrame:
    """Pivot payroll by position: null if it has no players, 0 if all their salaries are null."""
    payroll = F.coalesce(F.sum("payroll"), F.lit(0.0))
    return pivot(
        pitcher_pay, ["team_name"], "player_position", POSITION_COLUMNS, payroll
    )
