"""Read the four source datasets for the payroll reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import nans_to_null
from tallyhouse.plans.teams import read_teams
from tallyhouse.sources.tables import read_table

STATISTICS = [
    "velocity_mean",
    "velocity_max",
    "velocity_std",
    "spin_mean",
    "spin_max",
    "spin_std",
    "runs_scored",
]
SHEETS_SCHEMA = f"""
    sheet string, player_id bigint, player_name string, player_position string, salary double,
    team_code string, {", ".join(f"{name} double" for name in STATISTICS)}
"""


class Sheets(NamedTuple):
    """Three player-level sheets and the team lookup. Traded players have multiple team rows."""

    salary: DataFrame
    team: DataFrame
    performance: DataFrame
    team_names: DataFrame


def read_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    """Split ``pitcher_sheets`` by sheet, converting NaN to null, and load the baseball teams."""
    all_sheets = nans_to_null(
        read_table(spark, data_dir, "pitcher_sheets", SHEETS_SCHEMA)
    )
    baseball_teams = read_teams(spark, data_dir).filter(F.col("sport") == "baseball")

    def select_sheet(name: str, *columns: str) -> DataFrame:
        return all_sheets.filter(F.col("sheet") == name).select(
            "player_id", "player_name", *columns
        )

    return Sheets(
        salary=select_sheet("salary", "player_position", "salary"),
        team=select_sheet("team", "team_code"),
        performance=select_sheet("performance", *STATISTICS),
        team_names=baseball_teams.select("team_code", "team_name", "league"),
    )
