"""Jobs over the ``schedule_pages`` and ``teams`` tables.

Jobs that write CSV accept an output folder, which must not already contain CSV files. It defaults
to a unique path under the cluster's shared folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.schedules import advantage, attendance, game_log, pages
from tallyhouse.plans.schedules.games import LAYOUTS, publish_games, read_games
from tallyhouse.plans.teams import read_teams
from tallyhouse.sources.folders import generate_unique_path
from tallyhouse.sources.html_tables import explode_cells
from tallyhouse.sources.tables import read_table


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table cell with its header, and flag pages without a table."""
    cells = explode_cells(pages.parse_pages(_read_pages(spark, data_dir)))
    return cells.select("url", "row_no", "col_no", "header", "cell", "failed")


def infer_schedule_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types across each sport's schedule tables."""
    return pages.infer_column_types(_read_pages(spark, data_dir))


def unnamed_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each sport's unnamed columns."""
    return pages.count_unnamed_column_values(_read_pages(spark, data_dir))


def clean_schedules(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the raw and cleaned schedules for all sports as CSV, and return the games."""
    return _read_and_publish_games(
        spark, data_dir, folder, list(LAYOUTS), keep_raw=True
    )


def home_advantage_vs_fill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write baseball games and compare each team's home advantage with its stadium occupancy."""
    games = _read_and_publish_games(spark, data_dir, folder, ["baseball"])
    return advantage.compute_advantage_vs_occupancy(games, read_teams(spark, data_dir))


def home_advantage_vs_elevation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write basketball and hockey games and compare home advantage with city elevation."""
    games = _read_and_publish_games(spark, data_dir, folder, ["basketball", "hockey"])
    return advantage.compute_advantage_vs_elevation(games, read_teams(spark, data_dir))


def football_home_advantage(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the raw and cleaned football schedules and compute home advantage by team name."""
    games = _read_and_publish_games(
        spark, data_dir, folder, ["football"], keep_raw=True
    )
    return advantage.compute_advantage_by_team_name(games, read_teams(spark, data_dir))


def football_game_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each football season's raw tables and full game log, including scores and playoffs."""
    folder = folder or generate_unique_path(spark, "game-log")
    return game_log.publish_game_logs(
        _read_pages(spark, data_dir), read_teams(spark, data_dir), folder
    )


def home_advantage(
    spark: SparkSession, data_dir: str, absent_as_null: bool = False
) -> DataFrame:
    """Rank teams by home advantage within each sport and season."""
    return advantage.home_advantage(
        read_games(_read_pages(spark, data_dir)), absent_as_null
    )


def home_rate_vs_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each baseball team's home win rate with team and season mean stadium occupancy."""
    games = read_games(_read_pages(spark, data_dir), ["baseball"])
    return advantage.home_rate_vs_fill(games, read_teams(spark, data_dir))


def home_advantage_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize home advantage by sport and season."""
    return advantage.compute_advantage_by_sport(
        read_games(_read_pages(spark, data_dir))
    )


def home_result_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate results by team and side."""
    return advantage.build_result_crosstab(read_games(_read_pages(spark, data_dir)))


def melt_weekly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide attendance tables into one row per team and week."""
    return attendance.extract_weekly_attendance(_read_pages(spark, data_dir))


def label_attendance_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each league's sorted team names to attendance rows and compare with the page labels."""
    return attendance.label_by_position(
        _read_pages(spark, data_dir), read_teams(spark, data_dir)
    )


def attach_weekly_attendance(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the wide attendance table and join its weekly attendance to each football game."""
    folder = folder or generate_unique_path(spark, "attendance")
    return attendance.attach_attendance(
        _read_pages(spark, data_dir), read_teams(spark, data_dir), folder
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_pages", pages.PAGES_SCHEMA)


def _read_and_publish_games(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    sports: Sequence[str],
    keep_raw: bool = False,
) -> DataFrame:
    folder = folder or generate_unique_path(spark, "schedules")
    return publish_games(_read_pages(spark, data_dir), folder, sports, keep_raw)
