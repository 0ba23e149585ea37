"""Team lookup table shared by the schedule and payroll analyses."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import read_table

TEAMS_SCHEMA = """
    team_code string, sport string, team_name string, league string, capacity int, elevation_ft int
"""
TEAM_KEY = ["sport", "team_code"]


def read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``teams`` table, which has one row per sport and team code."""
    return read_table(spark, data_dir, "teams", TEAMS_SCHEMA)
