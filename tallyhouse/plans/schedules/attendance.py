"""Process wide-format football attendance tables (one row per team, one column per week)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_count
from tallyhouse.operators.joins import join_by_position
from tallyhouse.operators.skew import balanced_join, lookup
from tallyhouse.plans.schedules.games import extract_games
from tallyhouse.plans.schedules.pages import parse_and_report, parse_pages
from tallyhouse.plans.teams import TEAM_KEY
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.html_tables import (
    cells_by_name,
    explode_data_rows,
    explode_rows,
    with_column_names,
)

# Bye weeks count as zero attendance.
_ATTENDANCE_PLACEHOLDERS = {"Bye": 0}


def extract_weekly_attendance(pages: DataFrame) -> DataFrame:
    """Unpivot all week columns to one row per team and week. Unparseable attendance is null."""
    return _melt(parse_pages(_filter_by_page_kind(pages, "attendance")))


def label_by_position(pages: DataFrame, teams: DataFrame) -> DataFrame:
    """Match rows by position to the league's sorted team names and compare with the page labels.

    This recovers team names for tables with missing row labels and flags any mismatches.
    """
    league_key = ["sport", "league"]
    rows = explode_data_rows(parse_pages(_filter_by_page_kind(pages, "attendance")))
    rows = checkpoint(
        rows.select("url", "row_no", *league_key, F.get("cells", 0).alias("page_label"))
    )
    team_names = teams.select(*league_key, "team_name", "team_code").dropna()
    sort_order = [F.col("team_name"), F.col("team_code")]
    labelled = join_by_position(rows, team_names, league_key, "row_no", sort_order)
    label_matches = F.coalesce(
        F.col("team_name") == F.col("page_label"), F.lit(False)
    ).alias("agrees")
    return labelled.select(
        "url", F.col("row_no").cast("int"), "team_name", "page_label", label_matches
    )


def attach_attendance(pages: DataFrame, teams: DataFrame, output_dir: str) -> DataFrame:
    """Left join football games, including byes, to attendance on team, season and week.

    Writes wide tables to ``<output_dir>/attendance`` and failures to ``<output_dir>/failed_pages``.
    """
    page_filter = (F.col("page_kind") == "attendance") | (F.col("sport") == "football")
    tables = parse_and_report(pages.filter(page_filter), f"{output_dir}/failed_pages")
    wide_tables = _filter_by_page_kind(tables, "attendance")
    _write_wide(wide_tables, f"{output_dir}/attendance")

    games = extract_games(explode_rows(_filter_by_page_kind(tables, "schedule")))
    games = lookup(games, teams.select(*TEAM_KEY, "team_name"), TEAM_KEY).select(
        "url",
        "row_no",
        "season",
        "team_name",
        F.col("game_no").alias("week"),
        "side",
        "result",
    )
    join_keys = ["season", "team_name", "week"]
    return balanced_join(
        games, _melt(wide_tables).select(*join_keys, "attendance"), join_keys, "left"
    )


def _filter_by_page_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(F.col("page_kind") == kind)


def _melt(tables: DataFrame) -> DataFrame:
    week = F.regexp_extract("header", r"\AWeek ([0-9]+)\z", 1).try_cast("int")
    attendance = parse_count(F.get("cells", "col_no"), words=_ATTENDANCE_PLACEHOLDERS)
    return (
        explode_data_rows(tables)
        .select("*", F.posexplode("headers").alias("col_no", "header"))
        .withColumns(
            {"week": week, "team_name": F.get("cells", 0), "attendance": attendance}
        )
        .filter(F.col("week").isNotNull())
        .select("url", "row_no", "week", "season", "team_name", "attendance")
    )


def _write_wide(tables: DataFrame, output_dir: str) -> None:
    """Write the tables to CSV, aligning columns by name to the longest season's header."""
    named_tables = with_column_names(tables)
    widest_header = (
        named_tables.agg(F.max(F.struct(F.size("names"), "names"))["names"]).first()[0]
        or []
    )
    metadata_cols = ["url", "row_no", "season", "league"]
    write_csv(
        explode_data_rows(named_tables).select(
            *metadata_cols, *cells_by_name(widest_header)
        ),
        output_dir,
    )
