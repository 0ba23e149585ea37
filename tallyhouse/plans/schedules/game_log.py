"""Build full football game logs from raw tables whose column names are in a second header row."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.markup import (
    extract_cell_texts,
    extract_header_html,
    extract_table_html,
)
from tallyhouse.functions.text import is_digits
from tallyhouse.operators.reshape import promote_header, union_all
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.schedules.pages import parse_and_report
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import round_trip_csv
from tallyhouse.sources.html_tables import explode_rows
from tallyhouse.sources.tables import create_empty_df, create_local_df

# Map output columns to source headers. Columns with a blank header are selected by position.
_STRING_COLUMNS = {
    "week": "Week",
    "weekday": "Day",
    "game_date": "Date",
    "opponent": "Opp",
    "overtime": "OT",
    "team_record": "Rec",
}
_SCORE_COLUMNS = {"points": "Tm", "opponent_points": "Opp.1"}
_RESULT_POSITION, _MARKER_POSITION = 5, 8

_METADATA_COLUMNS = ["url", "row_no", "team_code"]
_LOG_SCHEMA = """
    url string, row_no int, season int, team_name string, week string, weekday string,
    game_date string, side string, opponent string, result string, overtime string,
    team_record string, points int, opponent_points int
"""


def publish_game_logs(pages: DataFrame, teams: DataFrame, folder: str) -> DataFrame:
    """Write and return every football schedule body row, including byes, playoffs and dividers.

    Writes each season's raw rows to ``<folder>/raw``, the game log to ``<folder>/log``, and pages
    without a table to ``<folder>/failed_pages``.
    """
    spark = pages.sparkSession
    is_football = F.col("sport") == "football"
    group_headers = extract_cell_texts(
        extract_header_html(extract_table_html(F.col("html"), "games"), rows_up=1)
    )
    schedules = pages.filter(is_football & (F.col("page_kind") == "schedule"))
    tables = parse_and_report(
        schedules.withColumn("groups", group_headers), f"{folder}/failed_pages"
    )

    row_widths = F.transform(F.array_append("rows.cells", F.col("headers")), F.size)
    seasons = tables.groupBy("season").agg(
        F.min_by("groups", "url").alias("groups"),
        F.min_by("headers", "url").alias("headers"),
        F.max(F.array_max(row_widths)).alias("width"),
    )
    import_tasks = [
        partial(_import_season, tables, season, folder) for season in seasons.collect()
    ]
    game_log = create_empty_df(spark, _LOG_SCHEMA)
    if import_tasks:
        team_names = teams.filter(is_football).select("team_code", "team_name")
        games = lookup(
            union_all(run_concurrently(spark, import_tasks)), team_names, ["team_code"]
        )
        game_log = games.select(*game_log.columns)
    return round_trip_csv(game_log, f"{folder}/log", partition_by=["season"])


def _import_season(tables: DataFrame, season: Row, folder: str) -> DataFrame:
    """Stage one season's raw rows as CSV and map them to the game log columns.

    The CSV keeps both header rows of the season's first page; the second provides the column names.
    """
    header_df = create_local_df(
        tables.sparkSession,
        [("url", 0, "team_code", season.headers)],
        "url string, row_no int, team_code string, cells array<string>",
    )
    body_df = explode_rows(tables.filter(F.col("season") == season.season)).select(
        *header_df.columns
    )
    group_headers = dict(enumerate(season.groups))
    raw_names = [
        f"{group_headers.get(i) or 'Unnamed'}: {i}" for i in range(season.width)
    ]
    cell_columns = [F.get("cells", i).alias(name) for i, name in enumerate(raw_names)]
    raw_df = header_df.union(body_df).select(*_METADATA_COLUMNS, *cell_columns)
    named_df = promote_header(
        round_trip_csv(raw_df, f"{folder}/raw/{season.season}"), "row_no"
    )

    # Spark resolves column names case-insensitively, so select by the position of the exact name.
    column_names = named_df.columns[len(_METADATA_COLUMNS) :]
    positional_df = named_df.toDF(*_METADATA_COLUMNS, *map(str, range(season.width)))

    def get_column_at(position: int) -> Column:
        return (
            F.col(str(position))
            if position < season.width
            else F.lit(None).cast("string")
        )

    def get_column(name: str) -> Column:
        return get_column_at([*column_names, name].index(name))

    return positional_df.select(
        *_METADATA_COLUMNS,
        F.lit(season.season).alias("season"),
        get_column_at(_RESULT_POSITION).alias("result"),
        F.when(get_column_at(_MARKER_POSITION).isNull(), "home")
        .otherwise("away")
        .alias("side"),
        *[
            get_column(source).alias(target)
            for target, source in _STRING_COLUMNS.items()
        ],
        *[
            F.when(
                is_digits(get_column(source)), get_column(source).try_cast("int")
            ).alias(target)
            for target, source in _SCORE_COLUMNS.items()
        ],
    )
