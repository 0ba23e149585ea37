"""Normalize four sport-specific schedule layouts into a single games table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_count
from tallyhouse.functions.text import decode_marker, is_digits, is_repeated_header
from tallyhouse.operators.groups import last_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.schedules.pages import parse_and_report, parse_pages
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv_positional, round_trip_csv, write_csv
from tallyhouse.sources.html_tables import (
    cells_by_position,
    explode_rows,
    with_column_names,
)


@dataclass(frozen=True)
class Layout:
    """Zero-based column positions and parsing rules for a sport's schedule table.

    A repeated header row is identified by the text ``header`` at position ``header_at``.
    ``numbered_only`` keeps only rows whose first cell is a number, which also excludes playoffs.
    ``other_side`` replaces markers other than blank or ``@``; by default they pass through.
    """

    marker: int
    opponent: int
    result: int
    attendance: int | None
    header: str | None = None
    header_at: int | None = None
    numbered_only: bool = False
    other_side: str | None = None


LAYOUTS = {
    "baseball": Layout(
        marker=4, opponent=5, result=6, attendance=11, header="Tm", header_at=3
    ),
    "basketball": Layout(
        marker=5, opponent=6, result=7, attendance=13, header="Date", header_at=1
    ),
    "hockey": Layout(marker=2, opponent=3, result=6, attendance=10),
    "football": Layout(
        marker=8,
        opponent=9,
        result=5,
        attendance=None,
        numbered_only=True,
        other_side="away",
    ),
}

_METADATA_COLUMNS = ["url", "row_no", "sport", "season", "team_code"]


def read_games(pages: DataFrame, sports: Sequence[str] = tuple(LAYOUTS)) -> DataFrame:
    """Parse games from the given sports' schedule pages in one pass, without writing any files."""
    return extract_games(
        explode_rows(parse_pages(_filter_schedule_pages(pages, sports)))
    )


def publish_games(
    pages: DataFrame,
    folder: str,
    sports: Sequence[str] = tuple(LAYOUTS),
    keep_raw: bool = False,
) -> DataFrame:
    """Write games to ``<folder>/games`` as CSV partitioned by sport and season, and read them back.

    Pages without a table are listed in ``<folder>/failed_pages``. With ``keep_raw``, each sport's
    raw rows are first staged in ``<folder>/raw/<sport>``, and games are extracted from those files.
    """
    tables = parse_and_report(
        _filter_schedule_pages(pages, sports), f"{folder}/failed_pages"
    )
    rows_df = (
        _stage_raw_tables(tables, sports, f"{folder}/raw")
        if keep_raw
        else explode_rows(tables)
    )
    return round_trip_csv(
        extract_games(rows_df), f"{folder}/games", partition_by=["sport", "season"]
    )


def extract_games(rows_df: DataFrame) -> DataFrame:
    """Filter out non-game rows and extract each game's fields from the ``cells`` array."""
    return rows_df.filter(_is_game()).select(
        *_METADATA_COLUMNS,
        parse_count(F.get("cells", 0), "int").alias("game_no"),
        decode_marker(
            _get_cell("marker"), "home", {"@": "away"}, _get_layout_field("other_side")
        ).alias("side"),
        _get_cell("opponent").alias("opponent"),
        _get_cell("result").alias("result"),
        parse_count(_get_cell("attendance")).alias("attendance"),
    )


def _filter_schedule_pages(pages: DataFrame, sports: Sequence[str]) -> DataFrame:
    return pages.filter(
        (F.col("page_kind") == "schedule") & F.col("sport").isin(*sports)
    )


def _get_layout_field(field_name: str) -> Column:
    """Return an expression that looks up a :class:`Layout` field for each row's sport."""
    cases = [
        F.when(F.col("sport") == sport, getattr(LAYOUTS[sport], field_name))
        for sport in LAYOUTS
    ]
    return F.coalesce(*cases)


def _get_cell(field_name: str) -> Column:
    return F.get("cells", _get_layout_field(field_name))


def _is_game() -> Column:
    passes_number_check = ~_get_layout_field("numbered_only") | is_digits(
        F.get("cells", 0)
    )
    return passes_number_check & ~is_repeated_header(
        _get_cell("header_at"), _get_layout_field("header")
    )


def _stage_raw_tables(
    tables: DataFrame, sports: Sequence[str], folder: str
) -> DataFrame:
    """Write each sport's raw rows as CSV using its most common header, and read them back."""
    header_counts = with_column_names(tables).groupBy("sport", "names").count()
    headers_by_sport = dict(
        last_per_key(header_counts, ["sport"], ["count"])
        .select("sport", "names")
        .collect()
    )

    def stage_sport(sport: str) -> DataFrame:
        column_names = headers_by_sport.get(sport, [])
        rows_df = explode_rows(tables.filter(F.col("sport") == sport))
        path = f"{folder}/{sport}"
        write_csv(
            rows_df.select(*_METADATA_COLUMNS, *cells_by_position(column_names)), path
        )

        positional_names = [f"cell_{position}" for position in range(len(column_names))]
        schema = rows_df.select(
            *_METADATA_COLUMNS, *cells_by_position(positional_names)
        ).schema
        staged_df = read_csv_positional(
            rows_df.sparkSession, path, schema, keep_empty_text=True
        )
        extra_cells = F.from_json(
            F.coalesce("extra_cells", F.lit("[]")), "array<string>"
        )
        return staged_df.select(
            *_METADATA_COLUMNS,
            F.concat(F.array(*positional_names), extra_cells).alias("cells"),
        )

    return union_all(
        run_concurrently(tables.sparkSession, [partial(stage_sport, s) for s in sports])
    )
