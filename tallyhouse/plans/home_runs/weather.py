"""Compare the distributions of home runs and games across weather conditions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.operators.distributions import compare_distributions, value_counts
from tallyhouse.operators.skew import balanced_join, shuffle_join

WEATHER_SCHEMA = """
    game_date string, venue_name string, temperature int, other_weather string, wind string
"""

_GAME_KEY = ["game_date", "ballpark"]
_SHARE_COLUMNS = ("home_run_percent", "game_percent")


def attach_weather(hits: DataFrame, games: DataFrame) -> DataFrame:
    """Join hits to weather reports on date and ballpark, dropping rows that contain nulls.

    Ballpark names match case-insensitively. A doubleheader produces two rows per hit.
    """
    return balanced_join(
        _prepare_for_join(hits, "ballpark"),
        _prepare_for_join(games, "venue_name"),
        _GAME_KEY,
    ).select(
        "record_id",
        *_GAME_KEY,
        "true_distance",
        "exit_velocity",
        "launch_angle",
        "temperature",
        "other_weather",
        "wind",
    )


def compute_temperature_lift(
    hits: DataFrame, games: DataFrame, min_temp: int, max_temp: int
) -> DataFrame:
    """Compare each temperature's share of all home runs and games, then filter to the range."""
    shares = _compare_shares(hits, games, "temperature")
    return shares.filter(F.col("temperature").between(min_temp, max_temp))


def compute_day_type_lift(hits: DataFrame, games: DataFrame, top_n: int) -> DataFrame:
    """Compare home run and game shares for the ``top_n`` day types in each distribution."""
    shares = _compare_shares(hits, games, "other_weather", top_n)
    return shares.withColumnRenamed("other_weather", "day_type")


def _compare_shares(
    hits: DataFrame, games: DataFrame, weather_col: str, top_n: int | None = None
) -> DataFrame:
    """Compare shares, weighting by hits * reports to avoid materializing :func:`attach_weather`."""
    hit_counts = value_counts(_prepare_for_join(hits, "ballpark"), _GAME_KEY, "hits")
    report_counts = value_counts(
        _prepare_for_join(games, "venue_name"), [*_GAME_KEY, weather_col], "reports"
    )
    pair_counts = shuffle_join(hit_counts, report_counts, _GAME_KEY).withColumn(
        "pairs", F.expr("hits * reports")
    )
    return compare_distributions(
        pair_counts, games, weather_col, _SHARE_COLUMNS, top_n, weights=("pairs", None)
    )


def _prepare_for_join(df: DataFrame, ballpark_col: str) -> DataFrame:
    """Normalize the join keys and drop rows that contain nulls."""
    join_keys = {
        "game_date": parse_date(F.col("game_date")),
        "ballpark": F.lower(ballpark_col),
    }
    return df.withColumns(join_keys).dropna()
