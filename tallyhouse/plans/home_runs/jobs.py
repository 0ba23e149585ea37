"""Jobs over the ``home_runs`` and ``game_weather`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.distributions import histogram
from tallyhouse.operators.quantiles import box_plot_stats, describe_numeric
from tallyhouse.plans.home_runs import hits, weather
from tallyhouse.sources.tables import read_table


def clean_home_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unused columns and hits with missing measures, and label each hit by contact type."""
    return _read_clean_hits(spark, data_dir).drop("record_id")


def ground_ball_home_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home runs with a launch angle in the ground ball range."""
    return hits.filter_ground_balls(hits.read_home_runs(spark, data_dir))


def describe_home_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the five measures of the cleaned hits to confirm that no sentinel values remain."""
    return describe_numeric(_read_clean_hits(spark, data_dir), hits.MEASURES)


def batter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank batters by home run count and include the total number of batters."""
    return hits.batter_leaderboard(_read_clean_hits(spark, data_dir))


def ballpark_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ballpark a hitter-friendliness tier based on its home run count."""
    return hits.assign_ballpark_tiers(_read_clean_hits(spark, data_dir))


def ballpark_top_and_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five regularly used ballparks by home run count."""
    return hits.get_top_and_bottom_ballparks(_read_clean_hits(spark, data_dir))


def contact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit count and mean launch angle per contact type."""
    return hits.contact_summary(_read_clean_hits(spark, data_dir))


def distance_by_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hit distance by exit velocity bin."""
    return hits.summarize_distance_by_velocity(_read_clean_hits(spark, data_dir))


def launch_angle_histogram(
    spark: SparkSession, data_dir: str, width: int = 5
) -> DataFrame:
    """Count hits per launch angle bin."""
    return histogram(
        _read_clean_hits(spark, data_dir), "launch_angle", width, "hit_count"
    )


def park_count_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the number of parks where each hit would be a home run."""
    return box_plot_stats(_read_clean_hits(spark, data_dir), "num_of_parks")


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each home run to the weather for its game."""
    return weather.attach_weather(
        _read_clean_hits(spark, data_dir), _read_game_weather(spark, data_dir)
    )


def temperature_lift(
    spark: SparkSession, data_dir: str, low: int = 65, high: int = 75
) -> DataFrame:
    """Compare the share of home runs with the share of games for each temperature in the range."""
    return weather.compute_temperature_lift(
        _read_clean_hits(spark, data_dir),
        _read_game_weather(spark, data_dir),
        low,
        high,
    )


def day_type_lift(spark: SparkSession, data_dir: str, top: int = 11) -> DataFrame:
    """Compare the share of home runs with the share of games for the most common day types."""
    return weather.compute_day_type_lift(
        _read_clean_hits(spark, data_dir), _read_game_weather(spark, data_dir), top
    )


def _read_clean_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits.clean_hits(hits.read_home_runs(spark, data_dir))


def _read_game_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_weather", weather.WEATHER_SCHEMA)
