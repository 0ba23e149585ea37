"""Clean and summarize home run tracking data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import Bin, classify_ranges
from tallyhouse.operators.cleaning import drop_sentinel_rows
from tallyhouse.operators.distributions import binned_summary, value_counts
from tallyhouse.operators.ordering import top_and_bottom
from tallyhouse.operators.quantiles import assign_quantile_tiers, quantiles
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.tables import read_table

HOME_RUNS_SCHEMA = """
    record_id bigint, game_date string, batter string, ballpark string, exit_velocity double,
    elevation_angle double, horizontal_angle double, apex double, true_distance double,
    num_of_parks int, hit_class int, video_url string, path_url string
"""

MEASURES = [
    "exit_velocity",
    "launch_angle",
    "horizontal_angle",
    "apex",
    "true_distance",
]

# Contact types by launch angle in degrees; anything steeper is a pop up.
CONTACT_BANDS = [
    Bin("Ground Ball", 10, includes_upper=False),
    Bin("Line Drive", 25),
    Bin("Fly Ball", 50),
]
STEEPEST_CONTACT = "Pop Up"

# Tier labels for the quartiles of home run counts per ballpark, from lowest to highest.
PARK_TIERS = ["Unfriendly", "Not Friendly", "Friendly", "Very Friendly"]

# Exit velocity bins in miles per hour.
VELOCITY_BANDS = range(60, 150, 5)


def read_home_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``home_runs`` table."""
    return read_table(spark, data_dir, "home_runs", HOME_RUNS_SCHEMA)


def clean_hits(home_runs: DataFrame) -> DataFrame:
    """Drop hits with a missing measure (stored as the sentinel 0) and add ``contact_type``."""
    hits = home_runs.drop("hit_class", "video_url", "path_url")
    hits = drop_sentinel_rows(
        hits.withColumnRenamed("elevation_angle", "launch_angle"), MEASURES
    )
    contact_type = classify_ranges(
        F.col("launch_angle"), CONTACT_BANDS, above=STEEPEST_CONTACT
    )
    return hits.withColumn("contact_type", contact_type)


def filter_ground_balls(home_runs: DataFrame) -> DataFrame:
    """Return raw home runs with a positive launch angle in the ground ball range.

    These are inside-the-park home runs or tracking errors, and are worth reviewing manually.
    """
    angle = F.col("elevation_angle")
    ground_balls = home_runs.filter((angle > 0) & (angle < CONTACT_BANDS[0].upper))
    output_columns = ["record_id", "game_date", "batter", "ballpark", "exit_velocity"]
    return ground_balls.select(*output_columns, angle.alias("launch_angle"))


def batter_leaderboard(hits: DataFrame) -> DataFrame:
    """Rank batters by home run count, adding the total number of batters to every row."""
    counts = checkpoint(value_counts(hits, ["batter"], "home_run_count", dropna=False))
    batter_count = counts.agg(F.count("*")).scalar()
    return counts.withColumn("batter_count", batter_count).orderBy(
        F.desc("home_run_count"), "batter"
    )


def assign_ballpark_tiers(hits: DataFrame) -> DataFrame:
    """Count home runs per ballpark and assign each park a tier by quartile."""
    counts = checkpoint(
        value_counts(hits, ["ballpark"], "total_home_runs", dropna=False)
    )
    return assign_quantile_tiers(counts, "total_home_runs", PARK_TIERS, "tier")


def get_top_and_bottom_ballparks(
    hits: DataFrame, k: int = 5, count_threshold: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` ballparks by home run count.

    Parks with ``count_threshold`` or fewer home runs hosted only occasional games. They are
    excluded from the ranking but still count toward the quartiles.
    """
    eligible_parks = assign_ballpark_tiers(hits).filter(
        F.col("total_home_runs") > count_threshold
    )
    ranked = top_and_bottom(eligible_parks, "total_home_runs", "ballpark", k)
    return ranked.select("list_end", "place", *eligible_parks.columns)


def contact_summary(hits: DataFrame) -> DataFrame:
    """Compute the hit count and mean launch angle per contact type."""
    return hits.groupBy("contact_type").agg(
        F.count("*").alias("hit_count"),
        F.avg("launch_angle").alias("mean_launch_angle"),
    )


def summarize_distance_by_velocity(hits: DataFrame) -> DataFrame:
    """Compute the hit count and mean distance per exit velocity bin.

    Every row also includes the overall 90th percentiles of exit velocity and distance.
    """
    aggregates = [
        F.count("*").alias("hit_count"),
        F.avg("true_distance").alias("mean_distance"),
    ]
    aliases = {"exit_velocity": "velocity_p90", "true_distance": "distance_p90"}
    percentiles = quantiles(hits, list(aliases), [0.9])
    return binned_summary(
        hits, "exit_velocity", VELOCITY_BANDS, aggregates
    ).withColumns(
        {
            alias: F.lit(percentiles[measure][0]).cast("double")
            for measure, alias in aliases.items()
        }
    )
