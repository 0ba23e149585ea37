"""Home advantage metrics and related factors.

Games are pre-aggregated to one record per team and season before joining to the team lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.rates import outcome_counts, with_rate_gap
from tallyhouse.operators.reshape import crosstab
from tallyhouse.operators.skew import lookup, shuffle_join
from tallyhouse.plans.teams import TEAM_KEY
from tallyhouse.sources.folders import checkpoint

# Maps schedule result codes to column names; -wo marks a game decided by a walk-off.
RESULT_COLUMNS = {
    "W": "wins",
    "L": "losses",
    "T": "ties",
    "W-wo": "walk_off_wins",
    "L-wo": "walk_off_losses",
}

_RATE_COLUMNS = ["home_rate", "away_rate", "rate_gap"]


def compute_team_records(games: DataFrame) -> DataFrame:
    """Compute home and away records, win rates and mean home attendance per sport, season and team.

    Walk-off wins count as wins and apply only to baseball home teams. Walk-off losses, ties
    and neutral-site games are excluded from the win and loss counts.
    """
    is_home = F.col("side") == "home"
    records = (
        games.filter(
            F.col("team_code").isNotNull() & F.col("side").isin("home", "away")
        )
        .groupBy("sport", "season", "team_code")
        .agg(
            *[count.alias(name) for name, count in _outcome_counts().items()],
            F.count_if(is_home).alias("home_games"),
            F.avg(F.when(is_home, F.col("attendance"))).alias("mean_home_crowd"),
        )
    )
    return with_rate_gap(records, "home", "away")


def home_advantage(games: DataFrame, absent_as_null: bool = False) -> DataFrame:
    """Return each team's home and away win rates and the gap between them, largest gap first.

    With ``absent_as_null``, the home or away rate is null if that split has no wins or no losses.
    """
    records = with_rate_gap(compute_team_records(games), "home", "away", absent_as_null)
    metrics = records.select("sport", "season", "team_code", *_RATE_COLUMNS)
    return metrics.orderBy(
        "sport", "season", F.desc_nulls_last("rate_gap"), "team_code"
    )


def compute_advantage_vs_occupancy(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's home advantage and mean venue occupancy percentage."""
    metrics = _with_occupancy(games, teams).select(
        "season", "team_code", *_RATE_COLUMNS, "fill_percent"
    )
    return metrics.orderBy("season", F.desc_nulls_last("rate_gap"), "team_code")


def home_rate_vs_fill(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's home win rate and occupancy, and the season's unweighted mean occupancy."""
    home_records = _with_occupancy(games.filter(F.col("side") == "home"), teams)
    home_records = checkpoint(
        home_records.select("season", "team_code", "home_rate", "fill_percent")
    )
    season_means = home_records.groupBy("season").agg(
        F.avg("fill_percent").alias("season_fill_percent")
    )
    joined = lookup(home_records, season_means, ["season"])
    return joined.orderBy("season", F.desc_nulls_last("home_rate"), "team_code")


def compute_advantage_vs_elevation(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's home advantage and, if it played home games, its venue elevation."""
    records = shuffle_join(
        compute_team_records(games),
        teams.select(*TEAM_KEY, "elevation_ft"),
        TEAM_KEY,
        "left",
    )
    elevation = F.when(F.col("home_games") > 0, F.col("elevation_ft")).alias(
        "elevation_ft"
    )
    metrics = records.select("sport", "season", "team_code", *_RATE_COLUMNS, elevation)
    return metrics.orderBy(
        "sport", "season", F.desc_nulls_last("rate_gap"), "team_code"
    )


def compute_advantage_by_team_name(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute home advantage, combining codes that share a team name and dropping unnamed ones."""
    team_names = teams.select(*TEAM_KEY, "team_name").dropna()
    totals = (
        shuffle_join(compute_team_records(games), team_names, TEAM_KEY)
        .groupBy("season", "team_name")
        .agg(*[F.sum(name).alias(name) for name in _outcome_counts()])
    )
    metrics = with_rate_gap(totals, "home", "away").select(
        "season", "team_name", *_RATE_COLUMNS
    )
    return metrics.orderBy("season", F.desc_nulls_last("rate_gap"), "team_name")


def compute_advantage_by_sport(games: DataFrame) -> DataFrame:
    """Count teams with a home advantage and average the win rates and gap per sport and season."""
    return (
        compute_team_records(games)
        .filter(F.col("rate_gap").isNotNull())
        .groupBy("sport", "season")
        .agg(
            F.count("*").alias("team_count"),
            F.count_if(F.col("rate_gap") > 0).alias("teams_better_at_home"),
            F.avg("home_rate").alias("mean_home_rate"),
            F.avg("away_rate").alias("mean_away_rate"),
            F.avg("rate_gap").alias("mean_gap"),
        )
    )


def build_result_crosstab(games: DataFrame) -> DataFrame:
    """Count each result per team, season and side. Results that never occurred are null."""
    completed_games = games.dropna(subset=["team_code", "result"]).filter(
        F.col("side").isin("home", "away")
    )
    return crosstab(
        completed_games,
        ["sport", "season", "team_code", "side"],
        "result",
        RESULT_COLUMNS,
    )


def _outcome_counts() -> dict[str, Column]:
    side_filters = {side: F.col("side") == side for side in ("home", "away")}
    result = F.col("result")
    is_walk_off_win = (
        (result == "W-wo") & side_filters["home"] & (F.col("sport") == "baseball")
    )
    return outcome_counts(
        side_filters, won=(result == "W") | is_walk_off_win, lost=result == "L"
    )


def _with_occupancy(games: DataFrame, teams: DataFrame) -> DataFrame:
    records = shuffle_join(
        compute_team_records(games),
        teams.select(*TEAM_KEY, "capacity"),
        TEAM_KEY,
        "left",
    )
    return records.withColumn(
        "fill_percent", percent(F.col("mean_home_crowd"), F.col("capacity"))
    )
