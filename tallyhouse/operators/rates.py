"""Win rates and the difference in win rate between two sides."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio


def outcome_counts(
    sides: Mapping[str, Column], won: Column, lost: Column
) -> dict[str, Column]:
    """Build ``<side>_wins`` and ``<side>_losses`` aggregates that count all sides in one pass."""
    return {
        f"{side}_{outcome}": F.count_if(side_cond & outcome_cond)
        for side, side_cond in sides.items()
        for outcome, outcome_cond in {"wins": won, "losses": lost}.items()
    }


def outcome_rate(wins: Column, losses: Column, absent_as_null: bool = False) -> Column:
    """Return the win rate, ``wins / (wins + losses)``, or null if both counts are zero.

    With ``absent_as_null``, the rate is null if either count is zero.
    """
    rate = ratio(wins, wins + losses)
    return F.when((wins > 0) & (losses > 0), rate) if absent_as_null else rate


def with_rate_gap(
    counts: DataFrame, first_side: str, second_side: str, absent_as_null: bool = False
) -> DataFrame:
    """Add each ``<side>_rate`` and their difference, ``rate_gap``, to :func:`outcome_counts`."""
    for side in (first_side, second_side):
        rate = outcome_rate(
            F.col(f"{side}_wins"), F.col(f"{side}_losses"), absent_as_null
        )
        counts = counts.withColumn(f"{side}_rate", rate)
    return counts.withColumn(
        "rate_gap", F.col(f"{first_side}_rate") - F.col(f"{second_side}_rate")
    )
