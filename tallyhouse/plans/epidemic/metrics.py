"""Case and death metrics. Each function accepts the deaths table with raw or normalized types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import int_divide, percent, sum_as_decimal
from tallyhouse.operators.ordering import sort_rows
from tallyhouse.plans.epidemic.panel import (
    REPORT,
    filter_countries,
    parse_counts,
    normalize_types,
)


def fatality_rate(deaths: DataFrame, name_pattern: str) -> DataFrame:
    """Compute deaths as a percentage of cases for countries matching an ``ILIKE`` name pattern.

    ``death_percent_truncated`` applies the same formula with SQL integer division, so it is 0
    whenever there are fewer deaths than cases.
    """
    total_cases = F.col("total_cases")
    total_deaths = F.col("total_deaths")
    matching = filter_countries(deaths).filter(
        F.col("location_name").ilike(name_pattern)
    )
    rates = parse_counts(matching).select(
        *REPORT,
        total_cases,
        total_deaths,
        percent(total_deaths, total_cases).alias("death_percent"),
        F.try_multiply(int_divide(total_deaths, total_cases), F.lit(100)).alias(
            "death_percent_truncated"
        ),
    )
    return sort_rows(rates, REPORT)


def infection_rate(deaths: DataFrame) -> DataFrame:
    """Compute cumulative cases as a percentage of population for each report."""
    rate = percent(F.col("total_cases"), F.col("population")).alias("percent_infected")
    return sort_rows(parse_counts(deaths).select(*REPORT, "population", rate), REPORT)


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Return the maximum case count and infection rate, grouped by location and population."""
    peaks = (
        normalize_types(deaths)
        .groupBy("location_name", "population")
        .agg(
            F.max("total_cases").alias("highest_cases"),
            F.max(percent(F.col("total_cases"), F.col("population"))).alias(
                "percent_infected"
            ),
        )
    )
    return peaks.orderBy(
        F.desc_nulls_last("percent_infected"), "location_name", "population"
    )


def compute_peak_deaths(deaths: DataFrame, group_key: str) -> DataFrame:
    """Return the maximum single-country death count per ``location_name`` or ``continent``."""
    max_deaths = F.max("total_deaths").alias("total_death_count")
    peaks = parse_counts(filter_countries(deaths)).groupBy(group_key).agg(max_deaths)
    return peaks.orderBy(F.desc_nulls_last("total_death_count"), group_key)


def compute_global_totals(deaths: DataFrame) -> DataFrame:
    """Sum new cases and deaths across all countries into one row, with the fatality percentage."""
    totals = normalize_types(filter_countries(deaths)).agg(
        F.sum("new_cases").alias("total_cases"),
        sum_as_decimal(F.col("new_deaths")).try_cast("bigint").alias("total_deaths"),
    )
    return totals.withColumn(
        "death_percent", percent(F.col("total_deaths"), F.col("total_cases"))
    )
