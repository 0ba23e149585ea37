"""Jobs over the ``epidemic_deaths`` and ``epidemic_vaccinations`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.ordering import sort_rows
from tallyhouse.plans.epidemic import metrics, vaccinations
from tallyhouse.plans.epidemic.panel import (
    REPORT,
    VACCINATIONS_SCHEMA,
    filter_countries,
    read_deaths,
    read_vaccinations,
    normalize_types,
)
from tallyhouse.sources.tables import replace_table
from tallyhouse.streaming.batches import stream_parquet


def epidemic_type_repair(
    spark: SparkSession,
    data_dir: str,
    table: str = "epidemic_panel",
    folder: str | None = None,
) -> DataFrame:
    """Write the full panel to a table with counts cast to integers, and return the country rows."""
    panel = replace_table(
        normalize_types(read_deaths(spark, data_dir)), table, parent=folder
    )
    metric_columns = ["total_cases", "new_cases", "total_deaths", "population"]
    return sort_rows(filter_countries(panel).select(*REPORT, *metric_columns), REPORT)


def fatality_rate(
    spark: SparkSession, data_dir: str, name_pattern: str = "%states%"
) -> DataFrame:
    """Compute deaths as a percentage of cases for countries whose name matches a pattern."""
    return metrics.fatality_rate(read_deaths(spark, data_dir), name_pattern)


def infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases as a percentage of population, per location and day."""
    return metrics.infection_rate(read_deaths(spark, data_dir))


def peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their peak reported infection rate."""
    return metrics.peak_infection(read_deaths(spark, data_dir))


def peak_deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their highest death count."""
    return metrics.compute_peak_deaths(read_deaths(spark, data_dir), "location_name")


def peak_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continents by their highest single-country death count."""
    return metrics.compute_peak_deaths(read_deaths(spark, data_dir), "continent")


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and deaths across all countries."""
    return metrics.compute_global_totals(read_deaths(spark, data_dir))


def update_vaccination_totals(
    spark: SparkSession, data_dir: str, *, inbox: str, folder: str
) -> DataFrame:
    """Incrementally update the per-country totals from new Parquet files of vaccination reports."""
    totals = vaccinations.VaccinationTotals(read_deaths(spark, data_dir), folder)
    totals.catch_up(stream_parquet(spark, inbox, VACCINATIONS_SCHEMA))
    return totals.read()


def vaccination_progress_view(
    spark: SparkSession, data_dir: str, view: str = "country_vaccination_progress"
) -> DataFrame:
    """Create a view of cumulative vaccinations per country and return its sorted rows."""
    deaths = read_deaths(spark, data_dir)
    doses = read_vaccinations(spark, data_dir)
    return sort_rows(vaccinations.create_progress_view(deaths, doses, view), REPORT)


def vaccination_progress_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "vaccination_progress",
    folder: str | None = None,
) -> DataFrame:
    """Write cumulative vaccinations per location to a typed table and return its rows."""
    deaths = read_deaths(spark, data_dir)
    doses = read_vaccinations(spark, data_dir)
    return vaccinations.create_progress_table(deaths, doses, table, folder)
