"""Schemas, readers and type normalization for the deaths and vaccinations tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_integer
from tallyhouse.operators.reshape import nans_to_null
from tallyhouse.sources.tables import read_table

DEATHS_SCHEMA = """
    location_name string, report_date timestamp_ntz, continent string, population double,
    total_cases string, new_cases double, total_deaths string, new_deaths string
"""
VACCINATIONS_SCHEMA = (
    "location_name string, report_date timestamp_ntz, new_vaccinations string"
)

REPORT = ["location_name", "report_date"]
_STRING_COUNT_COLUMNS = (
    "total_cases",
    "total_deaths",
    "new_deaths",
    "new_vaccinations",
)


def read_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``epidemic_deaths`` table."""
    return read_table(spark, data_dir, "epidemic_deaths", DEATHS_SCHEMA)


def read_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``epidemic_vaccinations`` table."""
    return read_table(spark, data_dir, "epidemic_vaccinations", VACCINATIONS_SCHEMA)


def parse_counts(reports: DataFrame) -> DataFrame:
    """Parse string count columns as integers. Invalid values become null; no rows are dropped."""
    string_columns = [
        name
        for name, dtype in reports.dtypes
        if name in _STRING_COUNT_COLUMNS and dtype == "string"
    ]
    return reports.withColumns(
        {name: parse_integer(F.col(name)) for name in string_columns}
    )


def normalize_types(reports: DataFrame) -> DataFrame:
    """Parse string counts as integers and replace NaN with null."""
    return nans_to_null(parse_counts(reports))


def filter_countries(deaths: DataFrame) -> DataFrame:
    """Drop multi-country aggregate rows, which have a null continent, to avoid double counting."""
    return deaths.filter(F.col("continent").isNotNull())
