"""Schemas and readers for emissions, facility and county data in tables and published CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.reshape import infer_types, nans_to_null, normalize_names
from tallyhouse.sources.csv_files import read_csv, read_csv_positional
from tallyhouse.sources.tables import read_table

EMISSIONS_SCHEMA = """
    facility_id bigint, unit_id string, state_id string, facility_name string,
    op_year int, op_month int, gross_load_mwh double, so2_mass_short_tons double,
    co2_mass_short_tons double, primary_fuel_type string
"""
FACILITIES_SCHEMA = """
    facility_id bigint, unit_id string, state_id string, facility_name string, op_year int,
    latitude double, longitude double
"""
COUNTIES_SCHEMA = """
    state_id string, state_fips int, county_fips int, county string, fips_class_code string
"""

MEASURES = ["gross_load_mwh", "so2_mass_short_tons", "co2_mass_short_tons"]

# Unit suffixes that are removed from imported column names, in this order.
UNIT_SUFFIXES = ("/mmbtu", "_1000_lb", "_lbs")

# Data types for imported columns. unit_id is a string because "01" and "1" are different units.
_IMPORT_TYPES = {
    "facility_id": "bigint",
    "unit_id": "string",
    "state": "string",
    "facility_name": "string",
    "year": "int",
    "month": "int",
    **dict.fromkeys(MEASURES, "double"),
    "primary_fuel_type": "string",
}


def read_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``unit_emissions`` table, which has one row per unit and month."""
    return read_table(spark, data_dir, "unit_emissions", EMISSIONS_SCHEMA)


def read_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``facility_units`` table, which has one row per unit and year with its location."""
    return read_table(spark, data_dir, "facility_units", FACILITIES_SCHEMA)


def import_emissions(spark: SparkSession, path: str) -> DataFrame:
    """Read emissions CSV files with headers such as ``Gross Load (MWh)`` into a typed DataFrame.

    Column names are normalized, and headers that would collide are rejected. Known columns are cast
    to their declared type; the rest get the narrowest type that fits. Adds ``month_start``.
    """
    raw = normalize_names(read_csv(spark, path), UNIT_SUFFIXES)
    typed = infer_types(raw, keep_text=list(_IMPORT_TYPES)).withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in _IMPORT_TYPES.items()
        }
    )
    return nans_to_null(typed).withColumn(
        "month_start", month_start(F.col("year"), F.col("month"))
    )


def read_counties(spark: SparkSession, path: str) -> DataFrame:
    """Read county FIPS codes from a five-column CSV file with no header."""
    return read_csv_positional(spark, path, COUNTIES_SCHEMA, header=False)
