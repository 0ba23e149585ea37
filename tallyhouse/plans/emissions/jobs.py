"""Jobs over the ``unit_emissions`` and ``facility_units`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import Month
from tallyhouse.functions.geo import BoundingBox
from tallyhouse.operators.quality import audit_join, profile_columns
from tallyhouse.operators.quantiles import describe_approximately, describe_numeric
from tallyhouse.operators.reshape import union_tagged
from tallyhouse.plans.emissions import audits, maps, records
from tallyhouse.plans.emissions.records import MEASURES, read_emissions, read_facilities
from tallyhouse.sources.folders import generate_unique_path

# The maps compare the first and last August in the dataset.
FIRST_AUGUST = Month(2000, 8)
LAST_AUGUST = Month(2022, 8)

# The non-contiguous states, and the mid-Atlantic states with their map viewport.
OUTLYING_STATES = ("AK", "HI")
MID_ATLANTIC_STATES = ("PA", "DE", "MD", "VA", "WV", "NJ", "NY")
MID_ATLANTIC_VIEWPORT = BoundingBox(west=-85, east=-65, south=30, north=50)
VIRGINIA_FIPS = 51


def import_emissions_files(
    spark: SparkSession, data_dir: str, *, files: str
) -> DataFrame:
    """Import published emissions CSV files from a path or glob relative to ``data_dir``."""
    return records.import_emissions(spark, f"{data_dir}/{files}")


def locate_emissions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every emissions record with its map point, and log how many matched a facility."""
    folder = folder or generate_unique_path(spark, "located-emissions")
    return maps.publish_map_layer(*_read_inputs(spark, data_dir), folder).select(
        "facility_id",
        "unit_id",
        "state_id",
        "month_start",
        "primary_fuel_type",
        *MEASURES,
        *maps.COORDINATES,
        "match_type",
    )


def units_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return August 2022 map points with the reporting unit count for each contiguous state."""
    return maps.count_units_per_state(
        *_read_inputs(spark, data_dir), LAST_AUGUST, OUTLYING_STATES
    )


def regional_fuel_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations and fuel types of mid-Atlantic units in August 2000 and August 2022."""
    months = [FIRST_AUGUST, LAST_AUGUST]
    return maps.regional_fuel_snapshot(
        *_read_inputs(spark, data_dir),
        months,
        MID_ATLANTIC_STATES,
        MID_ATLANTIC_VIEWPORT,
    )


def state_fuel_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    counties_csv: str,
    state_fips: int = VIRGINIA_FIPS,
) -> DataFrame:
    """Return one state's map points for August 2000 and 2022, with counts per facility and fuel."""
    counties = records.read_counties(spark, counties_csv)
    months = [FIRST_AUGUST, LAST_AUGUST]
    return maps.count_by_facility_and_fuel(
        *_read_inputs(spark, data_dir), counties, state_fips, months
    )


def fuel_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unit counts and load by state and fuel between August 2000 and August 2022."""
    return maps.compute_fuel_mix_shift(
        read_emissions(spark, data_dir), FIRST_AUGUST, LAST_AUGUST
    )


def emissions_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by match type for the join of emissions with facilities."""
    return audit_join(*_read_inputs(spark, data_dir), maps.UNIT_YEAR_KEY)


def emissions_merge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary statistics for the emission measures before and after the facility join."""
    return audits.profile_merge(*_read_inputs(spark, data_dir))


def facility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states, facilities and units for each year in the facility data."""
    return audits.summarize_coverage(read_facilities(spark, data_dir))


def describe_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize facility years and coordinates to expose sign errors and missing values."""
    return describe_numeric(
        read_facilities(spark, data_dir), ["op_year", *maps.COORDINATES]
    )


def profile_emissions_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of every column in both input tables."""
    emissions_profile, facilities_profile = map(
        profile_columns, _read_inputs(spark, data_dir)
    )
    return union_tagged(
        {"unit_emissions": emissions_profile, "facility_units": facilities_profile},
        "table_name",
    )


def approx_emissions_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the emission measures per fuel type in a single pass."""
    return describe_approximately(
        read_emissions(spark, data_dir), ["primary_fuel_type"], MEASURES
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_emissions(spark, data_dir), read_facilities(spark, data_dir)
