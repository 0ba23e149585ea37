"""Build map layers by joining emissions records to facility locations.

Date and state filters are applied to both inputs before the join, so a map of one month reads
and shuffles only that month.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Month, in_months, month_start
from tallyhouse.functions.geo import BoundingBox, in_bounding_box, make_point
from tallyhouse.operators.distributions import value_counts
from tallyhouse.operators.groups import attach_group_count
from tallyhouse.operators.joins import merge
from tallyhouse.operators.reshape import nans_to_null, pivot
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.tables import write_table

logger = logging.getLogger(__name__)

UNIT_YEAR_KEY = ["facility_id", "unit_id", "op_year", "state_id"]
COORDINATES = ["longitude", "latitude"]
_UNIT_KEY = ["facility_id", "unit_id"]


def attach_locations(emissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Left join emissions to facility locations by unit and year.

    Each emissions row appears once per match, or once with null coordinates if unmatched.
    Adds the coordinates, ``point``, ``month_start`` and ``match_type``.
    """
    locations = nans_to_null(facilities.select(*UNIT_YEAR_KEY, *COORDINATES))
    joined = merge(
        nans_to_null(emissions), locations, UNIT_YEAR_KEY, indicator="match_type"
    )
    return joined.withColumns(
        {
            "month_start": month_start(F.col("op_year"), F.col("op_month")),
            "point": make_point(F.col("longitude"), F.col("latitude")),
        }
    )


def publish_map_layer(
    emissions: DataFrame, facilities: DataFrame, output_dir: str
) -> DataFrame:
    """Write emissions with their locations, log the match counts, and return the written rows."""
    layer = write_table(attach_locations(emissions, facilities), output_dir)
    counts = dict(value_counts(layer, ["match_type"]).collect())
    level = logging.WARNING if "left_only" in counts else logging.INFO
    logger.log(
        level, "located rows per match type: %s", {"both": 0, "left_only": 0, **counts}
    )
    return layer


def count_units_per_state(
    emissions: DataFrame,
    facilities: DataFrame,
    month: Month,
    excluded_states: Sequence[str],
) -> DataFrame:
    """Return one month's map points with the point count per state (null for excluded states)."""
    points = _attach_locations_for_months(emissions, facilities, [month]).select(
        *_UNIT_KEY, "state_id", *COORDINATES
    )
    is_included = ~F.col("state_id").isin(*excluded_states)
    return attach_group_count(
        checkpoint(points), ["state_id"], "state_count", where=is_included
    )


def regional_fuel_snapshot(
    emissions: DataFrame,
    facilities: DataFrame,
    months: Sequence[Month],
    states: Sequence[str],
    viewport: BoundingBox,
) -> DataFrame:
    """Return unit locations and fuel types within ``viewport`` for the given states and months."""
    in_region = F.col("state_id").isin(*states)
    in_viewport = in_region & in_bounding_box(
        F.col("longitude"), F.col("latitude"), viewport
    )
    joined = _attach_locations_for_months(
        emissions.filter(in_region), facilities.filter(in_viewport), months
    )
    matched = joined.filter(F.col("match_type") == "both")
    return matched.select(
        "month_start", "state_id", *_UNIT_KEY, "primary_fuel_type", *COORDINATES
    )


def count_by_facility_and_fuel(
    emissions: DataFrame,
    facilities: DataFrame,
    counties: DataFrame,
    state_fips: int,
    months: Sequence[Month],
) -> DataFrame:
    """Return one state's map points with monthly counts per facility and fuel, and load in GWh.

    ``counties`` only maps the FIPS code to a state ID, so multiple counties do not duplicate rows.
    """
    states = (
        counties.filter(F.col("state_fips") == state_fips).select("state_id").distinct()
    )
    emissions, facilities = (
        lookup(df, states, ["state_id"], "left_semi") for df in (emissions, facilities)
    )
    output_columns = ["month_start", *_UNIT_KEY, "primary_fuel_type", *COORDINATES]
    points = _attach_locations_for_months(emissions, facilities, months).select(
        *output_columns, "gross_load_mwh"
    )
    group_keys = ["month_start", "facility_id", "primary_fuel_type"]
    with_counts = attach_group_count(checkpoint(points), group_keys, "fuel_count")
    load_gwh = (F.col("gross_load_mwh") / 1000).alias("load_scaled")
    return with_counts.select(*output_columns, "fuel_count", load_gwh)


def compute_fuel_mix_shift(
    emissions: DataFrame, earlier: Month, later: Month
) -> DataFrame:
    """Compute row counts, load and load change by state and fuel for two months.

    The months must be in different years.
    """
    if earlier.year == later.year:
        raise ValueError(
            "the columns are named by year, so the months must lie in different years"
        )
    aggregates = {
        "rows": F.count("*"),
        "load": F.coalesce(F.sum("gross_load_mwh"), F.lit(0.0)),
    }
    year_labels = {month.year: str(month.year) for month in (earlier, later)}
    filtered = nans_to_null(emissions.filter(_is_reported_in([earlier, later])))
    mix = pivot(
        filtered, ["state_id", "primary_fuel_type"], "op_year", year_labels, aggregates
    )
    return mix.withColumn(
        "load_change", mix[f"load_{later.year}"] - mix[f"load_{earlier.year}"]
    )


def _is_reported_in(months: Sequence[Month]) -> Column:
    return in_months(F.col("op_year"), F.col("op_month"), months)


def _attach_locations_for_months(
    emissions: DataFrame, facilities: DataFrame, months: Sequence[Month]
) -> DataFrame:
    in_years = F.col("op_year").isin([month.year for month in months])
    return attach_locations(
        emissions.filter(_is_reported_in(months)), facilities.filter(in_years)
    )
