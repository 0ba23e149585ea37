"""Coverage statistics for the facility data and audits of its join with the emissions data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.distributions import value_counts
from tallyhouse.operators.joins import align_on_key
from tallyhouse.operators.quality import compare_profiles
from tallyhouse.operators.quantiles import value_frequencies
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.emissions.maps import UNIT_YEAR_KEY
from tallyhouse.plans.emissions.records import MEASURES


def profile_merge(emissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return summary statistics for the measures before and after the join with facilities.

    The join only duplicates a row once per matching facility row, so the match count is applied
    as a weight and the duplicate rows are never materialized.
    """
    match_counts = value_counts(facilities, UNIT_YEAR_KEY, "matches")
    weighted = lookup(
        emissions.select(*UNIT_YEAR_KEY, *MEASURES), match_counts, UNIT_YEAR_KEY
    )
    before = value_frequencies(emissions, MEASURES)
    after = value_frequencies(weighted, MEASURES, F.coalesce("matches", F.lit(1)))
    return compare_profiles(before, after)


def summarize_coverage(facilities: DataFrame) -> DataFrame:
    """Count rows and distinct states, facilities and units per year.

    ``all_states`` is the distinct state count across all years.
    """
    state_years = facilities.groupBy("op_year", "state_id").count()
    state_counts = state_years.groupBy("op_year").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("state_count")
    )
    unit_count = F.count_distinct("unit_id").alias("units")
    facility_years = facilities.groupBy("op_year", "facility_id").agg(unit_count)
    facility_counts = facility_years.groupBy("op_year").agg(
        F.count("*").alias("facility_count"), F.sum("units").alias("unit_count")
    )
    coverage = align_on_key([state_counts, facility_counts], ["op_year"])
    return coverage.withColumn(
        "all_states", state_years.agg(F.count_distinct("state_id")).scalar()
    )
