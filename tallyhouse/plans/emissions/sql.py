"""DuckDB reference queries that compute the emissions job results from the input tables."""

from tallyhouse.plans.summary_sql import (
    build_column_profile_sql,
    build_numeric_summary_sql,
)

_MEASURES = ["gross_load_mwh", "so2_mass_short_tons", "co2_mass_short_tons"]
_SHARED_TYPES = {
    "facility_id": "bigint",
    "unit_id": "string",
    "state_id": "string",
    "facility_name": "string",
    "op_year": "int",
}
_TYPES = {
    "unit_emissions": {
        **_SHARED_TYPES,
        "op_month": "int",
        **dict.fromkeys(_MEASURES, "double"),
        "primary_fuel_type": "string",
    },
    "facility_units": {**_SHARED_TYPES, "latitude": "double", "longitude": "double"},
}

# CTE that left joins emissions to facility locations.
LOCATED_ROWS_CTE = """
located AS (
    SELECT e.facility_id, e.unit_id, e.state_id,
           if(e.op_year BETWEEN 1 AND 9999, try(make_date(e.op_year, op_month, 1)), NULL)
               AS month_start,
           primary_fuel_type,
           if(isnan(gross_load_mwh), NULL, gross_load_mwh) AS gross_load_mwh,
           if(isnan(so2_mass_short_tons), NULL, so2_mass_short_tons) AS so2_mass_short_tons,
           if(isnan(co2_mass_short_tons), NULL, co2_mass_short_tons) AS co2_mass_short_tons,
           if(isnan(longitude), NULL, longitude) AS longitude,
           if(isnan(latitude), NULL, latitude) AS latitude,
           CASE WHEN f.facility_id IS NULL THEN 'left_only' ELSE 'both' END AS match_type
    FROM unit_emissions e LEFT JOIN facility_units f USING (facility_id, unit_id, op_year, state_id)
)
"""

LOCATE_EMISSIONS = f"WITH {LOCATED_ROWS_CTE} FROM located"

UNITS_PER_STATE = f"""
WITH {LOCATED_ROWS_CTE}
SELECT facility_id, unit_id, state_id, longitude, latitude,
       CASE WHEN state_id NOT IN ('AK', 'HI') THEN count(*) OVER (PARTITION BY state_id) END
           AS state_count
FROM located WHERE month_start = '2022-08-01'
"""

REGIONAL_FUEL_SNAPSHOT = f"""
WITH {LOCATED_ROWS_CTE}
SELECT month_start, state_id, facility_id, unit_id, primary_fuel_type, longitude, latitude
FROM located
WHERE month_start IN ('2000-08-01', '2022-08-01')
  AND state_id IN ('PA', 'DE', 'MD', 'VA', 'WV', 'NJ', 'NY')
  AND longitude BETWEEN -85 AND -65 AND latitude BETWEEN 30 AND 50
"""

FUEL_MIX_SHIFT = """
WITH mix AS (
    SELECT op_year, state_id, primary_fuel_type AS fuel, count(*) AS n,
           coalesce(sum(if(isnan(gross_load_mwh), NULL, gross_load_mwh)), 0) AS mwh
    FROM unit_emissions WHERE op_month = 8 GROUP BY ALL
)
SELECT coalesce(a.state_id, b.state_id) AS state_id, coalesce(a.fuel, b.fuel) AS primary_fuel_type,
       a.n AS rows_2000, b.n AS rows_2022, a.mwh AS load_2000, b.mwh AS load_2022,
       b.mwh - a.mwh AS load_change
FROM (FROM mix WHERE op_year = 2000) a FULL JOIN (FROM mix WHERE op_year = 2022) b
  ON a.state_id = b.state_id AND a.fuel IS NOT DISTINCT FROM b.fuel
"""

EMISSIONS_MERGE_AUDIT = """
WITH merged AS (
    SELECT e.unit_id IS NOT NULL AS in_left, f.unit_id IS NOT NULL AS in_right
    FROM unit_emissions e FULL JOIN facility_units f USING (facility_id, unit_id, op_year, state_id)
)
SELECT unnest(['left', 'full']) AS join_kind, 'both' AS match_type, count(*) AS row_count
FROM merged WHERE in_left AND in_right
UNION ALL SELECT unnest(['left', 'full']), 'left_only', count(*) FROM merged WHERE NOT in_right
UNION ALL SELECT 'full', 'right_only', count(*) FROM merged WHERE NOT in_left
UNION ALL SELECT 'left', 'right_only', 0
"""

EMISSIONS_MERGE_PROFILE = f"""
WITH {LOCATED_ROWS_CTE},
stages AS (
    SELECT 'before' AS stage, * FROM ({build_numeric_summary_sql("unit_emissions", _MEASURES)})
    UNION ALL
    SELECT 'after', * FROM ({build_numeric_summary_sql("located", _MEASURES)})
)
SELECT *, count(DISTINCT value_count) OVER (PARTITION BY column_name) > 1 AS count_changed
FROM stages
"""

FACILITY_COVERAGE = """
SELECT op_year, count(*) AS row_count, count(DISTINCT state_id) AS state_count,
       count(DISTINCT facility_id) AS facility_count,
       count(DISTINCT (facility_id, unit_id)) AS unit_count,
       (SELECT count(DISTINCT state_id) FROM facility_units) AS all_states
FROM facility_units GROUP BY op_year
"""

DESCRIBE_FACILITIES = build_numeric_summary_sql(
    "facility_units", ["op_year", "longitude", "latitude"]
)

PROFILE_EMISSIONS_COLUMNS = " UNION ALL ".join(
    build_column_profile_sql("table_name", table, table, types)
    for table, types in _TYPES.items()
)
