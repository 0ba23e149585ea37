"""DuckDB reference queries that compute the epidemic job results from the input tables."""


def _parse_integer_sql(column: str) -> str:
    is_integer = f"regexp_full_match({column}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast({column} AS BIGINT) END AS {column}"


# CTEs for both tables with counts parsed as integers, and for their inner join.
TYPED_PANEL_CTE = f"""
panel AS (
    SELECT location_name, report_date, continent, population AS stored_population,
           if(isnan(population), NULL, population) AS population,
           if(isnan(new_cases), NULL, new_cases) AS new_cases,
           {_parse_integer_sql("total_cases")}, {_parse_integer_sql("total_deaths")}, {_parse_integer_sql("new_deaths")}
    FROM epidemic_deaths
),
doses AS (
    SELECT location_name, report_date, {_parse_integer_sql("new_vaccinations")} FROM epidemic_vaccinations
),
pairs AS (FROM panel JOIN doses USING (location_name, report_date))
"""

EPIDEMIC_TYPE_REPAIR = f"""
WITH {TYPED_PANEL_CTE}
SELECT location_name, report_date, total_cases, new_cases, total_deaths, population
FROM panel WHERE continent IS NOT NULL ORDER BY location_name, report_date
"""

FATALITY_RATE = f"""
WITH {TYPED_PANEL_CTE}
SELECT location_name, report_date, total_cases, total_deaths,
       100 * total_deaths::DOUBLE / nullif(total_cases, 0) AS death_percent,
       total_deaths // nullif(total_cases, 0) * 100 AS death_percent_truncated
FROM panel WHERE continent IS NOT NULL AND contains(lower(location_name), 'states')
ORDER BY location_name, report_date
"""

INFECTION_RATE = f"""
WITH {TYPED_PANEL_CTE}
SELECT location_name, report_date, stored_population AS population,
       100 * total_cases::DOUBLE / nullif(panel.population, 0) AS percent_infected
FROM panel ORDER BY location_name, report_date
"""

PEAK_INFECTION = f"""
WITH {TYPED_PANEL_CTE}
SELECT location_name, population, max(total_cases) AS highest_cases,
       max(100 * total_cases::DOUBLE / nullif(population, 0)) AS percent_infected
FROM panel GROUP BY ALL ORDER BY percent_infected DESC NULLS LAST
"""

PEAK_DEATHS_BY_LOCATION = f"""
WITH {TYPED_PANEL_CTE}
SELECT location_name, max(total_deaths) AS total_death_count
FROM panel WHERE continent IS NOT NULL GROUP BY ALL ORDER BY total_death_count DESC NULLS LAST
"""

PEAK_DEATHS_BY_CONTINENT = f"""
WITH {TYPED_PANEL_CTE}
SELECT continent, max(total_deaths) AS total_death_count
FROM panel WHERE continent IS NOT NULL GROUP BY ALL ORDER BY total_death_count DESC NULLS LAST
"""

GLOBAL_TOTALS = f"""
WITH {TYPED_PANEL_CTE}
SELECT sum(new_cases) AS total_cases, try_cast(sum(new_deaths) AS BIGINT) AS total_deaths,
       100 * try_cast(sum(new_deaths) AS BIGINT)::DOUBLE / nullif(sum(new_cases), 0)
           AS death_percent
FROM panel WHERE continent IS NOT NULL
"""

VACCINATION_PROGRESS_VIEW = f"""
WITH {TYPED_PANEL_CTE}
SELECT continent, location_name, report_date, stored_population AS population, new_vaccinations,
       try_cast(sum(new_vaccinations) OVER so_far AS BIGINT) AS rolling_vaccinations,
       100 * rolling_vaccinations::DOUBLE / nullif(pairs.population, 0) AS percent_vaccinated
FROM pairs WHERE continent IS NOT NULL
WINDOW so_far AS (PARTITION BY location_name ORDER BY report_date)
ORDER BY location_name, report_date
"""

VACCINATION_PROGRESS_TABLE = f"""
WITH {TYPED_PANEL_CTE},
stored AS (
    SELECT continent, location_name, report_date,
           try_cast(round(population) AS DECIMAL(18, 0)) AS population,
           try_cast(new_vaccinations AS DECIMAL(18, 0)) AS new_vaccinations,
           try_cast(sum(new_vaccinations) OVER so_far AS DECIMAL(18, 0)) AS rolling_vaccinations
    FROM pairs WINDOW so_far AS (PARTITION BY location_name ORDER BY report_date)
)
SELECT *, 100 * rolling_vaccinations::DOUBLE / nullif(population, 0) AS percent_vaccinated
FROM stored
"""
