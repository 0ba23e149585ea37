"""DuckDB reference queries for the payroll jobs."""

from tallyhouse.plans.payroll.sheets import STATISTICS
from tallyhouse.plans.summary_sql import (
    build_column_profile_sql,
    build_numeric_summary_sql,
)

_PLAYER_TYPES = {"player_id": "bigint", "player_name": "string"}
_TYPES = {
    "salary": {**_PLAYER_TYPES, "player_position": "string", "salary": "double"},
    "team": {**_PLAYER_TYPES, "team_code": "string"},
    "performance": {**_PLAYER_TYPES, **dict.fromkeys(STATISTICS, "double")},
    "team_names": {"team_code": "string", "team_name": "string", "league": "string"},
}

_SHEETS_CTE = f"""
salary AS (
    SELECT player_id, player_name, player_position, if(isnan(salary), NULL, salary) AS salary
    FROM pitcher_sheets WHERE sheet = 'salary'
),
team AS (SELECT player_id, player_name, team_code FROM pitcher_sheets WHERE sheet = 'team'),
performance AS (
    SELECT player_id, player_name,
           {", ".join(f"if(isnan({n}), NULL, {n}) AS {n}" for n in STATISTICS)}
    FROM pitcher_sheets WHERE sheet = 'performance'
),
team_names AS (SELECT team_code, team_name, league FROM teams WHERE sport = 'baseball'),
merged AS (
    SELECT player_position, s.salary, team_name, league
    FROM salary s LEFT JOIN performance USING (player_id) LEFT JOIN team USING (player_id)
    LEFT JOIN team_names USING (team_code)
),
pitchers AS (
    FROM merged WHERE player_position IN ('lhp', 'lhp-s', 'rhp', 'rhp-s') AND team_name IS NOT NULL
),
payrolls AS (
    SELECT team_name,
           sum(coalesce(salary, 0)) FILTER (player_position = 'lhp') AS reliever_left,
           sum(coalesce(salary, 0)) FILTER (player_position = 'lhp-s') AS starter_left,
           sum(coalesce(salary, 0)) FILTER (player_position = 'rhp') AS reliever_right,
           sum(coalesce(salary, 0)) FILTER (player_position = 'rhp-s') AS starter_right,
           sum(coalesce(salary, 0)) AS total_salary
    FROM pitchers GROUP BY team_name
)
"""

PROFILE_SHEET_COLUMNS = f"WITH {_SHEETS_CTE}" + " UNION ALL ".join(
    build_column_profile_sql("sheet", sheet, sheet, types)
    for sheet, types in _TYPES.items()
)

COUNT_DUPLICATE_ROWS = f"WITH {_SHEETS_CTE}" + " UNION ALL ".join(f"""
    SELECT '{sheet}' AS sheet, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {sheet})) AS duplicate_rows
    FROM {sheet}
    """ for sheet in _TYPES)

DESCRIBE_PITCHERS = f"""
WITH {_SHEETS_CTE}
{build_numeric_summary_sql("salary", ["salary"])} UNION ALL {build_numeric_summary_sql("performance", STATISTICS)}
"""

TEAM_SHEET_MATCHES = f"""
WITH {_SHEETS_CTE}
SELECT team.*, team_name, league,
       CASE WHEN team_names.team_code IS NULL THEN 'right_only' ELSE 'both' END AS match_type
FROM team_names RIGHT JOIN team ON team_names.team_code = team.team_code
"""

MERGED_PLAYER_SHEETS = f"""
WITH {_SHEETS_CTE}
SELECT s.*, p.player_name AS player_name_in_statistics, {", ".join(STATISTICS)},
       team_code, team_name, league
FROM salary s LEFT JOIN performance p USING (player_id) LEFT JOIN team USING (player_id)
LEFT JOIN team_names USING (team_code)
"""

PAYROLL_BY_TEAM = f"WITH {_SHEETS_CTE} FROM payrolls ORDER BY total_salary"

PAYROLL_BY_LEAGUE = f"""
WITH {_SHEETS_CTE}
SELECT league, payrolls.* EXCLUDE (total_salary)
FROM (SELECT DISTINCT league, team_name FROM pitchers) JOIN payrolls USING (team_name)
WHERE league IS NOT NULL ORDER BY league, team_name
"""

PAY_BY_POSITION_LEAGUE = f"""
WITH {_SHEETS_CTE}
SELECT CASE player_position WHEN 'lhp' THEN 'Reliever (L)' WHEN 'lhp-s' THEN 'Starter (L)'
                            WHEN 'rhp' THEN 'Reliever (R)' WHEN 'rhp-s' THEN 'Starter (R)'
                            ELSE player_position END AS position_label,
       avg(salary) FILTER (league = 'American') AS mean_american,
       avg(salary) FILTER (league = 'National') AS mean_national,
       max(salary) FILTER (league = 'American') AS max_american,
       max(salary) FILTER (league = 'National') AS max_national
FROM merged WHERE league IN ('American', 'National') AND player_position IS NOT NULL
GROUP BY position_label
"""

PAY_VS_PERFORMANCE = f"""
WITH {_SHEETS_CTE}
SELECT s.player_id, s.player_name, s.salary / 100000 AS salary_scaled,
       velocity_mean, spin_mean, runs_scored
FROM salary s LEFT JOIN performance USING (player_id) WHERE s.salary IS NOT NULL
"""

MINIMUM_PAY_COUNT = f"""
WITH {_SHEETS_CTE}
SELECT min(salary) AS min_salary, count(*) FILTER (salary = 570500) AS at_floor,
       count(*) FILTER (salary IS NULL) AS no_salary, at_floor + no_salary AS on_minimum
FROM merged
"""

PITCHER_PAY_CORRELATIONS = f"""
WITH observed AS (
    SELECT [salary_scaled, velocity_mean, spin_mean, runs_scored] AS v FROM ({PAY_VS_PERFORMANCE})
),
measures(place, name) AS (
    VALUES (1, 'salary_scaled'), (2, 'velocity_mean'), (3, 'spin_mean'), (4, 'runs_scored')
)
SELECT a.name AS measure_a, b.name AS measure_b, count(v) AS observations,
       CASE WHEN min(v[a.place]) < max(v[a.place]) AND min(v[b.place]) < max(v[b.place])
            THEN corr(v[a.place], v[b.place]) END AS correlation
FROM measures a JOIN measures b ON a.place < b.place
LEFT JOIN observed ON isfinite(v[a.place]) AND isfinite(v[b.place])
GROUP BY a.name, b.name
"""
