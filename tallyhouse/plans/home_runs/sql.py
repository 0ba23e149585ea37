"""DuckDB reference queries for the home run jobs."""

from tallyhouse.plans.summary_sql import build_numeric_summary_sql

_CLEAN_HITS_CTE = """
hits AS (
    SELECT * EXCLUDE (elevation_angle), elevation_angle AS launch_angle,
           CASE WHEN elevation_angle < 10 THEN 'Ground Ball'
                WHEN elevation_angle <= 25 THEN 'Line Drive'
                WHEN elevation_angle <= 50 THEN 'Fly Ball'
                ELSE 'Pop Up' END AS contact_type
    FROM home_runs
    WHERE 5 = len(list_filter(
        [exit_velocity, elevation_angle, horizontal_angle, apex, true_distance],
        lambda x: x <> 0 AND NOT isnan(x)))
)
"""

_GRADED_PARKS_CTE = f"""
{_CLEAN_HITS_CTE},
parks AS (
    SELECT ballpark, count(*) AS total_home_runs,
           quantile_cont(count(*), [0.25, 0.5, 0.75]) OVER () AS cuts
    FROM hits GROUP BY ballpark
),
graded AS (
    SELECT ballpark, total_home_runs,
           CASE WHEN total_home_runs <= cuts[1] THEN 'Unfriendly'
                WHEN total_home_runs <= cuts[2] THEN 'Not Friendly'
                WHEN total_home_runs <= cuts[3] THEN 'Friendly'
                ELSE 'Very Friendly' END AS tier
    FROM parks
)
"""

_HITS_WITH_WEATHER_CTE = f"""
{_CLEAN_HITS_CTE},
pairs AS (
    SELECT record_id, try_cast(h.game_date AS DATE) AS game_date, lower(ballpark) AS ballpark,
           true_distance, exit_velocity, launch_angle, temperature, other_weather, wind
    FROM hits h JOIN game_weather w
      ON h.game_date = w.game_date AND lower(h.ballpark) = lower(w.venue_name)
    WHERE strftime(try_strptime(h.game_date, '%Y-%m-%d'), '%Y-%m-%d') = h.game_date
      AND batter IS NOT NULL AND num_of_parks IS NOT NULL AND temperature IS NOT NULL
      AND other_weather IS NOT NULL AND wind IS NOT NULL
)
"""


def _percent_of_total_sql(source: str, column: str, alias: str) -> str:
    return f"""
    SELECT {column}, 100 * count(*) / sum(count(*)) OVER () AS {alias}
    FROM {source} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY {alias} DESC, {column}
    """


CLEAN_HOME_RUNS = f"""
WITH {_CLEAN_HITS_CTE}
SELECT game_date, batter, ballpark, exit_velocity, launch_angle, horizontal_angle, apex,
       true_distance, num_of_parks, contact_type
FROM hits
"""

GROUND_BALL_HOME_RUNS = """
SELECT record_id, game_date, batter, ballpark, exit_velocity, elevation_angle AS launch_angle
FROM home_runs WHERE elevation_angle > 0 AND elevation_angle < 10
"""

_MEASURES = [
    "exit_velocity",
    "launch_angle",
    "horizontal_angle",
    "apex",
    "true_distance",
]

DESCRIBE_HOME_RUNS = (
    f"WITH {_CLEAN_HITS_CTE} {build_numeric_summary_sql('hits', _MEASURES)}"
)

BATTER_LEADERBOARD = f"""
WITH {_CLEAN_HITS_CTE}
SELECT batter, count(*) AS home_run_count, count(*) OVER () AS batter_count
FROM hits GROUP BY batter ORDER BY home_run_count DESC
"""

BALLPARK_TIERS = f"WITH {_GRADED_PARKS_CTE} FROM graded"

BALLPARK_TOP_AND_BOTTOM = f"""
WITH {_GRADED_PARKS_CTE},
ranked AS (
    SELECT row_number() OVER (ORDER BY total_home_runs DESC, ballpark NULLS LAST) AS place, *
    FROM graded WHERE total_home_runs > 10
)
SELECT 'top' AS list_end, * FROM ranked WHERE place <= 5
UNION ALL
SELECT 'bottom', * FROM ranked WHERE place > (SELECT count(*) FROM ranked) - 5
"""

CONTACT_SUMMARY = f"""
WITH {_CLEAN_HITS_CTE}
SELECT contact_type, count(*) AS hit_count, avg(launch_angle) AS mean_launch_angle
FROM hits GROUP BY contact_type
"""

DISTANCE_BY_VELOCITY = f"""
WITH {_CLEAN_HITS_CTE}
SELECT CASE WHEN exit_velocity >= 60 AND exit_velocity < 150
            THEN floor(exit_velocity)::INT // 5 * 5 END AS band_low,
       count(*) AS hit_count, avg(true_distance) AS mean_distance,
       (SELECT quantile_cont(exit_velocity, 0.9) FROM hits) AS velocity_p90,
       (SELECT quantile_cont(true_distance, 0.9) FROM hits) AS distance_p90
FROM hits GROUP BY band_low
"""

LAUNCH_ANGLE_HISTOGRAM = f"""
WITH {_CLEAN_HITS_CTE}
SELECT try_cast(ceil((launch_angle - 2.5) / 5) * 5 AS BIGINT) AS bin_center, count(*) AS hit_count
FROM hits GROUP BY bin_center
"""

PARK_COUNT_BOX_STATS = f"""
WITH {_CLEAN_HITS_CTE},
fenced AS (
    SELECT num_of_parks AS x, quantile_cont(num_of_parks, [0.25, 0.5, 0.75]) OVER () AS q,
           x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM hits WHERE num_of_parks IS NOT NULL
)
SELECT count(*) AS value_count, avg(x) AS mean_value,
       max(q[1]) AS q1, max(q[2]) AS q2, max(q[3]) AS q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
"""

ATTACH_WEATHER = f"WITH {_HITS_WITH_WEATHER_CTE} FROM pairs"

TEMPERATURE_LIFT = f"""
WITH {_HITS_WITH_WEATHER_CTE}
SELECT temperature, home_run_percent, game_percent, home_run_percent - game_percent AS difference
FROM ({_percent_of_total_sql("pairs", "temperature", "home_run_percent")})
FULL JOIN ({_percent_of_total_sql("game_weather", "temperature", "game_percent")}) USING (temperature)
WHERE temperature BETWEEN 65 AND 75
"""

DAY_TYPE_LIFT = f"""
WITH {_HITS_WITH_WEATHER_CTE}
SELECT other_weather AS day_type, home_run_percent, game_percent,
       home_run_percent - game_percent AS difference
FROM ({_percent_of_total_sql("pairs", "other_weather", "home_run_percent")} LIMIT 11)
FULL JOIN ({_percent_of_total_sql("game_weather", "other_weather", "game_percent")} LIMIT 11)
USING (other_weather)
"""
