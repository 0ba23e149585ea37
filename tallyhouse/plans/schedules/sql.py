"""DuckDB reference queries that compute the schedule jobs' expected results from the input tables.

DuckDB cannot decode HTML entities, so these queries handle only those listed below. The parser
itself is tested separately against Python's HTML parser.
"""

from functools import reduce
from html import unescape

# Decode &amp; last to avoid double decoding.
_ENTITIES = [
    "&nbsp;",
    "&#x27;",
    "&quot;",
    "&lt;",
    "&gt;",
    "&Eacute;",
    "&eacute;",
    "&amp;",
]


def _decode_entities_sql(expr: str) -> str:
    return reduce(
        lambda sql, entity: f"replace({sql}, '{entity}', chr({ord(unescape(entity))}))",
        _ENTITIES,
        expr,
    )


def extract_cells_sql(row_expr: str) -> str:
    """Return a SQL expression that extracts the list of cell values from a table row's HTML."""
    text_expr = _decode_entities_sql("regexp_replace(cell, '<[^>]*>', '', 'g')")
    return rf"""flatten([
        repeat([nullif(regexp_replace({text_expr}, '^[\s\xA0]+|[\s\xA0]+$', '', 'g'), '')],
               coalesce(try_cast(regexp_extract(cell, '(?i)^<[^>]*colspan=\W?(\d+)', 1) AS INT), 1))
        FOR cell IN regexp_extract_all({row_expr}, '(?is)<t[dh]\b.*?</t[dh]>')])"""


def _parse_count_sql(expr: str, data_type: str) -> str:
    digits = f"replace({expr}, ',', '')"
    return f"CASE WHEN {digits} SIMILAR TO '[0-9]+' THEN try_cast({digits} AS {data_type}) END"


_PAGE_ROWS_CTE = rf"""
chosen AS (
    SELECT * EXCLUDE (html), regexp_extract(
        regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
        CASE WHEN page_kind = 'attendance' THEN '(?is)<table[^>]*\sid=\Wattendance\W.*?</table>'
             WHEN sport = 'football' THEN '(?is)<table[^>]*\sid=\Wgames\W.*?</table>'
             ELSE '(?is)<table\b.*?</table>' END) AS markup,
        regexp_extract(markup, '(?is)<thead.*</thead>') AS head,
        regexp_extract(markup, '(?is)<tbody.*</tbody>') AS body,
        regexp_extract_all(head, '(?is)<tr\b.*?</tr>')[-1] AS header_row,
        list_filter(regexp_extract_all(body, '(?is)<tr\b.*?</tr>'),
                    lambda tr: regexp_matches(tr, '(?i)<t[dh]\b')) AS body_rows
    FROM schedule_pages
),
page_rows AS (
    SELECT * EXCLUDE (tr), {extract_cells_sql("tr")} AS cells, regexp_matches(tr, '(?i)<td\b') AS has_data
    FROM (
        SELECT url, sport, page_kind, season, team_code, league,
               {extract_cells_sql("header_row")} AS headers,
               unnest(body_rows) AS tr, generate_subscripts(body_rows, 1)::INT AS row_no
        FROM chosen
    )
),
page_cells AS (
    SELECT *, headers[col_no + 1] AS header,
           len(list_filter(headers[:col_no], lambda other: other = headers[col_no + 1])) AS earlier,
           coalesce(header || if(earlier > 0, '.' || earlier, ''), 'Unnamed: ' || col_no)
               AS column_name,
           coalesce(cells[1] = headers[1], false) AS in_repeated_header
    FROM (
        SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1)::INT - 1 AS col_no
        FROM page_rows
    )
)
"""

_GAMES_CTE = f"""
{_PAGE_ROWS_CTE},
picked AS (
    SELECT *, CASE sport WHEN 'baseball' THEN [cells[5], cells[6], cells[7], cells[12]]
                         WHEN 'basketball' THEN [cells[6], cells[7], cells[8], cells[14]]
                         WHEN 'hockey' THEN [cells[3], cells[4], cells[7], cells[11]]
                         ELSE [cells[9], cells[10], cells[6], NULL] END AS fields
    FROM page_rows
    WHERE page_kind = 'schedule'
      AND CASE sport WHEN 'baseball' THEN NOT coalesce(contains(cells[4], 'Tm'), false)
                     WHEN 'basketball' THEN NOT coalesce(contains(cells[2], 'Date'), false)
                     WHEN 'football' THEN cells[1] SIMILAR TO '[0-9]+'
                     ELSE sport = 'hockey' END
),
games AS (
    SELECT url, row_no, sport, season, team_code, {_parse_count_sql("cells[1]", "INT")} AS game_no,
           CASE WHEN fields[1] IS NULL THEN 'home'
                WHEN fields[1] = '@' OR sport = 'football' THEN 'away'
                ELSE fields[1] END AS side,
           fields[2] AS opponent, fields[3] AS result, {_parse_count_sql("fields[4]", "BIGINT")} AS attendance
    FROM picked
),
outcomes AS (
    SELECT *, CASE WHEN result = 'W' OR (result = 'W-wo' AND sport = 'baseball' AND side = 'home')
                   THEN 1 WHEN result = 'L' THEN 0 END AS won
    FROM games LEFT JOIN teams USING (sport, team_code)
    WHERE team_code IS NOT NULL AND side IN ('home', 'away')
),
records AS (
    SELECT sport, season, team_code,
           avg(won) FILTER (side = 'home') AS home_rate,
           avg(won) FILTER (side = 'away') AS away_rate,
           home_rate - away_rate AS rate_gap,
           avg(100 * attendance::DOUBLE / nullif(capacity, 0)) FILTER (side = 'home')
               AS fill_percent,
           max(elevation_ft) FILTER (side = 'home') AS elevation_ft,
           bool_or(side = 'home') AS has_hosted
    FROM outcomes GROUP BY sport, season, team_code
),
crowd_rows AS (
    SELECT * REPLACE ((row_number() OVER (PARTITION BY url ORDER BY row_no))::INT AS row_no)
    FROM page_rows WHERE page_kind = 'attendance' AND has_data
),
crowds AS (
    SELECT url, row_no, try_cast(header[6:] AS INT) AS week, season, cells[1] AS team_name,
           if(cells[place] = 'Bye', 0, {_parse_count_sql("cells[place]", "BIGINT")}) AS attendance
    FROM (SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1) AS place
          FROM crowd_rows)
    WHERE header SIMILAR TO 'Week [0-9]+'
)
"""

EXTRACT_HTML_TABLES = f"""
WITH {_PAGE_ROWS_CTE}
SELECT url, coalesce(row_no, 0) AS row_no, coalesce(col_no, 0) AS col_no, header, cell,
       page_cells.row_no IS NULL AS failed
FROM schedule_pages LEFT JOIN page_cells USING (url)
"""

INFER_SCHEDULE_SCHEMA = rf"""
WITH {_PAGE_ROWS_CTE}
SELECT sport, column_name, min(col_no) AS col_no, count(cell) AS filled_cells,
       CASE WHEN bool_and(cell SIMILAR TO '-?[0-9]{{1,18}}') THEN 'bigint'
            WHEN bool_and(cell SIMILAR TO '-?[0-9]{{1,18}}(\.[0-9]+)?') THEN 'double'
            WHEN count(cell) > 0 THEN 'string' END AS inferred_type
FROM page_cells WHERE page_kind = 'schedule' AND NOT in_repeated_header
GROUP BY sport, column_name
"""

UNNAMED_COLUMN_VALUES = f"""
WITH {_PAGE_ROWS_CTE}
SELECT sport, column_name, cell, count(*) AS value_count FROM page_cells
WHERE page_kind = 'schedule' AND NOT in_repeated_header AND header IS NULL AND cell IS NOT NULL
GROUP BY ALL
"""

CLEAN_SCHEDULES = f"WITH {_GAMES_CTE} FROM games"

HOME_ADVANTAGE = f"""
WITH {_GAMES_CTE}
SELECT sport, season, team_code, home_rate, away_rate, rate_gap
FROM records ORDER BY sport, season, rate_gap DESC NULLS LAST
"""

HOME_ADVANTAGE_VS_FILL = f"""
WITH {_GAMES_CTE}
SELECT season, team_code, home_rate, away_rate, rate_gap, fill_percent
FROM records WHERE sport = 'baseball' ORDER BY season, rate_gap DESC NULLS LAST
"""

HOME_ADVANTAGE_VS_ELEVATION = f"""
WITH {_GAMES_CTE}
SELECT sport, season, team_code, home_rate, away_rate, rate_gap, elevation_ft
FROM records WHERE sport IN ('basketball', 'hockey')
ORDER BY sport, season, rate_gap DESC NULLS LAST
"""

FOOTBALL_HOME_ADVANTAGE = f"""
WITH {_GAMES_CTE}
SELECT season, team_name, avg(won) FILTER (side = 'home') AS home_rate,
       avg(won) FILTER (side = 'away') AS away_rate, home_rate - away_rate AS rate_gap
FROM outcomes WHERE sport = 'football' AND team_name IS NOT NULL
GROUP BY season, team_name ORDER BY season, rate_gap DESC NULLS LAST
"""

HOME_RATE_VS_FILL = f"""
WITH {_GAMES_CTE}
SELECT season, team_code, home_rate, fill_percent,
       avg(fill_percent) OVER (PARTITION BY season) AS season_fill_percent
FROM records WHERE sport = 'baseball' AND has_hosted ORDER BY season, home_rate DESC NULLS LAST
"""

HOME_ADVANTAGE_BY_SPORT = f"""
WITH {_GAMES_CTE}
SELECT sport, season, count(*) AS team_count,
       count(*) FILTER (rate_gap > 0) AS teams_better_at_home,
       avg(home_rate) AS mean_home_rate, avg(away_rate) AS mean_away_rate, avg(rate_gap) AS mean_gap
FROM records WHERE rate_gap IS NOT NULL GROUP BY sport, season
"""

HOME_RESULT_CROSSTAB = f"""
WITH {_GAMES_CTE}
SELECT sport, season, team_code, side,
       nullif(count(*) FILTER (result = 'W'), 0) AS wins,
       nullif(count(*) FILTER (result = 'L'), 0) AS losses,
       nullif(count(*) FILTER (result = 'T'), 0) AS ties,
       nullif(count(*) FILTER (result = 'W-wo'), 0) AS walk_off_wins,
       nullif(count(*) FILTER (result = 'L-wo'), 0) AS walk_off_losses
FROM outcomes WHERE result IS NOT NULL GROUP BY sport, season, team_code, side
"""

MELT_WEEKLY_ATTENDANCE = f"WITH {_GAMES_CTE} FROM crowds"

LABEL_ATTENDANCE_BY_POSITION = f"""
WITH {_GAMES_CTE},
lists AS (
    SELECT sport, league, list(team_name ORDER BY team_name) AS team_names
    FROM teams WHERE team_name IS NOT NULL GROUP BY sport, league
)
SELECT url, row_no, team_names[row_no] AS team_name, cells[1] AS page_label,
       coalesce(team_name = page_label, false) AS agrees
FROM crowd_rows LEFT JOIN lists USING (sport, league)
"""

ATTACH_WEEKLY_ATTENDANCE = f"""
WITH {_GAMES_CTE}
SELECT g.url, g.row_no, g.season, t.team_name, g.game_no AS week, side, result, c.attendance
FROM games g LEFT JOIN teams t USING (sport, team_code)
LEFT JOIN crowds c ON c.season = g.season AND c.team_name = t.team_name AND c.week = g.game_no
WHERE sport = 'football'
"""

FOOTBALL_GAME_LOG = f"""
WITH {_PAGE_ROWS_CTE},
football AS (SELECT * FROM page_cells WHERE sport = 'football' AND page_kind = 'schedule'),
first_pages AS (SELECT season, arg_min(headers, url) AS names FROM football GROUP BY season),
named AS (
    SELECT url, row_no, season, team_code, col_no, cell, names[col_no + 1] AS name,
           len(list_filter(names[:col_no], lambda other: other = names[col_no + 1])) AS earlier,
           CASE WHEN cell SIMILAR TO '[0-9]+' THEN try_cast(cell AS INT) END AS score
    FROM football JOIN first_pages USING (season)
)
SELECT url, row_no, season, any_value(team_name) AS team_name,
       max(cell) FILTER (name = 'Week' AND earlier = 0) AS week,
       max(cell) FILTER (name = 'Day' AND earlier = 0) AS weekday,
       max(cell) FILTER (name = 'Date' AND earlier = 0) AS game_date,
       if(count(cell) FILTER (col_no = 8) = 0, 'home', 'away') AS side,
       max(cell) FILTER (name = 'Opp' AND earlier = 0) AS opponent,
       max(cell) FILTER (col_no = 5) AS result,
       max(cell) FILTER (name = 'OT' AND earlier = 0) AS overtime,
       max(cell) FILTER (name = 'Rec' AND earlier = 0) AS team_record,
       max(score) FILTER (name = 'Tm' AND earlier = 0) AS points,
       max(score) FILTER (name = 'Opp' AND earlier = 1) AS opponent_points
FROM named LEFT JOIN (FROM teams WHERE sport = 'football') USING (team_code)
GROUP BY url, row_no, season
"""
