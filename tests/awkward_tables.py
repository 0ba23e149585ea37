"""Small edge-case input tables with ties, missing values, NaN, empty strings and duplicates.

All names, addresses and pages are synthetic, and some are deliberately malformed.
"""

from datetime import datetime

from tallyhouse.plans.clustering.labelled_vectors import EMBEDDINGS_SCHEMA
from tallyhouse.plans.emissions.records import EMISSIONS_SCHEMA, FACILITIES_SCHEMA
from tallyhouse.plans.epidemic.panel import DEATHS_SCHEMA, VACCINATIONS_SCHEMA
from tallyhouse.plans.home_runs.hits import HOME_RUNS_SCHEMA
from tallyhouse.plans.home_runs.weather import WEATHER_SCHEMA
from tallyhouse.plans.payroll.sheets import SHEETS_SCHEMA
from tallyhouse.plans.property_sales.cleaning import SALES_SCHEMA
from tallyhouse.plans.schedules.pages import PAGES_SCHEMA
from tallyhouse.plans.store.feed import FEED_SCHEMA, MASTER_LISTS_SCHEMA
from tallyhouse.plans.teams import TEAMS_SCHEMA

NAN, INF = float("nan"), float("inf")

PRODUCTS = {
    1: ('Nail, 1/2"', 100),
    2: ("Saw", 1999),
    3: ("Rake", 250),
    4: ("Never sold", 5),
}
MASTER_LISTS = [
    {"list_name": "state", "state_id": "VA", "state_name": "Virginia"},
    {"list_name": "state", "state_id": "VA", "state_name": "Old Dominion"},
    {"list_name": "state", "state_id": "MA", "state_name": None},
    {"list_name": "state", "state_id": "OH", "state_name": "Ohio"},
    {"list_name": "state"},
    *[
        {"list_name": "zip", "zip": code}
        for code in ("02134", "23185", "23185", "44101", None)
    ],
    *[
        {
            "list_name": "product",
            "prod_id": prod_id,
            "prod_desc": prod_desc,
            "unit_price": cents,
        }
        for prod_id, (prod_desc, cents) in [
            *PRODUCTS.items(),
            (1, PRODUCTS[1]),
            (3, ("Rake", 300)),
        ]
    ],
    *[
        {"list_name": "county", "state_id": state, "state_fips": fips, "county": county}
        for state, fips, county in [
            ("VA", 51, 'A, "B"'),
            ("VA", 51, "C"),
            ("MA", 25, "D"),
        ]
    ],
]


def make_sale(
    sold_at: str | None, first_name: str, prod_id: int, qty: int | None = 1, **overrides
) -> dict:
    """Build a feed row with valid defaults and no file name or line number."""
    prod_desc, unit_price = PRODUCTS.get(prod_id, ("Unlisted", 1))
    row = {
        "sold_at": sold_at,
        "first_name": first_name,
        "last_name": "Doe",
        "address": "1 Elm St, Apt 2",
        "city": "Avon",
        "state_id": "VA",
        "zip": "23185",
        "prod_id": prod_id,
        "prod_desc": prod_desc,
        "unit_price": unit_price,
        "qty": qty,
        "total": None,
    }
    return {**row, **overrides}


def make_feed_rows(rows_by_file: dict[str, list[dict]]) -> list[dict]:
    """Flatten the rows of all files, adding the file name and line number to each."""
    return [
        {"file_name": file_name, "line_no": line_no, **row}
        for file_name, rows in rows_by_file.items()
        for line_no, row in enumerate(rows, 1)
    ]


SALES_FILES = {
    "Sales_202311_001.csv": [
        make_sale(
            "2023-11-01 09:00:00", "Zed", 9, zip="02134", city="Allston", state_id="MA"
        ),
        make_sale("2023-11-01 09:00:00", "Zed", 1, zip="99999", state_id="OH"),
        make_sale("2023-11-02 10:00:00", "Bea", 2),
        make_sale("2023-11-02 10:00:00", "Al", 3, 2, unit_price=300),
        make_sale("2023-11-02 10:00:00", "Al", 3, 5),
        make_sale("2023-11-02 10:00:00", "al", 1, -40),
        make_sale("2023-02-30 10:00:00", "Cy", 1),
        make_sale("2023-11-2 10:00:00", "Cy", 1),
        make_sale("2023-11-02 10:00:00 ", "Cy", 1),
        make_sale(None, "Cy", 1),
        make_sale("2023-11-03 10:00:00", "", 1),
        make_sale("2023-11-03 10:00:00", "Cy", 1, None),
        make_sale("2023-11-03 10:00:00", "Cy", 1, state_id="va"),
    ],
    "Sales_202312_001.csv": [
        *[make_sale("2023-12-05 12:00:00", "Al", 1, qty) for qty in range(1, 13)],
        make_sale(
            "2023-12-06 12:00:00", "Zoë", 1, address='2 "Oak"\nRear \\ ', zip="02134"
        ),
        make_sale("2024-01-09 08:00:00", "Bea", 3, 7),
        make_sale("2023-11-02 10:00:00", "Bea", 1),
    ],
    "Sales_202401_001.csv": [make_sale("2024-01-01 00:00:00", "Cy", 2, unit_price=1)],
    "Sales_202403_001.csv": [
        make_sale("2024-01-09 08:00:00", "Bea", 3, 9),
        make_sale("2024-03-10 02:30:00", "Al", 1, 18),
        make_sale("2024-03-11 23:59:59", "Dee", 3, zip="02134"),
        *[make_sale(f"2023-10-0{day} 07:00:00", "Al", 1) for day in range(1, 8)],
    ],
}


def _make_datetime(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2021, month, day, hour)


_DEATHS = [
    (
        "United States",
        _make_datetime(1, 1),
        "America",
        1000.0,
        " 200 ",
        200.0,
        "5",
        "5",
    ),
    ("United States", _make_datetime(1, 2), "America", 1000.0, "0", NAN, "5", "n/a"),
    *[
        (
            "United States",
            _make_datetime(1, 31),
            "America",
            1000.5,
            "+9",
            -3.0,
            "-20",
            "-1",
        )
    ]
    * 4,
    ("United States", _make_datetime(2, 1), "America", NAN, "1e3", None, "12.0", "\t7"),
    (
        "United States",
        _make_datetime(4, 1, 6),
        "America",
        0.0,
        "30",
        1.0,
        "99999999999999999999",
        "",
    ),
    ("ESTATES", _make_datetime(1, 1), "", None, "4", 4.0, "9", "9"),
    ("Nowhere", _make_datetime(1, 1), "Void", 1e30, None, None, None, None),
    ("Nowhere", _make_datetime(1, 2), "Void", -2.5, None, None, None, None),
    ("World of states", _make_datetime(1, 1), None, 8000.0, "900", 900.0, "100", "100"),
]
_VACCINATIONS = [
    ("United States", _make_datetime(1, 1), None),
    ("United States", _make_datetime(1, 2), "n/a"),
    *[
        ("United States", _make_datetime(1, 31), doses)
        for doses in ("1", "2", " 2", None)
    ],
    ("United States", _make_datetime(2, 1), None),
    ("United States", _make_datetime(3, 1), "1000"),
    ("United States", _make_datetime(4, 1, 6), "-4"),
    ("united states", _make_datetime(1, 1), "50"),
    ("ESTATES", _make_datetime(1, 1), None),
    *[("Nowhere", _make_datetime(1, day), "9000000000000000000") for day in (1, 2)],
    ("World of states", _make_datetime(1, 1), "80"),
]

_DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 1, 5)
_PROPERTY_SALES = [
    (1, "p1", None, _make_datetime(1, 1), 10.0, "d1", "Y", "1 N. Elm, Avon, TN", "t"),
    (
        2,
        "p1",
        "1 Elm St, Avon, East",
        _make_datetime(1, 1),
        10.0,
        "d1",
        "N",
        "1 Elm, Avon, TN",
        None,
    ),
    (3, "p1", "2 Elm St", _make_datetime(1, 1, 9), NAN, "d1", "y", "a.b.c, d, e", None),
    (4, "p1", None, _make_datetime(2, 1), None, None, None, "Avon,, TN", None),
    (5, None, None, None, None, None, "Yes", "TN", None),
    (6, None, None, None, None, None, "No", "", None),
    (7, None, ' "Quoted", line\nbreak \\ ', _DST_GAP_TIMESTAMP, INF, "", "", ",", ""),
    (8, "", "", _make_datetime(1, 1), 0.1 + 0.2, "d2", "N ", None, None),
    (9, "", None, _make_datetime(1, 2), 1e-7, "d2", "N", None, None),
    (10, "É", "Ends with,", _make_datetime(1, 2), 10.0, "d3", "N", None, None),
    *[
        (90 - n, "p2", "9 Oak, Avon", _make_datetime(5, 5), 7.0, "d4", "N", None, None)
        for n in range(30)
    ],
]


def make_table_page(
    headers: list[str], rows: list[list[str]], table_id: str = "games"
) -> str:
    """Build an HTML page with a single table whose body rows start with a header cell."""
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "".join(
        f"<tr><th>{row[0]}</th>{''.join(f'<td>{cell}</td>' for cell in row[1:])}</tr>"
        for row in rows
    )
    return f'<table id="{table_id}"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>'


_BASEBALL_HEADERS = "Gm#|Date||Tm||Opp|W/L|R|RA|Inn|W-L|Attendance".split("|")
_BASKETBALL_HEADERS = "G|Date|Start (ET)||||Opponent|||Tm|Opp|W|L|Attend.".split("|")
_HOCKEY_HEADERS = "GP|Date||Opponent|GF|GA|||W|L|Att.".split("|")
_FOOTBALL_HEADERS = "Week|Day|Date||||OT|Rec||Opp|Tm|Opp".split("|")


def _make_schedule_page(headers: list[str], *rows: str) -> str:
    return make_table_page(headers, [row.split("|") for row in rows])


_BASEBALL_PAGE = _make_schedule_page(
    _BASEBALL_HEADERS,
    "1|d||A||B|W|1|0.5|||1,000",
    "2|d||A|&nbsp;|B|W-wo|-1|2|||3000",
    "|".join(_BASEBALL_HEADERS),
    "3|d||A||B|L|1|2|||",
    "4|d||A|@|B|W|1|2|||9*",
    "5|d||A|@|B|L-wo|1|2|||5",
    "6|d||A|@|B|L|1|2|||5|spare",
    "7|d||A|N|B|W|1|2|||99999999999999999999",
    "8|d||A|@|B|T",
)
_AWAY_ONLY_PAGE = _make_schedule_page(_BASKETBALL_HEADERS, "1|d||||@|X|W||||||1")
_FOOTBALL_PAGE = make_table_page(
    ["Split"], [["Own"]], "team_stats"
) + _make_schedule_page(
    _FOOTBALL_HEADERS,
    "1|S|d|||W||||X &amp; Y|1|2",
    "2|||||||||Bye Week||",
    "3|S|d|||L|||N|X|1|2",
    "Final|S|d|||W||||X|1|2",
)
_ATTENDANCE_PAGE = make_table_page(
    ["Tm", "Total", "Week 1", "Week 2", "Week 3"],
    [
        ["Owls", "1", "61,250", "Bye", "7*"],
        ["Owls", "1", "5", "bye"],
        ["", "1", "2"],
        ["Total"],
    ],
    "attendance",
)
_PAGES = [
    ("u1", "baseball", "schedule", 2023, "A", None, _BASEBALL_PAGE),
    ("u2", "baseball", "schedule", 2023, "", None, _BASEBALL_PAGE),
    ("u3", "baseball", "schedule", 2024, "B", None, _BASEBALL_PAGE),
    ("u4", "baseball", "schedule", 2023, None, None, _BASEBALL_PAGE),
    ("u5", "basketball", "schedule", 2023, "A", None, _AWAY_ONLY_PAGE),
    (
        "u6",
        "hockey",
        "schedule",
        2023,
        "A",
        None,
        _make_schedule_page(_HOCKEY_HEADERS, "1|d||X|||W||||1", "GP|Date"),
    ),
    ("u7", "football", "schedule", 2022, "a", None, _FOOTBALL_PAGE),
    ("u8", "football", "schedule", 2022, "a2", None, _FOOTBALL_PAGE),
    ("u9", "football", "schedule", 2022, "unknown", None, _FOOTBALL_PAGE),
    ("u10", "football", "attendance", 2022, None, "East", _ATTENDANCE_PAGE),
    ("u11", "football", "attendance", 2023, None, None, _ATTENDANCE_PAGE),
    ("u12", "football", "attendance", 2022, None, "East", _FOOTBALL_PAGE),
    ("u13", "curling", "schedule", 2023, "A", None, _BASEBALL_PAGE),
    ("u14", "hockey", "schedule", 2023, "B", None, None),
    (
        "u15",
        "hockey",
        "schedule",
        2023,
        "C",
        None,
        f"<p>Slow down</p><!-- {_BASEBALL_PAGE} -->",
    ),
]
_TEAMS = [
    ("A", "baseball", "Ants", "American", 4000, 10),
    ("B", "baseball", "Ants", "National", 0, None),
    ("C", "baseball", None, "National", None, None),
    ("D", "baseball", "Doves", None, 1, 1),
    ("A", "basketball", "Bees", "West", 1, 5280),
    ("A", "hockey", "Cats", "West", 1, 600),
    ("a", "football", "Owls", "East", 1, 1),
    ("a2", "football", "Owls", "East", 1, 1),
    ("a3", "football", None, "East", 1, 1),
    ("E", "football", "Emus", None, 1, 1),
]

_SHEETS = [
    *[
        {
            "sheet": "salary",
            "player_id": player_id,
            "player_position": position,
            "salary": salary,
        }
        for player_id, position, salary in [
            *[(1, "lhp", 570_500.0)] * 4,
            (2, "rhp-s", None),
            (2, "rhp-s", NAN),
            (3, "RHP", 100.0),
            (4, "lhp-s", 2e6),
            (5, None, 3e6),
            (6, "rhp", 4e6),
            (None, "rhp", 570_500.0),
        ]
    ],
    *[
        {"sheet": "team", "player_id": player_id, "player_name": "", "team_code": code}
        for player_id, code in zip(
            [1, 1, 1, 2, 3, 4, 5, 6, 6, None], [*"AABACDAE", None, "A"]
        )
    ],
    *[
        {
            "sheet": "performance",
            "player_id": player_id,
            "velocity_mean": mph,
            "salary": 1.0,
        }
        for player_id, mph in [
            (1, 91.0),
            (1, 92.0),
            (1, 93.0),
            (1, NAN),
            (4, 94.0),
            (None, 80.0),
        ]
    ],
]

_HIT_METRICS = (100.0, 30.0, 90.0, 80.0, 400.0)
_HOME_RUNS = [
    (record_id, *values, None, None)
    for record_id, values in enumerate(
        [
            ("2010-05-01", "Al", "Élan Park", 59.9, 9.9, 1.0, 40.0, 330.0, 1, 0),
            ("2010-05-01", None, "ÉLAN PARK", 60.0, 10.0, 1.0, 45.0, 340.0, 30, 0),
            ("2010-05-01", "Al", "élan park", 65.0, 22.5, 1.0, 50.0, 350.0, None, 0),
            ("2010-06-31", "Al", "Élan Park", 149.9, 22.6, 1.0, 120.0, 360.0, 15, 1),
            ("2010-5-1", "Bo", "Élan Park", 150.0, 25.0, -1.0, 130.0, 350.0, 16, 1),
            (None, "bo", None, 101.0, 50.0, 1.0, 140.0, 355.0, 17, 7),
            ("2010-05-02", "Bo", "Dome", 102.0, 50.1, 1.0, 150.0, 345.0, 14, None),
            ("2010-05-02", "Bo", "Dome", 103.0, -2.5, 1.0, 10.0, 300.0, 15, 0),
            ("2010-05-02", "Cy", "Dome", 0.0, 5.0, 1.0, 1.0, 1.0, 1, 2),
            ("2010-05-02", "Cy", "Dome", 100.0, NAN, 1.0, 1.0, 1.0, 1, 2),
            ("2010-05-02", "Cy", "Dome", 100.0, 30.0, None, 90.0, 450.0, 1, 2),
            *[
                ("2010-05-02", "Di", park, *_HIT_METRICS, 15, 2)
                for park in ["Dome", "Yard", None] * 11
            ],
        ]
    )
]
_WEATHER = [
    ("2010-05-01", "ÉLAN park", 70, "Sunny", "calm"),
    ("2010-05-01", "Élan Park", 80, "sunny", "calm"),
    ("2010-05-01", "Élan Park ", 65, "Fog", "calm"),
    ("2010-06-31", "Élan Park", 75, "Fog", "calm"),
    *[("2010-05-02", "dome", 72, "Dome", "")] * 3,
    ("2010-05-02", "Yard", None, "Rain", "calm"),
    (None, None, 66, None, None),
    *[("TBD", "Field", 0, f"Type {number}", "calm") for number in range(12)],
]

_EMISSIONS = [
    *[(1, "01", "VA", 'A, "B" ', 2022, 8, 1500.0, NAN, 3.0, "Coal")] * 5,
    (1, "1", "VA", "", 2022, 8, None, None, 0.0, None),
    (1, "1", "VA", "NA", 2000, 8, NAN, None, 1.0, None),
    (2, "", "AK", "Line\nbreak", 2022, 8, 1.0, None, 2.0, "Oil"),
    (3, "x", "NY", None, 2000, 8, 2.0, None, 4.0, "Gas"),
    (3, "x", "NY", None, 2000, 13, 3.0, 7.0, 5.0, ""),
]
_FACILITIES = [
    *[(1, "01", "VA", None, 2022, 30.0, -85.0)] * 3,
    (1, "01", "VA", None, 2022, 37.0, 77.0),
    (1, "1", "VA", None, 2000, NAN, None),
    (2, "", "AK", None, 2022, 61.0, -150.0),
    (3, "x", "NJ", None, 2000, 40.0, -74.0),
]


def _make_vector(first: float, second: float | None = 0.0) -> list[float | None]:
    return [first, second, *[0.1] * 62]


_EMBEDDINGS = [
    (1, _make_vector(NAN), 5),
    (2, _make_vector(0.0), 5),
    (3, _make_vector(2.0), 3),
    (4, _make_vector(1.0), 5),
    (5, _make_vector(2.0), 9),
    (6, _make_vector(2.5, 1.0), 5),
    (7, _make_vector(-1.0, 2.0), None),
    (8, _make_vector(0.0, None), 1),
    (9, _make_vector(INF), 1),
    (10, [1.0], 1),
    (11, None, 1),
]

_COUNTY_COLUMNS = (
    "state_fips int, county_fips int, county string, fips_class_code string"
)

TABLES = {
    "store_feed": (FEED_SCHEMA, make_feed_rows(SALES_FILES)[::-1]),
    "master_lists": (f"{MASTER_LISTS_SCHEMA}, {_COUNTY_COLUMNS}", MASTER_LISTS),
    "epidemic_deaths": (DEATHS_SCHEMA, _DEATHS),
    "epidemic_vaccinations": (VACCINATIONS_SCHEMA, _VACCINATIONS),
    "property_sales": (SALES_SCHEMA, _PROPERTY_SALES),
    "schedule_pages": (PAGES_SCHEMA, _PAGES),
    "teams": (TEAMS_SCHEMA, _TEAMS),
    "pitcher_sheets": (SHEETS_SCHEMA, _SHEETS),
    "home_runs": (HOME_RUNS_SCHEMA, _HOME_RUNS),
    "game_weather": (WEATHER_SCHEMA, _WEATHER),
    "unit_emissions": (EMISSIONS_SCHEMA, _EMISSIONS),
    "facility_units": (FACILITIES_SCHEMA, _FACILITIES),
    "embeddings": (EMBEDDINGS_SCHEMA, _EMBEDDINGS),
}
