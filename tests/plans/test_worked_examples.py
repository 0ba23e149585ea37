"""Check jobs against manually computed results on hand-written tables, and verify their outputs."""

import logging
import re
from datetime import date

import pytest

from tallyhouse.cli import find_jobs, main
from tallyhouse.plans.emissions import jobs as emissions
from tallyhouse.plans.epidemic import jobs as epidemic
from tallyhouse.plans.epidemic.panel import read_deaths, read_vaccinations
from tallyhouse.plans.epidemic.vaccinations import create_persistent_progress_view
from tallyhouse.plans.home_runs import jobs as home_runs
from tallyhouse.plans.payroll import jobs as payroll
from tallyhouse.plans.payroll.reports import (
    count_minimum_pay,
    summarize_pay_by_position_league,
)
from tallyhouse.plans.payroll.sheets import Sheets
from tallyhouse.plans.property_sales import jobs as property_sales
from tallyhouse.plans.property_sales.cleaning import SALES_SCHEMA, clean
from tallyhouse.plans.schedules import jobs as schedules
from tallyhouse.plans.schedules.advantage import compute_advantage_by_team_name
from tallyhouse.plans.store import jobs as store
from tallyhouse.session import configured
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.tables import append_to_table, replace_table
from tests.support import (
    SAMPLE_DIR,
    assert_rows,
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
)


def test_sales_are_truncated_toward_zero_and_latest_invoice_is_chosen_by_id(
    spark, awkward_dir
):
    lowest = store.lowest_month_per_year(spark, awkward_dir)
    assert collect_rows(lowest) == [(2023, 11, -13), (2024, 1, 21)]
    latest = store.latest_invoice_totals(spark, awkward_dir).filter("first_name = 'Al'")
    assert collect_rows(latest, "invoice_id", "total_sales") == [(15, 1.0)]


def test_monthly_ratios_use_whole_dollars_and_group_late_lines_by_sale_month(
    spark, awkward_dir
):
    assert collect_rows(store.monthly_sales_summary(spark, awkward_dir)) == [
        (2023, 10, 7, 7, 1, 7.0, 7.0, 1.0),
        (2023, 11, -13, 3, 3, 1.0, -13 / 3, -13 / 3),
        (2023, 12, 2, 2, 2, 1.0, 1.0, 1.0),
        (2024, 1, 21, 1, 1, 1.0, 21.0, 21.0),
        (2024, 3, 21, 2, 2, 1.0, 10.5, 10.5),
    ]


def test_product_sales_use_first_price(spark, awkward_dir):
    columns = ["prod_id", "total_qty", "total_sales"]
    top = store.top_products(spark, awkward_dir)
    assert collect_rows(top, *columns) == [
        (3, 10, 30.0),
        (2, 1, 19.99),
        (1, -12, -12.0),
    ]
    basket = collect_rows(
        store.top_customer_basket(spark, awkward_dir), "first_name", *columns
    )
    assert basket == [("Bea", 3, 7, 21.0), ("Bea", 2, 1, 19.99), ("Bea", 1, 1, 1.0)]


def test_zip_code_maps_to_state_of_first_row(spark, awkward_dir):
    gaps = store.weakest_state_gaps(spark, awkward_dir)
    assert collect_rows(gaps, "prod_id", "state_id") == [(1, "MA"), (2, "MA")]


def test_reconciliation_counts_every_row_as_rejected_stored_or_ignored(
    spark, awkward_dir
):
    assert_rows(
        store.reconcile_feed_files(spark, awkward_dir),
        [
            ("Sales_202311_001.csv", 13, 9, 3, 1, 3, 3),
            ("Sales_202312_001.csv", 15, 0, 4, 11, 1, 3),
            ("Sales_202401_001.csv", 1, 1, 0, 0, 0, 0),
            ("Sales_202403_001.csv", 10, 0, 9, 1, 1, 9),
        ],
    )


def test_audit_counts_constraint_violations_in_raw_feed(spark, awkward_dir):
    key_violations = {"not_null": 2, "zip_key": 2, "product_key": 2, "line_key": 3}
    orphans = {"state_ref": 1, "zip_ref": 1, "product_ref": 1}
    assert (
        dict(store.audit_feed_constraints(spark, awkward_dir).collect())
        == key_violations | orphans
    )


@pytest.mark.parametrize("job", [store.monthly_sales_summary, store.top_products])
def test_feed_reports_scan_the_feed_once_with_pushed_filters(spark, job):
    report = job(spark, SAMPLE_DIR)
    report.collect()
    final_plan = get_physical_plan(report).partition("== Initial Plan ==")[0]
    (scan,) = re.findall(r"FileScan parquet \[file_name.*", final_plan)
    assert "PushedFilters: [IsNotNull(" in scan


def test_salary_is_counted_once_per_team_and_performance_row(spark):
    salaries = [
        (1, "lhp", 100.0),
        (2, "lhp", 400.0),
        (3, "lhp", None),
        (None, "c", 100.0),
    ]
    sheets = Sheets(
        salary=make_df(
            spark, "player_id long, player_position string, salary double", salaries
        ),
        team=make_df(
            spark, "player_id long, team_code string", [(1, "A"), (1, "N"), (2, "A")]
        ),
        performance=make_df(spark, "player_id long", [(1,), (1,), (None,)]),
        team_names=make_df(
            spark,
            "team_code string, league string",
            [("A", "American"), ("N", "National")],
        ),
    )
    by_league = summarize_pay_by_position_league(sheets)
    columns = ["position_label", "mean_american", "max_american", "mean_national"]
    assert collect_rows(by_league, *columns) == [("Reliever (L)", 200.0, 400.0, 100.0)]
    assert collect_rows(count_minimum_pay(sheets, floor=100.0)) == [(100.0, 5, 1, 6)]


def test_team_codes_with_same_name_are_aggregated_together(spark):
    results = [("OLD", "home", "W"), ("OLD", "away", "L"), ("NEW", "away", "W")]
    results += [("NEW", "home", "T")]
    results += [("NEW", "home", "W")] * 2 + [("NEW", "home", "L"), ("???", "home", "W")]
    schema = """
        sport string, season int, attendance int, team_code string, side string, result string
    """
    games = make_df(
        spark, schema, [("football", 2020, None, *result) for result in results]
    )
    teams = [("football", code, "Movers") for code in ("OLD", "NEW")]
    names = make_df(spark, "sport string, team_code string, team_name string", teams)
    assert collect_rows(compute_advantage_by_team_name(games, names)) == [
        (2020, "Movers", 0.75, 0.5, 0.25)
    ]


def test_progress_table_rounds_populations_and_nulls_out_of_range_values(
    spark, awkward_dir
):
    table = epidemic.vaccination_progress_table(spark, awkward_dir, "worked_progress")
    filtered = table.filter(
        "location_name IN ('Nowhere', 'World of states') OR new_vaccinations = 1"
    )
    assert collect_multiset(
        filtered, "population", "rolling_vaccinations", "percent_vaccinated"
    ) == {
        (1001, 20, 2000 / 1001): 4,
        (None, None, None): 1,
        (-3, None, None): 1,
        (8000, 80, 1.0): 1,
    }


def test_daily_reports_are_never_broadcast(spark):
    assert "Broadcast" not in get_physical_plan(
        epidemic.vaccination_progress_view(spark, SAMPLE_DIR)
    )


def test_persistent_view_reflects_appended_rows_in_new_session(spark, awkward_dir):
    vaccinations = read_vaccinations(spark, awkward_dir)
    replace_table(read_deaths(spark, awkward_dir), "kept_deaths")
    replace_table(vaccinations.filter("month(report_date) > 1"), "kept_doses")
    initial = create_persistent_progress_view(
        spark, "kept_deaths", "default.kept_doses", "kept_progress"
    )
    assert collect_multiset(initial, "rolling_vaccinations") == {(None,): 1, (-4,): 1}
    append_to_table(vaccinations.filter("month(report_date) = 1"), "kept_doses")
    updated = spark.newSession().table("kept_progress").filter("continent = 'America'")
    assert "Broadcast" not in get_physical_plan(updated)
    assert collect_multiset(updated, "rolling_vaccinations") == {
        (None,): 2,
        (20,): 17,
        (16,): 1,
    }


def test_same_day_reports_share_running_total(spark, awkward_dir):
    epidemic.vaccination_progress_view(spark, awkward_dir, view="progress")
    totals = spark.sql(
        "SELECT rolling_vaccinations FROM progress WHERE continent = 'America'"
    )
    assert collect_multiset(totals) == {(None,): 2, (20,): 17, (16,): 1}


def test_truncated_fatality_rate_truncates_ratio_before_scaling(spark, awkward_dir):
    rates = epidemic.fatality_rate(spark, awkward_dir).filter("total_cases IN (200, 4)")
    assert collect_rows(rates, "death_percent", "death_percent_truncated") == [
        (225.0, 200),
        (2.5, 0),
    ]


def test_clean_property_sales_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        property_sales.clean_property_sales(
            spark, awkward_dir, "cleaned", str(tmp_path)
        )
    first_two = spark.table("cleaned").filter("unique_id <= 2")
    address_parts = ("1 Elm St", " Avon, East", " Elm", " Avon", " TN")
    assert_rows(
        first_two, [(1, "p1", 10.0, "d1", "Yes", date(2021, 1, 1), *address_parts)]
    )


def test_cleaning_can_ignore_case_and_trim(spark):
    rows = [
        {"unique_id": 1, "parcel_id": "p1 ", "sold_as_vacant": "y"},
        {"unique_id": 2, "parcel_id": "P1", "property_address": "1 Elm, Avon"},
        {"unique_id": 3, "parcel_id": "p1", "property_address": "1 ELM, AVON"},
    ]
    sales = make_df(spark, SALES_SCHEMA, rows)
    columns = ["parcel_id", "sold_as_vacant", "property_city"]
    assert clean(sales).count() == 3
    assert collect_rows(clean(sales, ignore_case=True, trim=True), *columns) == [
        ("p1 ", "Yes", "Avon")
    ]


def test_exported_files_are_in_sort_order(spark, at_scale, awkward_dir, tmp_path):
    property_sales.property_sorted_export(spark, awkward_dir, str(tmp_path / "export"))
    files = sorted(tmp_path.glob("export/*.csv"))
    row_numbers = [
        int(row.row_no)
        for file in files
        for row in read_csv(spark, str(file)).collect()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, 41))


def test_clean_schedules_writes_raw_tables_games_and_failed_pages(
    spark, awkward_dir, tmp_path
):
    schedules.clean_schedules(spark, awkward_dir, str(tmp_path))
    football = read_csv(spark, str(tmp_path / "raw" / "football"))
    assert football.columns[5:9] + football.columns[-4:-1] == [
        *("Week", "Day", "Date", "Unnamed: 3"),
        *("Opp", "Tm", "Opp.1"),
    ]
    assert_rows(
        read_csv(spark, str(tmp_path / "failed_pages")).select("url"),
        [("u14",), ("u15",)],
    )
    assert list(tmp_path.glob("games/sport=baseball/season=2024/*.csv"))


def test_walk_off_wins_count_at_home_and_walk_off_losses_are_excluded(
    spark, awkward_dir
):
    team = schedules.home_advantage_vs_fill(spark, awkward_dir).filter(
        "team_code = 'A'"
    )
    assert_rows(team, [(2023, "A", 2 / 3, 1 / 2, 1 / 6, 50.0)])


def test_duplicate_attendance_rows_fan_out_games(spark, awkward_dir, tmp_path):
    games = schedules.attach_weekly_attendance(spark, awkward_dir, str(tmp_path))
    expected = [(1, 61250), (1, 5), (2, 0), (2, None), (3, None), (3, None)]
    assert_rows(games.filter("url = 'u7'").select("week", "attendance"), expected)
    assert ("61,250",) in collect_rows(
        read_csv(spark, str(tmp_path / "attendance")), "Week 1"
    )


def test_weather_join_returns_one_row_per_same_day_game(spark, awkward_dir):
    first_hit = home_runs.attach_weather(spark, awkward_dir).filter("record_id < 6")
    assert_rows(
        first_hit.select("ballpark", "temperature"),
        [("élan park", 70), ("élan park", 80)],
    )


def test_position_payroll_is_zero_without_salaries_and_null_without_players(
    spark, awkward_dir
):
    repeated_salary = 4 * 4 * 3 * 570_500
    assert collect_rows(payroll.payroll_by_team(spark, awkward_dir)) == [
        ("Doves", None, 2e6, None, None, 2e6),
        ("Ants", repeated_salary, None, None, 0, repeated_salary),
    ]


def test_locate_emissions_writes_points_and_logs_match_counts(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tallyhouse"):
        emissions.locate_emissions(spark, awkward_dir, str(tmp_path / "layer"))
    assert "{'both': 22, 'left_only': 3}" in caplog.text
    alaska = spark.read.parquet(str(tmp_path / "layer")).filter("state_id = 'AK'")
    assert_rows(alaska.select("point.*"), [(-150.0, 61.0)])


def test_emissions_import_maps_columns_by_header(spark, tmp_path):
    (tmp_path / "monthly.csv").write_text(
        "State,Unit ID,Facility ID,Facility Name,Month,Year,Gross Load (MWh),NOx Rate (lbs/mmBtu),"
        "SO2 Mass (short tons),CO2 Mass (short tons),Primary Fuel Type\n"
        'VA,01,7," A, ""B""",8,2022,NaN,0.25,,3.5,NA\n'
    )
    (row,) = emissions.import_emissions_files(
        spark, str(tmp_path), files="*.csv"
    ).collect()
    assert row == (
        "VA",
        "01",
        7,
        ' A, "B"',
        8,
        2022,
        None,
        0.25,
        None,
        3.5,
        "NA",
        date(2022, 8, 1),
    )
    assert (row.unit_id, row.nox_rate, row.co2_mass_short_tons) == ("01", 0.25, 3.5)


def test_county_join_does_not_duplicate_state_points(spark, awkward_dir, tmp_path):
    (tmp_path / "counties.csv").write_text(
        "VA,51,001,A,H1\nVA,51,003,B,H1\nAK,02,013,C,H1\n"
    )
    counts = emissions.state_fuel_counts(spark, awkward_dir, counties_csv=str(tmp_path))
    assert collect_multiset(counts, "fuel_count", "load_scaled") == {
        (20, 1.5): 20,
        (None, None): 2,
    }


@pytest.mark.parametrize(
    ("name", "pushed_down", "not_read"),
    [
        (
            "regional_fuel_snapshot",
            ["EqualTo(op_month,8)", "LessThanOrEqual(longitude"],
            "so2",
        ),
        ("contact_summary", ["Not(EqualTo(apex,0.0))"], "video_url"),
        ("melt_weekly_attendance", ["EqualTo(page_kind,attendance)"], "league"),
        ("peak_deaths_by_continent", ["IsNotNull(continent)"], "location_name"),
        (
            "payroll_by_team",
            ["EqualTo(sheet,salary)", "In(player_position"],
            "player_name",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, name, pushed_down, not_read
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_physical_plan(find_jobs()[name](spark, SAMPLE_DIR))
    assert all(condition in plan for condition in pushed_down)
    assert not_read not in plan


@pytest.mark.parametrize("name", ["sales_by_state", "home_advantage"])
def test_codegen_methods_stay_below_jit_size_limit(spark, capsys, name):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        find_jobs()[name](spark, SAMPLE_DIR).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_cli_reports_missing_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["run", "state_fuel_counts", "anywhere"])
    assert "counties_csv" in capsys.readouterr().err


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(find_jobs())
    output_path = str(tmp_path / "page")
    options = ["--param", "offset=0", "--param", "length=1", "--csv", output_path]
    assert main(["run", "property_sorted_slice", awkward_dir, *options]) == 0
    assert_rows(read_csv(spark, output_path), [("1", "7", None, "Infinity")])
