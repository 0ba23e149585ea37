"""Check that every job with an exact result matches its reference SQL query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyhouse.cli import find_jobs, required_parameters
from tallyhouse.session import configured
from tests.support import AT_SCALE_SETTINGS, SAMPLE_DIR, assert_matches_sql

# Approximate aggregations, randomly initialized fits and audits are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_monthly_customers",
    "approx_emissions_quartiles",
    "store_warehouse_audit",
    "kmeans_fit_and_assign",
    "kmeans_elbow_curve",
    "kmeans_elbow_gains",
    "kmeans_compare_starts",
    "kmeans_raw_vs_standardized",
}
JOBS = {
    name: job
    for name, job in find_jobs().items()
    if name not in JOBS_WITHOUT_SQL and not required_parameters(job)
}

_CUSTOMER_KEY = ["first_name", "last_name", "address", "zip"]
_REPORT_KEY = ["location_name", "report_date"]
SORT_KEYS = {
    "monthly_sales_summary": ["year", "month"],
    "warehouse_monthly_sales": ["year", "month"],
    "lowest_month_per_year": ["year"],
    "unsold_products_by_month": ["year", "month", "unit_price"],
    "top_products": ["prod_id"],
    "lapsed_customers": _CUSTOMER_KEY,
    "latest_month_buyers": _CUSTOMER_KEY,
    "top_customer_basket": ["total_sales"],
    "never_purchased_pairs": [*_CUSTOMER_KEY, "prod_id"],
    "latest_invoice_totals": _CUSTOMER_KEY,
    "sales_by_state": ["state_id"],
    "weakest_state_gaps": ["prod_id"],
    "epidemic_type_repair": _REPORT_KEY,
    "fatality_rate": _REPORT_KEY,
    "infection_rate": _REPORT_KEY,
    "vaccination_progress_view": _REPORT_KEY,
    "peak_infection": ["percent_infected"],
    "peak_deaths_by_location": ["total_death_count"],
    "peak_deaths_by_continent": ["total_death_count"],
    "vacancy_value_counts": ["stage", "value_count"],
    "property_sorted_slice": ["row_no"],
    "home_advantage": ["sport", "season", "rate_gap"],
    "home_advantage_vs_fill": ["season", "rate_gap"],
    "home_advantage_vs_elevation": ["sport", "season", "rate_gap"],
    "football_home_advantage": ["season", "rate_gap"],
    "home_rate_vs_fill": ["season", "home_rate"],
    "batter_leaderboard": ["home_run_count"],
    "payroll_by_team": ["total_salary"],
    "payroll_by_league": ["league", "team_name"],
}


@pytest.fixture(scope="module", params=["sample", "awkward_at_scale", "empty"])
def finished(spark, awkward_dir, empty_dir, request):
    """Run selected jobs concurrently for speed; return the input directory and futures by job."""
    input_dir, settings = {
        "sample": (SAMPLE_DIR, {}),
        "awkward_at_scale": (awkward_dir, AT_SCALE_SETTINGS),
        "empty": (empty_dir, {}),
    }[request.param]

    def run_job(job):
        return job(spark, input_dir).toArrow()

    tests = [
        item for item in request.session.items if item.function is test_job_matches_sql
    ]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with configured(spark, settings), ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_job, JOBS[name]) for name in selected_jobs}
    return input_dir, futures


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(finished, name):
    input_dir, futures = finished
    sql_module = import_module(JOBS[name].__module__.replace(".jobs", ".sql"))
    sql = getattr(sql_module, name.upper())
    assert_matches_sql(futures[name].result(), sql, input_dir, SORT_KEYS.get(name, ()))
