"""Batch and streaming computation of vaccination progress.

Totals follow inner join semantics: a vaccination report counts once for each row in the deaths
table with the same location and date, and is excluded if there is no match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import INTEGER_PATTERN, percent, sum_as_decimal
from tallyhouse.operators.distributions import value_counts
from tallyhouse.operators.ordering import totals_to_date
from tallyhouse.operators.skew import (
    balanced_join,
    lookup,
    shuffle_join,
    prefilter_by_batch_keys,
)
from tallyhouse.plans.epidemic.panel import REPORT, filter_countries, parse_counts
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.table_set import Table, TableSet, Transaction
from tallyhouse.sources.tables import (
    quote_table_name,
    create_persistent_view,
    create_view,
    replace_table,
)
from tallyhouse.streaming.batches import apply_batches_exactly_once
from tallyhouse.streaming.totals import upsert_totals

PROGRESS_TABLE_SCHEMA = """
    continent string, location_name string, report_date timestamp_ntz, population decimal(18,0),
    new_vaccinations decimal(18,0), rolling_vaccinations decimal(18,0)
"""

_TOTALS_TABLE = Table(
    "location_name string, reports bigint, last_date timestamp_ntz, doses decimal(38,0)",
    upsert_key=["location_name"],
)

# SQL equivalent of _compute_progress, because a catalog view must be stored as SQL text. It does
# not measure skew up front: no join is broadcast, and AQE splits skewed keys on every read.
_PROGRESS_QUERY = """
WITH reports AS (
    SELECT continent, location_name, report_date, population
    FROM {deaths} WHERE continent IS NOT NULL
),
doses AS (
    SELECT location_name, report_date,
           if(new_vaccinations RLIKE r'{integer}', try_cast(new_vaccinations AS BIGINT), NULL)
               AS new_vaccinations
    FROM {vaccinations}
),
days AS (
    SELECT location_name, report_date, trunc(CAST(report_date AS DATE), 'month') AS month,
           sum(repeats) * sum(CAST(given AS DECIMAL(38, 0))) AS step
    FROM (SELECT location_name, report_date, 1 AS repeats, NULL AS given FROM reports
          UNION ALL SELECT location_name, report_date, NULL, new_vaccinations FROM doses)
    GROUP BY location_name, report_date
),
openings AS (
    SELECT location_name, NULL AS report_date, month,
           sum(sum(step)) OVER (PARTITION BY location_name ORDER BY month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS step
    FROM days GROUP BY location_name, month
),
totals AS (
    SELECT location_name, report_date,
           sum(step) OVER (PARTITION BY location_name, month ORDER BY report_date) AS so_far
    FROM (TABLE days UNION ALL TABLE openings)
),
running AS (
    SELECT /*+ MERGE(totals), REBALANCE */ *
    FROM doses JOIN totals USING (location_name, report_date)
)
SELECT /*+ MERGE(running) */ continent, location_name, report_date, population, new_vaccinations,
       try_cast(so_far AS BIGINT) AS rolling_vaccinations
FROM reports JOIN running USING (location_name, report_date)
"""


def create_progress_view(
    deaths: DataFrame, vaccinations: DataFrame, view_name: str
) -> DataFrame:
    """Create a view of cumulative doses per country, as a count and a percentage of population."""
    progress = _compute_progress(filter_countries(deaths), vaccinations)
    running_total = F.col("rolling_vaccinations").try_cast("bigint")
    return create_view(
        _with_percent_vaccinated(
            progress.withColumn("rolling_vaccinations", running_total)
        ),
        view_name,
    )


def create_persistent_progress_view(
    spark: SparkSession, deaths_table: str, vaccinations_table: str, view_name: str
) -> DataFrame:
    """Create a persistent view of cumulative doses per country over two catalog tables."""
    query = _PROGRESS_QUERY.format(
        deaths=quote_table_name(deaths_table),
        vaccinations=quote_table_name(vaccinations_table),
        integer=INTEGER_PATTERN,
    )
    return create_persistent_view(spark, view_name, query)


def create_progress_table(
    deaths: DataFrame,
    vaccinations: DataFrame,
    table_name: str,
    folder: str | None = None,
) -> DataFrame:
    """Write cumulative doses for all locations to a table with an explicit schema.

    Returns the table's rows with ``percent_vaccinated`` added.
    """
    progress = _compute_progress(deaths, vaccinations)
    return _with_percent_vaccinated(
        replace_table(progress, table_name, PROGRESS_TABLE_SCHEMA, folder)
    )


class VaccinationTotals:
    """Maintains per-country dose totals in ``folder``. Reports may arrive out of order."""

    def __init__(self, deaths: DataFrame, folder: str) -> None:
        self._tables = TableSet(deaths.sparkSession, folder, {"total": _TOTALS_TABLE})
        self._country_days = filter_countries(deaths).select(*REPORT)

    def catch_up(self, report_stream: DataFrame) -> None:
        """Process the vaccination reports that have arrived in the stream since the last call."""
        apply_batches_exactly_once(report_stream, self._tables, self._apply)

    def read(self) -> DataFrame:
        """Return ``reports``, ``last_date`` and ``total_vaccinations`` per country."""
        totals = self._tables.snapshot().read("total")
        total_doses = F.col("doses").try_cast("bigint").alias("total_vaccinations")
        return totals.select("location_name", "reports", "last_date", total_doses)

    def _apply(self, batch: DataFrame, transaction: Transaction) -> None:
        daily_doses = checkpoint(_aggregate_daily_doses(batch))
        min_date, max_date = (
            daily_doses.agg(agg_fn("report_date")).scalar() for agg_fn in (F.min, F.max)
        )
        days_in_range = self._country_days.filter(
            F.col("report_date").between(min_date, max_date)
        )
        joined = _join_daily_totals(
            prefilter_by_batch_keys(days_in_range, daily_doses, REPORT), daily_doses
        )
        increments = joined.withColumnRenamed("report_date", "last_date")
        agg_functions = {"reports": F.sum, "last_date": F.max, "doses": F.sum}
        upsert_totals(transaction, "total", increments, agg_functions, daily_doses)


def _aggregate_daily_doses(vaccinations: DataFrame) -> DataFrame:
    doses = sum_as_decimal(F.col("new_vaccinations")).alias("doses")
    return (
        parse_counts(vaccinations)
        .groupBy(*REPORT)
        .agg(F.count("*").alias("reports"), doses)
    )


def _join_daily_totals(deaths: DataFrame, daily_doses: DataFrame) -> DataFrame:
    """Return daily ``reports`` and ``doses`` totals for the inner join with ``deaths``.

    Totals are multiplied by the match count, so duplicate join keys do not fan out into extra rows.
    """
    joined = shuffle_join(daily_doses, value_counts(deaths, REPORT, "repeats"), REPORT)
    weighted_totals = [
        (F.col(name) * F.col("repeats")).alias(name) for name in ("reports", "doses")
    ]
    return joined.select(*REPORT, *weighted_totals)


def _compute_progress(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    daily_totals = _join_daily_totals(deaths, _aggregate_daily_doses(vaccinations))
    running_totals = totals_to_date(
        daily_totals,
        ["location_name"],
        "report_date",
        F.col("doses"),
        "rolling_vaccinations",
    )
    reports = deaths.select("continent", *REPORT, "population")
    # Avoid broadcasting, since every join input has a row per location and day.
    doses = lookup(
        parse_counts(vaccinations), running_totals, REPORT, "inner", may_broadcast=False
    )
    return balanced_join(reports, doses, REPORT, right_keys_like=vaccinations)


def _with_percent_vaccinated(progress: DataFrame) -> DataFrame:
    percent_vaccinated = percent(F.col("rolling_vaccinations"), F.col("population"))
    return progress.withColumn("percent_vaccinated", percent_vaccinated)
