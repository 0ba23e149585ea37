from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.epidemic.jobs import update_vaccination_totals
from tallyhouse.plans.epidemic.panel import DEATHS_SCHEMA, VACCINATIONS_SCHEMA
from tallyhouse.plans.epidemic.vaccinations import VaccinationTotals
from tallyhouse.plans.store.feed import FEED_SCHEMA
from tallyhouse.plans.store.jobs import update_product_totals
from tallyhouse.sources.table_set import Transaction
from tallyhouse.streaming.batches import process_available_batches, stream_parquet
from tests.awkward_tables import make_feed_rows, make_sale
from tests.support import assert_rows, make_df, write_input

MONDAY = datetime(2021, 3, 1)
TUESDAY = datetime(2021, 3, 2)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_deduplicates_resent_lines_and_groups_late_lines_by_sale_month(
    spark, awkward_dir, inbox, tmp_path
):
    folder = str(tmp_path / "totals")
    january = "2024-01-05 10:00:00"
    february = "2024-02-05 10:00:00"
    deliveries = {
        "a": [
            make_sale(january, "Al", 3, 2, unit_price=300),
            make_sale(january, "Al", 3, 50),
        ],
        "b": [
            make_sale(february, "Al", 3, 1),
            make_sale(january, "Al", 3, 70),
            make_sale(january, "Bea", 3, -1),
        ],
        "c": [make_sale("never", "Al", 3, 1)],
    }
    for name, rows in deliveries.items():
        write_input(inbox, name, FEED_SCHEMA, make_feed_rows({name: rows})[::-1])
        totals = update_product_totals(
            spark, awkward_dir, inbox=str(inbox), folder=folder
        )
    assert_rows(totals, [(2024, 1, 3, 2, 1, 300), (2024, 2, 3, 1, 1, 300)])


def test_batch_writes_only_affected_totals(spark, awkward_dir, inbox, tmp_path):
    folder = tmp_path / "totals"
    day = datetime(2021, 1, 1)
    deliveries = {
        "a": [("ESTATES", day, "1"), ("Nowhere", day, "2")],
        "b": [("Nowhere", day, "5")],
    }
    for name, rows in deliveries.items():
        write_input(inbox, name, VACCINATIONS_SCHEMA, rows)
        totals = update_vaccination_totals(
            spark, awkward_dir, inbox=str(inbox), folder=str(folder)
        )
    assert_rows(totals, [("ESTATES", 1, day, 1), ("Nowhere", 2, day, 7)])
    assert spark.read.parquet(str(max(folder.glob("total/batch=*")))).count() == 1


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
def test_batch_interrupted_at_commit_is_applied_exactly_once(
    spark, inbox, tmp_path, monkeypatch, committed
):
    rows = [
        *[("A", MONDAY, "X")] * 2,
        ("A", TUESDAY, "X"),
        ("B", MONDAY, "X"),
        ("All", MONDAY),
    ]
    fields = ("location_name", "report_date", "continent")
    deaths = make_df(spark, DEATHS_SCHEMA, [dict(zip(fields, row)) for row in rows])
    totals = VaccinationTotals(deaths, str(tmp_path / "totals"))
    reports = stream_parquet(spark, str(inbox), VACCINATIONS_SCHEMA, files_per_batch=1)
    write_input(
        inbox, "first", VACCINATIONS_SCHEMA, [("A", TUESDAY, "7"), ("B", MONDAY, "n/a")]
    )
    write_input(
        inbox,
        "late",
        VACCINATIONS_SCHEMA,
        [("A", MONDAY, " 10"), ("All", MONDAY, "99")],
    )

    original_commit = Transaction.commit

    def failing_commit(transaction):
        if committed:
            original_commit(transaction)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "commit", failing_commit)
        totals.catch_up(reports)
    totals.catch_up(reports)
    assert_rows(totals.read(), [("A", 3, TUESDAY, 27), ("B", 1, MONDAY, None)])


def test_micro_batches_use_adaptive_query_execution(spark, inbox, tmp_path):
    write_input(inbox, "only", "n int", [(1,)])
    settings = []

    def record_setting(batch, _):
        settings.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    process_available_batches(
        stream_parquet(spark, str(inbox), "n int"),
        record_setting,
        str(tmp_path / "progress"),
    )
    assert settings == ["true"]
