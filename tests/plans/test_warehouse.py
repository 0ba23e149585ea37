"""Test the warehouse with synthetic sales files, some of which are deliberately malformed."""

import csv
import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import WAREHOUSE_REPORTS, main
from tallyhouse.functions.dates import Month
from tallyhouse.plans.store import feed, jobs, reports, sql
from tallyhouse.plans.store.loader import Loader, ingest_folder, load_folder
from tallyhouse.plans.store.sales import StoredSales
from tallyhouse.plans.store.warehouse import CONSTRAINTS, Warehouse
from tallyhouse.sources.folders import create_text_file
from tallyhouse.sources.table_set import Transaction
from tests.awkward_tables import SALES_FILES, make_feed_rows, make_sale
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
    measure_shuffle,
)

FILE_NAMES = list(SALES_FILES)


def write_feed_files(inbox: Path, files: dict[str, list[dict]]) -> None:
    inbox.mkdir(exist_ok=True)
    for name, rows in files.items():
        with open(inbox / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, feed.FIELDS, lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)


def list_file_names(folder: Path) -> list[str]:
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith(".")
    )


def snapshot_warehouse(warehouse: Warehouse) -> dict:
    tables = warehouse.tables(*CONSTRAINTS, "quarantine")
    tables["quarantine"] = tables["quarantine"].select("file_name", "line_no", "reason")
    return {name: collect_multiset(df.drop("load_no")) for name, df in tables.items()}


@pytest.fixture(scope="module")
def masters(spark, awkward_dir):
    return feed.read_master_lists(spark, awkward_dir)


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, masters, tmp_path_factory):
    """Return a warehouse with the entire feed loaded in a single batch."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    Loader(warehouse, masters).load(feed.read_feed(spark, awkward_dir))
    return warehouse


def test_quarantined_rows_populate_tables_upstream_of_failed_check(loaded):
    assert_rows(
        loaded.table("state"), [("MA", None), ("OH", "Ohio"), ("VA", "Old Dominion")]
    )
    assert_rows(
        loaded.table("zip"), [("02134", "Allston", "MA"), ("23185", "Avon", "VA")]
    )
    expected_reasons = {("malformed",): 6, ("product",): 2, ("zip",): 1, ("state",): 1}
    assert collect_multiset(loaded.table("quarantine"), "reason") == expected_reasons


def test_first_occurrence_determines_ids_prices_and_quantities(loaded):
    names = ["Bea", "Al", "al", "Zoë", "Dee"]
    assert_rows(
        loaded.table("customer").select("cust_id", "first_name"), enumerate(names, 1)
    )
    assert_rows(
        loaded.table("product").drop("prod_desc"), [(1, 100), (2, 1999), (3, 300)]
    )
    lines_df = loaded.sql(
        "SELECT invoice_id, prod_id, qty FROM invoice_line WHERE invoice_id < 3"
    )
    assert_rows(lines_df, [(1, 2, 1), (1, 1, 1), (2, 3, 2)])


def test_no_constraint_is_violated(spark, awkward_dir):
    assert collect_multiset(
        jobs.store_warehouse_audit(spark, awkward_dir), "violations"
    ) == {(0,): 17}


@pytest.mark.parametrize("name", WAREHOUSE_REPORTS)
def test_warehouse_reports_match_sql(loaded, awkward_dir, name):
    report_df = WAREHOUSE_REPORTS[name](StoredSales(loaded))
    assert_matches_sql(report_df.toArrow(), getattr(sql, name.upper()), awkward_dir)


def test_sql_parameters_bind_as_literals_and_prune_partitions(loaded):
    query = "SELECT cust_id FROM customer WHERE first_name = :name"
    assert_rows(loaded.sql(query, {"name": "al"}), [(3,)])
    assert_rows(loaded.sql(query, {"name": "al' OR '1' = '1"}), [])
    october_df = reports.buyers_by_state(loaded, Month(2023, 10))
    assert_rows(october_df, [("VA", 3, 1, 2), ("MA", 2, 0, 2)])
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(october_df)


def test_sql_preserves_session_temp_views(spark, loaded, tmp_path):
    spark.range(3).createOrReplaceTempView("customer")
    query = "WITH c AS (TABLE customer) SELECT cust_id, '{x}' FROM c ORDER BY 1 DESC LIMIT 2;"
    loaded_df = loaded.sql(query)
    empty_df = Warehouse(spark, str(tmp_path)).sql(query)
    assert (collect_rows(loaded_df), collect_rows(empty_df)) == (
        [(5, "{x}"), (4, "{x}")],
        [],
    )
    assert spark.table("customer").count() == 3 and spark.catalog.dropTempView(
        "customer"
    )


def test_ordered_incremental_loads_and_replay_match_full_load(
    spark, awkward_dir, masters, loaded, tmp_path
):
    feed_df = feed.read_feed(spark, awkward_dir)
    before_cutoff = (
        f"(file_name, line_no) < ('{FILE_NAMES[1]}' AS file_name, 5L AS line_no)"
    )
    loader = Loader(Warehouse(spark, str(tmp_path)), masters)
    for batch_df in (
        feed_df.filter(before_cutoff),
        feed_df.filter(f"NOT {before_cutoff}"),
        feed_df,
    ):
        loader.load(batch_df)
    assert snapshot_warehouse(loader.warehouse) == snapshot_warehouse(loaded)
    assert loader.warehouse.table_set.snapshot().version == 2


def test_initial_and_incremental_loads_shuffle_each_line_once(spark, masters, tmp_path):
    products = [
        {"prod_id": n, "prod_desc": f"Nail {n}", "unit_price": n} for n in range(50)
    ]
    products_df = make_df(
        spark, "prod_id bigint, prod_desc string, unit_price bigint", products
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loader = Loader(
        warehouse, feed.MasterLists(masters.states, masters.zips, products_df)
    )
    for day in (1, 2):
        sales = [
            make_sale(f"2020-01-0{day} 12:00:00", f"Buyer {n}", 1) for n in range(40)
        ]
        lines = [sale | product for sale in sales for product in products]
        batch_df = make_df(
            spark, feed.FEED_SCHEMA, make_feed_rows({f"Sales_{day}.csv": lines})
        ).coalesce(2)
        shuffle_metrics = measure_shuffle(
            spark, partial(loader.load, batch_df), tmp_path / f"log{day}"
        )
        assert len(lines) <= shuffle_metrics["rows"] < 1.5 * len(lines)
        assert warehouse.table("invoice_line").count() == day * len(lines)


def test_initial_load_skips_row_count_and_target_table_scans(spark, masters, tmp_path):
    inbox = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    duplicates = [make_sale("2020-01-01 12:00:00", "Al", 1)] * 1000
    write_feed_files(inbox, {"Sales_1.csv": [*duplicates, {}], "Sales_2.csv": []})
    load = partial(load_folder, spark, str(inbox), warehouse.table_set.root, masters)
    rows_scanned = count_scanned_rows(spark, load, tmp_path / "log")
    # Parsing takes two scans; rejects, locations, products, hot keys and invoices take one each.
    assert rows_scanned.pop("checkpoints") // len(duplicates) == 7
    assert not rows_scanned
    assert_rows(
        warehouse.table("invoice_line").select("invoice_id", "prod_id"), [(1, 1)]
    )
    assert_rows(
        warehouse.table("quarantine").select("line_no", "reason"), [(1001, "malformed")]
    )


def test_incremental_load_skips_quarantine_scan_and_compares_files_once(
    spark, masters, tmp_path
):
    inbox = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    folders = str(inbox), warehouse.table_set.root
    ingest = partial(ingest_folder, spark, *folders, masters, str(tmp_path / "archive"))
    duplicates = [make_sale("2020-01-01 12:00:00", "Al", 1)] * 1000
    write_feed_files(inbox, {"Sales_1.csv": [{}, {}]})
    ingest()
    write_feed_files(inbox, {"Sales_2.csv": [{}, *duplicates]})
    rows_scanned = count_scanned_rows(spark, ingest, tmp_path / "log")
    assert rows_scanned["quarantine"] == 0
    # The inbox and batch checks each read the one file log entry; archiving then reads both entries.
    assert rows_scanned["file_log"] == 1 + 1 + 2
    # The streaming micro-batch adds one scan to those of an initial load.
    assert rows_scanned["checkpoints"] // len(duplicates) == 8

    write_feed_files(inbox, {"Sales_3.csv": duplicates[:1]})
    ingest()
    expected_rejects = [("Sales_1.csv", 1), ("Sales_1.csv", 2), ("Sales_2.csv", 1)]
    assert_rows(
        warehouse.table("quarantine").select(*feed.LOAD_ORDER), expected_rejects
    )
    assert warehouse.table("invoice_line").count() == 1


def test_splitting_hot_customer_keys_does_not_change_load_results(
    spark, awkward_dir, masters, loaded, at_scale, tmp_path
):
    feed_df = feed.read_feed(spark, awkward_dir)
    loader = Loader(Warehouse(spark, str(tmp_path)), masters)
    for batch_df in (
        feed_df.filter(f"file_name = '{FILE_NAMES[0]}' AND line_no = 1"),
        feed_df,
    ):
        loader.load(batch_df)
    assert snapshot_warehouse(loader.warehouse) == snapshot_warehouse(loaded)


def test_incremental_load_preserves_existing_customers_and_zips(
    spark, awkward_dir, masters, tmp_path
):
    last_file_df = feed.read_feed(spark, awkward_dir).filter(
        f"file_name = '{FILE_NAMES[-1]}'"
    )
    Loader(Warehouse(spark, str(tmp_path)), masters).load_customers(last_file_df)
    customers_df = jobs.assign_customer_ids(spark, awkward_dir, str(tmp_path))
    names = ["Bea", "Al", "Dee", "al", "Zoë"]
    assert_rows(customers_df.select("cust_id", "first_name"), enumerate(names, 1))
    zips_df = jobs.load_zip_table(spark, awkward_dir, str(tmp_path))
    assert_rows(zips_df.select("zip", "city"), [("02134", "Avon"), ("23185", "Avon")])


def test_ingest_recovers_from_failure_between_table_writes(
    spark, masters, loaded, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def ingest():
        return ingest_folder(
            spark, str(inbox), warehouse.table_set.root, masters, str(archive)
        )

    write_feed_files(inbox, {FILE_NAMES[0]: SALES_FILES[FILE_NAMES[0]]})
    write_feed_files(
        inbox, {"Returns.csv": [make_sale("2020-01-01 00:00:00", "Ignored", 1)]}
    )
    (inbox / "Sales_broken.csv").write_text("not,a\nsales,file\n")
    assert ingest() == ["Sales_broken.csv"]
    snapshot_before_failure = snapshot_warehouse(warehouse)

    original_write = Transaction.write

    def fail_on_invoice_line_write(transaction, name, df):
        if name == "invoice_line":
            raise RuntimeError("power cut")
        original_write(transaction, name, df)

    write_feed_files(
        inbox, {name: SALES_FILES[name] for name in reversed(FILE_NAMES[1:])}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "write", fail_on_invoice_line_write)
        ingest()
    assert snapshot_warehouse(warehouse) == snapshot_before_failure
    assert list_file_names(archive) == FILE_NAMES[:1]

    assert ingest() == ["Sales_broken.csv"]
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)
    assert list_file_names(archive) == FILE_NAMES
    assert list_file_names(inbox) == ["Returns.csv", "Sales_broken.csv"]
    expected_problems = {(None,): len(FILE_NAMES), ("wrong_shape",): 1, ("ignored",): 1}
    assert collect_multiset(warehouse.table("file_log"), "problem") == expected_problems


def test_ingest_skips_corrupt_file_and_accepts_reused_file_names(
    spark, masters, tmp_path
):
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    warehouse_dir = str(tmp_path / "warehouse")
    write_feed_files(
        inbox, {"Sales_1.csv": [make_sale("2020-01-01 00:00:00", "First", 1)]}
    )
    create_text_file(spark, str(inbox / "Sales_0.csv"), "checksummed")
    (inbox / "Sales_0.csv").write_text("overwritten")
    assert ingest_folder(spark, str(inbox), warehouse_dir, masters, str(archive)) == [
        "Sales_0.csv"
    ]

    write_feed_files(
        inbox, {"Sales_1.csv": [make_sale("2020-01-01 00:00:00", "Second", 1)]}
    )
    ingest_folder(spark, str(inbox), warehouse_dir, masters, str(archive))
    customers_df = Warehouse(spark, warehouse_dir).table("customer")
    assert_rows(
        customers_df.select("cust_id", "first_name"), [(1, "First"), (2, "Second")]
    )
    assert len(list_file_names(archive)) == 2 and list_file_names(inbox) == [
        "Sales_0.csv"
    ]


@pytest.mark.parametrize("case", ["one_load", "cut_backlog", "repaired"])
def test_pending_files_load_in_name_order(spark, masters, tmp_path, case):
    inbox = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    folders = str(inbox), warehouse.table_set.root
    ingest = partial(ingest_folder, spark, *folders, masters, str(tmp_path / "archive"))
    if case == "repaired":
        inbox.mkdir()
        (inbox / "Sales_1.csv").write_text("not,a\nsales,file\n")
        assert ingest() == ["Sales_1.csv"]
    sale_time = "2020-01-01 12:00:00"
    write_feed_files(inbox, {"Sales_1.csv": [make_sale(sale_time, "Ann", 1, 1)]})
    write_feed_files(
        inbox,
        {
            "Sales_2.csv": [
                make_sale(sale_time, "Bob", 1, 5),
                make_sale(sale_time, "Ann", 1, 9),
            ]
        },
    )
    os.utime(inbox / "Sales_2.csv", (1e9, 1e9))

    assert (
        ingest(max_bytes=1 if case == "cut_backlog" else None)
        == list_file_names(inbox)
        == []
    )
    assert warehouse.table_set.snapshot().version == (1 if case == "one_load" else 2)
    from_clause = (
        "customer JOIN invoice USING (cust_id) JOIN invoice_line USING (invoice_id)"
    )
    query = f"SELECT cust_id, first_name, qty FROM {from_clause}"
    assert_rows(warehouse.sql(query), [(1, "Ann", 1), (2, "Bob", 5)])


def test_cli_load_report_and_sql_end_to_end(spark, tmp_path, capsys):
    inbox, warehouse_dir, output_dir = (
        str(tmp_path / name) for name in ("inbox", "warehouse", "result")
    )
    (tmp_path / "states.csv").write_text("state_id,state\nVA,Virginia\n")
    (tmp_path / "zips.csv").write_text("zip\n23185\n")
    (tmp_path / "products.csv").write_text("prod_id,prod_desc,unit_price\n2,Saw,1999\n")
    sales = [
        make_sale("2020-01-01 00:00:00", "Al", 2),
        make_sale("2020-01-02 00:00:00", "Bea", 2, 0),
    ]
    write_feed_files(Path(inbox), {"Sales_1.csv": sales})

    for _ in range(2):
        assert main(["load", inbox, warehouse_dir, "--lists", str(tmp_path)]) == 0
    assert Warehouse(spark, warehouse_dir).table_set.snapshot().version == 1
    main(["report", "monthly_sales_summary", warehouse_dir, "--parquet", output_dir])
    assert collect_rows(spark.read.parquet(output_dir)) == [
        (2020, 1, 19, 2, 2, 1.0, 9.5, 9.5)
    ]
    query = "SELECT first_name FROM customer WHERE cust_id = :id"
    main(["sql", query, warehouse_dir, "--param", "id=2"])
    assert "|Bea " in capsys.readouterr().out
