"""Jobs over the ``store_feed`` and ``master_lists`` tables.

Jobs that write data accept an output folder. It defaults to a unique path under the cluster's
shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.skew import lookup
from tallyhouse.plans.store import audits, reports
from tallyhouse.plans.store.feed import FEED_SCHEMA, read_feed, read_master_lists
from tallyhouse.plans.store.loader import Loader
from tallyhouse.plans.store.product_totals import ProductTotals
from tallyhouse.plans.store.sales import FeedSales, StoredSales
from tallyhouse.plans.store.warehouse import Warehouse
from tallyhouse.sources.folders import generate_unique_path
from tallyhouse.streaming.batches import stream_parquet


def quarantine_feed_rejects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine invalid feed rows and return each one's file, line number and first failed check."""
    feed_df = read_feed(spark, data_dir)
    masters = read_master_lists(spark, data_dir)
    rejected_df = audits.quarantine(
        feed_df, masters, folder or generate_unique_path(spark, "checked-feed")
    )
    return rejected_df.select("file_name", "line_no", "reason")


def reconcile_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's row counts, and count its new customers and invoices."""
    return audits.build_file_report(
        read_feed(spark, data_dir), read_master_lists(spark, data_dir)
    )


def audit_feed_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the constraint violations that loading the feed without validation would cause."""
    return audits.audit_constraints(
        read_feed(spark, data_dir), read_master_lists(spark, data_dir)
    )


def load_zip_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Insert new states and ZIP codes into the warehouse and return its ZIP codes with state names."""
    loader = _create_loader(spark, data_dir, folder)
    loader.load_places(read_feed(spark, data_dir))
    zips, states = loader.warehouse.tables("zip", "state").values()
    return lookup(zips, states, ["state_id"])


def assign_customer_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign consecutive IDs to new customers in first-seen order, preserving existing IDs."""
    loader = _create_loader(spark, data_dir, folder)
    loader.load_customers(read_feed(spark, data_dir))
    return loader.warehouse.table("customer")


def store_warehouse_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the feed and check key and not-null constraints on all six warehouse tables."""
    return _load_warehouse(spark, data_dir, folder).audit()


def warehouse_monthly_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the feed and summarize monthly sales from the normalized warehouse tables."""
    return reports.monthly_sales_summary(
        StoredSales(_load_warehouse(spark, data_dir, folder))
    )


def count_buyers_by_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the feed and count the latest month's buyers per state using parameterized SQL."""
    return reports.buyers_by_state(_load_warehouse(spark, data_dir, folder))


def update_product_totals(
    spark: SparkSession, data_dir: str, *, inbox: str, folder: str
) -> DataFrame:
    """Incrementally update the stored monthly product totals from a stream of Parquet feed files."""
    totals = ProductTotals(spark, folder, read_master_lists(spark, data_dir))
    totals.catch_up(stream_parquet(spark, inbox, FEED_SCHEMA))
    return totals.read()


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, invoices, customers and their ratios by month."""
    return reports.monthly_sales_summary(_read_feed_sales(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's distinct customer and invoice counts in a single pass."""
    return reports.approx_monthly_customers(_read_feed_sales(spark, data_dir))


def lowest_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the lowest sales in each year."""
    return reports.lowest_month_per_year(_read_feed_sales(spark, data_dir))


def unsold_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in which each product did not sell."""
    return reports.unsold_products_by_month(_read_feed_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-selling products."""
    return reports.top_products(_read_feed_sales(spark, data_dir))


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses of customers with no purchases in the latest month."""
    return reports.lapsed_customers(_read_feed_sales(spark, data_dir))


def latest_month_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses of customers with at least one purchase in the latest month."""
    return reports.latest_month_buyers(_read_feed_sales(spark, data_dir))


def top_customer_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all products purchased by the top customer."""
    return reports.top_customer_basket(_read_feed_sales(spark, data_dir))


def never_purchased_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that each customer has never bought."""
    return reports.never_purchased_pairs(_read_feed_sales(spark, data_dir))


def latest_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total of each customer's most recently loaded invoice."""
    return reports.latest_invoice_totals(_read_feed_sales(spark, data_dir))


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by all-time sales in ascending order."""
    return reports.sales_by_state(_read_feed_sales(spark, data_dir))


def weakest_state_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unsold products in the state with the lowest sales in the latest month."""
    return reports.weakest_state_gaps(_read_feed_sales(spark, data_dir))


def _read_feed_sales(spark: SparkSession, data_dir: str) -> FeedSales:
    return FeedSales(read_feed(spark, data_dir), read_master_lists(spark, data_dir))


def _create_loader(spark: SparkSession, data_dir: str, folder: str | None) -> Loader:
    warehouse = Warehouse(spark, folder or generate_unique_path(spark, "warehouse"))
    return Loader(warehouse, read_master_lists(spark, data_dir))


def _load_warehouse(
    spark: SparkSession, data_dir: str, folder: str | None
) -> Warehouse:
    loader = _create_loader(spark, data_dir, folder)
    loader.load(read_feed(spark, data_dir))
    return loader.warehouse
