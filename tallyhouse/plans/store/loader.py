"""Load the sales feed into the warehouse.

Loads are insert-only and idempotent: existing rows and ids never change, surrogate keys continue
from the previous load, and reloading the same rows is a no-op. Each load runs in one transaction.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_parts, month_parts
from tallyhouse.operators.groups import first_per_key
from tallyhouse.operators.loading import (
    KeyAssignment,
    TouchedMonths,
    find_new_rows,
    assign_surrogate_keys,
)
from tallyhouse.operators.skew import (
    checkpoint_if_expensive,
    lookup,
    shuffle_join,
    prefilter_by_batch_keys,
)
from tallyhouse.plans.store import feed
from tallyhouse.plans.store.feed import (
    CUSTOMER_KEY,
    INVOICE_KEY,
    LOAD_ORDER,
    MasterLists,
)
from tallyhouse.plans.store.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import FILE_KEY, Delivery
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.table_set import Transaction
from tallyhouse.streaming.drop_folder import DropFolder


@dataclass(frozen=True)
class Loader:
    """Validates feed rows against the master lists and loads them into a warehouse."""

    warehouse: Warehouse
    masters: MasterLists

    def load(self, feed_df: DataFrame) -> None:
        """Quarantine invalid rows and load valid rows into all six tables."""
        with self.warehouse.table_set.transaction() as transaction:
            self._load(
                transaction, feed_df.withColumn("unparsed", F.lit(None).cast("string"))
            )

    def load_places(self, feed_df: DataFrame) -> None:
        """Load only the state and zip tables."""
        with self.warehouse.table_set.transaction() as transaction:
            self._add_places(transaction, feed.validate_feed(feed_df, self.masters))

    def load_customers(self, feed_df: DataFrame) -> None:
        """Load only the customer table and the state and zip tables it depends on."""
        validated = feed.validate_feed(feed_df, self.masters)
        with self.warehouse.table_set.transaction() as transaction:
            insert_locations = partial(self._add_places, transaction, validated)
            insert_customers = partial(
                _insert_customers, transaction, feed.valid_rows(validated)
            )
            run_concurrently(self.warehouse.spark, [insert_customers, insert_locations])

    def load_delivery(self, delivery: Delivery) -> None:
        """Like :meth:`load`, but also log the files in the same commit. Replays are skipped."""
        with self.warehouse.table_set.transaction() as transaction:
            log = transaction.before.read("file_log")
            files = checkpoint_if_expensive(
                find_new_rows(delivery.files, log, [*FILE_KEY, "problem"])
            )
            num_new, num_unreadable = (
                files.coalesce(1).agg(F.count("*"), F.count("problem")).first()
            )
            if num_new:
                transaction.write("file_log", files)
            if num_new > num_unreadable:
                self._load(transaction, delivery.rows, delivery.max_rows)

    def file_log(self) -> DataFrame:
        """Return the log of loaded and unreadable files."""
        return self.warehouse.table("file_log")

    def _load(
        self, transaction: Transaction, feed_df: DataFrame, max_rows: int | None = None
    ) -> None:
        validated = checkpoint(feed.validate_feed(feed_df, self.masters))
        insert_rejects = partial(
            _quarantine, transaction, feed.get_rejected_rows(validated)
        )
        insert_locations = partial(self._add_places, transaction, validated)
        insert_sales = partial(
            _insert_sales, transaction, feed.valid_rows(validated), max_rows
        )
        run_concurrently(
            self.warehouse.spark, [insert_rejects, insert_sales, insert_locations]
        )

    def _add_places(self, transaction: Transaction, validated: DataFrame) -> None:
        locations = checkpoint(feed.deduplicate_locations(validated))
        _insert_if_absent(
            transaction,
            "state",
            feed.get_referenced_states(locations, self.masters),
            ["state_id"],
        )
        _insert_if_absent(transaction, "zip", feed.deduplicate_zips(locations), ["zip"])


def load_folder(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    masters: MasterLists,
    archive: str | None = None,
    max_bytes: int | None = None,
    parts: DataFrame | None = None,
) -> list[str]:
    """Load unprocessed ``Sales_*.csv`` files from ``inbox`` in file name order.

    Loaded files are moved to ``archive``, if given. Returns the names of unreadable files.
    See :class:`DropFolder` for the other parameters.
    """
    drop_folder = _create_drop_folder(spark, inbox, warehouse_dir, masters, parts)
    return drop_folder.load_waiting(archive, max_bytes)


def ingest_folder(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    masters: MasterLists,
    archive: str,
    max_bytes: int | None = None,
    parts: DataFrame | None = None,
) -> list[str]:
    """Stream new ``Sales_*.csv`` files from ``inbox`` into the warehouse and archive them.

    Call this whenever new files may have arrived; it resumes after any interruption. Unreadable
    files stay in ``inbox``, and their names are returned.
    """
    drop_folder = _create_drop_folder(spark, inbox, warehouse_dir, masters, parts)
    return drop_folder.ingest(archive, f"{warehouse_dir}/_stream", max_bytes)


def _create_drop_folder(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    masters: MasterLists,
    parts: DataFrame | None,
) -> DropFolder:
    loader = Loader(Warehouse(spark, warehouse_dir), masters)
    return DropFolder(spark, inbox, feed.FILE_PATTERN, feed.FILE_LAYOUT, loader, parts)


def _insert_if_absent(
    transaction: Transaction, table: str, df: DataFrame, key_cols: list[str]
) -> None:
    transaction.write(
        table, find_new_rows(df, transaction.before.read(table), key_cols)
    )


def _quarantine(transaction: Transaction, rejected: DataFrame) -> None:
    """Insert new rejected rows, checking for duplicates only within their file name range."""
    existing = transaction.before.read("quarantine")
    if transaction.before.has_rows("quarantine"):
        rejected = checkpoint(rejected)
        # Literal bounds enable Parquet predicate pushdown, which skips earlier deliveries.
        min_file, max_file = rejected.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        existing = existing.filter(F.col("file_name").between(min_file, max_file))
    transaction.write(
        "quarantine", find_new_rows(rejected, existing, [*LOAD_ORDER, *feed.FIELDS])
    )


def _insert_sales(
    transaction: Transaction, valid: DataFrame, max_rows: int | None
) -> None:
    """Insert new products, customers, invoices and line items.

    Line items are nested in their invoice, which avoids a join to get the invoice id. Customers can
    be derived from invoices because a customer's first row is also the first row of an invoice.
    The customer's natural key columns are dropped as soon as the surrogate key is available.
    """
    _insert_if_absent(
        transaction, "product", feed.deduplicate_products(valid), ["prod_id"]
    )

    invoices = checkpoint(feed.deduplicate_invoices(valid, max_rows))
    batch_months = TouchedMonths()
    if transaction.before.has_rows("invoice"):
        batch_months = TouchedMonths.of(_with_month(invoices))
    customers = _insert_customers(transaction, invoices)
    with_cust_id = lookup(invoices, customers, CUSTOMER_KEY).drop(*CUSTOMER_KEY)
    _insert_invoice_lines(
        transaction,
        _insert_invoices(transaction, with_cust_id, batch_months),
        batch_months,
    )


def _insert_customers(transaction: Transaction, valid: DataFrame) -> DataFrame:
    """Insert new customers and return all customers in the batch with their ids."""
    incoming = first_per_key(
        valid.select(*CUSTOMER_KEY, *LOAD_ORDER), CUSTOMER_KEY, LOAD_ORDER
    )
    existing = transaction.before.read("customer")
    if transaction.before.has_rows("customer"):
        incoming = checkpoint(incoming)
        existing = prefilter_by_batch_keys(existing, incoming, CUSTOMER_KEY)
    customers = _assign_ids(transaction, incoming, existing, CUSTOMER_KEY, "cust_id")
    transaction.write("customer", customers.new_rows)
    return customers.rows.select(*CUSTOMER_KEY, "cust_id")


def _insert_invoices(
    transaction: Transaction, incoming: DataFrame, batch_months: TouchedMonths
) -> KeyAssignment:
    """Insert new invoices and return all invoices in the batch with their ids."""
    key_cols = ["cust_id", "sold_at"]
    existing = batch_months.candidates(
        transaction.before.read("invoice"), _with_month(incoming), key_cols
    )
    invoices = _assign_ids(transaction, incoming, existing, key_cols, "invoice_id")
    derived_cols = {
        **date_parts(F.col("sold_at")),
        "load_no": F.lit(transaction.version),
    }
    transaction.write("invoice", invoices.new_rows.withColumns(derived_cols))
    return invoices


def _insert_invoice_lines(
    transaction: Transaction, invoices: KeyAssignment, batch_months: TouchedMonths
) -> None:
    """Insert new line items. Only lines of existing invoices need a duplicate check."""
    line_cols = ["invoice_id", "year", "month", F.inline("lines")]
    new_lines = _with_month(invoices.new_rows).select(*line_cols)
    if transaction.before.has_rows("invoice"):
        matched = _with_month(invoices.known_rows)
        existing = batch_months.candidates(
            transaction.before.read("invoice_line"), matched, ["invoice_id"]
        )
        late_lines = find_new_rows(
            matched.select(*line_cols), existing, ["invoice_id", "prod_id"]
        )
        new_lines = new_lines.unionByName(late_lines)
    transaction.write("invoice_line", new_lines.sortWithinPartitions("year", "month"))


def _with_month(invoices: DataFrame) -> DataFrame:
    return invoices.withColumns(month_parts(F.col("sold_at")))


def _assign_ids(
    transaction: Transaction,
    incoming: DataFrame,
    existing: DataFrame,
    key_cols: list[str],
    id_col: str,
) -> KeyAssignment:
    """Assign surrogate keys from the high-water mark, which each commit saves to avoid a scan."""
    mark_key = f"max_{id_col}"
    last_id = transaction.marks.get(mark_key, 0)
    assignment = assign_surrogate_keys(
        incoming, existing, key_cols, id_col, LOAD_ORDER, last_id
    )
    transaction.marks[mark_key] = assignment.last_id
    return assignment
