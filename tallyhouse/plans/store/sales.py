"""Sales history interface for reports, backed by either the warehouse or the raw feed."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_parts
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import lookup, shuffle_join
from tallyhouse.plans.store import feed
from tallyhouse.plans.store.feed import MasterLists
from tallyhouse.plans.store.warehouse import Warehouse


class Sales(ABC):
    """Base class for sales history sources.

    ``customer_key`` identifies a customer; ``invoice_key`` identifies an invoice of that customer.

    ``visits``: both keys, ``year`` and ``month``; at least one row per invoice.
    ``purchases``: adds ``prod_id``; at least one row per line item.
    ``lines``: also adds ``qty`` and ``load_order``; exactly one row per line item.
    ``products`` and ``zips``: one row per referenced product or zip code.
    """

    customer_key: list[str]
    invoice_key: str
    visits: DataFrame
    purchases: DataFrame
    lines: DataFrame
    products: DataFrame
    zips: DataFrame

    @abstractmethod
    def with_customers(self, rows: DataFrame) -> DataFrame:
        """Ensure that rows with a customer key also have the four customer attributes."""

    @abstractmethod
    def with_invoice_ids(self, invoices: DataFrame) -> DataFrame:
        """Ensure that invoices have ids. Expects all invoices with their minimum ``load_order``."""

    def with_products(self, rows: DataFrame) -> DataFrame:
        """Add the description and price to rows with a ``prod_id``."""
        return lookup(rows, self.products, ["prod_id"])

    def with_places(self, rows: DataFrame) -> DataFrame:
        """Add the city and state to rows with a ``zip``."""
        return lookup(rows, self.zips, ["zip"])


class StoredSales(Sales):
    """Sales history read from a warehouse. This is the cheaper source for frequent reports."""

    customer_key = ["cust_id"]
    invoice_key = "invoice_id"

    def __init__(self, warehouse: Warehouse) -> None:
        tables = warehouse.tables(
            "zip", "product", "customer", "invoice", "invoice_line"
        )
        self._customers = tables["customer"]
        self.products = tables["product"]
        self.zips = tables["zip"]
        self.visits = tables["invoice"].select("invoice_id", "cust_id", "year", "month")
        lines = shuffle_join(
            tables["invoice_line"], self.visits, ["invoice_id", "year", "month"]
        )
        self.lines = self.purchases = lines.withColumn(
            "load_order", F.col("invoice_id")
        )

    def with_customers(self, rows: DataFrame) -> DataFrame:
        return lookup(rows, self._customers, ["cust_id"])

    def with_invoice_ids(self, invoices: DataFrame) -> DataFrame:
        return invoices


class FeedSales(Sales):
    """Sales history derived directly from a feed, equivalent to what a load would store.

    Customers and invoices keep their natural keys. Surrogate keys are computed only for reports
    that output them, and line items are deduplicated only where duplicates would affect the result.
    Each DataFrame is built lazily on first access.
    """

    customer_key = feed.CUSTOMER_KEY
    invoice_key = "sold_at"

    def __init__(self, rows: DataFrame, masters: MasterLists) -> None:
        self._rows, self._masters = rows, masters
        self._valid = feed.filter_valid_feed(rows, masters)

    @property
    def visits(self) -> DataFrame:
        return self.purchases

    @cached_property
    def purchases(self) -> DataFrame:
        return self._valid.select(*feed.LINE_ITEM_KEY).withColumns(
            month_parts(F.col("sold_at"))
        )

    @cached_property
    def lines(self) -> DataFrame:
        return self._first_lines.drop("prod_desc", "unit_price").withColumns(
            {**month_parts(F.col("sold_at")), "load_order": F.struct(*feed.LOAD_ORDER)}
        )

    @cached_property
    def products(self) -> DataFrame:
        return feed.deduplicate_products(self._valid)

    @cached_property
    def zips(self) -> DataFrame:
        return feed.deduplicate_zips(
            feed.deduplicate_locations(feed.validate_feed(self._rows, self._masters))
        )

    @cached_property
    def _first_lines(self) -> DataFrame:
        return feed.deduplicate_line_items(self._valid, "prod_desc", "unit_price")

    def with_customers(self, rows: DataFrame) -> DataFrame:
        return rows

    def with_invoice_ids(self, invoices: DataFrame) -> DataFrame:
        return number_rows(invoices, [F.col("load_order")], "invoice_id")

    def with_products(self, rows: DataFrame) -> DataFrame:
        # The deduplicated lines include each product's first row, so prices need no extra scan.
        products = feed.deduplicate_products(self._first_lines)
        return lookup(rows, products, ["prod_id"], fixed_list=self._masters.products)

    def with_places(self, rows: DataFrame) -> DataFrame:
        return lookup(rows, self.zips, ["zip"], fixed_list=self._masters.zips)
