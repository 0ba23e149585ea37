"""Schema, validation and deduplication for the sales feed.

A feed DataFrame has the twelve sales file fields plus ``file_name`` and ``line_no``, which define
the load order. Customers and invoices have no IDs and use natural keys: four fields for a customer,
and the customer key plus the sale timestamp (to the second) for an invoice. When rows conflict, the
first in load order is kept.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.operators.groups import first_per_key
from tallyhouse.operators.loading import validate_against
from tallyhouse.operators.skew import run_chained_aggregations, lookup
from tallyhouse.sources.csv_files import read_csv_positional
from tallyhouse.sources.deliveries import FileLayout
from tallyhouse.sources.tables import read_table

FILE_PATTERN = "Sales_*.csv"

# Sales file fields, in order. Amounts are in cents; ZIP codes are strings to keep leading zeros.
FIELDS = {
    "sold_at": "string",
    "first_name": "string",
    "last_name": "string",
    "address": "string",
    "city": "string",
    "state_id": "string",
    "zip": "string",
    "prod_id": "bigint",
    "prod_desc": "string",
    "unit_price": "bigint",
    "qty": "bigint",
    "total": "bigint",
}
FILE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items())
FILE_LAYOUT = FileLayout(
    FILE_SCHEMA, is_data=lambda sold_at: parse_timestamp(sold_at).isNotNull()
)
FEED_SCHEMA = f"file_name string, line_no bigint, {FILE_SCHEMA}"
MASTER_LISTS_SCHEMA = """
    list_name string, state_id string, state_name string, zip string,
    prod_id bigint, prod_desc string, unit_price bigint
"""

# The source system's total is unreliable, so it is neither validated nor used.
REQUIRED_FIELDS = [name for name in FIELDS if name != "total"]
LOAD_ORDER = ["file_name", "line_no"]
CUSTOMER_KEY = ["first_name", "last_name", "address", "zip"]
INVOICE_KEY = ["sold_at", *CUSTOMER_KEY]
LINE_ITEM_KEY = [*INVOICE_KEY, "prod_id"]
PRODUCT_COLUMNS = ["prod_id", "prod_desc", "unit_price"]


@dataclass(frozen=True)
class MasterLists:
    """Reference tables of valid states, ZIP codes and products. They may contain duplicates."""

    states: DataFrame
    zips: DataFrame
    products: DataFrame

    @classmethod
    def from_table(cls, df: DataFrame) -> "MasterLists":
        """Split a combined reference table into the individual lists by ``list_name``."""
        list_name = F.col("list_name")
        return cls(
            df.filter(list_name == "state").select("state_id", "state_name"),
            df.filter(list_name == "zip").select("zip"),
            df.filter(list_name == "product").select(*PRODUCT_COLUMNS),
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> "MasterLists":
        """Read ``states.csv``, ``zips.csv`` and ``products.csv``, each with a header line."""
        schemas = {
            "states": "state_id string, state_name string",
            "zips": "zip string",
            "products": "prod_id bigint, prod_desc string, unit_price bigint",
        }
        tables = {
            name: read_csv_positional(spark, f"{folder}/{name}.csv", schema)
            for name, schema in schemas.items()
        }
        return cls(**tables)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``store_feed`` table, which contains the rows of all sales files."""
    return read_table(spark, data_dir, "store_feed", FEED_SCHEMA)


def read_master_lists(spark: SparkSession, data_dir: str) -> MasterLists:
    """Read the reference data from the ``master_lists`` table."""
    return MasterLists.from_table(
        read_table(spark, data_dir, "master_lists", MASTER_LISTS_SCHEMA)
    )


def validate_feed(feed_df: DataFrame, masters: MasterLists) -> DataFrame:
    """Add ``reason`` (the row's first failed check) and ``sold_time`` (the parsed timestamp)."""
    checks = {
        "malformed": _has_required_fields() & F.col("sold_time").isNotNull(),
        **_get_lookup_tables(masters),
    }
    return validate_against(
        feed_df.withColumn("sold_time", parse_timestamp(F.col("sold_at"))), checks
    )


def filter_valid_feed(feed_df: DataFrame, masters: MasterLists) -> DataFrame:
    """Return a feed's :func:`valid_rows`, omitting rejection reasons to allow predicate pushdown."""
    valid_df = feed_df.filter(
        _has_required_fields() & parse_timestamp(F.col("sold_at")).isNotNull()
    )
    for lookup_df in _get_lookup_tables(masters).values():
        valid_df = lookup(
            valid_df, lookup_df, lookup_df.columns, "left_semi", fixed_list=lookup_df
        )
    return valid_df.withColumn("sold_at", F.col("sold_at").try_cast("timestamp_ntz"))


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with all their columns."""
    return validated_df.filter(F.col("reason").isNotNull())


def valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with ``sold_at`` as a timestamp."""
    valid_df = validated_df.filter(F.col("reason").isNull())
    return valid_df.withColumn("sold_at", F.col("sold_time"))


def deduplicate_locations(validated_df: DataFrame) -> DataFrame:
    """Return the first row per state and ZIP code among rows that passed the state check.

    Rows that fail a later check are included. ``zip`` is set to null if the ZIP code check failed.
    """
    reason = F.col("reason")
    valid_zip = F.when(~reason.eqNullSafe("zip"), F.col("zip")).alias("zip")
    valid_state_df = validated_df.filter(
        reason.isNull() | reason.isin("zip", "product")
    )
    locations = valid_state_df.select(valid_zip, "city", "state_id", *LOAD_ORDER)
    return first_per_key(locations, ["zip", "state_id"], LOAD_ORDER)


def get_referenced_states(locations: DataFrame, masters: MasterLists) -> DataFrame:
    """Return the distinct states from :func:`deduplicate_locations` with their names.

    If the master list has several names for a state, the one that sorts first is used.
    """
    state_names = masters.states.groupBy("state_id").agg(
        F.min("state_name").alias("state_name")
    )
    return locations.select("state_id").distinct().join(state_names, "state_id")


def deduplicate_zips(locations: DataFrame) -> DataFrame:
    """Return each ZIP code from :func:`deduplicate_locations` with its first city and state."""
    return first_per_key(locations.dropna(subset="zip"), ["zip"], LOAD_ORDER).drop(
        *LOAD_ORDER
    )


def deduplicate_products(valid_df: DataFrame) -> DataFrame:
    """Return one row per product sold, with the description and price from its first row."""
    products = valid_df.select(*PRODUCT_COLUMNS, *LOAD_ORDER)
    return first_per_key(products, ["prod_id"], LOAD_ORDER).drop(*LOAD_ORDER)


def deduplicate_line_items(valid_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first row per invoice and product.

    Duplicates are treated as redelivered records, so their quantities are not summed.
    """
    return first_per_key(
        valid_df.select(*LINE_ITEM_KEY, "qty", *LOAD_ORDER, *extra_columns),
        LINE_ITEM_KEY,
        LOAD_ORDER,
    )


def deduplicate_invoices(valid_df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return one row per invoice with its first file name and line number, and its line items.

    The ``lines`` array comes from :func:`deduplicate_line_items`, so it has at most one entry per
    master list product regardless of redeliveries.
    See :func:`run_chained_aggregations` for ``max_rows``.
    """

    def aggregate_invoices(df: DataFrame) -> DataFrame:
        first_occurrence = F.min(F.struct(*LOAD_ORDER)).alias("_first")
        line_items = F.collect_list(F.struct("prod_id", "qty", "file_name")).alias(
            "lines"
        )
        # This key order keeps each customer's invoices adjacent, which improves compression.
        invoices = (
            deduplicate_line_items(df)
            .groupBy(*CUSTOMER_KEY, "sold_at")
            .agg(first_occurrence, line_items)
        )
        return invoices.select(*INVOICE_KEY, "_first.*", "lines")

    sales = valid_df.select(*LINE_ITEM_KEY, "qty", *LOAD_ORDER)
    return run_chained_aggregations(
        sales, CUSTOMER_KEY, aggregate_invoices, max_rows=max_rows
    )


def _has_required_fields() -> Column:
    non_empty_checks = [
        F.col(name) != "" if FIELDS[name] == "string" else F.col(name).isNotNull()
        for name in REQUIRED_FIELDS
    ]
    return reduce(operator.and_, non_empty_checks)


def _get_lookup_tables(masters: MasterLists) -> dict[str, DataFrame]:
    states = masters.states.select("state_id")
    return {"state": states, "zip": masters.zips, "product": masters.products}
