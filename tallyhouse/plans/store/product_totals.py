"""Monthly totals per product, updated incrementally from a stream of feed rows.

Duplicate line items can arrive arbitrarily late, so processed lines are tracked in a table rather
than in streaming state, which would grow without bound. Each micro-batch reads only the months
it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_parts
from tallyhouse.operators.loading import TouchedMonths, find_new_rows
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.store import feed, warehouse
from tallyhouse.plans.store.feed import MasterLists
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.table_set import Table, TableSet, Transaction
from tallyhouse.streaming.batches import apply_batches_exactly_once
from tallyhouse.streaming.totals import upsert_totals

_TABLES = {
    "product": warehouse.TABLES["product"],
    "counted_line": Table(
        "sold_at timestamp_ntz, first_name string, last_name string, address string, zip string, "
        "prod_id bigint, year int, month int",
        partition_by=["year"],
    ),
    "total": Table(
        "year int, month int, prod_id bigint, line_count bigint, qty bigint, cents bigint",
        upsert_key=["year", "month", "prod_id"],
    ),
}


class ProductTotals:
    """Monthly product totals persisted under one directory."""

    def __init__(self, spark: SparkSession, folder: str, masters: MasterLists) -> None:
        self._tables = TableSet(spark, folder, _TABLES)
        self._masters = masters

    def catch_up(self, stream: DataFrame) -> None:
        """Process new rows, skipping duplicates and adding late rows to their month of sale."""
        apply_batches_exactly_once(stream, self._tables, self._apply)

    def read(self) -> DataFrame:
        """Return ``line_count``, ``qty`` and ``cents`` per year, month and product."""
        return self._tables.snapshot().read("total")

    def _apply(self, batch: DataFrame, transaction: Transaction) -> None:
        valid = feed.filter_valid_feed(batch, self._masters)
        lines = feed.deduplicate_line_items(valid, "prod_desc", "unit_price")
        lines = checkpoint(lines.withColumns(month_parts(F.col("sold_at"))))
        if transaction.before.has_rows("counted_line"):
            processed = transaction.before.read("counted_line")
            processed = TouchedMonths.of(lines).candidates(
                processed, lines, feed.LINE_ITEM_KEY
            )
            lines = checkpoint(find_new_rows(lines, processed, feed.LINE_ITEM_KEY))
        transaction.write("counted_line", lines.sortWithinPartitions("year", "month"))

        existing_products = transaction.before.read("product")
        new_products = find_new_rows(
            feed.deduplicate_products(lines), existing_products, ["prod_id"]
        )
        transaction.write("product", new_products)

        quantities = lines.groupBy("year", "month", "prod_id").agg(
            F.count("*").alias("line_count"), F.sum("qty").alias("qty")
        )
        products = existing_products.unionByName(new_products)
        priced = lookup(
            quantities, products, ["prod_id"], fixed_list=self._masters.products
        )
        cents = (F.col("qty") * F.col("unit_price")).alias("cents")
        aggs = {"line_count": F.sum, "qty": F.sum, "cents": F.sum}
        upsert_totals(
            transaction, "total", priced.select(*quantities.columns, cents), aggs, lines
        )
