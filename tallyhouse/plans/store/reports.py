"""Sales reports. Amounts are aggregated in cents and converted to dollars only for output."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Month, in_months
from tallyhouse.functions.numbers import int_divide, ratio
from tallyhouse.operators.distributions import value_counts
from tallyhouse.operators.groups import first_per_key, get_latest_period
from tallyhouse.operators.joins import align_on_key, find_missing_combinations, not_in
from tallyhouse.operators.skew import lookup, shuffle_join
from tallyhouse.plans.store.feed import CUSTOMER_KEY
from tallyhouse.plans.store.sales import Sales
from tallyhouse.plans.store.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import LISTING_SCHEMA
from tallyhouse.sources.folders import checkpoint, list_files
from tallyhouse.sources.tables import create_local_df

MONTH_KEY = ["year", "month"]
CENTS_PER_DOLLAR = 100

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14

_BUYERS_BY_STATE_SQL = """
WITH buyer (cust_id) AS (
    SELECT DISTINCT cust_id FROM invoice WHERE year = :year AND month = :month
),
per_zip (zip, customers, buyers) AS (
    SELECT customer.zip, count(*), count(buyer.cust_id)
    FROM customer LEFT JOIN buyer ON customer.cust_id = buyer.cust_id
    GROUP BY customer.zip
)
SELECT state_id,
       sum(customers) AS customers,
       sum(buyers) AS buyers,
       sum(customers - buyers) AS non_buyers
FROM per_zip JOIN zip USING (zip)
GROUP BY state_id
"""


def monthly_sales_summary(sales: Sales) -> DataFrame:
    """Return monthly whole-dollar sales, invoice and customer counts, and their ratios."""
    per_customer = (
        sales.with_products(sales.lines)
        .groupBy(*MONTH_KEY, *sales.customer_key)
        .agg(_sum_cents(), F.count_distinct(sales.invoice_key).alias("invoices"))
    )
    per_month = per_customer.groupBy(*MONTH_KEY).agg(
        int_divide(F.sum("cents"), CENTS_PER_DOLLAR).alias("sales"),
        F.sum("invoices").alias("num_invoices"),
        F.count("*").alias("num_customers"),
    )
    dollars = F.col("sales")
    invoices = F.col("num_invoices")
    customers = F.col("num_customers")
    ratios = {
        "invoices_per_customer": ratio(invoices, customers),
        "sales_per_customer": ratio(dollars, customers),
        "sales_per_invoice": ratio(dollars, invoices),
    }
    return per_month.withColumns(ratios).orderBy(*MONTH_KEY)


def approx_monthly_customers(sales: Sales) -> DataFrame:
    """Estimate distinct customers and invoices per month, shuffling only HyperLogLog sketches."""

    def approx_distinct(*key_cols: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*key_cols), _SKETCH_BITS)
        )

    return sales.purchases.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("valid_rows"),
        approx_distinct(*sales.customer_key).alias("approx_customers"),
        approx_distinct(*sales.customer_key, sales.invoice_key).alias(
            "approx_invoices"
        ),
    )


def lowest_month_per_year(sales: Sales) -> DataFrame:
    """Return each year's month with the lowest whole-dollar sales; ties go to the earliest."""
    per_month = sales.with_products(sales.lines).groupBy(*MONTH_KEY).agg(_sum_cents())
    totals = per_month.select(
        *MONTH_KEY, int_divide(F.col("cents"), CENTS_PER_DOLLAR).alias("sales")
    )
    return first_per_key(totals, ["year"], ["sales", "month"]).orderBy("year")


def unsold_products_by_month(sales: Sales) -> DataFrame:
    """Return (product, month) pairs with no sales, among products and months with any sales."""
    unsold = find_missing_combinations(
        sales.purchases, MONTH_KEY, sales.products, "prod_id"
    )
    return (
        unsold.select(F.inline("missing"), *MONTH_KEY)
        .withColumn("unit_price", _to_dollars("unit_price"))
        .orderBy(*MONTH_KEY, F.desc("unit_price"), "prod_id")
    )


def top_products(sales: Sales, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by sales; ties go to the lowest id."""
    quantities = sales.lines.groupBy("prod_id").agg(F.sum("qty").alias("total_qty"))
    return (
        sales.with_products(quantities)
        .withColumn("cents", F.col("total_qty") * F.col("unit_price"))
        .orderBy(F.desc("cents"), "prod_id")
        .limit(k)
        .select(
            "prod_id",
            "prod_desc",
            "total_qty",
            _to_dollars("cents").alias("total_sales"),
        )
    )


def lapsed_customers(sales: Sales) -> DataFrame:
    """Return a mailing list of customers with no purchase in the latest month of the data."""
    return _build_mailing_list(sales, bought_lately=False)


def latest_month_buyers(sales: Sales) -> DataFrame:
    """Return a mailing list of customers with a purchase in the latest month of the data."""
    return _build_mailing_list(sales, bought_lately=True)


def top_customer_basket(sales: Sales) -> DataFrame:
    """Return product totals for the top customer by sales; ties go to the customer loaded first."""
    quantities = sales.lines.groupBy("prod_id", *sales.customer_key).agg(
        F.sum("qty").alias("qty"), F.min("load_order").alias("load_order")
    )
    baskets = checkpoint(sales.with_products(quantities))
    top_customer = (
        baskets.groupBy(*sales.customer_key)
        .agg(_sum_cents(), F.min("load_order").alias("first_seen"))
        .orderBy(F.desc("cents"), "first_seen")
        .limit(1)
    )
    customer = F.broadcast(
        sales.with_customers(top_customer.select(*sales.customer_key))
    )
    total_sales = (F.col("qty") * F.col("unit_price") / CENTS_PER_DOLLAR).alias(
        "total_sales"
    )
    return (
        baskets.join(customer, sales.customer_key)
        .select(
            *CUSTOMER_KEY,
            "prod_id",
            "prod_desc",
            F.col("qty").alias("total_qty"),
            total_sales
        )
        .orderBy(F.desc("total_sales"), "prod_id")
    )


def never_purchased_pairs(sales: Sales) -> DataFrame:
    """Return all (customer, product) pairs with no purchase.

    The output is much larger than the input, so product blocks are sorted before being exploded.
    """
    products = sales.products.select("prod_id", "prod_desc")
    missing = find_missing_combinations(
        sales.purchases, sales.customer_key, products, "prod_id"
    )
    sorted_blocks = sales.with_customers(missing).orderBy(*CUSTOMER_KEY, "block")
    return sorted_blocks.select(*CUSTOMER_KEY, F.inline("missing"))


def latest_invoice_totals(sales: Sales) -> DataFrame:
    """Return the total of each customer's most recently loaded invoice, regardless of sale date."""
    invoices = (
        sales.with_products(sales.lines)
        .groupBy(sales.invoice_key, *sales.customer_key)
        .agg(_sum_cents(), F.min("load_order").alias("load_order"))
    )
    latest_invoices = (
        sales.with_invoice_ids(invoices)
        .groupBy(*sales.customer_key)
        .agg(
            F.max("invoice_id").alias("invoice_id"),
            F.max_by("cents", "invoice_id").alias("cents"),
        )
    )
    return (
        sales.with_customers(latest_invoices)
        .select(*CUSTOMER_KEY, "invoice_id", _to_dollars("cents").alias("total_sales"))
        .orderBy(*CUSTOMER_KEY)
    )


def sales_by_state(sales: Sales) -> DataFrame:
    """Return all-time sales by customer state, in ascending order of sales."""
    per_customer = (
        sales.with_products(sales.lines).groupBy(*sales.customer_key).agg(_sum_cents())
    )
    return (
        sales.with_places(sales.with_customers(per_customer))
        .groupBy("state_id")
        .agg(F.sum("cents").alias("cents"))
        .orderBy("cents", "state_id")
        .select("state_id", _to_dollars("cents").alias("total_sales"))
    )


def weakest_state_gaps(sales: Sales) -> DataFrame:
    """Return the latest month's unsold products in the state with the lowest sales that month.

    States with no sales in that month are excluded.
    """

    def compute_recent_quantities() -> DataFrame:
        latest = get_latest_period(sales.visits, MONTH_KEY)
        is_recent = in_months(
            F.col("year"), F.col("month"), [Month(*latest)] if latest else []
        )
        recent = sales.with_places(sales.with_customers(sales.lines.filter(is_recent)))
        return checkpoint(
            recent.groupBy("state_id", "prod_id").agg(F.sum("qty").alias("qty"))
        )

    actions = [compute_recent_quantities, partial(checkpoint, sales.products)]
    sold, products = run_concurrently(sales.products.sparkSession, actions)
    per_state = sold.join(products, "prod_id").groupBy("state_id").agg(_sum_cents())
    (state_id,) = per_state.agg(
        F.min(F.struct("cents", "state_id"))["state_id"]
    ).first()
    lowest_state = F.lit(state_id).cast("string")
    unsold = not_in(products, "prod_id", sold.filter(F.col("state_id") == lowest_state))
    return unsold.select(
        "prod_id", "prod_desc", lowest_state.alias("state_id")
    ).orderBy("prod_id")


def buyers_by_state(warehouse: Warehouse, month: Month | None = None) -> DataFrame:
    """Count buyers and non-buyers per state in ``month``, which defaults to the latest month."""
    period = (
        month
        or get_latest_period(warehouse.table("invoice"), MONTH_KEY)
        or (None, None)
    )
    return warehouse.sql(_BUYERS_BY_STATE_SQL, dict(zip(MONTH_KEY, period)))


def get_invoice_lines(warehouse: Warehouse) -> DataFrame:
    """Return line items denormalized with their invoice and product columns."""
    lines, invoices, products = warehouse.tables(
        "invoice_line", "invoice", "product"
    ).values()
    return shuffle_join(
        lookup(lines.drop(*MONTH_KEY), products, ["prod_id"]), invoices, ["invoice_id"]
    )


def compute_invoice_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored invoice with its ``line_count``, ``qty`` and ``cents`` totals."""
    lines, invoices, products = warehouse.tables(
        "invoice_line", "invoice", "product"
    ).values()
    totals = (
        lookup(lines, products, ["prod_id"])
        .groupBy("invoice_id")
        .agg(F.count("*").alias("line_count"), F.sum("qty").alias("qty"), _sum_cents())
    )
    return shuffle_join(invoices, totals, ["invoice_id"])


def get_file_statuses(warehouse: Warehouse, archive: str) -> DataFrame:
    """Return each file's latest status, archived flag, and read, rejected and stored row counts."""
    log, rejects, lines = warehouse.tables(
        "file_log", "quarantine", "invoice_line"
    ).values()
    archived = create_local_df(
        warehouse.spark, list_files(warehouse.spark, archive), LISTING_SCHEMA
    )
    attempt_order = F.struct("modified_ms", F.col("problem").isNull())
    metrics = [
        log.groupBy("file_name").agg(
            F.coalesce(F.max_by("problem", attempt_order), F.lit("loaded")).alias(
                "status"
            ),
            F.sum("rows").alias("rows_read"),
        ),
        archived.select("file_name", F.lit(True).alias("archived")),
        value_counts(rejects, ["file_name"], "rows_rejected"),
        value_counts(lines, ["file_name"], "rows_stored"),
    ]
    aligned = (
        align_on_key(metrics, ["file_name"])
        .dropna(subset="status")
        .fillna(0)
        .fillna(False)
    )
    return aligned.select(
        "file_name", "status", "archived", "rows_read", "rows_rejected", "rows_stored"
    )


def _sum_cents() -> Column:
    return F.sum(F.col("qty") * F.col("unit_price")).alias("cents")


def _to_dollars(cents_col: str) -> Column:
    return F.col(cents_col) / CENTS_PER_DOLLAR


def _build_mailing_list(sales: Sales, bought_lately: bool) -> DataFrame:
    last_month = F.max(F.col("year") * 12 + F.col("month")).alias("last_month")
    customers = sales.visits.groupBy(*sales.customer_key).agg(last_month)
    is_active = F.col("last_month").eqNullSafe(
        customers.agg(F.max("last_month")).scalar()
    )
    recipients = customers.filter(is_active == bought_lately)
    return (
        sales.with_places(sales.with_customers(recipients))
        .select("first_name", "last_name", "address", "city", "state_id", "zip")
        .orderBy(*CUSTOMER_KEY)
    )
