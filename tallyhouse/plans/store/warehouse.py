"""Schemas, constraints and read API for the normalized sales warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import TableConstraints, check_constraints
from tallyhouse.plans.store.feed import CUSTOMER_KEY, FEED_SCHEMA
from tallyhouse.sources.deliveries import FILE_LOG_SCHEMA
from tallyhouse.sources.table_set import Table, TableSet

# The invoice's year and month are denormalized onto its lines so that both large tables can be
# pruned by date. Lines also record their source file.
TABLES = {
    "state": Table("state_id string, state_name string"),
    "zip": Table("zip string, city string, state_id string"),
    "product": Table("prod_id bigint, prod_desc string, unit_price bigint"),
    "customer": Table(
        "cust_id bigint, first_name string, last_name string, address string, zip string"
    ),
    "invoice": Table(
        "invoice_id bigint, cust_id bigint, sold_at timestamp_ntz, "
        "year int, month int, day int, time_of_day string, load_no int",
        partition_by=["year"],
    ),
    "invoice_line": Table(
        "invoice_id bigint, prod_id bigint, qty bigint, year int, month int, file_name string",
        partition_by=["year"],
    ),
    "quarantine": Table(f"{FEED_SCHEMA}, unparsed string, reason string"),
    "file_log": Table(FILE_LOG_SCHEMA),
}

# state_name is nullable because it may be missing from the state master list.
CONSTRAINTS = {
    "state": TableConstraints(["state_id"]),
    "zip": TableConstraints(["zip"], ["city", "state_id"], {"state_id": "state"}),
    "product": TableConstraints(["prod_id"], ["prod_desc", "unit_price"]),
    "customer": TableConstraints(["cust_id"], CUSTOMER_KEY, {"zip": "zip"}),
    "invoice": TableConstraints(
        ["invoice_id"],
        ["cust_id", "year", "month", "day", "time_of_day"],
        {"cust_id": "customer"},
    ),
    "invoice_line": TableConstraints(
        ["invoice_id", "prod_id"],
        ["qty"],
        {"invoice_id": "invoice", "prod_id": "product"},
    ),
}


class Warehouse:
    """Six normalized tables, a quarantine table and a file log, stored under one directory.

    Populated by :class:`tallyhouse.plans.store.loader.Loader`. Readers see only committed loads.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table_set = TableSet(spark, folder, TABLES)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables (all by default) from a single consistent snapshot."""
        snapshot = self.table_set.snapshot()
        return {name: snapshot.read(name) for name in names or TABLES}

    def table(self, name: str) -> DataFrame:
        """Read one table from the latest snapshot."""
        return self.table_set.snapshot().read(name)

    def sql(
        self, text: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a Spark SQL query with the warehouse table names in scope for this call only.

        Named parameters (``:name``) are bound as values, never interpolated into the SQL.
        """
        tables = self.tables()
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
        query = text.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {ctes} (\n{query}\n)", dict(parameters or {}), **tables
        )

    def audit(self) -> DataFrame:
        """Count violations of each primary key, foreign key and not-null constraint."""
        return check_constraints(self.tables(*CONSTRAINTS), CONSTRAINTS)
