"""Data quality audits for the sales feed: quarantine, load reconciliation and constraint checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import first_per_key
from tallyhouse.operators.joins import align_on_key
from tallyhouse.operators.quality import (
    any_null,
    find_conflicting_keys,
    count_violations,
    find_orphan_rows,
    find_duplicate_keys,
)
from tallyhouse.operators.reshape import union_tagged
from tallyhouse.plans.store import feed
from tallyhouse.plans.store.feed import (
    CUSTOMER_KEY,
    INVOICE_KEY,
    LINE_ITEM_KEY,
    LOAD_ORDER,
    PRODUCT_COLUMNS,
    MasterLists,
)
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.tables import write_table


def quarantine(feed_df: DataFrame, masters: MasterLists, folder: str) -> DataFrame:
    """Write the feed to ``status=accepted`` and ``status=rejected`` partitions in a single pass.

    Returns the rejected rows stored in ``folder``, with all their columns and the ``reason``.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    validated_df = feed.validate_feed(feed_df, masters).withColumn("status", status)
    stored_df = write_table(validated_df, folder, partition_by=["status"])
    return stored_df.filter(F.col("status") == "rejected").drop("status")


def build_file_report(feed_df: DataFrame, masters: MasterLists) -> DataFrame:
    """Count rows read, rejected, stored and ignored per file, plus new customers and invoices."""
    validated_df = feed.validate_feed(feed_df, masters)
    count_dfs = [
        validated_df.groupBy("file_name").agg(
            F.count("*").alias("rows_read"), F.count("reason").alias("rows_rejected")
        )
    ]
    deduplicated_df = feed.valid_rows(validated_df)
    keys_fine_to_coarse = {
        "rows_stored": LINE_ITEM_KEY,
        "new_invoices": INVOICE_KEY,
        "new_customers": CUSTOMER_KEY,
    }
    for metric, key in keys_fine_to_coarse.items():
        deduplicated_df = first_per_key(
            deduplicated_df.select(*key, *LOAD_ORDER), key, LOAD_ORDER
        )
        count_dfs.append(
            deduplicated_df.groupBy("file_name").agg(F.count("*").alias(metric))
        )

    ignored_count = F.col("rows_read") - F.col("rows_rejected") - F.col("rows_stored")
    return (
        align_on_key(count_dfs, ["file_name"])
        .fillna(0)
        .select(
            "file_name",
            "rows_read",
            "rows_rejected",
            "rows_stored",
            ignored_count.alias("rows_ignored"),
            "new_customers",
            "new_invoices",
        )
    )


def audit_constraints(feed_df: DataFrame, masters: MasterLists) -> DataFrame:
    """Count the raw feed's violations of each not-null, unique key and foreign key constraint.

    Rows with a null required field count only toward ``not_null``. All rules except ``line_key``
    share one aggregate by location and product, so the feed is scanned twice, not once per rule.
    """
    is_incomplete = any_null(feed.REQUIRED_FIELDS)
    weight = F.col("count")
    counts_df = feed_df.groupBy(
        is_incomplete.alias("incomplete"), "zip", "city", "state_id", *PRODUCT_COLUMNS
    )
    counts_df = checkpoint(counts_df.count())
    complete_df = counts_df.filter(~F.col("incomplete"))
    violations_by_rule = {
        "not_null": count_violations(counts_df.filter("incomplete"), weight),
        "zip_key": count_violations(
            find_conflicting_keys(complete_df, ["zip"], ["city", "state_id"])
        ),
        "product_key": count_violations(
            find_conflicting_keys(complete_df, PRODUCT_COLUMNS[:1], PRODUCT_COLUMNS[1:])
        ),
        "line_key": count_violations(
            find_duplicate_keys(feed_df.filter(~is_incomplete), LINE_ITEM_KEY)
        ),
        "state_ref": count_violations(
            find_orphan_rows(complete_df, "state_id", masters.states), weight
        ),
        "zip_ref": count_violations(
            find_orphan_rows(complete_df, "zip", masters.zips), weight
        ),
        "product_ref": count_violations(
            find_orphan_rows(complete_df, "prod_id", masters.products), weight
        ),
    }
    return union_tagged(violations_by_rule, "rule_name")
