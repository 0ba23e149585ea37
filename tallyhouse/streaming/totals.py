"""Maintain running totals incrementally by upserting only the keys present in each batch."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import prefilter_by_batch_keys
from tallyhouse.sources.table_set import Transaction


def upsert_totals(
    transaction: Transaction,
    table_name: str,
    increments_df: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
    batch_df: DataFrame,
) -> None:
    """Merge ``increments_df``, which may have multiple rows per key, into ``table_name``.

    ``aggregations`` maps each column to the function that merges its old and new values, such as
    ``F.sum`` or ``F.max``. ``batch_df`` is a checkpointed DataFrame containing all increment keys.
    Rows with other keys are not rewritten, and are only shuffled if the batch is large.
    """
    key_columns = transaction.before.table_set.tables[table_name].upsert_key
    existing_df = transaction.before.read(table_name)
    if transaction.before.has_rows(table_name):
        existing_df = prefilter_by_batch_keys(existing_df, batch_df, key_columns)
    merged_df = (
        existing_df.withColumn("_touched", F.lit(False))
        .unionByName(increments_df.withColumn("_touched", F.lit(True)))
        .groupBy(*key_columns)
        .agg(
            F.bool_or("_touched").alias("_touched"),
            *[
                agg_func(column).alias(column)
                for column, agg_func in aggregations.items()
            ],
        )
    )
    transaction.write(table_name, merged_df.filter("_touched"))
