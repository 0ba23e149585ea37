"""Results must not change when shuffle files are lost partway through reading the output."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import number_rows, number_within, sort_rows
from tallyhouse.operators.skew import lookup
from tests.support import collect_multiset, collect_multiset_with_shuffle_loss

OPERATORS = {
    "lookup": lambda df: lookup(df, df.groupBy("key").count(), ["key"]),
    "sort_rows": lambda df: sort_rows(df, ["key"]),
    "number_rows": lambda df: number_rows(df, [F.desc("id")]).repartition(8, "row_no"),
    "number_within": lambda df: number_within(df, ["key"], [F.desc("id")]),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_recomputed_partitions_are_consistent_after_shuffle_loss(
    spark, at_scale, operator
):
    hot_key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(0)
    df = spark.range(3000, numPartitions=5).distinct().withColumn("key", hot_key)
    assert collect_multiset_with_shuffle_loss(operator(df)) == collect_multiset(
        operator(df)
    )
