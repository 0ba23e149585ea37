from collections import Counter
from datetime import datetime, timedelta

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordering
from tests.support import (
    collect_multiset,
    make_df,
    largest_partition_share,
    collect_rows,
)

keys = st.sampled_from(["hot", "hot", "hot", "cold", None])
amounts = st.none() | st.integers(-9, 9)
times = st.none() | st.integers(0, 6).map(
    lambda n: datetime(2020, 12, 1) + timedelta(days=15 * n)
)


def test_sort_rows_spreads_ties_across_partitions(spark, at_scale):
    key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(1500).alias("key")
    df = spark.range(3000, numPartitions=40).select(key)
    sorted_rows = (
        ordering.sort_rows(df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.key for row in sorted_rows] == sorted(row.key for row in df.collect())
    assert max(Counter(row.task for row in sorted_rows).values()) < 900


def test_number_rows_is_dense_and_sorted_across_partitions(spark, any_scale):
    shuffled_df = (
        spark.range(500).select((F.col("id") * 7 % 500).alias("n")).repartition(5)
    )
    numbered_df = ordering.number_rows(shuffled_df, [F.desc("n")])
    assert collect_rows(numbered_df) == [
        (500 - row_no, row_no) for row_no in range(1, 501)
    ]
    assert (
        collect_rows(ordering.number_rows(shuffled_df.filter("n < 0"), [F.col("n")]))
        == []
    )


def test_number_within_spreads_hot_key_and_matches_row_number(spark, at_scale):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id") % 30)
    )
    numbered_df = ordering.number_within(df, ["key"], [F.desc("id")])
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    assert collect_multiset(numbered_df) == collect_multiset(
        df.withColumn("row_no", F.row_number().over(window))
    )
    assert largest_partition_share(numbered_df.filter("row_no > 0")) < 0.5


@given(rows=st.lists(st.tuples(keys, times, amounts), min_size=20, max_size=40))
@example(rows=[])
def test_running_total_matches_range_window(spark, at_scale, rows):
    df = make_df(spark, "key string, at timestamp_ntz, n int", rows)
    expected_df = df.withColumn(
        "total", F.sum("n").over(Window.partitionBy("key").orderBy("at"))
    )
    assert collect_multiset(
        ordering.running_total(df, ["key"], "at", F.col("n"), "total")
    ) == collect_multiset(expected_df)


def test_slice_rows_handles_small_and_large_offsets(spark):
    df, order_by = spark.range(20_002), [F.desc("id")]
    assert collect_rows(ordering.slice_rows(df, order_by, 2, offset=1)) == [
        (20_000, 2),
        (19_999, 3),
    ]
    assert collect_rows(ordering.slice_rows(df, order_by, 5, offset=20_000)) == [
        (1, 20_001),
        (0, 20_002),
    ]


def test_top_and_bottom_overlap_on_small_input(spark):
    df = make_df(spark, "name string, n int", [(None, 5), ("b", 5), ("a", 9)])
    assert set(collect_rows(ordering.top_and_bottom(df, "n", "name", 2))) == {
        ("a", 9, 1, "top"),
        ("b", 5, 2, "top"),
        ("b", 5, 2, "bottom"),
        (None, 5, 3, "bottom"),
    }
