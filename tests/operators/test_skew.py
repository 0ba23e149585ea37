from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    run_chained_aggregations,
    balanced_join,
    is_broadcastable,
    lookup,
    row_salt,
    prefilter_by_batch_keys,
)
from tallyhouse.session import configured, get_shuffle_partitions
from tallyhouse.sources.tables import write_table
from tests.support import (
    collect_multiset,
    make_df,
    largest_partition_share,
    get_physical_plan,
)

# Key 1 is hot on the left, 2 on the right, 3 and null on both sides; 4 and 5 are unmatched.
LEFT = [
    (key, n % 5)
    for n, key in enumerate([1] * 30 + [2] + [3] * 9 + [None] * 9 + [4] * 9)
]
RIGHT_ROWS = [
    (key, n % 5) for n, key in enumerate([1] + [2] * 30 + [3] * 9 + [None] * 9 + [5])
]


def nested_loop_join(left, right, how, null_equal):
    result = Counter()
    for key, a in left:
        matches = [
            b
            for right_key, b in right
            if key == right_key and (null_equal or key is not None)
        ]
        result.update((key, a, b) for b in matches or ([None] if how == "left" else []))
    return result


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("null_equal", [False, True])
def test_balanced_join_matches_nested_loop_join(spark, any_scale, how, null_equal):
    left = make_df(spark, "`k.1` int, a int", LEFT)
    right = make_df(spark, "`k.1` bigint, b int", RIGHT_ROWS)
    joined_df = balanced_join(left, right, ["k.1"], how, null_equal=null_equal)
    assert joined_df.columns == ["k.1", "a", "b"]
    assert collect_multiset(joined_df) == nested_loop_join(
        LEFT, RIGHT_ROWS, how, null_equal
    )


def test_semi_and_anti_lookups_split_matched_and_unmatched_rows(spark, any_scale):
    df = make_df(spark, "k int, a int", LEFT)
    keys_df = make_df(spark, "k int", [(1,), (None,)])
    matched, unmatched = (
        collect_multiset(lookup(df, keys_df, ["k"], how))
        for how in ("left_semi", "left_anti")
    )
    assert matched == Counter(row for row in LEFT if row[0] == 1)
    assert matched + unmatched == Counter(LEFT)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_balanced_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, at_scale, hot_side
):
    skewed_key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(0).alias("k")
    skewed_df = spark.range(30_000, numPartitions=40).select(skewed_key)
    uniform_df = spark.range(0, 30_000, 3).toDF("k")
    left, right = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    assert largest_partition_share(left.join(right, "k", "left")) > 0.66
    assert largest_partition_share(balanced_join(left, right, ["k"], "left")) < 0.3


def test_row_salt_is_deterministic_when_retry_reorders_rows(spark):
    rows = [(key, 0.1 + 0.2) for key in range(20)]
    retry_rows = [(key, 0.3) for key, _ in reversed(rows)]
    attempt_dfs = [
        make_df(spark, "k int, total double", data).coalesce(1)
        for data in (rows, retry_rows)
    ]
    first_salts, retry_salts = (
        collect_multiset(df.select("k", row_salt(df))) for df in attempt_dfs
    )
    assert first_salts == retry_salts


def test_lookup_broadcast_depends_on_size_check(spark, request):
    df = make_df(spark, "k int, a int", LEFT)
    lookup_df = make_df(spark, "k int, b int", [(1, 1)])
    assert "BroadcastHashJoin" in get_physical_plan(lookup(df, lookup_df, ["k"]))
    request.getfixturevalue("at_scale")
    assert "Broadcast" not in get_physical_plan(lookup(df, lookup_df, ["k"]))


def test_balanced_join_does_not_broadcast_highly_compressed_duplicates(spark, tmp_path):
    duplicates_df = write_table(
        spark.range(1_500_000).select(F.lit(1).alias("k")), f"{tmp_path}/copies"
    )
    joined_df = balanced_join(
        make_df(spark, "k int", [(1,), (2,)]), duplicates_df, ["k"], "left"
    )
    assert is_broadcastable(duplicates_df) and "Broadcast" not in get_physical_plan(
        joined_df
    )
    assert joined_df.count() == 1_500_001


def test_lookup_does_not_broadcast_highly_compressed_table(spark, tmp_path):
    notes_df = spark.range(5000).select(
        F.col("id").alias("k"), F.lit("x" * 10_000).alias("note")
    )
    lookup_df = write_table(notes_df, f"{tmp_path}/notes")
    joined_df = lookup(
        make_df(spark, "k long", [(1,), (-1,)]), lookup_df, ["k"], "inner"
    )
    assert is_broadcastable(lookup_df) and "Broadcast" not in get_physical_plan(
        joined_df
    )
    assert joined_df.count() == 1


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_handles_skew_from_join_fanout(spark, threshold, how):
    def make_join_input(num_duplicates: int, value_col: str):
        key = F.greatest(F.col("id") - num_duplicates + 1, F.lit(0)).alias("k")
        return spark.range(num_duplicates + 10, numPartitions=1).select(
            key, F.lit(0.5).alias(value_col)
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = balanced_join(
            make_join_input(1000, "a"), make_join_input(19_000, "b"), ["k"], how
        )
        assert joined_df.count() == 19_000_010
        assert largest_partition_share(joined_df) < 2 / get_shuffle_partitions(spark)


@pytest.mark.parametrize("join", [balanced_join, lookup])
def test_expensive_join_input_is_computed_once(spark, at_scale, join):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda x: call_count.add(1) or x % 2, "long")
    df = spark.range(20, numPartitions=1).select(counting_udf("id").alias("k"))
    assert (
        len(join(df, spark.range(2).toDF("k"), ["k"], "left").collect())
        == call_count.value
        == 20
    )


def test_prefilter_by_batch_keys_avoids_shuffle_for_small_batch(spark, at_scale):
    batch_df = make_df(spark, "k int", [(7,), (7,), (-1,)])
    filtered_df = prefilter_by_batch_keys(spark.range(1000).toDF("k"), batch_df, ["k"])
    assert collect_multiset(filtered_df) == {
        (7,): 1
    } and "hashpartitioning" not in get_physical_plan(filtered_df)


def test_rejects_join_types_incompatible_with_salting(spark):
    df = make_df(spark, "k int", [])
    for join in (balanced_join, lookup):
        with pytest.raises(ValueError, match="how must be"):
            join(df, df, ["k"], "full")


def test_chained_aggregations_share_one_shuffle_but_spread_hot_key(spark, at_scale):
    def aggregate_by_day(input_df):
        item_counts_df = input_df.groupBy("k", "day", "item").count()
        return item_counts_df.groupBy("k", "day").agg(F.count("*"), F.sum("count"))

    key = F.when(F.col("id") % 10 == 0, F.col("id")).alias("k")
    df = spark.range(2000).select(
        key, F.expr("id div 4 AS day"), F.expr("id % 2 AS item")
    )
    skewed_result_df = run_chained_aggregations(df, ["k"], aggregate_by_day)
    assert collect_multiset(skewed_result_df) == collect_multiset(aggregate_by_day(df))
    assert largest_partition_share(skewed_result_df) < 0.25

    uniform_result_df = run_chained_aggregations(
        df.filter("k < 20"), ["k"], aggregate_by_day
    )
    assert get_physical_plan(uniform_result_df).count("Exchange") == 1


def test_chained_aggregations_scale_partitions_with_input_size(spark):
    counts_df = run_chained_aggregations(
        spark.range(2000), ["id"], lambda df: df.groupBy("id").count(), 100
    )
    assert counts_df.rdd.getNumPartitions() == 20 > get_shuffle_partitions(spark)
    assert collect_multiset(counts_df, "count") == {(1,): 2000}
