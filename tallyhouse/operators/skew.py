"""Skew-aware equi-joins, for when one key accounts for a large share of the input or output rows.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a
shuffle, never on the nullable side of an outer join, and never based on output size. These joins
therefore detect and salt hot keys themselves. They also measure a side before broadcasting it,
because Spark's estimate is based on compressed file sizes and can be a thousand times too low.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.folders import checkpoint

# Keys with fewer rows than this setting are never salted.
MIN_ROWS_PER_SALT_CONF = "spark.tallyhouse.skew.minSliceRows"
_DEFAULT_MIN_ROWS_PER_SALT = 20_000

# Per shuffle partition: the number of salts that make up an even share of the rows, and the number
# of hash buckets used to count keys. A bucket is hot only above 8 times the mean bucket size.
_SALTS_PER_PARTITION = 16
_BUCKETS_PER_PARTITION = 128
_NUM_SKETCH_SIGN_HASHES = 4

# Broadcast limits: the measured size of the rows in bytes, or the number of 8-byte key hashes.
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_HASHES = 1_000_000
# If the broadcast side has more rows than this for one key, repartition the streamed side first.
_REPARTITION_FAN_OUT_THRESHOLD = 64

# Each chained aggregation may sort a task's rows, and these sorts share the task's memory.
_CHAINED_AGG_ROWS_PER_TASK = 400_000

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SOURCE_PLAN_NODES = ("LogicalRelation", "LocalRelation", "Range")
_NARROW_PLAN_NODES = ("Project", "Filter", "Generate", "Union")


class _Side(NamedTuple):
    """A join input, a DataFrame in which its keys are cheap to count, and its salt expression."""

    rows: DataFrame
    keys: DataFrame
    salt: Column

    @classmethod
    def of(cls, rows: DataFrame, keys_df: DataFrame | None = None) -> "_Side":
        if keys_df is not None:
            return cls(rows, keys_df, row_salt(rows))
        # Materialized rows keep their order across task retries, so round-robin salting is safe.
        materialized = checkpoint_if_expensive(rows)
        return cls(
            materialized,
            materialized,
            F.monotonically_increasing_id() + F.hash(F.spark_partition_id()),
        )


def get_min_rows_per_salt(spark: SparkSession) -> int:
    """Return the row count up to which a group is processed by a single task, without salting."""
    return int(spark.conf.get(MIN_ROWS_PER_SALT_CONF, str(_DEFAULT_MIN_ROWS_PER_SALT)))


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def checkpoint_if_expensive(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` unless it only applies narrow transformations to materialized data."""

    def is_narrow_scan(plan) -> bool:
        node_name = plan.nodeName()
        if node_name in _NARROW_PLAN_NODES:
            children = plan.children()
            return all(
                is_narrow_scan(children.apply(i)) for i in range(children.size())
            )
        return node_name in _SOURCE_PLAN_NODES or (
            node_name == "LogicalRDD" and plan.rdd().isCheckpointed()
        )

    return (
        df
        if is_narrow_scan(df._jdf.queryExecution().optimizedPlan())
        else checkpoint(df)
    )


def row_salt(df: DataFrame) -> Column:
    """Return a salt that distinguishes even identical rows if they are in different partitions.

    Unlike a random salt, it does not depend on row order, so it is deterministic across task
    retries. For the same reason it excludes floating-point and nested columns, whose aggregated
    values may vary slightly between attempts.
    """
    unstable_types = ("float", "double", "array", "map", "struct")
    stable_cols = [
        name
        for name, data_type in df.dtypes
        if not data_type.startswith(unstable_types)
    ]
    return F.hash(F.spark_partition_id(), *columns(stable_cols))


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join inputs with few rows per key, such as aggregates.

    Neither side is checked for skew or broadcast.
    """
    return _join(left, right.hint("merge"), on, how, null_equal=False)


def prefilter_by_batch_keys(
    target: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a subset of ``target`` that includes every row whose key is in ``batch``.

    ``batch`` should be checkpointed. A small batch filters the table during the scan, so only the
    affected rows are shuffled.
    """
    return (
        filter_by_key_hashes(target, batch, on)
        if batch.count() <= MAX_BROADCAST_HASHES
        else target
    )


def filter_by_key_hashes(
    target: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``target`` with a broadcast semi join on the key hashes of ``batch``.

    Like :func:`prefilter_by_batch_keys`, but assumes at most ``MAX_BROADCAST_HASHES`` batch rows.
    """
    key_hash = F.xxhash64(
        *[column(name).cast(target.schema[name].dataType) for name in on]
    )
    hashes = F.broadcast(batch.select(key_hash.alias("_hash")))
    return target.join(hashes, key_hash == F.col("_hash"), "left_semi")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_equal: bool = False,
    right_keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join that handles key skew in either input, or only in the output.

    A side is broadcast if its measured size is small. Otherwise hot keys are salted, so each pair
    of left and right salts is joined separately. With ``null_equal``, null keys match each other.

    An expensive input is materialized once. To keep ``right`` lazy, as a view requires, pass a
    materialized DataFrame with the same keys as ``right_keys_like``; this disables broadcasting.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how}")
    left, right = _align_join_key_types(left, right, on)
    if not null_equal:
        right = right.filter(
            reduce(operator.and_, [key.isNotNull() for key in columns(on)])
        )
    if right_keys_like is None and is_broadcastable(right):
        right = checkpoint_if_expensive(right)
        if (fan_out := _get_fan_out_if_broadcastable(right, on)) is not None:
            return _join(
                _repartition_for_fan_out(left, fan_out),
                F.broadcast(right),
                on,
                how,
                null_equal,
            )
    if right_keys_like is None and how == "inner" and is_broadcastable(left):
        left = checkpoint_if_expensive(left)
        if (fan_out := _get_fan_out_if_broadcastable(left, on)) is not None:
            return _join(
                F.broadcast(left),
                _repartition_for_fan_out(right, fan_out),
                on,
                how,
                null_equal,
            )

    left = _Side.of(left)
    right = _Side.of(right, right_keys_like)
    left_hot_buckets, right_hot_buckets = _find_skewed_buckets(
        left.keys, right.keys, on, how
    )
    if how == "inner" or not right_hot_buckets:
        return _salted_join(
            left,
            right,
            on,
            how,
            null_equal,
            left_hot_buckets,
            right_hot_buckets,
            fans_out=True,
        )
    # Left rows are replicated to every right salt, so unmatched rows need a separate anti join.
    matched = _salted_join(
        left,
        right,
        on,
        "inner",
        null_equal,
        left_hot_buckets,
        right_hot_buckets,
        fans_out=True,
    )
    right_keys = right._replace(rows=right.rows.select(*columns(on)).distinct())
    unmatched = _salted_join(
        left, right_keys, on, "left_anti", null_equal, left_hot_buckets, {}
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_equal: bool = False,
    fixed_list: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that has one row per key.

    The table is broadcast if its measured size is small; otherwise hot keys are salted. A table
    derived from ``fixed_list``, a reference dataset that does not grow with the data, is broadcast
    without being measured if that dataset's estimated size is small. Disable ``may_broadcast`` when
    ``table`` is as large as ``rows``.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(_JOIN_TYPES)}, not {how}")
    rows, table = _align_join_key_types(rows, table, on)
    if fixed_list is not None and is_broadcastable(fixed_list):
        return _join(rows, F.broadcast(table), on, how, null_equal)
    if may_broadcast and is_broadcastable(table):
        table = checkpoint_if_expensive(table)
        if _get_fan_out_if_broadcastable(table, []) is not None:
            return _join(rows, F.broadcast(table), on, how, null_equal)
    left = _Side.of(rows)
    hot_buckets, _ = _find_skewed_buckets(left.keys, None, on, how)
    return _salted_join(
        left, _Side.of(table, table), on, how, null_equal, hot_buckets, {}
    )


def run_chained_aggregations(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    rows_per_task: int = _CHAINED_AGG_ROWS_PER_TASK,
    max_rows: int | None = None,
) -> DataFrame:
    """Run chained aggregations, each grouped by ``keys`` and any extra columns, in one shuffle.

    Hot keys are not co-located. Their rows are shuffled once per aggregation instead, which
    distributes them by the extra columns and combines duplicates map-side.
    The shuffle uses more partitions than the session default if those would exceed
    ``rows_per_task``. Pass a tight upper bound as ``max_rows`` to avoid counting the rows.
    """
    df = checkpoint_if_expensive(df)
    hot_buckets, _ = _find_skewed_buckets(df, None, keys, "inner")
    is_hot = _hash_bucket(df, keys).isin(list(hot_buckets))
    num_partitions = (df.count() if max_rows is None else max_rows) // rows_per_task
    partition_args = (
        [num_partitions]
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else []
    )
    non_skewed = aggregate(
        df.filter(~is_hot).repartition(*partition_args, *columns(keys))
    )
    return (
        non_skewed.unionByName(aggregate(df.filter(is_hot)))
        if hot_buckets
        else non_skewed
    )


def _align_join_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast join keys to a common type, since equal values of different types hash differently."""
    mismatched_keys = [
        key for key in on if left.schema[key].dataType != right.schema[key].dataType
    ]
    if not mismatched_keys:
        return left, right
    common_schema = (
        left.select(*columns(mismatched_keys))
        .union(right.select(*columns(mismatched_keys)))
        .schema
    )
    casts = {
        field.name: column(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_equal: bool
) -> DataFrame:
    """Join on keys with the same names, preserving the left column order."""
    aliases = {key: f"_right_key_{position}" for position, key in enumerate(on)}
    conditions = [
        (
            column(key).eqNullSafe(F.col(alias))
            if null_equal
            else column(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _get_fan_out_if_broadcastable(df: DataFrame, on: Sequence[str]) -> int | None:
    """Return the maximum row count per key, or None if ``df`` is too large to broadcast."""
    variable_length_types = ("string", "binary", "array", "map", "struct")
    lengths = [
        F.zeroifnull(F.octet_length(column(name).cast("string")))
        for name, data_type in df.dtypes
        if data_type.startswith(variable_length_types)
    ]
    row_bytes = sum(lengths, F.lit(24 + 8 * len(df.columns)).cast("bigint"))
    # The estimated size is small, so one task with no shuffle is faster than many with a shuffle.
    grouped = df.coalesce(1).groupBy(*columns(on))
    sizes = grouped.agg(F.sum(row_bytes).alias("_bytes"), F.count("*").alias("_rows"))
    ((total_bytes, max_rows_per_key),) = sizes.agg(
        F.sum("_bytes"), F.max("_rows")
    ).collect()
    return (
        (max_rows_per_key or 0) if (total_bytes or 0) <= MAX_BROADCAST_BYTES else None
    )


def _repartition_for_fan_out(streamed: DataFrame, fan_out: int) -> DataFrame:
    if fan_out <= _REPARTITION_FAN_OUT_THRESHOLD:
        return streamed
    return streamed.repartition(get_shuffle_partitions(streamed.sparkSession))


def _hash_bucket(df: DataFrame, on: Sequence[str]) -> Column:
    num_buckets = get_shuffle_partitions(df.sparkSession) * _BUCKETS_PER_PARTITION
    return F.pmod(F.xxhash64(*columns(on)), num_buckets)


def _find_skewed_buckets(
    left: DataFrame, right: DataFrame | None, on: Sequence[str], how: str
) -> tuple[dict[int, int], dict[int, int]]:
    """Return, for each side, a mapping from hot hash bucket to the number of salts it needs.

    Counting by bucket instead of by key keeps the shuffle small. Join cardinality per bucket is
    estimated with an AGMS sketch: each key gets a random sign, so in the product of the two sides'
    signed counts, different keys cancel out and equal keys add up (Alon, Gibbons, Matias and
    Szegedy, 1999). The number of hot buckets is bounded by the total number of salts in the join,
    a few per shuffle partition.
    """
    spark = left.sparkSession
    key_hash = F.hash(*columns(on))
    terms = [F.lit(1)]
    if right is not None:
        terms += [
            2 * F.getbit(key_hash, F.lit(bit)) - 1
            for bit in range(_NUM_SKETCH_SIGN_HASHES)
        ]
    keys = left.select(*columns(on), F.lit(0).alias("_side"))
    if right is not None:
        keys = keys.union(right.select(*columns(on), F.lit(1)))
    (left_count, *left_sketch), (right_count, *right_sketch) = (
        [F.sum(F.when(F.col("_side") == side, term).otherwise(0.0)) for term in terms]
        for side in (0, 1)
    )
    estimated_join_rows = (
        sum(map(operator.mul, left_sketch, right_sketch), F.lit(0))
        / _NUM_SKETCH_SIGN_HASHES
    )
    bucket_stats = keys.groupBy(_hash_bucket(left, on).alias("bucket")).agg(
        left_count.alias("lefts"),
        right_count.alias("rights"),
        F.greatest(left_count + right_count, estimated_join_rows).alias("work"),
    )
    target_rows = bucket_stats.agg(F.sum("work")).scalar() / (
        get_shuffle_partitions(spark) * _SALTS_PER_PARTITION
    )
    bucket_stats = bucket_stats.withColumn(
        "slice_rows", F.greatest(target_rows, F.lit(get_min_rows_per_salt(spark)))
    )

    left_hot_buckets, right_hot_buckets = {}, {}
    for bucket, n_left, n_right, cost, rows_per_salt in bucket_stats.filter(
        "work > slice_rows"
    ).collect():
        num_splits = cost / rows_per_salt
        # Equal rows per salt on both sides minimizes replication, but an outer join is simpler
        # with its right side unsalted.
        ideal_right_salts = (
            math.sqrt(num_splits * n_right / max(n_left, 1)) if how == "inner" else 1
        )
        right_salts = max(
            math.floor(min(ideal_right_salts, num_splits)),
            math.ceil(n_right / rows_per_salt),
            1,
        )
        if right_salts > 1:
            right_hot_buckets[bucket] = right_salts
        if num_splits > right_salts:
            left_hot_buckets[bucket] = math.ceil(
                max(num_splits / right_salts, n_left / rows_per_salt)
            )
    return left_hot_buckets, right_hot_buckets


def _salted_join(
    left: _Side,
    right: _Side,
    on: Sequence[str],
    how: str,
    null_equal: bool,
    left_hot_buckets: Mapping[int, int],
    right_hot_buckets: Mapping[int, int],
    fans_out: bool = False,
) -> DataFrame:
    """Join after salting the rows in hot buckets and replicating the other side to every salt."""
    sides, salt_cols = [left.rows, right.rows], []
    salt_counts = [
        hot and _salt_count(_hash_bucket(left.rows, on), hot)
        for hot in (left_hot_buckets, right_hot_buckets)
    ]
    salted_indices = [
        side_idx
        for side_idx, hot in enumerate((left_hot_buckets, right_hot_buckets))
        if hot
    ]
    for side_idx in salted_indices:
        salt_cols.append(f"_slice_{side_idx}")
        salt = F.pmod((left, right)[side_idx].salt, salt_counts[side_idx]).cast("int")
        sides[side_idx] = sides[side_idx].withColumn(salt_cols[-1], salt)
    for side_idx, salt_col in zip(salted_indices, salt_cols):
        all_salts = F.explode(F.sequence(F.lit(0), salt_counts[side_idx] - 1))
        sides[1 - side_idx] = sides[1 - side_idx].withColumn(salt_col, all_salts)

    join_keys = [*on, *salt_cols]
    if fans_out and salted_indices:
        # Set an explicit partition count, or AQE would coalesce these small partitions again.
        salted_key_type = sides[0].select(*columns(join_keys)).schema.toNullable()
        salted_key = F.struct(*columns(join_keys)).cast(salted_key_type)
        num_partitions = get_shuffle_partitions(left.rows.sparkSession)
        sides = [
            side.withColumn("_tile", salted_key).repartition(num_partitions, "_tile")
            for side in sides
        ]
        sides[1], join_keys, null_equal = (
            sides[1].drop(*on, *salt_cols),
            ["_tile"],
            False,
        )
    return _join(sides[0], sides[1].hint("merge"), join_keys, how, null_equal).drop(
        "_tile", *salt_cols
    )


def _salt_count(bucket: Column, hot_buckets: Mapping[int, int]) -> Column:
    """Return the bucket's salt count, rounded up to a power of two.

    Rounding lets a few set lookups cover any number of hot buckets.
    """
    buckets_by_count = defaultdict(list)
    for bucket_id, num_salts in hot_buckets.items():
        buckets_by_count[1 << (num_salts - 1).bit_length()].append(bucket_id)
    count_exprs = [
        F.when(bucket.isin(bucket_ids), count)
        for count, bucket_ids in buckets_by_count.items()
    ]
    return F.coalesce(*count_exprs, F.lit(1))
