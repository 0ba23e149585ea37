"""Data profiling, join audits and constraint checks."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns, quote
from tallyhouse.operators.quantiles import describe_frequencies
from tallyhouse.operators.reshape import nans_to_null, union_tagged
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.folders import checkpoint


@dataclass(frozen=True)
class TableConstraints:
    """A table's constraints. ``foreign_keys`` maps each column to the table it references."""

    primary_key: Sequence[str]
    not_null: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, non-null count and null count. NaN counts as null."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(column(name)).alias("non_null_count"),
            (F.count("*") - F.count(column(name))).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return (
        nans_to_null(df)
        .agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``duplicate_rows``. Nulls and NaNs compare equal."""
    counts = (
        nans_to_null(df)
        .groupBy(*columns(df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    total = _sum_or_zero(F.col("_copies"))
    return counts.agg(
        total.alias("row_count"), (total - F.count("*")).alias("duplicate_rows")
    )


def audit_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``match_type`` for a left and a full join, including zeros.

    The join is never executed. Each side's rows are counted per join key and the counts multiplied,
    so a key that would explode the join costs no more than any other.
    """
    keys = {"left": left.select(*columns(on)), "right": right.select(*columns(on))}
    counts = (
        union_tagged(keys, "_side")
        .groupBy(*columns(on))
        .agg(
            *[
                F.count_if(F.col("_side") == side).alias(f"_{side}_rows")
                for side in keys
            ]
        )
    )
    left_count = F.col("_left_rows")
    right_count = F.col("_right_rows")
    is_matched = (left_count > 0) & (right_count > 0) & ~any_null(on)
    totals = counts.agg(
        _sum_or_zero(F.when(is_matched, left_count * right_count)).alias("both"),
        _sum_or_zero(F.when(~is_matched, left_count)).alias("left_only"),
        _sum_or_zero(F.when(~is_matched, right_count)).alias("right_only"),
    )
    right_only_count = F.when(
        F.col("join_kind") == "full", F.col("right_only")
    ).otherwise(0)
    return (
        totals.withColumn("join_kind", F.explode(F.lit(["left", "full"])))
        .withColumn("right_only", right_only_count)
        .unpivot("join_kind", totals.columns, "match_type", "row_count")
    )


def compare_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the same columns at two stages, given their ``value_frequencies``.

    ``count_changed`` flags both rows of a column whose value count differs between the stages.
    """
    stages = checkpoint(union_tagged({"before": before, "after": after}, "stage"))
    column_window = Window.partitionBy("column_name")
    changed = F.min("value_count").over(column_window) != F.max("value_count").over(
        column_window
    )
    summaries = describe_frequencies(stages, ["stage", "column_name"])
    return summaries.withColumn("count_changed", changed)


def any_null(col_names: Sequence[str]) -> Column:
    """Return a condition that is true if any of the given columns is null."""
    return reduce(operator.or_, [col.isNull() for col in columns(col_names)])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that occur in more than one row."""
    counts = df.groupBy(*columns(keys)).agg(F.count("*").alias("_rows"))
    return counts.filter(F.col("_rows") > 1).drop("_rows")


def find_conflicting_keys(
    df: DataFrame, keys: Sequence[str], dependent_cols: Sequence[str]
) -> DataFrame:
    """Return the key values that have more than one distinct value of ``dependent_cols``."""
    return find_duplicate_keys(
        df.select(*columns([*keys, *dependent_cols])).distinct(), keys
    )


def find_orphan_rows(df: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``key`` has no match in ``parent``."""
    parent_keys = parent.select(column(key)).distinct()
    return lookup(df.dropna(subset=[quote(key)]), parent_keys, [key], "left_anti")


def count_violations(violations: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return one row with the ``violations`` count, weighting each row by ``weight`` if given."""
    return violations.agg(
        _sum_or_zero(F.lit(1) if weight is None else weight).alias("violations")
    )


def check_constraints(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return ``(table_name, rule_name, violations)`` for every constraint, including zeros."""
    reports = {}
    for table_name, rules in constraints.items():
        table = tables[table_name]
        violations = {
            "primary_key": find_duplicate_keys(table, rules.primary_key),
            "not_null": table.filter(any_null([*rules.primary_key, *rules.not_null])),
        }
        for key, parent in rules.foreign_keys.items():
            violations[f"foreign_key_{key}"] = find_orphan_rows(
                table.select(key), key, tables[parent]
            )
        counts = {
            rule_name: count_violations(rows) for rule_name, rows in violations.items()
        }
        reports[table_name] = union_tagged(counts, "rule_name")
    return union_tagged(reports, "table_name")


def _sum_or_zero(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))
