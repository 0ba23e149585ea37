"""Set-based steps of an incremental load: validation, insert-if-absent and surrogate keys."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Month, in_months
from tallyhouse.functions.names import column, columns, quote
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import (
    MAX_BROADCAST_HASHES,
    filter_by_key_hashes,
    lookup,
    shuffle_join,
)


class TouchedMonths(NamedTuple):
    """The months present in a batch, which are the only ones where it can duplicate stored rows.

    The ``quiet`` months contain few batch rows in total, as is typical of late-arriving data.
    """

    busy: Sequence[Month] = ()
    quiet: Sequence[Month] = ()

    @classmethod
    def of(
        cls, batch: DataFrame, max_quiet_rows: int = MAX_BROADCAST_HASHES
    ) -> "TouchedMonths":
        """Classify a batch's months by their row counts per ``year`` and ``month``."""
        counts = sorted(
            batch.groupBy("year", "month").count().collect(), key=lambda row: row[2]
        )
        months = [Month(year, month) for year, month, _ in counts]
        num_quiet = sum(
            total <= max_quiet_rows for total in accumulate(row[2] for row in counts)
        )
        return cls(busy=months[num_quiet:], quiet=months[:num_quiet])

    def candidates(
        self, existing: DataFrame, batch: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return a subset of ``existing`` that includes every row whose key is in the batch.

        ``batch`` must be the one passed to :meth:`of`. Months outside it are pruned. ``quiet``
        months are filtered by the batch's key hashes, so that one late-arriving row does not cause
        a whole month of history to be shuffled.
        """
        is_busy, is_quiet = (
            in_months(F.col("year"), F.col("month"), months) for months in self
        )
        prefiltered = filter_by_key_hashes(
            existing.filter(is_quiet), batch.filter(is_quiet), keys
        )
        return existing.filter(is_busy).unionByName(prefiltered)


class KeyAssignment(NamedTuple):
    """The result of :func:`assign_surrogate_keys`."""

    rows: DataFrame
    new_rows: DataFrame
    last_id: int
    known_rows: DataFrame


def validate_against(
    df: DataFrame, checks: Mapping[str, Column | DataFrame], output_col: str = "reason"
) -> DataFrame:
    """Add the name of the first check that a row fails, or null if it passes all checks.

    A check is either a condition that must be true, or a static DataFrame of allowed values with
    an entry that the row must match on all of that entry's columns. No rows are dropped or
    duplicated.
    """
    flag_cols = {
        reason: f"_passed_{position}" for position, reason in enumerate(checks)
    }
    for reason, check in checks.items():
        if isinstance(check, DataFrame):
            allowed = check.distinct().withColumn(flag_cols[reason], F.lit(True))
            df = lookup(df, allowed, check.columns, fixed_list=check)
        else:
            df = df.withColumn(flag_cols[reason], check)
    failures = [
        F.when(~F.col(flag).eqNullSafe(True), reason)
        for reason, flag in flag_cols.items()
    ]
    return df.withColumn(output_col, F.coalesce(*failures)).drop(*flag_cols.values())


def find_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``, for an insert-if-absent load.

    Both sides have one row per key, so the join cannot be skewed. Null keys compare equal.
    """
    batch = batch.alias("batch")
    existing = existing.alias("stored")
    join_cond = [
        F.col(f"batch.{quote(k)}").eqNullSafe(F.col(f"stored.{quote(k)}")) for k in keys
    ]
    return batch.join(existing.hint("merge"), join_cond, "left_anti")


def assign_surrogate_keys(
    batch: DataFrame,
    existing: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    order_by: Sequence[str],
    last_id: int | None = None,
) -> KeyAssignment:
    """Assign dense surrogate keys to ``batch``, which has one row per non-null natural key.

    Existing keys keep their ids. New keys continue from the highest existing id, in ``order_by``
    order. A caller that tracks that id can pass it as ``last_id``, and may then limit ``existing``
    to the part of the table that the batch can match.
    """
    surrogate_id = column(id_col)
    if last_id is None:
        last_id = existing.agg(F.max(surrogate_id)).first()[0] or 0
    existing_keys = existing.select(*columns(natural_key), surrogate_id)
    joined = shuffle_join(batch, existing_keys, natural_key, "left")
    new_keys_first = [surrogate_id.isNotNull(), *columns(order_by)]
    rows = (
        number_rows(joined, new_keys_first, "_arrival")
        .withColumn(id_col, F.coalesce(surrogate_id, F.col("_arrival") + last_id))
        .drop("_arrival")
    )
    max_id = rows.agg(F.max(surrogate_id)).first()[0] or 0
    is_new = surrogate_id > last_id
    return KeyAssignment(
        rows, rows.filter(is_new), max(max_id, last_id), rows.filter(~is_new)
    )
