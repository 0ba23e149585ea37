"""Row filters and conditional updates for data cleaning."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns


def drop_sentinel_rows(
    df: DataFrame, measures: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Drop rows in which any measure is null, NaN, or the missing-value ``sentinel``."""
    validity_checks = [
        (value != sentinel) & ~F.isnan(value) for value in columns(measures)
    ]
    return df.filter(reduce(operator.and_, validity_checks))


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], where: Column
) -> DataFrame:
    """Set columns on matching rows, like SQL ``UPDATE``. New columns are null on other rows."""
    updates = {
        name: F.when(where, value).otherwise(
            column(name) if name in df.columns else None
        )
        for name, value in assignments.items()
    }
    return df.withColumns(updates)
