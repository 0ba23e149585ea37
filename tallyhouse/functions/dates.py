"""Strict date parsing and date part extraction, independent of the session time zone."""

import operator
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


class Month(NamedTuple):
    """A calendar month."""

    year: int
    month: int


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` in strict ``yyyy-MM-dd HH:mm:ss`` format; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def month_parts(timestamp: Column) -> dict[str, Column]:
    """Return ``year`` and ``month`` expressions for ``withColumns``."""
    return {"year": F.year(timestamp), "month": F.month(timestamp)}


def date_parts(timestamp: Column) -> dict[str, Column]:
    """Return ``year``, ``month``, ``day`` and ``time_of_day`` (HH:mm:ss) for ``withColumns``."""
    # date_format would convert through the session time zone and shift times in a DST gap.
    time_of_day = F.substring_index(timestamp.cast("string"), " ", -1).substr(1, 8)
    return {
        **month_parts(timestamp),
        "day": F.dayofmonth(timestamp),
        "time_of_day": time_of_day,
    }


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is out of range."""
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def in_month(date_col: Column, month: Month) -> Column:
    """Check whether a date is in the month, using a range that supports predicate pushdown."""
    start_date = F.lit(date(*month, 1))
    return (date_col >= start_date) & (date_col < F.add_months(start_date, 1))


def in_months(year: Column, month: Column, months: Iterable[Month]) -> Column:
    """Build a predicate that matches any of ``months`` and supports file and row group pruning."""
    months_by_year = defaultdict(list)
    for target in months:
        months_by_year[target.year].append(target.month)
    years_by_months = defaultdict(list)
    for target_year, target_months in months_by_year.items():
        years_by_months[tuple(sorted(target_months))].append(target_year)
    predicates = [
        year.isin(years) & month.isin(*month_nums)
        for month_nums, years in years_by_months.items()
    ]
    return reduce(operator.or_, predicates, F.lit(False))
