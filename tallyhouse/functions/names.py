"""Helpers for quoting, normalizing and deduplicating column names."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote an identifier such as ``Attend.`` or ``W/L`` so Spark treats it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Reference multiple columns by their literal names."""
    return [column(name) for name in names]


def normalize_name(name: str, drop_substrings: Sequence[str] = ()) -> str:
    """Convert a name to snake case, e.g. ``SO2 Mass (short tons)`` to ``so2_mass_short_tons``.

    Each of ``drop_substrings`` is then removed, in order.
    """
    name = re.sub(r"[()',]", "", name.replace(" ", "_").lower())
    for substring in drop_substrings:
        name = name.replace(substring, "")
    return name


def unique_headers(headers: Column) -> Column:
    """Convert an array of header cells to column names, renaming nulls and duplicates.

    A null header at position n becomes ``Unnamed: n``. The second occurrence of a name gets the
    suffix ``.1``, the third ``.2``.
    """

    def build_column_name(header: Column, position: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice(headers, 1, position), lambda other: other == header)
        )
        return (
            F.when(
                header.isNull(), F.concat(F.lit("Unnamed: "), position.cast("string"))
            )
            .when(prior_count == 0, header)
            .otherwise(F.concat_ws(".", header, prior_count.cast("string")))
        )

    return F.transform(headers, build_column_name)
