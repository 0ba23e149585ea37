"""Helpers for recoding and splitting string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def fold_case(text: Column) -> Column:
    """Build a comparison key that ignores case and trailing spaces, like a database collation."""
    return F.upper(F.rtrim(text))


def is_digits(text: Column) -> Column:
    """Check whether the string consists only of ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def is_repeated_header(cell: Column, header: Column | str) -> Column:
    """Check whether a body cell contains its column header; false for null cells."""
    return cell.isNotNull() & cell.contains(header)


def recode(
    value: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Apply ``mapping``. Unmapped values become ``default``, or pass through if it is null."""
    replacements = [F.when(value == old, F.lit(new)) for old, new in mapping.items()]
    fallbacks = [value] if default is None else [F.lit(default), value]
    return F.coalesce(*replacements, *fallbacks)


def decode_marker(
    marker: Column,
    if_null: str,
    mapping: Mapping[str, str],
    default: Column | str | None = None,
) -> Column:
    """Like :func:`recode`, but map null markers to ``if_null``."""
    return F.when(marker.isNull(), if_null).otherwise(recode(marker, mapping, default))


def split_first(text: Column, separator: str = ",") -> tuple[Column, Column]:
    """Split on the first separator into ``(before, after)``, or ``(text, null)`` if absent."""
    position = F.instr(text, separator)
    after = F.when(position > 0, F.substr(text, position + len(separator)))
    return F.substring_index(text, separator, 1), after


def part_from_right(
    text: Column, position: int, separator: str = "[.,]", max_parts: int = 4
) -> Column:
    """Split on the ``separator`` regex and return the part at 1-based ``position`` from the right.

    Returns null if the part is missing or empty. Strings with more than ``max_parts`` parts also
    return null, because their format is unreliable.
    """
    parts = F.split(text, separator)
    part = F.try_element_at(parts, F.lit(-position))
    return F.when(F.size(parts) <= max_parts, empty_to_null(part))
