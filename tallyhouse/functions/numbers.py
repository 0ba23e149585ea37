"""Numeric parsing, safe arithmetic and binning."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Types that can be inferred for a string column, from narrowest to widest.
INFERABLE_TYPES = ("bigint", "double", "string")

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark counts NaN, sorts it highest and propagates it in sums."""
    return F.when(~F.isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign and surrounding spaces."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_count(
    text: Column, data_type: str = "bigint", words: Mapping[str, int] | None = None
) -> Column:
    """Parse a formatted count such as ``61,250``. ``words`` maps special strings to numbers."""
    digits = F.replace(text, F.lit(","), F.lit(""))
    count = F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast(data_type))
    for word, number in (words or {}).items():
        count = count.when(text == word, F.lit(number).cast(data_type))
    return count


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first of ``INFERABLE_TYPES`` that fits all values; null if all are null."""
    type_index = (
        F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), 0)
        .when(text.rlike(r"\A-?[0-9]{1,18}\.[0-9]+\z"), 1)
        .when(text.isNotNull(), 2)
    )
    return F.get(F.lit(list(INFERABLE_TYPES)), F.max(type_index))


def sum_as_decimal(value: Column) -> Column:
    """Sum an integer column as ``decimal(38,0)`` to avoid overflow."""
    return F.sum(value.cast("decimal(38,0)"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero or NaN denominator."""
    return F.try_divide(
        numerator.cast("double"), nan_to_null(denominator.cast("double"))
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or NaN."""
    return ratio(100 * part.cast("double"), total)


def int_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating toward zero; null for a zero denominator or on overflow."""
    divisor = F.lit(denominator)
    negated = F.try_subtract(F.lit(0), numerator.cast("bigint"))
    quotient = F.call_function("div", numerator, divisor)
    return F.when(divisor == -1, negated).when(divisor != 0, quotient)


def abs_diff(left: Column, right: Column, scale: int = 2) -> Column:
    """Return the absolute difference, rounded to ``scale`` decimal places."""
    return F.round(F.abs(left - right), scale)


class Bin(NamedTuple):
    """A labeled range from the previous bin's upper bound to ``upper``."""

    label: str
    upper: float | Column
    includes_upper: bool = True


def classify_ranges(value: Column, bins: Sequence[Bin], above: str) -> Column:
    """Return the label of the first bin that contains the value, or ``above`` if none does.

    ``bins`` must be in ascending order. Null and NaN values return null.
    """
    label = F.when(nan_to_null(value).isNull(), F.lit(None))
    for bin_spec in bins:
        in_bin = (
            value <= bin_spec.upper
            if bin_spec.includes_upper
            else value < bin_spec.upper
        )
        label = label.when(in_bin, bin_spec.label)
    return label.otherwise(above)


def bin_center(value: Column, width: int) -> Column:
    """Round to the nearest multiple of ``width``. Values on a bin edge go to the lower bin."""
    bin_index = F.ceil((value - width / 2) / width)
    return F.when(is_finite(value), F.try_multiply(bin_index, F.lit(width)))


def bin_lower_edge(value: Column, low: int, high: int, width: int) -> Column:
    """Round down to the edge of the bin ``[edge, edge + width)``; null outside ``[low, high)``."""
    edge = F.floor((value - low) / width) * width + low
    return F.when((value >= low) & (value < high), edge.cast("int"))
