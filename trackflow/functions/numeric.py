"""Numeric parsing, safe arithmetic and binning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from trackflow.functions import ColumnOrName, as_column

INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_TEXT = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INFINITY_TEXT = r"(?i)\A *[+-]?inf(?:inity)? *\z"

COMPARISON_DECIMALS = 9


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinities with 0."""
    return when(is_finite(value), as_column(value)).otherwise(0.0)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double; return null for anything else, such as '1,234', '12k' or 'NaN'."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_TEXT) & is_finite(number), number)


def log_count(count: ColumnOrName) -> Column:
    """Return ln(1 + count), or null for a negative count."""
    return when(as_column(count) >= 0, log1p(count))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, e.g. for a count or sum with no matching rows."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return null_to_zero(F.sum(when(condition, as_column(value))))


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to nine decimal places so that floating-point summation order doesn't affect threshold comparisons."""
    return F.round(value, COMPARISON_DECIMALS)


def exceeds(value: ColumnOrName, threshold: float) -> Column:
    """Check whether a value exceeds ``threshold`` after :func:`round_for_comparison`. Null input returns false."""
    return coalesce(round_for_comparison(value) > threshold, lit(False))


def equal_width_bin(
    value: Column,
    low: Column,
    high: Column,
    num_bins: int,
    round_position: bool = False,
) -> Column:
    """Return the value's equal-width bin index over [low, high], clamping out-of-range values to the nearest bin."""
    position = num_bins * (value - low) / (high - low)
    position = greatest(
        lit(0.0),
        least(
            round_for_comparison(position) if round_position else position,
            lit(num_bins - 1.0),
        ),
    )
    return when(high > low, position.cast("int")).otherwise(0)


def bin_index(edges: Sequence[float], value: ColumnOrName) -> Column:
    """Return the bin index, i.e. the number of edges at or below the value. Null input returns null."""
    value = as_column(value)
    return sum(
        ((value >= edge).cast("int") for edge in edges), when(value.isNotNull(), 0)
    )


def cut(value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the right-closed bin containing the value, or null if it is out of range."""
    value = as_column(value)
    label_expr = when(value <= edges[0], lit(None).cast("string"))
    for edge, label in zip(edges[1:], labels, strict=True):
        label_expr = label_expr.when(value <= edge, label)
    return label_expr
