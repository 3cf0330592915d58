"""Aggregate and arithmetic helpers with stable, null-safe results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and weights are summed as decimals of six places: the total then does
# not depend on how rows are split across partitions or in which order they
# are added.
EXACT_TYPE = "decimal(38,6)"


def exact_parts(value: Column) -> tuple[Column, Column]:
    """Two sums: the values that fit six exact decimals, and the (huge) others as doubles."""
    dec = value.try_cast(EXACT_TYPE)
    return F.try_sum(dec), F.sum(F.when(dec.isNull(), value))


def exact_sum(value: Column) -> Column:
    """Sum of doubles taken to six decimals, exact and order independent.

    Values beyond 10^32 don't fit the decimal and are summed apart, so they
    never cost the others their exactness; null when there is no value.
    """
    exact, huge = exact_parts(value)
    parts = F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(huge, F.lit(0.0))
    return F.when(F.count(value) > 0, parts)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient, or null for a zero or null divisor."""
    return F.try_divide(numerator, denominator)


def percent_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100 when previous > 0, else null."""
    return F.when(previous > 0, (current - previous) / previous * 100)


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def percent_text(value: Column) -> Column:
    """A share as text with two decimals and '%'.

    ``format_number`` rounds the double's exact binary value with ties to
    even (3.125 gives 3.12, 2.675 gives 2.67, 97.995 gives 98.00), which is
    what printf-style formatting does; grouping commas are removed.
    """
    return F.concat(F.regexp_replace(F.format_number(value, 2), ",", ""), F.lit("%"))


def percent_value(text: Column) -> Column:
    """Read a percent text back as a number, as the threshold rules do."""
    return F.regexp_replace(F.regexp_replace(text, "%", ""), ",", "").try_cast("double")
