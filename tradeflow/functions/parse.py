"""Typed values from trimmed field text.

Every parser is total: a value that does not fit gives null (identifiers and
dates) or zero (measures), never an error, whatever the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.specs import MAX_DATE, MIN_DATE



def round_half_even_long(value: Column) -> Column:
    """Round a double half to even and convert to long; null beyond the long range."""
    return F.when((value >= F.lit(-(2.0**63))) & (value < F.lit(2.0**63)), F.bround(value, 0).try_cast("bigint"))


# Stages of a date, for successive projections.


def compact_date_digits(padded: Column) -> Column:
    """Stage 2 of a date: the day named by eight ``ddMMyyyy`` digits."""
    return F.when(padded.rlike(r"^\d{8}$"), F.try_to_date(padded, "ddMMyyyy"))


def date_in_range(day: Column) -> Column:
    """Stage 3 of a date: null outside the representable span."""
    return F.when(day.between(F.lit(MIN_DATE).cast("date"), F.lit(MAX_DATE).cast("date")), day)


# The rules as SQL templates over named columns. Curation builds its
# staged projections from these: one expression per column and stage is one
# call to construct, where the Column forms above take dozens.
NUMBER_FORM_SQL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_MAX_DOUBLE = "1.7976931348623157E308"


def sql_pad_date(t: str) -> str:
    return f"lpad(`{t}`, greatest(length(`{t}`), 8), '0')"


def sql_date_digits(p: str) -> str:
    return f"CASE WHEN `{p}` RLIKE '^[0-9]{{8}}$' THEN try_to_date(`{p}`, 'ddMMyyyy') END"


def sql_date_in_range(d: str) -> str:
    return f"CASE WHEN `{d}` BETWEEN DATE'{MIN_DATE}' AND DATE'{MAX_DATE}' THEN `{d}` END"


def sql_identifier(t: str) -> str:
    """A number truncated toward zero to a long; null when it isn't one.

    The digits before the decimal point are cut out of the text, so none is ever
    rounded. An exponent moves the point first; beyond 20 digits past the end it
    makes no difference, as only zeros still fit a long then.
    """
    part = lambda n: f"regexp_extract(`{t}`, '^([+-]?)([0-9]*)[.]?([0-9]*)[eE]?(.*)$', {n})"
    sign, whole, fraction, exponent = (part(n) for n in range(1, 5))
    shift = f"coalesce(try_cast({exponent} AS INT), CASE WHEN {exponent} LIKE '-%' THEN -999999999 WHEN {exponent} <> '' THEN 999999999 END, 0)"
    moved = (
        f"CASE WHEN {shift} >= 0 THEN concat({whole}, rpad({fraction}, least({shift}, length({fraction}) + 20), '0')) "
        f"ELSE left({whole}, greatest(length({whole}) + {shift}, 0)) END"
    )
    return (
        f"CASE WHEN `{t}` NOT RLIKE '{NUMBER_FORM_SQL}' THEN NULL "
        f"WHEN `{t}` RLIKE '[eE]' THEN try_cast(concat({sign}, '0', {moved}) AS BIGINT) "
        f"ELSE try_cast(concat({sign}, '0', {whole}) AS BIGINT) END"
    )


def sql_normalise(t: str, decimal_mark: str) -> str:
    return f"`{t}`" if decimal_mark == "." else f"translate(`{t}`, '{decimal_mark}', '.')"


def sql_number(n: str) -> str:
    return f"CASE WHEN `{n}` RLIKE '{NUMBER_FORM_SQL}' THEN try_cast(`{n}` AS DOUBLE) END"


def sql_finite(v: str) -> str:
    return f"CASE WHEN abs(`{v}`) <= {_MAX_DOUBLE} THEN `{v}` END"


def sql_zero_filled(num: str) -> str:
    return f"coalesce(`{num}`, 0D)"


def sql_rounded_long(num: str, text: str) -> str:
    """``num``, read from ``text``, as a long, rounded half to even; 0 when there is none.

    A decimal keeps every digit of a long; numbers it can't hold go by the double.
    """
    limit = "9223372036854775808D"
    by_double = f"CASE WHEN `{num}` >= -{limit} AND `{num}` < {limit} THEN try_cast(bround(`{num}`, 0) AS BIGINT) END"
    return f"CASE WHEN `{num}` IS NULL THEN 0L ELSE coalesce(try_cast(bround(try_cast(`{text}` AS DECIMAL(38,18)), 0) AS BIGINT), {by_double}, 0L) END"
