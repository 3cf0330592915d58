"""Curation: deduplicate, trim, validate and type raw source rows.

The order is deliberate. Repeats are removed on the raw text first, so two
lines that differ only in padding both survive; trimming and parsing follow;
a row whose date or identifier does not parse is set aside with its original
text. Everything else is zero-filled rather than rejected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.functions.parse import (
    round_half_even_long,
    sql_date_digits,
    sql_date_in_range,
    sql_finite,
    sql_identifier,
    sql_normalise,
    sql_number,
    sql_pad_date,
    sql_rounded_long,
    sql_zero_filled,
)
from tradeflow.functions.text import trim_text
from tradeflow.specs import SourceSpec


def timestamp(value: dt.datetime | Column) -> Column:
    """A wall-clock time as a zone-less timestamp literal, independent of the
    session time zone; a column stays as it is."""
    if isinstance(value, Column):
        return value
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class RunClock:
    """The two audit times stamped on every curated row of a run, or the columns that hold them."""

    read_at: dt.datetime | Column
    processed_at: dt.datetime | Column

    @classmethod
    def now(cls) -> "RunClock":
        t = dt.datetime.now()
        return cls(t, t)


def distinct_raw(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per distinct tuple of the raw fields; nulls compare equal and
    the file and line a tuple came from do not matter."""
    cols = spec.raw_columns
    return raw.select(*cols).dropDuplicates(cols)


def _kind(spec: SourceSpec, raw_name: str) -> str:
    if raw_name == spec.date_field:
        return "date"
    if raw_name == spec.id_field:
        return "id"
    if raw_name in spec.integral:
        return "integral"
    if raw_name in spec.measures:
        return "measure"
    raise ValueError(f"field {raw_name} has no parse rule in source {spec.name}")


def with_parsed(raw: DataFrame, spec: SourceSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw fields next to their trimmed and parsed curated values.

    Numeric columns also keep ``<column>__num``: the finite number read
    from the text, or null, before zero-filling and rounding. Each stage is
    its own projection and every intermediate is referenced by name, so no
    text is trimmed or parsed twice. ``keep`` columns are carried along.

    Filter on the parsed values only above an aggregate (as :func:`typed`
    does): a filter pushed into this chain would inline every stage.
    """
    raws = list(keep) + spec.raw_columns
    kinds = [(col, r, _kind(spec, r)) for col, r in spec.output]
    trimmed = raw.select(*raws, *[trim_text(F.col(r)).alias(f"{r}__t") for r in spec.raw_columns])

    def stage(df: DataFrame, exprs: list[str]) -> DataFrame:
        return df.select(*raws, *[F.expr(e) for e in exprs])

    first, second, third, final = [], [], [], []
    for col, r, kind in kinds:
        t = f"{r}__t"
        if kind == "date":
            first.append(f"{sql_pad_date(t)} AS `{col}__p`")
            second.append(f"{sql_date_digits(col + '__p')} AS `{col}__d`")
            third.append(f"{sql_date_in_range(col + '__d')} AS `{col}`")
            final.append(f"`{col}`")
        elif kind == "id":
            first.append(f"{sql_identifier(t)} AS `{col}`")
            second.append(f"`{col}`")
            third.append(f"`{col}`")
            final.append(f"`{col}`")
        else:
            first.append(f"{sql_normalise(t, spec.decimal_mark)} AS `{col}__n`")
            second.append(f"{sql_number(col + '__n')} AS `{col}__v`")
            third.append(f"{sql_finite(col + '__v')} AS `{col}__num`")
            if kind == "measure":
                final += [f"{sql_zero_filled(col + '__num')} AS `{col}`", f"`{col}__num`"]
            else:
                second.append(f"`{col}__n`")
                third.append(f"`{col}__n`")
                final += [f"{sql_rounded_long(col + '__num', col + '__n')} AS `{col}`", f"`{col}__num`"]
    out = stage(stage(stage(trimmed, first), second), third)
    return stage(out, final)


def typed(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Distinct raw tuples with their parsed values.

    Parsing runs on every scanned line before repeats are removed, and the
    parsed values ride through the deduplicating aggregate. Filters on them
    then stay above the aggregate instead of being pushed below it with the
    whole parse copied into the predicate.
    """
    return with_parsed(raw, spec).dropDuplicates(spec.raw_columns)


def _date_col(spec: SourceSpec) -> str:
    return next(c for c, raw in spec.output if raw == spec.date_field)


def _id_col(spec: SourceSpec) -> str:
    return next(c for c, raw in spec.output if raw == spec.id_field)


def is_valid(spec: SourceSpec) -> Column:
    return F.col(_date_col(spec)).isNotNull() & F.col(_id_col(spec)).isNotNull()


def good_rows(typed_rows: DataFrame, spec: SourceSpec, clock: RunClock | None = None) -> DataFrame:
    """The curated table: source columns, then read time, year, month and
    processing time."""
    clock = clock or RunClock.now()
    day = F.col(_date_col(spec))
    return typed_rows.where(is_valid(spec)).select(
        *[c for c, _ in spec.output],
        timestamp(clock.read_at).alias("read_at"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        timestamp(clock.processed_at).alias("processed_at"),
    )


def curated_schema(spec: SourceSpec) -> StructType:
    """Names and types of the curated table."""
    raw = SparkSession.active().createDataFrame([], ", ".join(f"`{c}` string" for c in spec.raw_columns))
    return curate(raw, spec).schema


def rejected_rows(typed_rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """Tuples whose date or identifier does not parse, with their original,
    untrimmed text."""
    return typed_rows.where(~is_valid(spec)).select(*spec.raw_columns)


def curate(raw: DataFrame, spec: SourceSpec, clock: RunClock | None = None) -> DataFrame:
    """The curated rows of a scanned source."""
    return good_rows(typed(raw, spec), spec, clock)


def rejects(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """The rejected distinct raw tuples of a scanned source."""
    return rejected_rows(typed(raw, spec), spec)


def reject_reasons(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rejected distinct tuples counted by which required field failed."""
    t = typed(raw, spec)
    bad_date = F.col(_date_col(spec)).isNull()
    bad_id = F.col(_id_col(spec)).isNull()
    reason = (
        F.when(bad_date & bad_id, F.lit("both"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_id, F.lit("bad_declaration"))
    )
    return (
        t.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("source"), "reason", "rows")
    )


def unparsed_values(raw: DataFrame, spec: SourceSpec, which: str) -> DataFrame:
    """Trimmed texts of the date (``which='date'``) or identifier field that
    fail to parse, with the number of distinct raw tuples carrying each."""
    t = typed(raw, spec)
    raw_name, col = (
        (spec.date_field, _date_col(spec)) if which == "date" else (spec.id_field, _id_col(spec))
    )
    label = "date_text" if which == "date" else "id_text"
    return (
        t.where(F.col(col).isNull())
        .select(trim_text(F.col(raw_name)).alias(label))
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("source"), label, "rows")
    )


def zero_filled(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Per zero-filled column of the good rows: values missing as read, and
    non-null values that became 0 because their text did not parse (wrong
    form, not finite, or beyond the long range for integer columns)."""
    t = typed(raw, spec).where(is_valid(spec))
    aggs = []
    names = []
    for col, raw_name in spec.output:
        kind = _kind(spec, raw_name)
        if kind not in ("measure", "integral"):
            continue
        number = F.col(f"{col}__num")
        if kind == "integral":
            number = round_half_even_long(number)
        missing = F.col(raw_name).isNull()
        invalid = F.col(raw_name).isNotNull() & number.isNull()
        aggs += [F.count_if(missing).alias(f"{col}__missing"), F.count_if(invalid).alias(f"{col}__invalid")]
        names.append(col)
    wide = t.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__missing").alias("missing"),
            F.col(f"{c}__invalid").alias("invalid"),
        )
        for c in names
    ])
    return wide.select(F.inline(rows)).select(F.lit(spec.name).alias("source"), "column_name", "missing", "invalid")


def integral_columns(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Whether every parsed, zero-filled value of each numeric column of the
    good rows is whole, before any rounding; an empty table counts as whole.
    """
    t = typed(raw, spec).where(is_valid(spec))
    aggs = []
    names = []
    for col, raw_name in spec.output:
        if _kind(spec, raw_name) not in ("measure", "integral"):
            continue
        value = F.coalesce(F.col(f"{col}__num"), F.lit(0.0))
        aggs.append(F.coalesce(F.bool_and(value == F.rint(value)), F.lit(True)).alias(col))
        names.append(col)
    wide = t.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("all_whole")) for c in names
    ])
    return wide.select(F.inline(rows)).select(
        F.lit(spec.name).alias("source"),
        "column_name",
        "all_whole",
        F.when(F.col("all_whole"), F.lit("bigint")).otherwise(F.lit("double")).alias("narrowed_type"),
    )


def narrow_integral_columns(table: DataFrame, columns: list[str]) -> DataFrame:
    """Opt-in type narrowing: cast each of ``columns`` to long when all of its
    values are whole numbers that fit one (an empty table counts as whole).

    One aggregate decides every column at once; only one boolean per column
    reaches the driver.
    """
    if not columns:
        return table
    checks = table.agg(
        *[F.coalesce(F.bool_and((F.col(c) == F.rint(F.col(c))) & F.col(c).try_cast("bigint").isNotNull()), F.lit(True)).alias(c) for c in columns]
    ).first()
    narrowed = {c: F.col(c).cast("bigint") for c in columns if checks[c]}
    return table.withColumns(narrowed) if narrowed else table


def duplicate_records(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Raw tuples that occur on more than one line, with their line count."""
    cols = spec.raw_columns
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
