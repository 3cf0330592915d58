"""Scans over line tables: one row per line of a delivered source file.

A line table has ``line_id``, ``file_name``, ``line_no`` and ``line`` (the
raw bytes). A ``source_files`` table lists the configured files with their
source family, period and arrival time. The scan applies the file rules:

* a configured file with no non-blank line is *missing*;
* a file whose first non-blank line (lowest ``line_no``) has fewer fields
  than the source needs is *narrow* and skipped whole;
* every non-blank line of every other file becomes one row of raw text
  fields, named and positioned by a :class:`~tradeflow.specs.SourceSpec`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.text import (
    decode_line,
    field_count,
    is_blank,
    null_if_token_named,
    split_fields,
    unquoted_field,
)
from tradeflow.specs import NULL_TOKENS, SourceSpec

log = logging.getLogger(__name__)

# Lines among which a file's first non-blank one is looked for at first.
FIRST_LINES = 1000

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

SOURCE_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("separator", T.StringType()),
    T.StructField("decimal_mark", T.StringType()),
    T.StructField("encoding", T.StringType()),
])


RANGE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])


class NoReadableFile(ValueError):
    """No configured file of a source could be read."""


def decoded(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """Lines with their text, field array, blank flag and field count."""
    text = decode_line(F.col("line"), spec.encoding)
    return (
        lines.withColumn("text", text)
        .withColumn("fields", split_fields(F.col("text"), spec.separator))
        .withColumn("blank", is_blank(F.col("text")))
        .withColumn("field_count", field_count(F.col("text"), F.col("fields")))
    )


def file_summary(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """Per file of a line table: non-blank line count and the width of its
    first non-blank line.

    Only numbers are aggregated, so each partition keeps one small row per
    file in a hash table and no line is sorted or sent.
    """
    text = decode_line(F.col("line"), spec.encoding)
    nonblank = lines.select("file_name", "line_no", text.alias("text")).where(~is_blank(F.col("text")))
    widths = nonblank.select("file_name", "line_no", F.size(split_fields(F.col("text"), spec.separator)).alias("width"))
    return widths.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("nonblank_lines"), F.min_by("width", "line_no").alias("first_line_fields")
    )


def file_status(lines: DataFrame, source_files: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per configured file of the source: read, missing or narrow.

    ``lines_read`` is the number of non-blank lines of a file that is read,
    else 0. ``source_files`` is configuration, so its row count bounds the
    result.
    """
    configured = source_files.where(F.col("source") == spec.name).select("file_name", "source")
    summary = file_summary(lines, spec)
    joined = configured.join(summary, "file_name", "left")
    status = (
        F.when(F.coalesce(F.col("nonblank_lines"), F.lit(0)) == 0, F.lit("missing"))
        .when(F.col("first_line_fields") < spec.min_fields, F.lit("narrow"))
        .otherwise(F.lit("read"))
    )
    return joined.select(
        "file_name",
        "source",
        status.alias("status"),
        F.when(status == "read", F.col("nonblank_lines")).otherwise(F.lit(0)).cast("bigint").alias("lines_read"),
    )


def first_line_widths(lines: DataFrame, spec: SourceSpec, files: list[str]) -> dict[str, int]:
    """Number of fields in the first non-blank line of each file that has one.

    Only lines with low numbers are looked at, which Parquet's statistics keep
    from reading the others; then, for files not found among them, all lines.
    """
    found: dict[str, int] = {}
    for low in (F.col("line_no") < FIRST_LINES, F.lit(True)):
        left = [name for name in files if name not in found]
        if left:
            summary = file_summary(lines.where(F.col("file_name").isin(left) & low), spec)
            found |= {r.file_name: r.first_line_fields for r in summary.collect()}
    return found


def readable_files(lines: DataFrame, source_files: DataFrame, spec: SourceSpec) -> list[str]:
    """Names of the source's files that are read, warning about the others.

    Collects one short row per configured file; raises
    :class:`NoReadableFile` when none can be read.
    """
    configured = sorted({r.file_name for r in source_files.where(F.col("source") == spec.name).select("file_name").collect()})
    widths = first_line_widths(lines, spec, configured)
    kept = []
    for name in configured:
        if name not in widths:
            log.warning("source %s: file %s not found or empty; skipped", spec.name, name)
        elif widths[name] < spec.min_fields:
            log.warning("source %s: file %s has fewer than %d fields; skipped", spec.name, name, spec.min_fields)
        else:
            kept.append(name)
    if not kept:
        raise NoReadableFile(f"no file of source {spec.name!r} could be read")
    return kept


def with_raw_fields(dec: DataFrame, spec: SourceSpec, keep: tuple[str, ...]) -> DataFrame:
    """Select ``keep`` plus the spec's raw fields from decoded lines.

    Two projections: the unquoted text of each field first, then the
    missing-value rule over it, so no field is unquoted more than once.
    """
    quoted = dec.select(
        *keep,
        *[unquoted_field("fields", pos).alias(f"{name}__q") for name, pos in spec.fields.items()],
    )
    return quoted.select(*keep, *[null_if_token_named(f"{n}__q").alias(n) for n in spec.fields])


def scan_source(
    lines: DataFrame,
    source_files: DataFrame,
    spec: SourceSpec,
    files: list[str] | None = None,
) -> DataFrame:
    """Raw text fields of every non-blank line of the readable files.

    Columns: ``line_id``, ``file_name`` and the spec's raw fields, untrimmed,
    null where absent, empty or a missing-value token. ``files`` restricts
    the scan to already checked files; by default the file rules are
    evaluated first (one small aggregate) and turned into a pushed-down
    ``file_name IN (...)`` filter.
    """
    if files is None:
        files = readable_files(lines, source_files, spec)
    kept = lines.where(F.col("file_name").isin(files))
    dec = decoded(kept, spec).where(~F.col("blank"))
    return with_raw_fields(dec, spec, ("line_id", "file_name"))


def scan_with_lines(
    lines: DataFrame,
    source_files: DataFrame,
    spec: SourceSpec,
    files: list[str] | None = None,
) -> DataFrame:
    """:func:`scan_source` plus ``line_no`` and ``field_count`` of each line."""
    if files is None:
        files = readable_files(lines, source_files, spec)
    kept = lines.where(F.col("file_name").isin(files))
    dec = decoded(kept, spec).where(~F.col("blank"))
    return with_raw_fields(dec, spec, ("line_id", "file_name", "line_no", "field_count"))


def line_width_census(*line_tables: DataFrame, separator: str = ";", encoding: str = "ISO-8859-1") -> DataFrame:
    """Lines per file and field count over whole line tables, blank lines
    (0 fields) included, whether or not a file would be read."""
    out = None
    for lines in line_tables:
        text = decode_line(F.col("line"), encoding)
        counted = lines.select("file_name", "line").select(
            "file_name",
            field_count(text, split_fields(text, separator)).cast("int").alias("fields"),
        )
        out = counted if out is None else out.unionByName(counted)
    return out.groupBy("file_name", "fields").agg(F.count(F.lit(1)).alias("lines"))


def null_token_census(
    lines: DataFrame,
    source_files: DataFrame,
    spec: SourceSpec,
    files: list[str] | None = None,
) -> DataFrame:
    """Per raw field of the scanned rows, the values read as missing and the
    text that made them missing: the token itself, '' for an empty field, or
    null when the line was too short to have the field. Repeats count."""
    if files is None:
        files = readable_files(lines, source_files, spec)
    dec = decoded(lines.where(F.col("file_name").isin(files)), spec).where(~F.col("blank"))
    dec = dec.select(
        "field_count",
        *[unquoted_field("fields", pos).alias(f"{name}__q") for name, pos in spec.fields.items()],
    )
    hits = []
    for name, pos in spec.fields.items():
        text = F.col(f"{name}__q")
        absent = F.col("field_count") <= pos
        token_hit = (text == "") | text.isin(*NULL_TOKENS)
        hits.append(
            F.when(
                absent | token_hit,
                F.struct(
                    F.lit(name).alias("field"),
                    F.when(absent, F.lit(None).cast("string")).otherwise(text).alias("token"),
                ),
            )
        )
    exploded = dec.select(F.explode(F.array(*hits)).alias("hit")).where(F.col("hit").isNotNull())
    return (
        exploded.groupBy(F.col("hit.field").alias("field"), F.col("hit.token").alias("token"))
        .agg(F.count(F.lit(1)).alias("values"))
        .select(F.lit(spec.name).alias("source"), "field", "token", "values")
    )
