"""Diagnostics over scanned lines and curated tables: late deliveries,
partition sizes and the reject text layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.parse import compact_date_digits, date_in_range
from tradeflow.functions.text import trim_text
from tradeflow.session import broadcast_bounded
from tradeflow.specs import SourceSpec


def parsed_date(df: DataFrame, raw_col: str, out: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus the acceptance date parsed from ``raw_col`` under
    the curation rules, one projection per stage."""
    t = df.select(*keep, trim_text(F.col(raw_col)).alias("__t"))
    p = t.select(*keep, F.lpad(F.col("__t"), F.greatest(F.length("__t"), F.lit(8)), "0").alias("__p"))
    d = p.select(*keep, compact_date_digits(F.col("__p")).alias("__d"))
    return d.select(*keep, date_in_range(F.col("__d")).alias(out))


def late_item_lines(scan: DataFrame, source_files: DataFrame, files: list[str]) -> DataFrame:
    """Per item file read: scanned lines (repeats counted) dated before the
    first day of the month the file covers, and the largest lateness in
    days (null when none is late)."""
    periods = source_files.where(F.col("file_name").isin(files)).select(
        "file_name", "period", F.to_date(F.concat(F.col("period"), F.lit("-01"))).alias("period_start")
    )
    dated = parsed_date(scan, "accepted_raw", "accepted_on", ("file_name",))
    # A conditional aggregate rather than a filter: a filter on the parsed
    # date would be pushed into the parse chain and inline every stage.
    late = F.col("accepted_on") < F.col("period_start")
    per_file = (
        dated.join(broadcast_bounded(periods.select("file_name", "period_start"), len(files)), "file_name", "inner")
        .groupBy("file_name")
        .agg(
            F.count_if(late).alias("late_lines"),
            F.max(F.when(late, F.datediff(F.col("period_start"), F.col("accepted_on")))).alias("max_days_late"),
        )
    )
    return periods.join(per_file, "file_name", "left").select(
        "file_name",
        "period",
        F.coalesce(F.col("late_lines"), F.lit(0)).cast("bigint").alias("late_lines"),
        F.col("max_days_late").cast("int").alias("max_days_late"),
    )


def partition_counts(table: DataFrame, table_name: str) -> DataFrame:
    """Rows per (year, month) partition of a curated table."""
    return table.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "year", "month", "rows"
    )


def _csv_field(c):
    """One field of a reject line: null becomes empty; a field holding the
    separator, a quote, CR or LF is quoted with inner quotes doubled."""
    text = F.coalesce(c, F.lit(""))
    needs_quotes = text.rlike('[;"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def reject_lines(rejected: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rejected tuples rendered as headerless ';'-delimited text lines, fields
    in position order, surrounding spaces kept."""
    fields = [_csv_field(F.col(c)) for c in spec.raw_columns]
    return rejected.select(F.lit(spec.name).alias("source"), F.concat_ws(spec.separator, *fields).alias("line"))
