"""Runnable jobs: each reads the input tables stored under ``base_dir``
(``<name>.parquet``) and returns the answer to one question as a lazy
DataFrame.

Range questions take inclusive ``start`` and ``end`` dates; they default to
March and April 2025, the two months the service was first built around.
Jobs that write (refreshes, streams) put their output below ``work_dir``, by
default a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.calendar import days_between
from tradeflow.operators import curation, diagnostics, packages, quality, rankings, requests, trends
from tradeflow.operators.curation import RunClock, curated_schema, timestamp
from tradeflow.plans.versions import NothingPublished, latest_version, next_version, open_by_name, published
from tradeflow.plans.warehouse import refresh_warehouse as _refresh, replace_table, stage_source, write_latin1_text, write_source
from tradeflow.session import delete_own, scratch_path
from tradeflow.sources import lines as line_scan
from tradeflow.sources.text_files import read_record_files
from tradeflow.specs import ITEMS, LEGACY_ITEMS, PACKAGES, SourceSpec
from tradeflow.tables import Curated, Inputs
from tradeflow.tables import item_facts as build_item_facts

log = logging.getLogger(__name__)

RANGE_START = dt.date(2025, 3, 1)
RANGE_END = dt.date(2025, 4, 30)
CALENDAR_START = dt.date(2024, 11, 1)


def _curated(spark: SparkSession, base_dir: str, **kw) -> Curated:
    return Curated(Inputs.load(spark, base_dir), **kw)


# --- scans and curation -----------------------------------------------------


def scan_item_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text fields of every line of the readable item files."""
    return _curated(spark, base_dir).item_scan


def scan_package_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text fields of every line of the readable package files."""
    return _curated(spark, base_dir).package_scan


def load_text_deliveries(spark: SparkSession, paths: list[str], source_files: DataFrame) -> DataFrame:
    """Raw text fields of every record of the item files at ``paths``; quoted fields may hold line breaks.

    Files that ``source_files`` doesn't list, that are damaged or too narrow are skipped whole.
    """
    lines = read_record_files(spark, paths, ITEMS)
    return line_scan.scan_source(lines, source_files, ITEMS).drop("line_id")


def source_file_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every configured file: read, missing or narrow, with lines read."""
    inputs = Inputs.load(spark, base_dir)
    return line_scan.file_status(inputs.item_lines, inputs.source_files, ITEMS).unionByName(
        line_scan.file_status(inputs.package_lines, inputs.source_files, PACKAGES)
    )


def line_width_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per file and field count over both line tables."""
    inputs = Inputs.load(spark, base_dir)
    return line_scan.line_width_census(inputs.item_lines, inputs.package_lines)


def null_token_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values read as missing per source, raw field and cause."""
    c = _curated(spark, base_dir)
    inputs = c.inputs
    return line_scan.null_token_census(inputs.item_lines, inputs.source_files, ITEMS, c.item_files).unionByName(
        line_scan.null_token_census(inputs.package_lines, inputs.source_files, PACKAGES, c.package_files)
    )


def _curate(spark: SparkSession, base_dir: str, spec: SourceSpec, work_dir: str | None) -> DataFrame:
    staging, run = stage_source(spark, Inputs.load(spark, base_dir), spec)
    table = write_source(spark, spec, staging, run, work_dir or scratch_path(spark, f"curated-{spec.name}"), RunClock.now())
    return spark.createDataFrame([], curated_schema(spec)) if table is None else table


def curate_export_items(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the curated export-items table and its rejects below ``work_dir``; returns the table as written."""
    return _curate(spark, base_dir, ITEMS, work_dir)


def curate_package_lines(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the curated package table and its rejects below ``work_dir``; returns the table as written."""
    return _curate(spark, base_dir, PACKAGES, work_dir)


def export_item_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item tuples that fail validation, as read."""
    return _curated(spark, base_dir).item_rejects


def package_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Package tuples that fail validation, as read."""
    return _curated(spark, base_dir).package_rejects


def reject_file_lines(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the rejects of both sources as Latin-1 text under
    ``work_dir/rejects/<source>/`` and return the lines read back from there."""
    c = _curated(spark, base_dir)
    work_dir = work_dir or scratch_path(spark, "rejects")
    out = []
    for spec, rej in ((ITEMS, c.item_rejects), (PACKAGES, c.package_rejects)):
        path = f"{work_dir}/rejects/{spec.name}"
        write_latin1_text(diagnostics.reject_lines(rej, spec), path, spec.encoding)
        written = spark.read.option("lineSep", "\n").text(path)
        out.append(written.select(F.lit(spec.name).alias("source"), F.decode(F.col("value").cast("binary"), spec.encoding).alias("line")))
    return out[0].unionByName(out[1])


def item_facts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the typed fact table every analytic question reads, replacing the previous one; returns it as written."""
    facts = build_item_facts(_curated(spark, base_dir).items, with_partitions=True)
    work_dir = work_dir or scratch_path(spark, "item-facts")
    return replace_table(facts, f"{work_dir}/item_facts").drop("year", "month")


def curated_partition_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows per (year, month) of the curated items and packages tables, as written."""
    return diagnostics.partition_counts(curate_export_items(spark, base_dir, work_dir), "items").unionByName(
        diagnostics.partition_counts(curate_package_lines(spark, base_dir, work_dir), "packages")
    )


def duplicate_item_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw item records found on more than one line."""
    return curation.duplicate_records(_curated(spark, base_dir).item_scan, ITEMS)


def duplicate_package_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw package records found on more than one line."""
    return curation.duplicate_records(_curated(spark, base_dir).package_scan, PACKAGES)


def reject_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected distinct tuples per source and failed field."""
    c = _curated(spark, base_dir)
    return curation.reject_reasons(c.item_scan, ITEMS).unionByName(curation.reject_reasons(c.package_scan, PACKAGES))


def unparsed_date_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date texts that fail to parse, per source."""
    c = _curated(spark, base_dir)
    return curation.unparsed_values(c.item_scan, ITEMS, "date").unionByName(
        curation.unparsed_values(c.package_scan, PACKAGES, "date")
    )


def unparsed_identifier_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declaration-number texts that fail to parse, per source."""
    c = _curated(spark, base_dir)
    return curation.unparsed_values(c.item_scan, ITEMS, "id").unionByName(
        curation.unparsed_values(c.package_scan, PACKAGES, "id")
    )


def zero_filled_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures set to zero because missing or invalid, per source and column."""
    c = _curated(spark, base_dir)
    return curation.zero_filled(c.item_scan, ITEMS).unionByName(curation.zero_filled(c.package_scan, PACKAGES))


def integral_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each parsed numeric column could be stored as an integer."""
    c = _curated(spark, base_dir)
    return curation.integral_columns(c.item_scan, ITEMS).unionByName(
        curation.integral_columns(c.package_scan, PACKAGES)
    )


def late_item_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item file read, lines dated before the month it covers."""
    c = _curated(spark, base_dir)
    return diagnostics.late_item_lines(c.item_scan, c.inputs.source_files, c.item_files)


# --- daily and weekly questions ----------------------------------------------


def _facts(spark: SparkSession, base_dir: str, warehouse_dir: str | None) -> DataFrame:
    """Item facts from a refreshed warehouse folder, whose months are pruned, or else from the raw lines."""
    return published(spark, warehouse_dir).table(spark, "item_facts") if warehouse_dir else _curated(spark, base_dir).facts


def daily_fob_trend(
    spark: SparkSession, base_dir: str, start=RANGE_START, end=RANGE_END, warehouse_dir: str | None = None
) -> DataFrame:
    """Daily mean unit FOB and change from the previous day with data."""
    return trends.daily_fob_trend(_facts(spark, base_dir, warehouse_dir), start, end)


def legacy_daily_fob_trend(spark: SparkSession, base_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """The daily trend under the legacy field binding and decimal handling."""
    return trends.daily_fob_trend(_curated(spark, base_dir, item_spec=LEGACY_ITEMS).facts, start, end)


def exporter_daily_fob_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean unit FOB per exporter with change from its previous day."""
    return trends.exporter_daily_fob_trend(_curated(spark, base_dir).facts)


def tariff_daily_fob_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean unit FOB per tariff code with change from its previous day."""
    return trends.exporter_daily_fob_trend(_curated(spark, base_dir).facts, key="tariff_code")


def exporter_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, declarations and exact FOB per exporter and calendar month."""
    return trends.exporter_monthly_totals(_curated(spark, base_dir).facts)


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, declarations, exporters and FOB per day."""
    return trends.daily_activity(_curated(spark, base_dir).facts)


def days_without_items(spark: SparkSession, base_dir: str, start=CALENDAR_START, end=RANGE_END) -> DataFrame:
    """Calendar days of a range without any accepted item."""
    return trends.days_without_items(_curated(spark, base_dir).facts, start, end)


def exporter_range_totals(spark: SparkSession, base_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Items, declarations and FOB per exporter over a range."""
    return trends.exporter_range_totals(_curated(spark, base_dir).facts, start, end)


def approx_daily_fob_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of unit FOB per day."""
    return trends.approx_daily_fob_quantiles(_curated(spark, base_dir).facts)


def weekly_exporter_ranking(
    spark: SparkSession, base_dir: str, start=RANGE_START, end=RANGE_END, warehouse_dir: str | None = None
) -> DataFrame:
    """Exporters ranked within each week a range touches."""
    return rankings.weekly_ranking(_facts(spark, base_dir, warehouse_dir), start, end)


def weekly_tariff_ranking(spark: SparkSession, base_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Tariff codes ranked within each week a range touches."""
    return rankings.weekly_ranking(_curated(spark, base_dir).facts, start, end, key="tariff_code")


def weekly_top_exporters(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The leading exporters of every week, ties at the cut included."""
    return rankings.weekly_top(_curated(spark, base_dir).facts, n)


def exporter_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exporter's weekly rank next to its previous ranked week."""
    return rankings.rank_changes(rankings.weekly_ranking(_curated(spark, base_dir).facts))


def exporter_weekly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exporter's share of its week's total unit FOB."""
    return rankings.weekly_share(_curated(spark, base_dir).facts)


def approx_weekly_heavy_exporters(spark: SparkSession, base_dir: str, threshold_pct: float = 5.0) -> DataFrame:
    """Exporters with at least ``threshold_pct`` percent of a week's FOB."""
    return rankings.approx_heavy_keys(_curated(spark, base_dir).facts, threshold_pct)


def approx_weekly_active_exporters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items and estimated distinct exporters per week."""
    return rankings.approx_weekly_active(_curated(spark, base_dir).facts)


# --- items and packages --------------------------------------------------------


def _facts_and_packages(spark: SparkSession, base_dir: str):
    c = _curated(spark, base_dir)
    return c.facts, c.packages


def daily_package_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item day, item weight over package count across joined pairs."""
    return packages.daily_package_weight(*_facts_and_packages(spark, base_dir))


def average_package_weight(
    spark: SparkSession, base_dir: str, start=RANGE_START, end=RANGE_END, warehouse_dir: str | None = None
) -> DataFrame:
    """Mean of the daily weight-per-package ratios over a range, one row."""
    if warehouse_dir:
        facts, lines = _facts(spark, base_dir, warehouse_dir), published(spark, warehouse_dir).table(spark, PACKAGES.name)
        daily = packages.daily_package_weight(days_between(facts, start, end), lines)
    else:
        daily = daily_package_weight(spark, base_dir)
    return packages.average_package_weight(daily, start, end)


def monthly_package_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the daily weight-per-package ratios per calendar month."""
    return packages.monthly_package_weight(daily_package_weight(spark, base_dir))


def declaration_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows, package rows and joined pairs per declaration."""
    return packages.declaration_fanout(*_facts_and_packages(spark, base_dir))


def orphan_package_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated package rows whose declaration has no item."""
    return packages.orphan_package_lines(*_facts_and_packages(spark, base_dir))


def declarations_without_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declarations with items but no package row."""
    return packages.declarations_without_packages(*_facts_and_packages(spark, base_dir))


def package_date_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Package rows dated on a day none of their declaration's items has."""
    return packages.package_date_mismatches(*_facts_and_packages(spark, base_dir))


# --- the request log -------------------------------------------------------------


def invalid_range_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged requests with a missing or reversed bound."""
    return requests.invalid_range_requests(Inputs.load(spark, base_dir).range_requests)


def distinct_range_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log collapsed to distinct questions."""
    return requests.distinct_range_requests(Inputs.load(spark, base_dir).range_requests)


def fob_trend_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged daily-trend request answered in one batch."""
    c = _curated(spark, base_dir)
    return requests.fob_trend_requests(c.inputs.range_requests, trends.full_daily_fob_trend(c.facts))


def exporter_ranking_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged weekly-ranking request answered in one batch."""
    c = _curated(spark, base_dir)
    ranking = rankings.rank_within_week(rankings.weekly_totals(c.facts, with_days=True), "exporter_id")
    return requests.exporter_ranking_requests(c.inputs.range_requests, ranking)


def package_weight_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged weight-per-package request answered in one batch."""
    c = _curated(spark, base_dir)
    return requests.package_weight_requests(
        c.inputs.range_requests, packages.daily_package_weight(c.facts, c.packages)
    )


# --- quality -------------------------------------------------------------------


def item_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness, uniqueness and validity of the curated items."""
    return quality.item_quality_report(_curated(spark, base_dir).items)


def quality_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiled item columns that break the completeness or uniqueness rules."""
    return quality.quality_recommendations(item_quality_report(spark, base_dir))


def raw_item_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The items profile over the raw fields, before zero-filling."""
    return quality.raw_item_quality_report(curation.typed(_curated(spark, base_dir).item_scan, ITEMS))


def package_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness, uniqueness and validity of the curated packages."""
    return quality.package_quality_report(_curated(spark, base_dir).packages)


def monthly_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The items profile per year-month partition."""
    return quality.monthly_quality_report(_curated(spark, base_dir).items)


def approx_item_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated uniqueness of the profiled item columns."""
    return quality.approx_uniqueness(_curated(spark, base_dir).items)


# --- refreshes -------------------------------------------------------------------


def refresh_warehouse(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Full refresh into ``work_dir``; per-source counts."""
    work_dir = work_dir or scratch_path(spark, "warehouse")
    return _refresh(spark, Inputs.load(spark, base_dir), work_dir)


RELEASES = ((dt.datetime(2025, 2, 28), True), (dt.datetime(2025, 4, 15), False), (dt.datetime(2025, 6, 1), True))
PUBLISHED = ("items", "packages", "item_facts", "daily_fob_trend", "weekly_exporter_ranking", "daily_package_weight")


class RunStopped(RuntimeError):
    """A refresh was stopped on purpose."""


def _stop_at_first_table(table: str) -> None:
    raise RunStopped(f"stopped after writing {table}")


def _seen_by_a_reader(spark: SparkSession, warehouse_dir: str, run: int) -> list[tuple]:
    """Rows of everything published, opened by name in a session of its own."""
    reader = spark.newSession()
    try:
        version = open_by_name(reader, warehouse_dir)
    except NothingPublished:
        return []
    cutoff = dt.datetime.fromisoformat(version.details["cutoff"])
    return [(run, name, cutoff, reader.table(name).count()) for name in PUBLISHED if name in version.tables or name in version.views]


def publish_whole_versions(spark: SparkSession, base_dir: str, runs=RELEASES, work_dir: str | None = None) -> DataFrame:
    """Refresh the warehouse once for each (cutoff, complete) of ``runs`` and report what readers see after each run.

    A run takes the files that arrived by its cutoff; one that isn't to be completed stops
    after its items table, to rehearse a crash. Readers keep the last complete version, all
    tables and views of it. Afterwards only that version is left in ``work_dir``.
    """
    inputs, warehouse_dir = Inputs.load(spark, base_dir), work_dir or scratch_path(spark, "versions")
    seen, made = [], set()
    for run, (cutoff, complete) in enumerate(runs, 1):
        arrived = replace(inputs, source_files=inputs.source_files.where(F.col("arrived_at") <= timestamp(cutoff)))
        made.add(next_version(spark, warehouse_dir).path(""))
        stop = {} if complete else {"written": _stop_at_first_table}
        try:
            _refresh(spark, arrived, warehouse_dir, details={"cutoff": cutoff.isoformat()}, **stop)
        except Exception as error:  # whatever breaks a run, readers keep what they had
            log.warning("run %d broke off, nothing published: %s", run, error)
        seen += _seen_by_a_reader(spark, warehouse_dir, run)
    last = latest_version(spark, warehouse_dir)
    for folder in made - ({last.path("")} if last else set()):
        delete_own(spark, folder)
    return spark.createDataFrame(seen, "run int, name string, cutoff timestamp_ntz, rows bigint")
