"""Jobs on corrected, restated, recovered and unusual items, and on what was published.

Like the other jobs they read ``<name>.parquet`` tables under ``base_dir`` and
write below ``work_dir``, by default a fresh folder under the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.numeric import nan_to_null
from tradeflow.functions.text import null_if_token_named
from tradeflow.operators import packages, quality, rankings, requests, revisions, trends
from tradeflow.operators.curation import typed
from tradeflow.operators.diagnostics import reject_lines
from tradeflow.plans import jobs
from tradeflow.plans.versions import published
from tradeflow.plans.warehouse import refresh_warehouse, replace_table, write_latin1_text
from tradeflow.session import scratch_path
from tradeflow.sources.lines import readable_files, scan_source, scan_with_lines
from tradeflow.specs import ITEMS, PACKAGES, SourceSpec
from tradeflow.tables import Curated, Inputs

MONTH_SPANS = (("2024-11", "2025-01"), ("2025-02", "2025-04"), ("2024-11", "2025-04"))


def correct_export_items(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write each declaration item once, as last delivered, replacing the previous table; returns it as written.

    Lines without a valid date, declaration or item number go to ``rejects``.
    """
    work_dir = work_dir or scratch_path(spark, "corrected-items")
    inputs, spec = Inputs.load(spark, base_dir), revisions.NUMBERED_ITEMS
    files = readable_files(inputs.item_lines, inputs.source_files, spec)
    scan = scan_with_lines(inputs.item_lines, inputs.source_files, spec, files)
    lines = revisions.numbered_lines(revisions.with_arrival(scan, inputs.source_files, files)).checkpoint()
    write_latin1_text(reject_lines(lines.where("NOT valid"), spec), f"{work_dir}/rejects/corrected_items", spec.encoding)
    items = revisions.last_versions(lines.where("valid"))
    dated = items.withColumns({"year": F.year("accepted_on"), "month": F.month("accepted_on")})
    return replace_table(dated, f"{work_dir}/corrected_items").drop("year", "month")


def restated_daily_fob(
    spark: SparkSession, base_dir: str, old_cutoff: dt.datetime = dt.datetime(2025, 2, 28), new_cutoff: dt.datetime = dt.datetime(2025, 6, 1)
) -> DataFrame:
    """Daily mean unit FOB as known at ``old_cutoff`` and at ``new_cutoff``, for days that changed in between."""
    if old_cutoff > new_cutoff:
        raise ValueError("old_cutoff must not be after new_cutoff")
    inputs = Inputs.load(spark, base_dir)
    arrived = inputs.source_files.where(F.col("arrived_at") <= F.lit(new_cutoff))
    files = readable_files(inputs.item_lines, arrived, ITEMS)
    scan = scan_source(inputs.item_lines, arrived, ITEMS, files)
    return revisions.restated_daily_fob(revisions.with_arrival(scan, arrived, files), old_cutoff)


def recover_rejected_items(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rejected items dated by the good items of their declaration; the other rejects are written as text under ``rejects``."""
    work_dir = work_dir or scratch_path(spark, "recovered-items")
    records = typed(Curated(Inputs.load(spark, base_dir)).item_scan, ITEMS).checkpoint()
    dated = revisions.dated_by_declaration(records)
    write_latin1_text(reject_lines(dated.where("known_date IS NULL"), ITEMS), f"{work_dir}/rejects/{ITEMS.name}", ITEMS.encoding)
    return dated.where("known_date IS NOT NULL").select(
        F.col("known_date").alias("accepted_on"), "declaration_id", "total_weight", "exporter_id", "tariff_code", "item_weight", "unit_fob",
        F.year("known_date").alias("year"), F.month("known_date").alias("month"), "accepted_raw",
    )


def unusual_unit_values(spark: SparkSession, base_dir: str, factor: float = 4, work_dir: str | None = None) -> DataFrame:
    """Items whose unit FOB is over ``factor`` times above or below their tariff code's median."""
    return revisions.unusual_unit_values(jobs.item_facts(spark, base_dir, work_dir), factor)


def reconcile_corrected_fob(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and exporter, the published unit FOB total next to that of each declaration item's last version."""
    return revisions.reconciled_fob(jobs.item_facts(spark, base_dir), correct_export_items(spark, base_dir))


def assign_missing_exporters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item facts in which items without a readable exporter number have that of their declaration."""
    return revisions.with_known_exporters(jobs.item_facts(spark, base_dir))


def declaration_weight_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each declaration's stated gross weight compared with its items', each item once, as last delivered."""
    return revisions.declaration_weights(correct_export_items(spark, base_dir))


def month_span_uniqueness(spark: SparkSession, base_dir: str, spans=MONTH_SPANS, work_dir: str | None = None) -> DataFrame:
    """Store one small summary for each month and item column, and answer the uniqueness over ``spans`` of months from these."""
    path = f"{work_dir or scratch_path(spark, 'month-summaries')}/month_summaries"
    quality.month_summaries(Curated(Inputs.load(spark, base_dir)).items).coalesce(1).write.mode("overwrite").parquet(path)
    asked = spark.createDataFrame(list(spans), "first_month string, last_month string")
    return quality.span_uniqueness(spark.read.parquet(path), asked)


def read_reject_text(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """Raw tuples from written reject text. Quoted fields may hold line ends."""
    schema = ", ".join(f"{c} string" for c in spec.raw_columns)
    text = spark.read.csv(path, schema=schema, sep=spec.separator, quote='"', escape='"', multiLine=True, lineSep="\n", encoding=spec.encoding)
    return text.select(*[null_if_token_named(c).alias(c) for c in spec.raw_columns])


def reject_file_round_trip(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the reject text of both sources and return the tuples read back from it.

    Raises ValueError when a tuple was lost, added or changed on the way.
    """
    work_dir, curated = work_dir or scratch_path(spark, "reject-round-trip"), Curated(Inputs.load(spark, base_dir))
    found = []
    for spec, rejects in ((ITEMS, curated.item_rejects), (PACKAGES, curated.package_rejects)):
        rejects, path = rejects.checkpoint(), f"{work_dir}/rejects/{spec.name}"
        write_latin1_text(reject_lines(rejects, spec), path, spec.encoding)
        read = read_reject_text(spark, path, spec)
        both = rejects.withColumn("side", F.lit(1)).unionByName(read.withColumn("side", F.lit(-1)))
        changed = both.groupBy(*spec.raw_columns).agg(F.sum("side").alias("lost")).where("lost <> 0").take(5)
        if changed:
            raise ValueError(f"reject text of {spec.name} differs from its tuples (lost > 0, added < 0), such as {changed}")
        found.append(read.withColumn("source", F.lit(spec.name)))
    return found[0].unionByName(found[1], allowMissingColumns=True).select("source", *ITEMS.raw_columns, "count_raw")


def answer_requests(asked: DataFrame, warehouse_dir: str) -> DataFrame:
    """Answer the request log from the latest version in ``warehouse_dir``; fails when none has been published.

    One row for every label (and exporter) of an answer; columns that an
    endpoint doesn't fill are null.
    """
    spark, version = asked.sparkSession, published(asked.sparkSession, warehouse_dir)
    facts = version.table(spark, "item_facts")
    weights = packages.daily_weight_from_totals(version.table(spark, "item_totals"), version.table(spark, "package_totals"))
    ranking = rankings.rank_within_week(rankings.weekly_totals(facts, with_days=True), "exporter_id")
    answers = {
        requests.FOB_DAILY: requests.fob_trend_requests(asked, trends.full_daily_fob_trend(facts)).withColumnsRenamed(
            {"period": "label", "average_fob": "value", "change_from_previous": "change"}
        ),
        requests.EXPORTERS_WEEKLY: requests.exporter_ranking_requests(asked, ranking).withColumnsRenamed({"week": "label", "total_fob": "value"}),
        requests.PACKAGE_WEIGHT: requests.package_weight_requests(asked, weights).withColumnRenamed("average_weight_per_bulto", "value"),
    }
    out = spark.createDataFrame([], "request_id long, endpoint string, label string, rank long, exporter_id long, value double, change double")
    for endpoint, rows in answers.items():
        out = out.unionByName(rows.withColumn("endpoint", F.lit(endpoint)), allowMissingColumns=True)
    return out.withColumns({c: nan_to_null(F.col(c)) for c in ("value", "change")})


def serve_request_log(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refresh the warehouse once, then answer every logged request from what it published."""
    work_dir, inputs = work_dir or scratch_path(spark, "served"), Inputs.load(spark, base_dir)
    refresh_warehouse(spark, inputs, work_dir)
    return answer_requests(inputs.range_requests, work_dir)
