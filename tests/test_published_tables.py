"""Tables that jobs write, questions answered from them, and small rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import packages, trends
from tradeflow.operators.requests import PACKAGE_WEIGHT, package_weight_requests
from tradeflow.plans import jobs
from tradeflow.plans.incremental import IncrementalWarehouse
from tradeflow.plans.versions import NothingPublished, published
from tradeflow.plans.warehouse import refresh_warehouse
from tradeflow.sources.lines import file_summary
from tradeflow.specs import ITEMS
from tradeflow.tables import Inputs


def test_small_averages_keep_their_digits(spark):
    day = dt.date(2025, 3, 1)
    facts = spark.createDataFrame([(day, 4e-7), (day + dt.timedelta(1), 8e-7)], "accepted_on date, unit_fob double")
    got = trends.daily_fob_trend(facts, day, day + dt.timedelta(1)).collect()
    assert [r.average_fob for r in got] == [4e-7, 8e-7]
    assert got[1].change_from_previous == pytest.approx(100)


def test_weight_requests_ignore_days_outside_their_range(spark):
    days = [dt.date(2025, 3, d) for d in (1, 2, 3)]
    daily = spark.createDataFrame(list(zip(days, [1e20, 2.0, 4.0])), "accepted_on date, average_weight_per_bulto double")
    asked = spark.createDataFrame(
        [(1, PACKAGE_WEIGHT, days[1], days[2]), (2, PACKAGE_WEIGHT, days[2], days[1]), (3, PACKAGE_WEIGHT, days[0], days[0])],
        "request_id long, endpoint string, start_date date, end_date date",
    )
    got = {r.request_id: r.average_weight_per_bulto for r in package_weight_requests(asked, daily).collect()}
    assert got == {1: 3.0, 2: None, 3: 1e20}


def test_package_totals_beyond_a_long(spark):
    facts = spark.createDataFrame([(1, dt.date(2025, 3, 1), 4.0)], "declaration_id long, accepted_on date, item_weight double")
    lines = spark.createDataFrame([(1, 2**62)] * 4, "declaration_id long, package_count long")
    got = packages.daily_package_weight(facts, lines).first()
    assert got.average_weight_per_bulto == pytest.approx(16.0 / 2**64)


def test_file_summary_sorts_no_lines(spark, small_dir):
    plan = file_summary(Inputs.load(spark, small_dir).item_lines, ITEMS)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "RoundRobin" not in plan


def test_curated_tables_are_written(spark, small_dir, work_dir):
    table = jobs.curate_export_items(spark, small_dir, work_dir)
    written = spark.read.parquet(f"{work_dir}/{ITEMS.name}")
    assert table.count() == written.count() > 0
    assert {"year", "month"} <= set(written.columns)
    assert spark.read.text(f"{work_dir}/rejects/{ITEMS.name}").count() == jobs.export_item_rejects(spark, small_dir).count()


def test_reject_lines_come_back_from_the_files(spark, small_dir, work_dir):
    got = jobs.reject_file_lines(spark, small_dir, work_dir).groupBy("source").count().collect()
    want = {"items": jobs.export_item_rejects(spark, small_dir).count(), "packages": jobs.package_line_rejects(spark, small_dir).count()}
    assert sorted(r["count"] for r in got) == sorted(want.values())


def test_range_questions_from_a_refreshed_warehouse(spark, small_dir, work_dir):
    refresh_warehouse(spark, Inputs.load(spark, small_dir), work_dir)
    for job in (jobs.daily_fob_trend, jobs.weekly_exporter_ranking, jobs.average_package_weight):
        raw, published = job(spark, small_dir), job(spark, small_dir, warehouse_dir=work_dir)
        rounded = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())
        assert rounded(raw) == rounded(published)


def test_failed_refresh_publishes_nothing(spark, small_dir, work_dir):
    inputs = Inputs.load(spark, small_dir)
    broken = Inputs(inputs.item_lines, inputs.package_lines.limit(0), inputs.source_files)
    with pytest.raises(ValueError):
        refresh_warehouse(spark, broken, f"{work_dir}/new")
    with pytest.raises(NothingPublished):
        published(spark, f"{work_dir}/new")


def test_file_delivered_after_it_was_missed(spark, small_dir, work_dir):
    inputs = Inputs.load(spark, small_dir)
    names = [r.file_name for r in inputs.source_files.where("source = 'items'").orderBy("file_name").limit(2).collect()]
    listed = inputs.source_files.where(F.col("file_name").isin(names))
    packs = inputs.package_lines.limit(0)
    early = Inputs(inputs.item_lines.where(F.col("file_name") == names[0]), packs, listed)
    late = Inputs(inputs.item_lines.where(F.col("file_name").isin(names)), packs, listed)
    cutoff = dt.datetime(2026, 1, 1)
    two_runs, one_run = IncrementalWarehouse(spark, f"{work_dir}/a"), IncrementalWarehouse(spark, f"{work_dir}/b")
    two_runs.run(early, cutoff)
    two_runs.run(late, cutoff)
    one_run.run(late, cutoff)
    assert two_runs.items().count() == one_run.items().count() > 0


def test_many_runs_equal_one(spark, small_dir, work_dir):
    inputs = Inputs.load(spark, small_dir)
    listed = inputs.source_files.where("source = 'items'").orderBy("arrived_at").collect()
    inputs = Inputs(inputs.item_lines, inputs.package_lines.limit(0), inputs.source_files.where("source = 'items'"))
    in_steps, at_once = IncrementalWarehouse(spark, f"{work_dir}/a"), IncrementalWarehouse(spark, f"{work_dir}/b")
    for at in (len(listed) // 4, len(listed) // 2, -1):
        in_steps.run(inputs, listed[at].arrived_at)
    at_once.run(inputs, listed[-1].arrived_at)
    columns = [c for c, _ in ITEMS.output]
    a, b = in_steps.items(), at_once.items()
    assert a.count() == b.count() > 0 and a.select(columns).exceptAll(b.select(columns)).isEmpty()
    assert a.select("read_at").distinct().count() > 1
