"""Physical plan properties: work stays in the JVM, filters reach the
Parquet scan, and the item-package pairing joins reduced rows only."""

from __future__ import annotations

import re

import pytest

from tradeflow.operators import packages as pk
from tradeflow.operators import rankings, trends
from tradeflow.plans import jobs
from tradeflow.tables import Curated, Inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_fob_trend,
        jobs.weekly_exporter_ranking,
        jobs.daily_package_weight,
        jobs.item_quality_report,
        jobs.null_token_census,
        jobs.exporter_weekly_share,
    ],
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_file_filter_reaches_scan(spark, small_dir):
    c = Curated(Inputs.load(spark, small_dir))
    plan = plan_of(c.item_scan)
    assert re.search(r"PushedFilters: \[[^\n]*In\(file_name", plan)
    assert "line_no" not in plan.split("ReadSchema:")[-1]


def test_date_filters_reach_published_facts(spark, small_dir, work_dir):
    facts_path = f"{work_dir}/facts"
    Curated(Inputs.load(spark, small_dir)).facts.write.parquet(facts_path)
    facts = spark.read.parquet(facts_path)
    trend_plan = plan_of(trends.daily_fob_trend(facts, "2025-03-01", "2025-04-30"))
    assert "LessThanOrEqual(accepted_on" in trend_plan
    ranking_plan = plan_of(rankings.weekly_ranking(facts, "2025-03-01", "2025-04-30"))
    assert "GreaterThanOrEqual(accepted_on" in ranking_plan and "LessThanOrEqual(accepted_on" in ranking_plan


def test_pairing_joins_reduced_rows(spark, small_dir):
    c = Curated(Inputs.load(spark, small_dir))
    df = pk.daily_package_weight(c.facts, c.packages)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    below = optimized[join_at:]
    assert below.count("Aggregate [declaration_id") >= 2


def test_range_prunes_month_folders(spark, small_dir, work_dir):
    from tradeflow.tables import item_facts

    path = f"{work_dir}/facts_by_month"
    items = Curated(Inputs.load(spark, small_dir)).items
    item_facts(items, with_partitions=True).write.partitionBy("year", "month").parquet(path)
    facts = spark.read.parquet(path)
    plan = plan_of(trends.exporter_range_totals(facts, "2025-03-01", "2025-04-30"))
    pruned = re.search(r"PartitionFilters: \[([^\n]*)", plan).group(1)
    assert "year" in pruned and "month" in pruned
    got = {tuple(r) for r in trends.exporter_range_totals(facts, "2025-03-01", "2025-04-30").collect()}
    want = {tuple(r) for r in trends.exporter_range_totals(item_facts(items), "2025-03-01", "2025-04-30").collect()}
    assert got == want
