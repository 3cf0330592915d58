"""Published versions: what readers see by name before, during and after refreshes, complete or not."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from tradeflow.operators.packages import daily_package_weight, daily_weight_from_totals
from tradeflow.operators.rankings import weekly_ranking
from tradeflow.operators.trends import full_daily_fob_trend
from tradeflow.plans import jobs
from tradeflow.plans.versions import NothingPublished, latest_version, next_version, open_by_name, publish, published
from tradeflow.plans.warehouse import bucket_count, refresh_warehouse
from tradeflow.sources.lines import first_line_widths
from tradeflow.specs import ITEMS, PACKAGES
from tradeflow.tables import Inputs


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_another_session_opens_views_by_name(spark, small_dir, work_dir):
    refresh_warehouse(spark, Inputs.load(spark, small_dir), work_dir)
    reader = spark.newSession()
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        reader.table("daily_fob_trend")
    version = open_by_name(reader, work_dir)
    facts, packages = version.table(spark, "item_facts"), version.table(spark, "packages")
    assert bag(reader.table("daily_fob_trend")) == bag(full_daily_fob_trend(facts).drop("accepted_on"))
    assert bag(reader.table("weekly_exporter_ranking")) == bag(weekly_ranking(facts))
    want = {r.accepted_on: r.average_weight_per_bulto for r in daily_package_weight(facts, packages).collect()}
    got = {r.accepted_on: r.average_weight_per_bulto for r in reader.table("daily_package_weight").collect()}
    assert got == pytest.approx(want) and reader.sql("SELECT count(*) FROM packages").first()[0] == packages.count() > 0


def exchanges_below_join(df) -> list[str]:
    """Lines of the physical plan below its join that move rows."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    join = next(i for i, line in enumerate(plan) if "Join" in line)
    return [line for line in plan[join + 1 :] if "Exchange" in line]


def test_published_totals_join_without_a_shuffle(spark, small_dir, work_dir):
    for _ in range(3):  # the third version replaces the files of the first
        refresh_warehouse(spark, Inputs.load(spark, small_dir), work_dir)
    reader = spark.newSession()
    reader.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    version = open_by_name(reader, work_dir)
    assert version.number == 3
    from_totals = daily_weight_from_totals(version.table(reader, "item_totals"), version.table(reader, "package_totals"))
    unstored = daily_package_weight(version.table(reader, "item_facts"), version.table(reader, "packages"))
    assert exchanges_below_join(unstored)
    for stored in (reader.table("daily_package_weight"), from_totals):
        assert not exchanges_below_join(stored)
        want = {r.accepted_on: r.average_weight_per_bulto for r in unstored.collect()}
        assert want and {r.accepted_on: r.average_weight_per_bulto for r in stored.collect()} == pytest.approx(want)
    # A session that has lost its catalog reads the same rows from the version's own record.
    name, rows = version.catalog_name("item_totals"), bag(version.table(reader, "item_totals"))
    reader.sql(f"DROP TABLE {name}")
    assert bag(version.table(reader, "item_totals")) == rows
    assert not exchanges_below_join(open_by_name(reader, work_dir) and reader.table("daily_package_weight"))


def test_buckets_grow_with_the_tables():
    assert [bucket_count(n) for n in (0, 10**6, 10**9, 10**15)] == [8, 8, 128, 65_536]


def test_readers_see_whole_versions_only(spark, small_dir, work_dir):
    first, last = dt.datetime(2025, 2, 28), dt.datetime(2025, 6, 1)
    runs = [(first, False), (first, True), (dt.datetime(2025, 4, 15), False), (last, True), (dt.datetime(2020, 1, 1), True)]
    seen = jobs.publish_whole_versions(spark, small_dir, runs, work_dir).collect()
    assert not [r for r in seen if r.run == 1]
    assert {r.run: r.cutoff for r in seen} == {2: first, 3: first, 4: last, 5: last}
    by_run = {run: {r.name: r.rows for r in seen if r.run == run} for run in range(2, 6)}
    assert by_run[2] == by_run[3] and by_run[4] == by_run[5] and set(by_run[2]) == set(jobs.PUBLISHED)
    assert by_run[2]["items"] == by_run[2]["item_facts"] < by_run[4]["items"] == jobs.item_facts(spark, small_dir).count()
    assert [p for p in os.listdir(work_dir) if p in ("a", "b")] == [published(spark, work_dir).place]


def test_a_number_is_published_once(spark, work_dir):
    with pytest.raises(NothingPublished):
        open_by_name(spark, work_dir)
    version = next_version(spark, work_dir)
    publish(spark, version)
    assert latest_version(spark, work_dir) == version and next_version(spark, work_dir).place != version.place
    with pytest.raises(RuntimeError, match="another run"):
        publish(spark, version)


def test_first_lines_wherever_they_are(spark):
    line = lambda n, fields: (n, ";".join("x" * fields).encode())
    rows = [("a", *line(5, 3)), ("a", *line(9, 8)), ("b", 1, b" "), ("b", *line(70_000, 4)), ("b", *line(80_000, 9)), ("c", 2, b""), ("d", 3, b'"x;y";z')]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line binary")
    assert first_line_widths(lines, ITEMS, ["a", "b", "c", "d", "e"]) == {"a": 3, "b": 4, "d": 2}


def test_a_source_is_read_and_parsed_once(spark, small_dir, work_dir, monkeypatch):
    parsed = []
    from tradeflow.plans import warehouse

    real = warehouse.with_parsed
    monkeypatch.setattr(warehouse, "with_parsed", lambda *a, **k: parsed.append(1) or real(*a, **k))
    table = jobs.curate_package_lines(spark, small_dir, work_dir)
    assert parsed == [1] and table.columns == PACKAGES.curated_columns
