"""A hand-worked fixture run through curation and every core question.

Twelve item lines and eight package lines, built here, cover repeats,
padding, short dates, decimal commas, zero-filling, impossible dates, bad
identifiers, rank ties, a year-end week, fan-out, a zero count and an orphan.
All content is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import packages as pk
from tradeflow.operators import rankings, trends
from tradeflow.operators.curation import RunClock, curate, rejects
from tradeflow.plans.versions import open_by_name, published
from tradeflow.plans.warehouse import refresh_warehouse
from tradeflow.sources.lines import LINE_SCHEMA, SOURCE_FILES_SCHEMA, scan_source
from tradeflow.specs import ITEMS, LEGACY_ITEMS, PACKAGES
from tradeflow.tables import Inputs, item_facts

# (date, id, total weight, exporter, tariff, item weight, fob) at 0, 1, 24, 28, 64, 65, 66
ITEM_ROWS = [
    ("28032025", "100", "30", "7", "8061000", "10", "100"),
    ("28032025", "100", "30", "7", "8062000", "20", "300"),
    ("28032025", "100", "30", "7", "8062000", "20", "300"),
    ("31032025", "101", "40", "8", "8061000", "40", "0"),
    ("1042025", "102", "12", "7", "2204210", "12", "150,5"),
    (" 1042025 ", "102", "12", "7", "2204210", "12", "150,5"),
    ("02042025", "103", "9", "9", "2204210", "9", "301"),
    ("02042025", "104", "5", "8", "7403110", "abc", "NA"),
    ("31122024", "106", "6", "9", "7403110", "6", "50"),
    ("31022025", "105", "1", "7", "8061000", "1", "1"),
    ("03042025", "X1", "1", "7", "8061000", "1", "1"),
    ("", "324", "90", "552192,44", "SIN ACUERDO", "1040237", ""),
]

PACKAGE_TEXT = [
    "100;28032025;;;2",
    "100;28032025;;;3",
    "100;28032025;;;3",
    "100;28032025;;;5",
    "101;31032025;;;0",
    "102;1042025;;;4",
    "999;02042025;;;5",
    ";02042025;;;1",
]


def item_line(n: int, row) -> str:
    fields = [""] * 67
    for pos, value in zip((0, 1, 24, 28, 64, 65, 66), row):
        fields[pos] = value
    fields[2] = str(n)
    return ";".join(fields)


@pytest.fixture(scope="module")
def inputs(spark):
    items = [(i + 1, "expo.txt", i + 1, item_line(i + 1, r).encode("latin-1")) for i, r in enumerate(ITEM_ROWS)]
    packs = [(100 + i, "bult.txt", i + 1, t.encode("latin-1")) for i, t in enumerate(PACKAGE_TEXT)]
    when = dt.datetime(2025, 5, 1)
    files = [
        ("expo.txt", "items", "2025-04", when, ";", ",", "ISO-8859-1"),
        ("bult.txt", "packages", "2025-04", when, ";", ".", "ISO-8859-1"),
    ]
    return Inputs(
        spark.createDataFrame(items, LINE_SCHEMA),
        spark.createDataFrame(packs, LINE_SCHEMA),
        spark.createDataFrame(files, SOURCE_FILES_SCHEMA),
    )


@pytest.fixture(scope="module")
def facts(inputs):
    scan = scan_source(inputs.item_lines, inputs.source_files, ITEMS)
    return item_facts(curate(scan, ITEMS))


@pytest.fixture(scope="module")
def packs(inputs):
    return curate(scan_source(inputs.package_lines, inputs.source_files, PACKAGES), PACKAGES)


def test_counts(inputs):
    scan = scan_source(inputs.item_lines, inputs.source_files, ITEMS)
    assert scan.count() == 12
    assert curate(scan, ITEMS).count() == 8
    assert rejects(scan, ITEMS).count() == 3
    pscan = scan_source(inputs.package_lines, inputs.source_files, PACKAGES)
    assert pscan.count() == 8
    assert curate(pscan, PACKAGES).count() == 6
    assert rejects(pscan, PACKAGES).count() == 1


def test_reject_keeps_original_text(inputs):
    scan = scan_source(inputs.item_lines, inputs.source_files, ITEMS)
    got = {tuple(r) for r in rejects(scan, ITEMS).collect()}
    assert (None, "324", "90", "552192,44", "SIN ACUERDO", "1040237", None) in got


def test_daily_trend(facts):
    got = {r.period: (r.average_fob, r.change_from_previous) for r in trends.daily_fob_trend(facts, "2024-01-01", "2025-12-31").collect()}
    assert got == {
        "2024-12-31": (50.0, None),
        "2025-03-28": (200.0, 300.0),
        "2025-03-31": (0.0, -100.0),
        "2025-04-01": (150.5, None),
        "2025-04-02": (150.5, 0.0),
    }
    later = {r.period: r.change_from_previous for r in trends.daily_fob_trend(facts, "2025-03-28", "2025-04-30").collect()}
    assert later["2025-03-28"] == 300.0


def test_weekly_ranking(facts):
    got = {(r.week, r.exporter_id): (r.rank, r.total_fob) for r in rankings.weekly_ranking(facts).collect()}
    assert got == {
        ("2024-53", 9): (1, 50.0),
        ("2025-12", 7): (1, 400.0),
        ("2025-13", 7): (1, 301.0),
        ("2025-13", 9): (1, 301.0),
        ("2025-13", 8): (3, 0.0),
    }
    one_day = rankings.weekly_ranking(facts, "2025-04-01", "2025-04-01").collect()
    assert sorted(r.exporter_id for r in one_day) == [7, 8, 9]


def test_package_weight(facts, packs):
    daily = pk.daily_package_weight(facts, packs)
    got = {r.accepted_on.isoformat(): r.average_weight_per_bulto for r in daily.collect()}
    assert got == {"2025-03-28": 4.5, "2025-03-31": None, "2025-04-01": 3.0}
    mean = pk.average_package_weight(daily, "2025-03-01", "2025-04-30").collect()
    assert len(mean) == 1 and mean[0][0] == pytest.approx(3.75)
    empty = pk.average_package_weight(daily, "2030-01-01", "2030-02-01").collect()
    assert len(empty) == 1 and empty[0][0] is None


def test_legacy_binding(inputs):
    scan = scan_source(inputs.item_lines, inputs.source_files, LEGACY_ITEMS)
    facts = item_facts(curate(scan, LEGACY_ITEMS))
    got = {r.period: r.average_fob for r in trends.daily_fob_trend(facts, "2025-03-28", "2025-03-28").collect()}
    assert got == {"2025-03-28": 8061500.0}


def test_refresh_is_repeatable(spark, inputs, work_dir):
    clock = RunClock(dt.datetime(2025, 5, 2, 8, 0), dt.datetime(2025, 5, 2, 8, 5))
    first = {tuple(r) for r in refresh_warehouse(spark, inputs, work_dir, clock).collect()}
    assert first == {("items", 12, 11, 8, 3, True), ("packages", 8, 7, 6, 1, True)}
    before = sorted(tuple(r) for r in published(spark, work_dir).table(spark, "items").collect())
    refresh_warehouse(spark, inputs, work_dir, clock)
    after = sorted(tuple(r) for r in published(spark, work_dir).table(spark, "items").collect())
    assert before == after
    lines = spark.read.text(published(spark, work_dir).path("rejects/items")).collect()
    assert len(lines) == 3
    open_by_name(spark, work_dir)
    assert spark.table("daily_fob_trend").where(F.col("period") == "2025-03-28").count() == 1


def test_refresh_keeps_table_without_good_rows(spark, inputs, work_dir):
    clock = RunClock(dt.datetime(2025, 5, 2, 8, 0), dt.datetime(2025, 5, 2, 8, 5))
    refresh_warehouse(spark, inputs, work_dir, clock)
    before = sorted(tuple(r) for r in published(spark, work_dir).table(spark, "items").collect())
    # Every item line made unreadable as a date: the batch has no good rows.
    bad = [(i + 1, "expo.txt", i + 1, item_line(i + 1, ("99999999",) + r[1:]).encode("latin-1")) for i, r in enumerate(ITEM_ROWS)]
    broken = Inputs(spark.createDataFrame(bad, LINE_SCHEMA), inputs.package_lines, inputs.source_files)
    result = {r.source: r for r in refresh_warehouse(spark, broken, work_dir, clock).collect()}
    assert result["items"].table_replaced is False and result["items"].rows_good == 0
    assert result["packages"].table_replaced is True
    after = sorted(tuple(r) for r in published(spark, work_dir).table(spark, "items").collect())
    assert before == after
    # Lines 5 and 6 differed only in date padding, so 10 distinct tuples remain.
    assert len(spark.read.text(published(spark, work_dir).path("rejects/items")).collect()) == 10
