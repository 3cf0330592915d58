"""The Spark jobs against the plain-Python model on whole small tables,
including the folder of odd rows (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tests import model
from tradeflow.plans import jobs

START, END = dt.date(2025, 3, 1), dt.date(2025, 4, 30)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    return {n: model.read(folder, n) for n in ("export_item_lines", "package_lines", "source_files", "range_requests")}


@pytest.fixture(scope="module")
def curated(tables):
    items_raw = model.scan(tables["export_item_lines"], tables["source_files"], "items")
    packs_raw = model.scan(tables["package_lines"], tables["source_files"], "packages")
    return {
        "items_raw": items_raw,
        "packs_raw": packs_raw,
        "items": model.curate(items_raw, "items"),
        "packs": model.curate(packs_raw, "packages"),
    }


def close(a, b):
    if a is None or b is None:
        return a is b
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_file_status(spark, folder, tables):
    want = {}
    for source, n in (("items", 67), ("packages", 5)):
        lines = tables["export_item_lines"] if source == "items" else tables["package_lines"]
        want.update(model.file_status(lines, tables["source_files"], source, n))
    got = {r.file_name: (r.status, r.lines_read) for r in jobs.source_file_status(spark, folder).collect()}
    assert got == want


def test_scan(spark, folder, curated):
    got = Counter(tuple(r) for r in jobs.scan_item_files(spark, folder).drop("line_id").collect())
    want = Counter((r["file_name"],) + tuple(r[k] for k in model.ITEM_FIELDS) for r in curated["items_raw"])
    assert got == want


def test_curated_items(spark, folder, curated):
    cols = ["accepted_on", "declaration_id", "total_weight", "exporter_id", "tariff_code", "item_weight", "unit_fob"]
    got = Counter(tuple(r) for r in jobs.curate_export_items(spark, folder).select(*cols).collect())
    want = Counter(tuple(r[c] for c in cols) for r in curated["items"][0])
    assert got == want
    rej = Counter(tuple(r) for r in jobs.export_item_rejects(spark, folder).collect())
    assert rej == Counter(tuple(r[k] for k in model.ITEM_FIELDS) for r in curated["items"][1])


def test_curated_packages(spark, folder, curated):
    cols = ["declaration_id", "accepted_on", "package_count"]
    got = Counter(tuple(r) for r in jobs.curate_package_lines(spark, folder).select(*cols).collect())
    assert got == Counter(tuple(r[c] for c in cols) for r in curated["packs"][0])


def test_daily_trend(spark, folder, curated):
    want = model.daily_trend(curated["items"][0], START, END)
    got = {r.period: (r.average_fob, r.change_from_previous) for r in jobs.daily_fob_trend(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (avg, ch) in want.items():
        assert close(got[k][0], avg) and close(got[k][1], ch), k


def test_weekly_ranking(spark, folder, curated):
    want = model.weekly_ranking(curated["items"][0], START, END)
    got = {(r.week, r.exporter_id): (r.rank, r.total_fob) for r in jobs.weekly_exporter_ranking(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (rank, total) in want.items():
        assert got[k][0] == rank and close(got[k][1], total), k


def test_package_weight(spark, folder, curated):
    want = model.daily_package_weight(curated["items"][0], curated["packs"][0])
    got = {r.accepted_on: r.average_weight_per_bulto for r in jobs.daily_package_weight(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert close(got[k], v), k
    in_range = [v for d, v in want.items() if START <= d <= END and v is not None]
    mean = jobs.average_package_weight(spark, folder).first()[0]
    assert close(mean, sum(in_range) / len(in_range) if in_range else None)


def test_legacy_trend(spark, folder, curated):
    want = model.daily_trend(model.curate(curated["items_raw"], "items", legacy=True)[0], START, END)
    got = {r.period: (r.average_fob, r.change_from_previous) for r in jobs.legacy_daily_fob_trend(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (avg, ch) in want.items():
        assert close(got[k][0], avg) and close(got[k][1], ch), k


def test_package_weight_requests(spark, folder, tables, curated):
    daily = model.daily_package_weight(curated["items"][0], curated["packs"][0])
    got = {r.request_id: r.average_weight_per_bulto for r in jobs.package_weight_requests(spark, folder).collect()}
    want = {}
    for q in tables["range_requests"]:
        if q["endpoint"] != "average-weight-per-bulto" or q["start_date"] is None or q["end_date"] is None:
            continue
        vals = [v for d, v in daily.items() if q["start_date"] <= d <= q["end_date"] and v is not None]
        want[q["request_id"]] = sum(vals) / len(vals) if vals else None
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert close(got[k], v), k


def test_trend_requests(spark, folder, tables, curated):
    facts = curated["items"][0]
    full = model.daily_trend(facts, dt.date(1677, 9, 22), dt.date(2262, 4, 11))
    want = Counter()
    for q in tables["range_requests"]:
        if q["endpoint"] != "fob-daily" or q["start_date"] is None or q["end_date"] is None:
            continue
        for day, _ in full.items():
            if q["start_date"].isoformat() <= day <= q["end_date"].isoformat():
                want[(q["request_id"], day)] += 1
    got = Counter((r.request_id, r.period) for r in jobs.fob_trend_requests(spark, folder).collect())
    assert got == want


def test_ranking_requests(spark, folder, tables, curated):
    ranking = model.weekly_ranking(curated["items"][0])
    want = Counter()
    for q in tables["range_requests"]:
        if q["endpoint"] != "exporters-weekly" or q["start_date"] is None or q["end_date"] is None:
            continue
        lo, hi = model.week(q["start_date"]), model.week(q["end_date"])
        for (w, k), (rank, _) in ranking.items():
            if lo <= w <= hi:
                want[(q["request_id"], w, k, rank)] += 1
    got = Counter((r.request_id, r.week, r.exporter_id, r.rank) for r in jobs.exporter_ranking_requests(spark, folder).collect())
    assert got == want
