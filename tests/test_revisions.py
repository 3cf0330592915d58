"""Corrected, restated, recovered and unusual items against plain-Python answers, and answers from published tables."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import model
from tradeflow.operators import revisions as operators
from tradeflow.operators.diagnostics import reject_lines
from tradeflow.plans import jobs, revisions
from tradeflow.plans.versions import NothingPublished
from tradeflow.plans.warehouse import write_latin1_text
from tradeflow.specs import PACKAGES


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def scanned(folder):
    files = model.read(folder, "source_files")
    return model.scan(model.read(folder, "export_item_lines"), files, "items"), {f["file_name"]: f["arrived_at"] for f in files}


def test_last_delivered_version_wins(spark, folder, monkeypatch):
    monkeypatch.setitem(model.ITEM_FIELDS, "item_no_raw", 2)
    raw, arrived = scanned(folder)
    last, versions = {}, defaultdict(set)
    for r in raw:
        good, _ = model.curate([r], "items")
        number = model.parse_id(r["item_no_raw"])
        if not good or number is None:
            continue
        key = (good[0]["declaration_id"], number)
        values = tuple(good[0][c] for c in operators.VALUES)
        versions[key].add(values)
        place = (arrived[r["file_name"]], r["file_name"], r["line_no"], r["line_id"])
        last[key] = max(last.get(key, (place, values)), (place, values), key=lambda x: x[0])
    want = {k: (*values, place[1], len(versions[k])) for k, (place, values) in last.items()}
    rows = revisions.correct_export_items(spark, folder).collect()
    assert {(r.declaration_id, r.item_no): (*(r[c] for c in operators.VALUES), r.file_name, r.versions) for r in rows} == want
    assert len(rows) == len(want) > 0


def test_restated_days(spark, folder):
    raw, arrived = scanned(folder)
    states = []
    for cutoff in (dt.datetime(2025, 2, 28), dt.datetime(2025, 6, 1)):
        days = defaultdict(list)
        for item in model.curate([r for r in raw if arrived[r["file_name"]] <= cutoff], "items")[0]:
            days[item["accepted_on"]].append(item["unit_fob"])
        states.append(days)
    old, new = states
    want = {d: (len(old[d]), len(new[d]), statistics.fmean(old[d]), statistics.fmean(new[d])) for d in list(old) if len(old[d]) != len(new[d])}
    got = {r.accepted_on: tuple(r)[1:] for r in revisions.restated_daily_fob(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[d] == pytest.approx(want[d]) for d in want)
    same = dt.datetime(2025, 6, 1)
    assert revisions.restated_daily_fob(spark, folder, same, same).count() == 0


def test_recovered_and_remaining_rejects(spark, folder, work_dir):
    good, bad = model.curate(scanned(folder)[0], "items")
    dates = defaultdict(set)
    for item in good:
        dates[item["declaration_id"]].add(item["accepted_on"])
    known = [(r, dates.get(model.parse_id(r["declaration_raw"]), ())) for r in bad]
    want = Counter((next(iter(d)), model.parse_id(r["declaration_raw"]), r["accepted_raw"]) for r, d in known if len(d) == 1)
    rows = revisions.recover_rejected_items(spark, folder, work_dir).collect()
    assert Counter((r.accepted_on, r.declaration_id, r.accepted_raw) for r in rows) == want
    remaining = revisions.read_reject_text(spark, f"{work_dir}/rejects/items", operators.ITEMS)
    assert remaining.count() == len(bad) - len(rows)


def test_unusual_values(spark, folder):
    facts = [f for f in model.curate(scanned(folder)[0], "items")[0] if f["unit_fob"] > 0 and f["tariff_code"]]
    by_code = defaultdict(list)
    for f in facts:
        by_code[f["tariff_code"]].append(f["unit_fob"])
    medians = {c: statistics.median(v) for c, v in by_code.items()}
    want = Counter()
    for f in facts:
        middle = medians[f["tariff_code"]]
        side = "high" if f["unit_fob"] > 4 * middle else "low" if f["unit_fob"] * 4 < middle else None
        if side:
            want[f["declaration_id"], f["tariff_code"], f["unit_fob"], middle, side] += 1
    got = revisions.unusual_unit_values(spark, folder).collect()
    assert Counter((r.declaration_id, r.tariff_code, r.unit_fob, r.median_fob, r.side) for r in got) == want


def test_rejects_survive_their_text(spark, folder):
    got = Counter(tuple(r) for r in revisions.reject_file_round_trip(spark, folder).where("source = 'items'").drop("source", "count_raw").collect())
    assert got == Counter(tuple(r) for r in jobs.export_item_rejects(spark, folder).collect())


def test_reject_text_with_odd_characters(spark, work_dir):
    # Made-up fields: separators, quotes, line ends, control characters and padding.
    rows = [('a;"b"', "x\ny", "x\r\ny"), ('"', " padded ", "\x85\xa0\xf1"), (None, None, None), ("\r", '""', "\\"), ("#", "\\\"", "\t"), ("a\0b", "\0", "z")]
    rejects = spark.createDataFrame(rows, "declaration_raw string, accepted_raw string, count_raw string")
    write_latin1_text(reject_lines(rejects, PACKAGES), f"{work_dir}/text")
    assert {tuple(r) for r in revisions.read_reject_text(spark, f"{work_dir}/text", PACKAGES).collect()} == set(rows)


def test_answers_from_the_published_warehouse(spark, small_dir, work_dir):
    answers = revisions.serve_request_log(spark, small_dir, work_dir)
    rounded = lambda rows: Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
    trend = answers.where("endpoint = 'fob-daily'").select("request_id", "label", "value", "change")
    assert rounded(trend.collect()) == rounded(jobs.fob_trend_requests(spark, small_dir).collect())
    weekly = answers.where("endpoint = 'exporters-weekly'").select("request_id", "label", "rank", "exporter_id", "value")
    assert rounded(weekly.collect()) == rounded(jobs.exporter_ranking_requests(spark, small_dir).collect())
    weight = answers.where("endpoint = 'average-weight-per-bulto'").select("request_id", "value")
    assert rounded(weight.collect()) == rounded(jobs.package_weight_requests(spark, small_dir).collect())
    assert answers.where(F.isnan("value") | F.isnan("change")).count() == 0
    with pytest.raises(NothingPublished, match="no warehouse has been published"):
        revisions.answer_requests(spark.read.parquet(f"{small_dir}/range_requests.parquet"), f"{work_dir}/nothing")
