"""Jobs that write: the incremental refresh and the continuous jobs must end
in the same state as the batch curation of the same files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import model
from tradeflow.plans import jobs, streams
from tradeflow.plans.incremental import IncrementalWarehouse
from tradeflow.streaming.state import BatchTable
from tradeflow.tables import Inputs

ITEM_COLS = ["accepted_on", "declaration_id", "total_weight", "exporter_id", "tariff_code", "item_weight", "unit_fob"]


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_incremental_equals_batch(spark, small_dir, work_dir):
    inputs = Inputs.load(spark, small_dir)
    wh = IncrementalWarehouse(spark, work_dir)
    first = wh.run(inputs, dt.datetime(2025, 2, 28))
    taken_first = {f for f, *_ in first}
    assert "expo_2025_03.txt" not in taken_first
    second = wh.run(inputs, dt.datetime(2025, 6, 1))
    assert not taken_first & {f for f, *_ in second}
    again = wh.run(inputs, dt.datetime(2025, 6, 1))
    assert again == [(None, None, None, "nothing_new")]
    batch = jobs.curate_export_items(spark, small_dir)
    assert bag(wh.items(), ITEM_COLS) == bag(batch, ITEM_COLS)
    # Rows of the first run keep that run's audit time.
    stamps = wh.items().select("read_at").distinct().count()
    assert stamps == 2


def test_incremental_cutoff_only_sees_arrived_files(spark, small_dir, work_dir):
    inputs = Inputs.load(spark, small_dir)
    wh = IncrementalWarehouse(spark, work_dir)
    wh.run(inputs, dt.datetime(2025, 2, 28))
    tables = {n: model.read(small_dir, n) for n in ("export_item_lines", "source_files")}
    arrived = [f for f in tables["source_files"] if f["arrived_at"] <= dt.datetime(2025, 2, 28)]
    raw = model.scan(tables["export_item_lines"], arrived, "items")
    good, _ = model.curate(raw, "items")
    assert bag(wh.items(), ITEM_COLS) == Counter(tuple(r[c] for c in ITEM_COLS) for r in good)


def test_stream_curation_equals_batch(spark, small_dir, work_dir):
    got = streams.stream_curate_item_lines(spark, small_dir, work_dir)
    assert bag(got, ITEM_COLS) == bag(jobs.curate_export_items(spark, small_dir), ITEM_COLS)


def test_stream_daily_fob(spark, small_dir, work_dir):
    got = {r.accepted_on: (r.items, r.average_fob) for r in streams.stream_daily_fob(spark, small_dir, work_dir).collect()}
    facts = jobs.item_facts(spark, small_dir)
    want = {
        r.accepted_on: (r.n, r.avg)
        for r in facts.groupBy("accepted_on").agg(F.count("*").alias("n"), F.avg("unit_fob").alias("avg")).collect()
    }
    assert got.keys() == want.keys()
    for k, (n, avg) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(avg, rel=1e-9)


def test_stream_weekly_totals(spark, small_dir, work_dir):
    got = {(r.week, r.exporter_id): r.total_fob for r in streams.stream_weekly_exporter_fob(spark, small_dir, work_dir).collect()}
    want = {(r.week, r.exporter_id): r.total_fob for r in jobs.exporter_weekly_share(spark, small_dir).collect()}
    assert got == want


def test_stream_file_counts(spark, small_dir, work_dir):
    got = {r.file_name: (r.good_lines, r.rejected_lines) for r in streams.stream_file_validation_counts(spark, small_dir, work_dir).collect()}
    want = {}
    lines = model.read(small_dir, "export_item_lines") + model.read(small_dir, "package_lines")
    files = model.read(small_dir, "source_files")
    for source in ("items", "packages"):
        for r in model.scan(lines, files, source):
            ok = model.parse_date(r["accepted_raw"]) is not None and model.parse_id(r["declaration_raw"]) is not None
            g, b = want.get(r["file_name"], (0, 0))
            want[r["file_name"]] = (g + ok, b + (not ok))
    assert got == want


def test_stream_package_weight(spark, small_dir, work_dir):
    got = {r.accepted_on: r.average_weight_per_bulto for r in streams.stream_daily_package_weight(spark, small_dir, work_dir).collect()}
    want = {r.accepted_on: r.average_weight_per_bulto for r in jobs.daily_package_weight(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v, rel=1e-12)


def test_old_state_copies_are_dropped_and_a_batch_can_be_redone(spark, work_dir):
    state = BatchTable(spark, f"{work_dir}/state", "n bigint")
    for batch in (0, 1, 2, 3, 3):
        before = state.latest_before(batch).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        state.write_state(before.select((F.col("n") + 1).alias("n")), batch)
    assert state.latest_before().first().n == 4
    assert sorted(p for p in os.listdir(f"{work_dir}/state")) == ["batch=2", "batch=3"]
