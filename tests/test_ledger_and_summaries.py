"""The delivery ledger, stored month summaries and the questions on corrected items, against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests import model
from tradeflow.operators import revisions as operators
from tradeflow.plans import jobs, ledger, revisions
from tradeflow.plans.ledger import DeliveryLedger
from tradeflow.tables import Curated, Inputs, item_facts

six = lambda x: Decimal(x).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def plain_bookings(folder):
    """Walk through the files in order of arrival and add up what each one has that none before had."""
    lines, files = model.read(folder, "export_item_lines"), [f for f in model.read(folder, "source_files") if f["source"] == "items"]
    rows = defaultdict(list)
    for r in model.scan(lines, files, "items"):
        rows[r["file_name"]].append(tuple(r[c] for c in jobs.ITEMS.raw_columns))
    seen, booked = set(), defaultdict(list)
    for f in sorted(files, key=lambda f: (f["arrived_at"], f["file_name"])):
        new = set(rows[f["file_name"]]) - seen
        seen |= new
        for good in model.curate([dict(zip(jobs.ITEMS.raw_columns, t)) for t in new], "items")[0]:
            booked[f["file_name"], good["accepted_on"], good["exporter_id"]].append(six(good["unit_fob"]))
    return {k: (len(v), pytest.approx(float(sum(v)), rel=1e-12)) for k, v in booked.items()}


def rows_of(df):
    return {(r.file_name, r.accepted_on, r.exporter_id): (r.items, r.fob_sum) for r in df.collect()}


def test_bookings_equal_a_walk_through_the_files(spark, small_dir):
    assert rows_of(ledger.delivery_ledger(spark, small_dir)) == plain_bookings(small_dir)


def test_ledger_in_steps_with_a_stop(spark, small_dir, work_dir, monkeypatch):
    inputs = Inputs.load(spark, small_dir)
    early = dt.datetime(2025, 2, 28)
    steps = DeliveryLedger(spark, work_dir)
    first = steps.book(inputs, early)
    before = Counter(tuple(r) for r in steps.bookings().collect())
    with monkeypatch.context() as broken:
        broken.setattr(steps.files, "write", lambda *a: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            steps.book(inputs)
    again = DeliveryLedger(spark, work_dir)
    assert Counter(tuple(r) for r in again.bookings().collect()) == before
    assert not set(first) & set(again.book(inputs)) and again.book(inputs) == []
    assert before == Counter(tuple(r) for r in again.bookings(early).collect())

    at_once = ledger.delivery_ledger(spark, small_dir, f"{work_dir}/other")
    total = F.coalesce(F.col("fob_exact").cast("double"), F.lit(0.0)) + F.coalesce("fob_huge", F.lit(0.0))
    assert rows_of(again.bookings().withColumn("fob_sum", total)) == rows_of(at_once)
    arrived = Inputs(inputs.item_lines, inputs.package_lines, inputs.source_files.where(F.col("arrived_at") <= F.lit(early)))
    for as_of, known in ((None, inputs), (early, arrived)):
        facts = item_facts(Curated(known).items)
        got = again.weekly_exporter_ranking(as_of)
        assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in jobs.rankings.weekly_ranking(facts).collect())
        got = {r.period: r.average_fob for r in again.daily_fob_trend("2024-11-01", "2025-04-30", as_of).collect()}
        assert got == pytest.approx({r.period: r.average_fob for r in jobs.trends.daily_fob_trend(facts, "2024-11-01", "2025-04-30").collect()})


def test_exporters_from_declarations(spark):
    day = dt.date(2025, 3, 1)
    rows = [(1, 0), (1, 7), (1, 7), (2, 0), (2, 7), (2, 8), (3, 0), (3, 0), (4, 9)]
    facts = spark.createDataFrame([(day, d, e, 1.0) for d, e in rows], "accepted_on date, declaration_id long, exporter_id long, unit_fob double")
    once = operators.with_known_exporters(facts)
    got = Counter((r.declaration_id, r.exporter_id, r.exporter_origin) for r in once.collect())
    assert got == Counter({(1, 7, "declaration"): 1, (1, 7, "read"): 2, (2, 0, "unknown"): 1, (2, 7, "read"): 1, (2, 8, "read"): 1, (3, 0, "unknown"): 2, (4, 9, "read"): 1})
    twice = operators.with_known_exporters(once.drop("exporter_origin"))
    assert Counter(r.exporter_id for r in twice.collect()) == Counter(r.exporter_id for r in once.collect())


def test_reconciled_totals(spark, small_dir):
    facts, corrected = jobs.item_facts(spark, small_dir).collect(), revisions.correct_export_items(spark, small_dir).collect()
    want = defaultdict(lambda: [[], []])
    for side, rows in enumerate((facts, corrected)):
        for r in rows:
            want[r.accepted_on.year, r.accepted_on.month, r.exporter_id][side].append(six(r.unit_fob))
    got = {tuple(r[:3]): tuple(r[3:]) for r in revisions.reconcile_corrected_fob(spark, small_dir).collect()}
    assert got == {k: (len(a), len(b), *map(float, (sum(a), sum(b), sum(a) - sum(b)))) for k, (a, b) in want.items()}


def test_declared_weights(spark, small_dir):
    want = defaultdict(list)
    for r in revisions.correct_export_items(spark, small_dir).collect():
        want[r.declaration_id].append((r.total_weight, r.item_weight))
    got = revisions.declaration_weight_check(spark, small_dir).collect()
    assert len(got) == len(want) > 0
    for r in got:
        stated, weights = zip(*want[r.declaration_id])
        total = float(sum(map(six, weights)))
        assert tuple(r)[1:6] == (len(weights), max(stated), len(set(stated) - {0.0}), total, weights.count(0.0))
        assert r.weight_ratio == (total / max(stated) if max(stated) > 0 else None)
