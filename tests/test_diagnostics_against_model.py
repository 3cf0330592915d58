"""Diagnostic, quality and relation questions against the plain-Python model,
on the odd-rows folder and the smallest scale."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests import model
from tradeflow.plans import jobs

TOKENS = model.TOKENS


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def m(folder):
    t = {n: model.read(folder, n) for n in ("export_item_lines", "package_lines", "source_files", "range_requests")}
    t["items_raw"] = model.scan(t["export_item_lines"], t["source_files"], "items")
    t["packs_raw"] = model.scan(t["package_lines"], t["source_files"], "packages")
    t["items"], t["item_rejects"] = model.curate(t["items_raw"], "items")
    t["packs"], t["pack_rejects"] = model.curate(t["packs_raw"], "packages")
    return t


def test_line_width_census(spark, folder, m):
    want = Counter()
    for r in m["export_item_lines"] + m["package_lines"]:
        want[(r["file_name"], model.width(bytes(r["line"]).decode("latin-1")))] += 1
    got = {(r.file_name, r.fields): r.lines for r in jobs.line_width_census(spark, folder).collect()}
    assert got == dict(want)


def test_null_token_census(spark, folder, m):
    want = Counter()
    for source, lines, fields in (
        ("items", m["export_item_lines"], model.ITEM_FIELDS),
        ("packages", m["package_lines"], model.PACKAGE_FIELDS),
    ):
        kept = {r["line_id"] for r in (m["items_raw"] if source == "items" else m["packs_raw"])}
        for r in lines:
            if r["line_id"] not in kept:
                continue
            toks = model.tokenize(bytes(r["line"]).decode("latin-1"))
            for name, pos in fields.items():
                if pos >= len(toks):
                    want[(source, name, None)] += 1
                elif toks[pos] == "" or toks[pos] in TOKENS:
                    want[(source, name, toks[pos])] += 1
    got = {(r.source, r.field, r.token): r.values for r in jobs.null_token_census(spark, folder).collect()}
    assert got == dict(want)


def test_reject_reasons(spark, folder, m):
    want = Counter()
    for source, rejects in (("items", m["item_rejects"]), ("packages", m["pack_rejects"])):
        for r in rejects:
            bad_d = model.parse_date(r["accepted_raw"]) is None
            bad_i = model.parse_id(r["declaration_raw"]) is None
            want[(source, "both" if bad_d and bad_i else "bad_date" if bad_d else "bad_declaration")] += 1
    got = {(r.source, r.reason): r.rows for r in jobs.reject_reasons(spark, folder).collect()}
    assert got == dict(want)


def test_unparsed_values(spark, folder, m):
    dates, ids = Counter(), Counter()
    for source, raw in (("items", m["items_raw"]), ("packages", m["packs_raw"])):
        fields = list(model.ITEM_FIELDS if source == "items" else model.PACKAGE_FIELDS)
        for tup in {tuple(r[f] for f in fields) for r in raw}:
            r = dict(zip(fields, tup))
            if model.parse_date(r["accepted_raw"]) is None:
                dates[(source, model.trim(r["accepted_raw"]))] += 1
            if model.parse_id(r["declaration_raw"]) is None:
                ids[(source, model.trim(r["declaration_raw"]))] += 1
    assert {(r.source, r.date_text): r.rows for r in jobs.unparsed_date_values(spark, folder).collect()} == dict(dates)
    assert {(r.source, r.id_text): r.rows for r in jobs.unparsed_identifier_values(spark, folder).collect()} == dict(ids)


def test_zero_filled(spark, folder, m):
    want = {}
    specs = (
        ("items", m["items_raw"], ",", {"total_weight": "total_weight_raw", "item_weight": "item_weight_raw", "unit_fob": "unit_fob_raw"}, {"exporter_id": "exporter_raw", "tariff_code": "tariff_raw"}),
        ("packages", m["packs_raw"], ".", {}, {"package_count": "count_raw"}),
    )
    for source, raw, mark, measures, codes in specs:
        fields = list(model.ITEM_FIELDS if source == "items" else model.PACKAGE_FIELDS)
        good = [
            dict(zip(fields, t)) for t in {tuple(r[f] for f in fields) for r in raw}
            if model.parse_date(dict(zip(fields, t))["accepted_raw"]) is not None
            and model.parse_id(dict(zip(fields, t))["declaration_raw"]) is not None
        ]
        for col, rf in list(measures.items()) + list(codes.items()):
            missing = sum(1 for r in good if r[rf] is None)
            invalid = 0
            for r in good:
                if r[rf] is None:
                    continue
                x = model.parse_number(r[rf], mark)
                if x is None or (col in codes and abs(round(Decimal(x))) >= 2**63):
                    invalid += 1
            want[(source, col)] = (missing, invalid)
    got = {(r.source, r.column_name): (r.missing, r.invalid) for r in jobs.zero_filled_measures(spark, folder).collect()}
    assert got == want


def test_duplicates(spark, folder, m):
    want = Counter(tuple(r[f] for f in model.ITEM_FIELDS) for r in m["items_raw"])
    got = {tuple(r[:7]): r.copies for r in jobs.duplicate_item_records(spark, folder).collect()}
    assert got == {k: v for k, v in want.items() if v > 1}


def test_relations(spark, folder, m):
    items, packs = m["items"], m["packs"]
    i_n, p_n = Counter(r["declaration_id"] for r in items), Counter(r["declaration_id"] for r in packs)
    fan = {r.declaration_id: (r.items, r.package_lines, r.pairs) for r in jobs.declaration_fanout(spark, folder).collect()}
    assert fan == {d: (i_n[d], p_n[d], i_n[d] * p_n[d]) for d in i_n if d in p_n}
    orphans = Counter((r.declaration_id, r.accepted_on, r.package_count) for r in jobs.orphan_package_lines(spark, folder).collect())
    assert orphans == Counter((r["declaration_id"], r["accepted_on"], r["package_count"]) for r in packs if r["declaration_id"] not in i_n)
    first = defaultdict(lambda: dt.date.max)
    for r in items:
        first[r["declaration_id"]] = min(first[r["declaration_id"]], r["accepted_on"])
    without = {r.declaration_id: (r.items, r.first_day) for r in jobs.declarations_without_packages(spark, folder).collect()}
    assert without == {d: (i_n[d], first[d]) for d in i_n if d not in p_n}
    item_days = defaultdict(set)
    for r in items:
        item_days[r["declaration_id"]].add(r["accepted_on"])
    want = Counter((r["declaration_id"], r["accepted_on"]) for r in packs if r["declaration_id"] in i_n and r["accepted_on"] not in item_days[r["declaration_id"]])
    got = {(r.declaration_id, r.package_day): r.package_lines for r in jobs.package_date_mismatches(spark, folder).collect()}
    assert got == dict(want)


def test_quality_report(spark, folder, m):
    items = m["items"]
    n = len(items)
    got = {r.column_name: r for r in jobs.item_quality_report(spark, folder).collect()}
    for col in ("accepted_on", "declaration_id", "exporter_id", "total_weight", "unit_fob", "item_weight", "tariff_code"):
        distinct = len({r[col] for r in items})
        assert got[col].total_rows == n
        assert got[col].uniqueness == f"{distinct / n * 100:.2f}%"
        assert got[col].completeness == "100.00%"
    assert got["accepted_on"].validity == f"{sum(r['accepted_on'].year == 2025 for r in items) / n * 100:.2f}%"
    assert got["unit_fob"].validity == f"{sum(r['unit_fob'] >= 0 for r in items) / n * 100:.2f}%"


def test_late_lines(spark, folder, m):
    periods = {f["file_name"]: f["period"] for f in m["source_files"] if f["source"] == "items"}
    read = {r["file_name"] for r in m["items_raw"]}
    want = {}
    for f in read:
        start = dt.date.fromisoformat(periods[f] + "-01")
        lags = [(start - d).days for r in m["items_raw"] if r["file_name"] == f for d in [model.parse_date(r["accepted_raw"])] if d is not None and d < start]
        want[f] = (periods[f], len(lags), max(lags) if lags else None)
    got = {r.file_name: (r.period, r.late_lines, r.max_days_late) for r in jobs.late_item_lines(spark, folder).collect()}
    assert got == want


def test_request_log(spark, folder, m):
    reqs = m["range_requests"]
    want = {}
    for q in reqs:
        if q["start_date"] is None or q["end_date"] is None:
            want[q["request_id"]] = "missing_bound"
        elif q["start_date"] > q["end_date"]:
            want[q["request_id"]] = "reversed"
    assert {r.request_id: r.reason for r in jobs.invalid_range_requests(spark, folder).collect()} == want
    groups = Counter((q["endpoint"], q["start_date"], q["end_date"]) for q in reqs)
    got = {(r.endpoint, r.start_date, r.end_date): r.requests for r in jobs.distinct_range_requests(spark, folder).collect()}
    assert got == dict(groups)


def test_package_quality_report(spark, folder, m):
    packs = m["packs"]
    n = len(packs)
    got = {r.column_name: r for r in jobs.package_quality_report(spark, folder).collect()}
    assert set(got) == {"declaration_id", "accepted_on", "package_count"}
    for col in got:
        assert got[col].total_rows == n
        assert got[col].uniqueness == f"{len({r[col] for r in packs}) / n * 100:.2f}%"
    assert got["accepted_on"].validity_check == "percentage_in_2025"
    assert got["accepted_on"].validity == f"{sum(r['accepted_on'].year == 2025 for r in packs) / n * 100:.2f}%"
    assert got["package_count"].validity is None


def test_integral_column_types(spark, folder, m):
    items_raw, packs_raw = m["items_raw"], m["packs_raw"]
    fields = list(model.ITEM_FIELDS)
    good = []
    for t in {tuple(r[f] for f in fields) for r in items_raw}:
        r = dict(zip(fields, t))
        if model.parse_date(r["accepted_raw"]) is not None and model.parse_id(r["declaration_raw"]) is not None:
            good.append(r)
    want = {}
    for col, raw in (("total_weight", "total_weight_raw"), ("exporter_id", "exporter_raw"), ("tariff_code", "tariff_raw"),
                     ("item_weight", "item_weight_raw"), ("unit_fob", "unit_fob_raw")):
        vals = [model.parse_number(r[raw], ",") or 0.0 for r in good]
        want[("items", col)] = all(v == int(v) for v in vals)
    pfields = list(model.PACKAGE_FIELDS)
    pgood = []
    for t in {tuple(r[f] for f in pfields) for r in packs_raw}:
        r = dict(zip(pfields, t))
        if model.parse_date(r["accepted_raw"]) is not None and model.parse_id(r["declaration_raw"]) is not None:
            pgood.append(r)
    want[("packages", "package_count")] = all(
        (model.parse_number(r["count_raw"], ".") or 0.0) == int(model.parse_number(r["count_raw"], ".") or 0.0) for r in pgood
    )
    got = {(r.source, r.column_name): r.all_whole for r in jobs.integral_column_types(spark, folder).collect()}
    assert got == want
    types = {(r.source, r.column_name): r.narrowed_type for r in jobs.integral_column_types(spark, folder).collect()}
    assert all(types[k] == ("bigint" if v else "double") for k, v in want.items())


def test_raw_item_quality_report(spark, folder, m):
    fields = list(model.ITEM_FIELDS)
    tuples = [dict(zip(fields, t)) for t in {tuple(r[f] for f in fields) for r in m["items_raw"]}]
    n = len(tuples)
    got = {r.column_name: r for r in jobs.raw_item_quality_report(spark, folder).collect()}
    for col in fields:
        nn = sum(r[col] is not None for r in tuples)
        d = len({r[col] for r in tuples if r[col] is not None})
        assert got[col].completeness == f"{nn / n * 100:.2f}%", col
        assert got[col].uniqueness == f"{d / n * 100:.2f}%", col
    in_2025 = sum(1 for r in tuples if (model.parse_date(r["accepted_raw"]) or dt.date.min).year == 2025)
    assert got["accepted_raw"].validity == f"{in_2025 / n * 100:.2f}%"
    positive = sum(1 for r in tuples if (v := model.parse_number(r["unit_fob_raw"], ",")) is not None and v >= 0)
    assert got["unit_fob_raw"].validity == f"{positive / n * 100:.2f}%"


def test_monthly_quality_report(spark, folder, m):
    by_month = defaultdict(list)
    for r in m["items"]:
        by_month[(r["accepted_on"].year, r["accepted_on"].month)].append(r)
    got = {(r.year, r.month, r.column_name): r for r in jobs.monthly_quality_report(spark, folder).collect()}
    assert {(y, mo) for y, mo, _ in got} == set(by_month)
    for (y, mo), rows in by_month.items():
        n = len(rows)
        r = got[(y, mo, "declaration_id")]
        assert r.total_rows == n
        assert r.uniqueness == f"{len({x['declaration_id'] for x in rows}) / n * 100:.2f}%"
        assert got[(y, mo, "accepted_on")].validity == ("100.00%" if y == 2025 else "0.00%")


def test_approximations(spark, folder, m):
    items = m["items"]
    by_day = defaultdict(list)
    for r in items:
        by_day[r["accepted_on"]].append(r["unit_fob"])
    for r in jobs.approx_daily_fob_quantiles(spark, folder).collect():
        vals = sorted(by_day[r.accepted_on])
        n = len(vals)
        assert r.items == n
        for q, got in ((0.5, r.median_fob), (0.9, r.p90_fob)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1
    for r in jobs.approx_item_uniqueness(spark, folder).collect():
        exact = len({x[r.column_name] for x in items})
        assert r.total_rows == len(items) and abs(r.distinct_estimate - exact) <= 0.05 * exact
    weeks = defaultdict(list)
    for r in items:
        weeks[model.week(r["accepted_on"])].append(r["exporter_id"])
    for r in jobs.approx_weekly_active_exporters(spark, folder).collect():
        exact = len(set(weeks[r.week]))
        assert r.items == len(weeks[r.week]) and abs(r.exporters_estimate - exact) <= 0.05 * exact
    totals = defaultdict(Decimal)
    for r in items:
        totals[(model.week(r["accepted_on"]), r["exporter_id"])] += model.exact(r["unit_fob"])
    week_total = defaultdict(Decimal)
    for (w, _), t in totals.items():
        week_total[w] += t
    got = {(r.week, r.exporter_id): r.estimated_share for r in jobs.approx_weekly_heavy_exporters(spark, folder).collect()}
    for (w, k), t in totals.items():
        if week_total[w] <= 0:
            assert (w, k) not in got
            continue
        share = float(t / week_total[w] * 100)
        if share >= 5:
            assert (w, k) in got and abs(got[(w, k)] - share) <= 0.05 * share
        elif share < 4:
            assert (w, k) not in got
