"""A plain-Python model of the curation rules and the core questions.

It is written independently of the Spark code (a character-level field
tokenizer, ``datetime`` and ``Decimal`` parsing, a brute-force pair join)
and is only fast enough for the small test tables. The tests compare the
Spark jobs against it.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

import pyarrow.parquet as pq

TOKENS = {
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
}
WS = " \t\r\n\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"
NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
ITEM_FIELDS = {
    "accepted_raw": 0, "declaration_raw": 1, "total_weight_raw": 24, "exporter_raw": 28, "tariff_raw": 64,
    "item_weight_raw": 65, "unit_fob_raw": 66,
}
PACKAGE_FIELDS = {"declaration_raw": 0, "accepted_raw": 1, "count_raw": 4}
LO, HI = dt.date(1677, 9, 22), dt.date(2262, 4, 11)
I64 = 2**63


def read(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def tokenize(text: str) -> list[str]:
    """Split at ';' outside quotes; a field starting with '"' runs to its
    closing quote ('""' is a quote), then to the next ';'."""
    fields, i, n = [], 0, len(text)
    while True:
        buf = []
        if i < n and text[i] == '"':
            i += 1
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
        while i < n and text[i] != ";":
            buf.append(text[i])
            i += 1
        fields.append("".join(buf))
        if i >= n:
            return fields
        i += 1  # the separator


def is_blank(text: str) -> bool:
    return text.strip(" \t") == ""


def width(text: str) -> int:
    return 0 if is_blank(text) else len(tokenize(text))


def file_status(lines: list[dict], files: list[dict], source: str, min_fields: int) -> dict[str, tuple[str, int]]:
    by_file = defaultdict(list)
    for r in lines:
        text = bytes(r["line"]).decode("latin-1")
        if not is_blank(text):
            by_file[r["file_name"]].append((r["line_no"], text))
    out = {}
    for f in files:
        if f["source"] != source:
            continue
        got = sorted(by_file.get(f["file_name"], []))
        if not got:
            out[f["file_name"]] = ("missing", 0)
        elif width(got[0][1]) < min_fields:
            out[f["file_name"]] = ("narrow", 0)
        else:
            out[f["file_name"]] = ("read", len(got))
    return out


def scan(lines: list[dict], files: list[dict], source: str) -> list[dict]:
    fields = ITEM_FIELDS if source == "items" else PACKAGE_FIELDS
    min_fields = 67 if source == "items" else 5
    status = file_status(lines, files, source, min_fields)
    rows = []
    for r in lines:
        if status.get(r["file_name"], ("?",))[0] != "read":
            continue
        text = bytes(r["line"]).decode("latin-1")
        if is_blank(text):
            continue
        toks = tokenize(text)
        row = {"line_id": r["line_id"], "file_name": r["file_name"], "line_no": r["line_no"]}
        for name, pos in fields.items():
            v = toks[pos] if pos < len(toks) else None
            row[name] = None if v is None or v == "" or v in TOKENS else v
        rows.append(row)
    return rows


def trim(v):
    return None if v is None else v.strip(WS)


def parse_date(v):
    if v is None:
        return None
    t = trim(v)
    if len(t) < 8:
        t = t.rjust(8, "0")
    if not re.fullmatch(r"\d{8}", t):
        return None
    try:
        d = dt.date(int(t[4:]), int(t[2:4]), int(t[:2]))
    except ValueError:
        return None
    return d if LO <= d <= HI else None


def parse_id(v):
    if v is None:
        return None
    t = trim(v)
    if not NUM.fullmatch(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    if abs(d) >= Decimal("1e20"):
        return None
    n = int(d)  # truncates toward zero
    return n if -I64 <= n < I64 else None


def parse_number(v, mark: str):
    if v is None:
        return None
    t = trim(v)
    if mark != ".":
        t = t.replace(mark, ".")
    if not NUM.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def parse_int(v, mark: str):
    x = parse_number(v, mark)
    if x is None:
        return 0
    n = int(Decimal(x).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    return n if -I64 <= n < I64 else 0


def curate(raw: list[dict], source: str, legacy: bool = False):
    """(good rows, rejected raw tuples) over the distinct raw tuples."""
    fields = list(ITEM_FIELDS if source == "items" else PACKAGE_FIELDS)
    distinct = {tuple(r[f] for f in fields) for r in raw}
    good, bad = [], []
    for tup in distinct:
        r = dict(zip(fields, tup))
        day, ident = parse_date(r["accepted_raw"]), parse_id(r["declaration_raw"])
        if day is None or ident is None:
            bad.append(r)
            continue
        if source == "items":
            mark = "." if legacy else ","
            fob_raw, tariff_raw, exp_raw, tw_raw = (
                ("tariff_raw", "unit_fob_raw", "total_weight_raw", "exporter_raw")
                if legacy
                else ("unit_fob_raw", "tariff_raw", "exporter_raw", "total_weight_raw")
            )
            good.append({
                "accepted_on": day,
                "declaration_id": ident,
                "total_weight": parse_number(r[tw_raw], mark) or 0.0,
                "exporter_id": parse_int(r[exp_raw], mark),
                "tariff_code": parse_int(r[tariff_raw], mark),
                "item_weight": parse_number(r["item_weight_raw"], mark) or 0.0,
                "unit_fob": parse_number(r[fob_raw], mark) or 0.0,
            })
        else:
            good.append({"declaration_id": ident, "accepted_on": day, "package_count": parse_int(r["count_raw"], ".")})
    return good, bad


def exact(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_EVEN)


def week(d: dt.date) -> str:
    return d.strftime("%Y-%W")


def daily_trend(facts, start, end):
    per = defaultdict(list)
    for f in facts:
        per[f["accepted_on"]].append(f["unit_fob"])
    out, prev = {}, None
    for day in sorted(per):
        vals = per[day]
        avg = float(sum(exact(v) for v in vals) / len(vals))
        change = (avg - prev) / prev * 100 if prev is not None and prev > 0 else None
        if start <= day <= end:
            out[day.isoformat()] = (avg, change)
        prev = avg
    return out


def weekly_ranking(facts, start=None, end=None, key="exporter_id"):
    totals = defaultdict(Decimal)
    for f in facts:
        totals[(week(f["accepted_on"]), f[key])] += exact(f["unit_fob"])
    by_week = defaultdict(list)
    for (w, k), t in totals.items():
        by_week[w].append((k, t))
    out = {}
    for w, rows in by_week.items():
        if start is not None and not (week(start) <= w <= week(end)):
            continue
        for k, t in rows:
            rank = 1 + sum(1 for _, o in rows if o > t)
            out[(w, k)] = (rank, float(t))
    return out


def daily_package_weight(facts, packages):
    """Brute force over every item-package pair of equal declaration."""
    packs = defaultdict(list)
    for p in packages:
        packs[p["declaration_id"]].append(p["package_count"])
    num, den = defaultdict(Decimal), defaultdict(int)
    for f in facts:
        for c in packs.get(f["declaration_id"], []):
            num[f["accepted_on"]] += exact(f["item_weight"])
            den[f["accepted_on"]] += c
    return {d: (float(num[d]) / den[d] if den[d] != 0 else None) for d in num}
