"""Reading delivered text files into line tables, on files written here.

The file contents are made up for the test: Latin-1 bytes, quoted fields,
blank lines and mixed line endings."""

from __future__ import annotations

import contextlib
import dataclasses
import datetime as dt
import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from tradeflow.operators.curation import curate, rejects
from tradeflow.sources import text_files
from tradeflow.sources.lines import SOURCE_FILES_SCHEMA, NoReadableFile, scan_source
from tradeflow.sources.text_files import read_line_files, read_record_files
from tradeflow.specs import ITEMS, PACKAGES


def item_line(date: str, ident: str, fob: str, name: str = "") -> bytes:
    fields = [""] * 67
    fields[0], fields[1], fields[11], fields[66] = date, ident, name, fob
    return ";".join(fields).encode("latin-1")


def test_lines_and_numbers(spark, work_dir):
    path = os.path.join(work_dir, "expo.txt")
    with open(path, "wb") as fh:
        fh.write(b"a\xd1;b\r\n\r\n  \n\"q;\"\"r\"\"\";z\nlast")
    got = sorted((r.file_name, r.line_no, bytes(r.line)) for r in read_line_files(spark, path).collect())
    assert got == [
        ("expo.txt", 1, b"a\xd1;b"),
        ("expo.txt", 2, b""),
        ("expo.txt", 3, b"  "),
        ("expo.txt", 4, b'"q;""r""";z'),
        ("expo.txt", 5, b"last"),
    ]


def test_line_numbers_across_splits(spark, work_dir):
    path = os.path.join(work_dir, "big.txt")
    n = 40_000
    with open(path, "wb") as fh:
        fh.write(b"".join(b"%d;line\n" % i for i in range(1, n + 1)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_line_files(spark, path)
        rows = df.select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == n
    assert all(int(bytes(r.line).split(b";")[0]) == r.line_no for r in rows)


def test_curation_from_text_files(spark, work_dir):
    items = os.path.join(work_dir, "expo_2025_04.txt")
    with open(items, "wb") as fh:
        fh.write(b"\r\n".join([
            item_line("01042025", "7", "10,5", "CAÑA S.A."),
            item_line("01042025", "7", "10,5", "CAÑA S.A."),
            b"",
            item_line("31022025", "8", "1"),
            item_line(" 2042025", "9", "2"),
        ]))
    packs = os.path.join(work_dir, "bult_2025_04.txt")
    with open(packs, "wb") as fh:
        fh.write(b"7;01042025;1;CAJAS;3;\"LOTE \"\"A\"\";B\"\n")
    when = dt.datetime(2025, 5, 1)
    files = spark.createDataFrame(
        [("expo_2025_04.txt", "items", "2025-04", when, ";", ",", "ISO-8859-1"),
         ("bult_2025_04.txt", "packages", "2025-04", when, ";", ".", "ISO-8859-1")],
        SOURCE_FILES_SCHEMA,
    )
    item_scan = scan_source(read_line_files(spark, items), files, ITEMS)
    good = {(r.accepted_on, r.declaration_id, r.unit_fob) for r in curate(item_scan, ITEMS).collect()}
    assert good == {(dt.date(2025, 4, 1), 7, 10.5), (dt.date(2025, 4, 2), 9, 2.0)}
    assert rejects(item_scan, ITEMS).count() == 1
    pack = curate(scan_source(read_line_files(spark, packs), files, PACKAGES), PACKAGES).first()
    assert (pack.declaration_id, pack.package_count) == (7, 3)


def test_missing_paths(spark, work_dir):
    path = os.path.join(work_dir, "present.txt")
    with open(path, "wb") as fh:
        fh.write(b"x;y\n")
    got = read_line_files(spark, [path, os.path.join(work_dir, "absent.txt")]).collect()
    assert [r.file_name for r in got] == ["present.txt"]
    with pytest.raises(NoReadableFile):
        read_line_files(spark, [os.path.join(work_dir, "absent.txt")])


def small_splits(spark, size: int):
    """Read files in splits of ``size`` bytes while this lasts."""
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(size), "spark.sql.files.openCostInBytes": "0"})


@contextlib.contextmanager
def settings(spark, wanted):
    previous = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("split", [40, 300, 1 << 20])
def test_quoted_line_breaks(spark, work_dir, split):
    """Records over any number of splits, equal to those that the csv module reads."""
    rng = random.Random(split)
    plain, inner = ["", "a", "7", 'in"side', 'end"', " x"], ["", "b", ";", "\n", '""', "\r", "\n\n", '";"'.replace('"', '""'), "c\xd1"]
    quoted = lambda: '"' + "".join(rng.choices(inner, k=rng.randint(0, 8))) + '"'
    records = [";".join(rng.choice([rng.choice(plain), quoted()]) for _ in range(5)) for _ in range(300)]
    path = os.path.join(work_dir, "packs.txt")
    with open(path, "wb") as fh:
        fh.write("".join(r + "\n" for r in records).encode("latin-1"))
    # Six fields never come together in one line here, so nothing but quotes parts records.
    spec = dataclasses.replace(PACKAGES, min_fields=10**6)
    with small_splits(spark, split):
        got = sorted((r.line_no, bytes(r.line).decode("latin-1")) for r in read_record_files(spark, path, spec).collect())
    assert [text for _, text in got] == records
    assert [n for n, _ in got] == [1 + sum(r.count("\n") + 1 for r in records[:i]) for i in range(len(records))]


@pytest.mark.parametrize("lines", [1, 7])
def test_quoted_line_breaks_over_parts_of_a_file(spark, work_dir, monkeypatch, lines):
    monkeypatch.setattr(text_files, "PART_LINES", lines)
    test_quoted_line_breaks(spark, work_dir, 1000)
    test_a_stray_quote_spoils_its_own_record_only(spark, work_dir)


def test_no_task_gets_a_whole_file_split(spark, work_dir, monkeypatch):
    """A compressed file is a single split; many tasks still share the search for open quotes in it."""
    path = os.path.join(work_dir, "packs.txt.gz")
    n = 400_000
    with gzip.open(path, "wb", compresslevel=1) as fh:
        fh.write(b"".join(b"%d;b\n" % i for i in range(n)))
    shares, state_before = [], text_files._state_before

    def watched(rows, part, order, name):
        found = state_before(rows, part, order, name)
        if name == "open":
            by_task = found.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("lines"), F.max("open"))
            shares.extend(r.lines for r in by_task.collect())
        return found

    monkeypatch.setattr(text_files, "_state_before", watched)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert read_record_files(spark, path, PACKAGES).count() == n
    assert sum(shares) == n
    assert max(shares) < n / 2


def test_a_stray_quote_spoils_its_own_record_only(spark, work_dir):
    path = os.path.join(work_dir, "packs.txt")
    lines = ['1;01042025;1;"BOX;3;x', "2;01042025;1;BOX;3;x", '3;01042025;1;"A\nB";3;x', '4;01042025;1;"open;3;x', '5;01042025;1;"BOX";3;"y"']
    with open(path, "wb") as fh:
        fh.write("\r\n".join(lines).encode())
    for split in (25, 1 << 20):
        with small_splits(spark, split):
            assert {bytes(r.line).decode() for r in read_record_files(spark, path, PACKAGES).collect()} == set(lines)


def test_damaged_files_are_skipped_whole(spark, work_dir):
    body = b"".join(b"%d;line %d\n" % (i, i * i) for i in range(200_000))
    paths = [os.path.join(work_dir, name) for name in ("a.txt.gz", "b.txt.gz", "c.txt.gz", "d.txt")]
    for path in paths[:3]:
        with open(path, "wb") as fh:
            packed = gzip.compress(body)
            fh.write(packed[: len(packed) // 2] if path == paths[1] else packed)
    with open(paths[3], "wb") as fh:
        fh.write(b"x\n")
    got = read_line_files(spark, paths).groupBy("file_name").count().collect()
    assert {r.file_name: r["count"] for r in got} == {"a.txt": 200_000, "c.txt": 200_000, "d.txt": 1}
    with pytest.raises(NoReadableFile):
        read_line_files(spark, paths[1])
