"""A ledger of deliveries: what each item file added, so that totals as of any delivery are sums of bookings.

Tables below the ledger's folder, each with one folder for every run::

    tuples/    a digest of each distinct raw tuple with its values, by month
    bookings/  items and unit FOB per file, day and exporter
    files/     the files that a run booked, written last: its commit record

A run that was stopped has no commit record, so the next one has its number
and overwrites what it left. A run compares its tuples only with those of the
same months, and answers read bookings, never tuples or raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.calendar import as_date, days_between, week_label
from tradeflow.functions.numeric import EXACT_TYPE, exact_parts
from tradeflow.operators.curation import is_valid, timestamp, with_parsed
from tradeflow.operators.rankings import rank_within_week
from tradeflow.operators.revisions import with_arrival
from tradeflow.operators.trends import trend_of
from tradeflow.session import scratch_path
from tradeflow.sources.lines import first_line_widths, scan_source
from tradeflow.specs import ITEMS
from tradeflow.streaming.state import BatchTable
from tradeflow.tables import Inputs

_FILE = "file_name string, arrived_at timestamp_ntz"
_TUPLES = f"digest binary, {_FILE}, accepted_on date, exporter_id bigint, unit_fob double, _month int"
_BOOKINGS = f"{_FILE}, accepted_on date, exporter_id bigint, items bigint, fob_exact {EXACT_TYPE}, fob_huge double"


def tuple_digest(columns: list[str]):
    """A digest of a raw tuple; lengths keep apart what joining the fields would make equal."""
    return F.unhex(F.md5(F.concat(*[F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns])))


def fob_total(exact: str = "fob_exact", huge: str = "fob_huge"):
    """The total over bookings; each part is added by itself, so no digit is lost between them."""
    return F.coalesce(F.try_sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(huge), F.lit(0.0))


class DeliveryLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.tuples = BatchTable(spark, f"{root}/tuples", _TUPLES, by=("_month",))
        self.booked = BatchTable(spark, f"{root}/bookings", _BOOKINGS)
        self.files = BatchTable(spark, f"{root}/files", _FILE)
        self.spark = spark

    def book(self, inputs: Inputs, until: dt.datetime | None = None) -> list[str]:
        """Book the item files that arrived by ``until`` and aren't booked yet; returns their names.

        A tuple belongs to the first of its files, by arrival and then by name; later
        copies add nothing. Missing and too narrow files are left for a later run.
        """
        run = self.files.last_batch() + 1
        listed = inputs.source_files.where(F.col("source") == ITEMS.name)
        listed = listed if until is None else listed.where(F.col("arrived_at") <= timestamp(until))
        done = {r.file_name for r in self.files.read_before(run).select("file_name").collect()}
        new = sorted({r.file_name for r in listed.select("file_name").collect()} - done)
        new = [name for name, width in first_line_widths(inputs.item_lines, ITEMS, new).items() if width >= ITEMS.min_fields]
        if not new:
            return []
        scan = with_arrival(scan_source(inputs.item_lines, listed, ITEMS, new), listed, new)
        values = ["accepted_on", "declaration_id", "exporter_id", "unit_fob"]
        rows = (
            with_parsed(scan, ITEMS, keep=("arrived_at", "file_name"))
            .groupBy(*ITEMS.raw_columns)
            .agg(F.min(F.struct("arrived_at", "file_name")).alias("first"), *[F.any_value(c).alias(c) for c in values])
            .where(is_valid(ITEMS))
            .select(
                tuple_digest(ITEMS.raw_columns).alias("digest"), "first.file_name", "first.arrived_at", "accepted_on", "exporter_id", "unit_fob",
                (F.year("accepted_on") * 100 + F.month("accepted_on")).alias("_month"),
            )
        )
        if run > 1:
            rows = rows.checkpoint()
            # Equal tuples have equal dates, so only the months of this run can hold them.
            months = [r._month for r in rows.select("_month").distinct().collect()]
            known = self.tuples.read_before(run).where(F.col("_month").isin(months)).select("digest")
            rows = rows.join(known, "digest", "left_anti")
        self.tuples.write(rows, run)
        exact, huge = exact_parts(F.col("unit_fob"))
        added = self.tuples.read_batch(run).groupBy("file_name", "arrived_at", "accepted_on", "exporter_id").agg(
            F.count(F.lit(1)).alias("items"), exact.alias("fob_exact"), huge.alias("fob_huge")
        )
        self.booked.write(added, run)
        self.files.write(listed.where(F.col("file_name").isin(new)).select("file_name", "arrived_at").coalesce(1), run)
        return new

    def bookings(self, as_of: dt.datetime | None = None) -> DataFrame:
        """All bookings, or those of the files that had arrived by ``as_of``."""
        rows = self.booked.read_before(self.files.last_batch() + 1)
        return rows if as_of is None else rows.where(F.col("arrived_at") <= timestamp(as_of))

    def daily_fob_trend(self, start, end, as_of: dt.datetime | None = None) -> DataFrame:
        """The daily FOB trend as it stood at ``as_of``."""
        per_day = days_between(self.bookings(as_of), None, as_date(end)).groupBy("accepted_on")
        return trend_of(per_day.agg((fob_total() / F.sum("items")).alias("average_fob")), start, end)

    def weekly_exporter_ranking(self, as_of: dt.datetime | None = None) -> DataFrame:
        """The weekly exporter ranking as it stood at ``as_of``."""
        totals = self.bookings(as_of).groupBy(week_label(F.col("accepted_on")).alias("week"), "exporter_id").agg(fob_total().alias("total_fob"))
        return rank_within_week(totals, "exporter_id")


def delivery_ledger(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Book all item files that have arrived and return the bookings: per file, day and exporter, items and unit FOB added."""
    ledger = DeliveryLedger(spark, work_dir or scratch_path(spark, "ledger"))
    ledger.book(Inputs.load(spark, base_dir))
    total = F.coalesce(F.col("fob_exact").cast("double"), F.lit(0.0)) + F.coalesce("fob_huge", F.lit(0.0))
    return ledger.bookings().select("file_name", "arrived_at", "accepted_on", "exporter_id", "items", total.alias("fob_sum"))
