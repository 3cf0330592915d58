"""Incremental refresh: merge newly arrived source files into the curated
tables, replacing only the year-month partitions that receive rows.

Layout under the warehouse folder, per source (``items``, ``packages``)::

    <source>/                       the curated table, partitioned by year, month
    _tuples/<source>/run=<n>/       distinct raw tuples first seen in run n,
                                    with parsed values, a validity flag and the
                                    run's audit times, by year and month
    rejects/<source>/run=<n>/       that run's new rejects, Latin-1 text
    _runs/run=<n>/                  the files run n took (its commit record)

A run takes the configured files that arrived no later than its cutoff and
were not taken by a committed run, in arrival order. Their distinct tuples
are compared (null-safe) with every tuple seen before, so a repeat from an
earlier file is never added twice, wherever it went. Each affected month is
rebuilt from the committed tuple folders plus the run's own, then swapped in
with a dynamic partition overwrite; the run is committed last by writing its
record. Every write is an overwrite of a run-numbered folder, so redoing an
interrupted run reproduces the same state: a rerun takes each file once.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.operators.curation import RunClock, good_rows, is_valid, rejected_rows, timestamp, typed
from tradeflow.operators.diagnostics import reject_lines
from tradeflow.plans.warehouse import write_latin1_text, write_partitioned
from tradeflow.session import scratch_path
from tradeflow.sources.lines import file_summary, scan_source
from tradeflow.specs import ITEMS, PACKAGES, SourceSpec
from tradeflow.streaming.curator import null_safe_anti_join
from tradeflow.tables import Inputs

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("cutoff", T.TimestampNTZType()),
    T.StructField("read_at", T.TimestampNTZType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])

DEFAULT_CUTOFFS = (dt.datetime(2025, 2, 28), dt.datetime(2025, 6, 1))


class IncrementalWarehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- run log --------------------------------------------------------------

    def _committed_runs(self) -> list[int]:
        base = self._path(f"{self.root}/_runs")
        if not self._fs.exists(base):
            return []
        runs = []
        for st in self._fs.listStatus(base):
            name = st.getPath().getName()
            if name.startswith("run=") and self._fs.exists(self._path(st.getPath(), "_SUCCESS")):
                runs.append(int(name.split("=", 1)[1]))
        return sorted(runs)

    def run_log(self) -> DataFrame:
        runs = self._committed_runs()
        if not runs:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(*[f"{self.root}/_runs/run={r}" for r in runs])

    def _tuples(self, spec: SourceSpec, runs: list[int], schema) -> DataFrame:
        paths = [f"{self.root}/_tuples/{spec.name}/run={r}" for r in runs]
        paths = [p for p in paths if self._fs.exists(self._path(p))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        read = self.spark.read.schema(schema).option("basePath", f"{self.root}/_tuples/{spec.name}").parquet(*paths)
        return read.select(*schema.names)

    # -- one run ----------------------------------------------------------------

    def run(self, inputs: Inputs, cutoff: dt.datetime, clock: RunClock | None = None) -> list:
        """Take the files arrived by ``cutoff`` not yet taken; merge them."""
        clock = clock or RunClock.now()
        committed = self._committed_runs()
        run = (committed[-1] + 1) if committed else 1
        # A file recorded as missing may still be delivered.
        taken = {r.file_name for r in self.run_log().where(F.col("status") != "missing").select("file_name").collect()}
        listed = (
            inputs.source_files.where(F.col("arrived_at") <= F.lit(cutoff))
            .select("file_name", "source", "arrived_at")
            .collect()
        )
        new_files = sorted((r for r in listed if r.file_name not in taken), key=lambda r: (r.arrived_at, r.file_name))
        records = []
        for spec in (ITEMS, PACKAGES):
            files = [r for r in new_files if r.source == spec.name]
            if files:
                records += self._merge_source(inputs, spec, files, run, clock)
        if not records:
            records = [(None, None, None, "nothing_new")]
        rows = [(run, f, s, a, st, cutoff, clock.read_at, clock.processed_at) for f, s, a, st in records]
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/_runs/run={run}"
        )
        return records

    def _merge_source(self, inputs: Inputs, spec: SourceSpec, files, run: int, clock: RunClock) -> list:
        names = [r.file_name for r in files]
        lines = inputs.lines_for(spec).where(F.col("file_name").isin(names))
        summary = {r.file_name: r for r in file_summary(lines, spec).collect()}
        readable, records = [], []
        for r in files:
            s = summary.get(r.file_name)
            status = "missing" if s is None or not s.nonblank_lines else (
                "narrow" if s.first_line_fields < spec.min_fields else "read"
            )
            if status == "read":
                readable.append(r.file_name)
            else:
                log.warning("source %s: file %s skipped (%s)", spec.name, r.file_name, status)
            records.append((r.file_name, spec.name, r.arrived_at, status))
        if not readable:
            return records

        scan = scan_source(lines, inputs.source_files, spec, readable)
        batch = typed(scan, spec).withColumn("_valid", is_valid(spec))
        day_col = next(c for c, raw in spec.output if raw == spec.date_field)
        batch = batch.withColumn("_year", F.year(day_col)).withColumn("_month", F.month(day_col))
        batch = batch.withColumns({"_read_at": timestamp(clock.read_at), "_processed_at": timestamp(clock.processed_at)})
        batch = batch.checkpoint()
        # Equal raw tuples have equal dates, so only the batch's own months can hold repeats.
        months = batch.select("_year", "_month").distinct().collect()
        own = F.lit(False)
        for m in months:
            own = own | (F.col("_year").eqNullSafe(F.lit(m._year)) & F.col("_month").eqNullSafe(F.lit(m._month)))
        seen = self._tuples(spec, self._committed_runs(), batch.schema).where(own)
        new = null_safe_anti_join(batch, seen, spec.raw_columns)
        tuples_dir = f"{self.root}/_tuples/{spec.name}/run={run}"
        new.write.mode("overwrite").partitionBy("_year", "_month").parquet(tuples_dir)
        fresh = self.spark.read.schema(batch.schema).parquet(tuples_dir)

        write_latin1_text(
            reject_lines(rejected_rows(fresh.where(~F.col("_valid")), spec), spec),
            f"{self.root}/rejects/{spec.name}/run={run}",
            spec.encoding,
        )
        months = [
            (m._year, m._month)
            for m in fresh.where(F.col("_valid")).select("_year", "_month").distinct().collect()
        ]
        if months:
            self._rebuild_months(spec, run, months, batch.schema)
        return records

    def _rebuild_months(self, spec: SourceSpec, run: int, months, schema) -> None:
        """Rebuild the touched months from all tuples of committed runs and
        this run, read as one table; each carries its own run's audit times."""
        wanted = F.struct("_year", "_month").isin(*[F.struct(F.lit(y), F.lit(m)) for y, m in months])
        tuples = self._tuples(spec, self._committed_runs() + [run], schema).where(F.col("_valid") & wanted)
        rows = good_rows(tuples, spec, RunClock(F.col("_read_at"), F.col("_processed_at")))
        write_partitioned(rows, f"{self.root}/{spec.name}", overwrite_mode="dynamic")

    def table(self, spec: SourceSpec) -> DataFrame:
        """A curated table as published, in its declared column order."""
        return self.spark.read.parquet(f"{self.root}/{spec.name}").select(*spec.curated_columns)

    def items(self) -> DataFrame:
        return self.table(ITEMS)

    def packages(self) -> DataFrame:
        return self.table(PACKAGES)


def incremental_refresh(
    spark: SparkSession,
    base_dir: str,
    cutoffs=DEFAULT_CUTOFFS,
    work_dir: str | None = None,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Run the incremental refresh once per cutoff, in order, into a fresh
    warehouse folder; returns the curated items table after the last run.
    ``cutoff`` asks for a single run up to that time."""
    cutoffs = cutoffs if cutoff is None else (cutoff,)
    inputs = Inputs.load(spark, base_dir)
    warehouse = IncrementalWarehouse(spark, work_dir or scratch_path(spark, "incremental"))
    for cutoff in cutoffs:
        warehouse.run(inputs, cutoff)
    return warehouse.items()
