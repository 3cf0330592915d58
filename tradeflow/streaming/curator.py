"""Batch-by-batch curation of streamed source lines.

A :class:`StreamCurator` applies, inside ``foreachBatch``, the same rules as
the batch curation: per-file rules on the files of the batch, parsing,
repeat removal within the batch and against the tuples that earlier batches
had in the same months, validation. New distinct tuples are appended to the ``seen`` table
(which is the memory of raw tuples across files), good rows to ``good`` and
rejects to ``rejects``, each under the batch id so a redone batch replaces
its own output.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.curation import RunClock, good_rows, is_valid, rejected_rows, typed, with_parsed
from tradeflow.sources.lines import file_summary, scan_source
from tradeflow.specs import SourceSpec
from tradeflow.streaming.state import BatchTable

log = logging.getLogger(__name__)


def null_safe_anti_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` whose tuple over ``cols`` is not in ``right``, nulls
    equal. Null-safe equalities become the join keys of a shuffle join."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols])
    return left.join(r, cond, "left_anti")


class StreamCurator:
    def __init__(self, spark: SparkSession, spec: SourceSpec, source_files: DataFrame, root: str):
        self.spark = spark
        self.spec = spec
        self.source_files = source_files.where(F.col("source") == spec.name)
        self.files = {r.file_name for r in self.source_files.select("file_name").collect()}
        root = f"{root.rstrip('/')}/{spec.name}"
        probe = self._tuples(self.spark.createDataFrame([], self._raw_schema()))
        self.seen = BatchTable(spark, f"{root}/seen", probe.schema, by=("_month",))
        good_schema = good_rows(probe, spec, RunClock.now()).schema
        self.good = BatchTable(spark, f"{root}/good", good_schema)
        self.rejects = BatchTable(spark, f"{root}/rejects", rejected_rows(probe, spec).schema)
        counts = "file_name string, source string, good_lines bigint, rejected_lines bigint"
        self.file_counts = BatchTable(spark, f"{root}/file_counts", counts)

    def _raw_schema(self) -> str:
        return ", ".join(f"`{c}` string" for c in self.spec.raw_columns)

    def _tuples(self, scan: DataFrame) -> DataFrame:
        """Distinct parsed tuples with their validity and month (0 without a date)."""
        day = next(c for c, raw in self.spec.output if raw == self.spec.date_field)
        month = F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))
        return typed(scan, self.spec).withColumns({"_valid": is_valid(self.spec), "_month": month})

    def readable_in_batch(self, lines: DataFrame) -> list[str]:
        """Files of this source in the batch that pass the file rules."""
        rows = file_summary(lines.where(F.col("file_name").isin(*self.files)), self.spec).collect()
        kept = []
        for r in rows:
            if r.nonblank_lines and r.first_line_fields >= self.spec.min_fields:
                kept.append(r.file_name)
            else:
                log.warning("source %s: file %s skipped in stream", self.spec.name, r.file_name)
        return sorted(kept)

    def process(
        self,
        lines: DataFrame,
        batch_id: int,
        clock: RunClock,
        counts_only: bool = False,
        with_counts: bool = False,
        with_rejects: bool = True,
    ) -> DataFrame | None:
        """Curate this source's lines of one batch; returns the new good rows
        as written (None when the batch has no readable file).

        ``with_counts`` also records good and rejected lines per file;
        ``counts_only`` records only those; ``with_rejects`` sends the new
        rejected tuples to the side table.
        """
        files = self.readable_in_batch(lines) if self.files else []
        if not files:
            for table in (self.seen, self.good, self.rejects, self.file_counts):
                table.write(self.spark.createDataFrame([], table.schema), batch_id)
            return None
        scan = scan_source(lines, self.source_files, self.spec, files)
        cols = self.spec.raw_columns

        if with_counts or counts_only:
            parsed = with_parsed(scan, self.spec, keep=("file_name",))
            counts = parsed.groupBy("file_name").agg(
                F.count_if(is_valid(self.spec)).alias("good_lines"),
                F.count_if(~is_valid(self.spec)).alias("rejected_lines"),
            )
            self.file_counts.write(
                counts.select("file_name", F.lit(self.spec.name).alias("source"), "good_lines", "rejected_lines"),
                batch_id,
            )
        if counts_only:
            return None

        tuples = self._tuples(scan).checkpoint()
        # Equal tuples have equal dates, so only the months of this batch can hold repeats of it.
        months = [r._month for r in tuples.select("_month").distinct().collect()]
        seen = self.seen.read_before(batch_id).where(F.col("_month").isin(months))
        self.seen.write(null_safe_anti_join(tuples, seen, cols), batch_id)
        written = self.spark.read.schema(self.seen.schema).parquet(f"{self.seen.root}/batch={batch_id}")
        if with_rejects:
            self.rejects.write(rejected_rows(written.where(~F.col("_valid")), self.spec), batch_id)
        self.good.write(good_rows(written.where(F.col("_valid")), self.spec, clock), batch_id)
        return self.spark.read.schema(self.good.schema).parquet(f"{self.good.root}/batch={batch_id}")
