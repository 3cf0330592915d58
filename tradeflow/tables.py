"""The input tables and the curated relations every question starts from.

:class:`Inputs` names the four tables a deployment provides: the two line
tables (one row per delivered line), the list of configured source files and
the log of range questions. :class:`Curated` derives the scans, the curated
tables and the fact table from them, lazily and once per object.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.curation import RunClock, curate, rejects
from tradeflow.sources.lines import (
    LINE_SCHEMA,
    RANGE_REQUESTS_SCHEMA,
    SOURCE_FILES_SCHEMA,
    readable_files,
    scan_source,
)
from tradeflow.specs import ITEMS, PACKAGES, SourceSpec

ITEM_LINES = "export_item_lines"
PACKAGE_LINES = "package_lines"
SOURCE_FILES = "source_files"
RANGE_REQUESTS = "range_requests"


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    """One stored input table, read with its declared schema when given (the
    schema is then never taken from the files)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    item_lines: DataFrame
    package_lines: DataFrame
    source_files: DataFrame
    range_requests: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Inputs":
        """Read the input tables stored as ``<name>.parquet`` under a folder."""
        return cls(
            item_lines=read_table(spark, base_dir, ITEM_LINES, LINE_SCHEMA),
            package_lines=read_table(spark, base_dir, PACKAGE_LINES, LINE_SCHEMA),
            source_files=read_table(spark, base_dir, SOURCE_FILES, SOURCE_FILES_SCHEMA),
            range_requests=read_table(spark, base_dir, RANGE_REQUESTS, RANGE_REQUESTS_SCHEMA),
        )

    @classmethod
    def from_text_files(
        cls,
        spark: SparkSession,
        item_paths: list[str],
        package_paths: list[str],
        source_files: DataFrame,
        range_requests: DataFrame | None = None,
        quoted_breaks: bool = False,
    ) -> "Inputs":
        """Inputs straight from delivered text files (see
        :mod:`tradeflow.sources.text_files`); ``source_files`` lists them by
        base name. With ``quoted_breaks``, quoted fields may hold line breaks."""
        from tradeflow.sources.text_files import read_line_files, read_record_files

        read = lambda paths, spec: read_record_files(spark, paths, spec) if quoted_breaks else read_line_files(spark, paths)
        return cls(
            item_lines=read(item_paths, ITEMS),
            package_lines=read(package_paths, PACKAGES),
            source_files=source_files,
            range_requests=range_requests,
        )

    def lines_for(self, spec: SourceSpec) -> DataFrame:
        return self.item_lines if spec.name == ITEMS.name else self.package_lines


@dataclass(eq=False)
class Curated:
    """Scans, curated tables and facts derived from one set of inputs.

    File checks run once per source (a small aggregate whose per-file result
    is collected); everything else stays lazy and each relation is built
    once per object.
    """

    inputs: Inputs
    clock: RunClock = field(default_factory=RunClock.now)
    item_spec: SourceSpec = ITEMS
    package_spec: SourceSpec = PACKAGES

    @cached_property
    def item_files(self) -> list[str]:
        return readable_files(self.inputs.item_lines, self.inputs.source_files, self.item_spec)

    @cached_property
    def package_files(self) -> list[str]:
        return readable_files(self.inputs.package_lines, self.inputs.source_files, self.package_spec)

    @cached_property
    def item_scan(self) -> DataFrame:
        return scan_source(self.inputs.item_lines, self.inputs.source_files, self.item_spec, self.item_files)

    @cached_property
    def package_scan(self) -> DataFrame:
        return scan_source(
            self.inputs.package_lines, self.inputs.source_files, self.package_spec, self.package_files
        )

    @cached_property
    def items(self) -> DataFrame:
        return curate(self.item_scan, self.item_spec, self.clock)

    @cached_property
    def packages(self) -> DataFrame:
        return curate(self.package_scan, self.package_spec, self.clock)

    @cached_property
    def item_rejects(self) -> DataFrame:
        return rejects(self.item_scan, self.item_spec)

    @cached_property
    def package_rejects(self) -> DataFrame:
        return rejects(self.package_scan, self.package_spec)

    @cached_property
    def facts(self) -> DataFrame:
        return item_facts(self.items)


def item_facts(items: DataFrame, with_partitions: bool = False) -> DataFrame:
    """The typed fact table every analytic question reads: one row per
    curated item, repeats kept. ``with_partitions`` keeps ``year`` and
    ``month`` for publishing the table in year-month folders."""
    extra = ["year", "month"] if with_partitions else []
    return items.select(
        "accepted_on",
        "declaration_id",
        "exporter_id",
        "tariff_code",
        F.col("unit_fob").cast("double").alias("unit_fob"),
        F.col("item_weight").cast("double").alias("item_weight"),
        *extra,
    )
