"""Full refresh of the warehouse: read both sources, curate, publish.

Every version of the warehouse (see :mod:`tradeflow.plans.versions`) holds::

    items/            curated items, partitioned by year and month
    packages/         curated packages, partitioned by year and month
    item_facts/       the typed fact table the questions read, by year and month
    item_totals/      per declaration and day, weight and number of its items
    package_totals/   the same for its package lines; both in buckets by declaration
    rejects/items/    rejected item tuples as ';'-delimited Latin-1 text
    rejects/packages/ the same for packages
    quality/          the items profile; recommendations/ its flags

Each source's raw lines are read once: their distinct tuples are staged below
the session's checkpoint folder and feed both the curated table and the
rejects. Staging cuts the lineage, so an executor lost later never re-runs the
scan. All rows are counted while they are written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.operators.curation import RunClock, good_rows, is_valid, rejected_rows, with_parsed
from tradeflow.operators.diagnostics import reject_lines
from tradeflow.operators.packages import item_totals, package_totals
from tradeflow.operators.quality import item_quality_report, quality_recommendations
from tradeflow.plans.versions import VIEWS, latest_version, next_version, publish, write_in_buckets
from tradeflow.session import delete_own, scratch_path
from tradeflow.sources.lines import scan_source
from tradeflow.specs import ITEMS, PACKAGES, SourceSpec
from tradeflow.tables import Inputs, item_facts

log = logging.getLogger(__name__)

RUN_RESULT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("lines_read", T.LongType()),
    T.StructField("rows_distinct", T.LongType()),
    T.StructField("rows_good", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("table_replaced", T.BooleanType()),
])

# Curated rows of a source for each bucket of totals by declaration, and the range of bucket numbers.
ROWS_PER_BUCKET, LEAST_BUCKETS, MOST_BUCKETS = 8_000_000, 8, 65_536


@dataclass(frozen=True)
class SourceRun:
    source: str
    lines_read: int
    rows_distinct: int
    rows_good: int
    rows_rejected: int
    table_replaced: bool


def write_latin1_text(lines: DataFrame, path: str, encoding: str = "ISO-8859-1") -> None:
    """Write one text line per row in a single-byte encoding.

    The text is encoded on the executors; casting the bytes back to a string
    keeps them unchanged, so the text writer emits them as they are.
    """
    lines.select(F.encode(F.col("line"), encoding).cast("string").alias("value")).write.mode(
        "overwrite"
    ).text(path)


def rebalanced_by_month(table: DataFrame) -> DataFrame:
    """Cluster rows by (year, month) for a partitioned write without putting
    a whole month in one task.

    The date span does not grow with the data, so months get larger, not
    more numerous; the rebalance hint lets adaptive execution split a large
    month over several tasks (by the advisory partition size) and merge
    small ones, so files come out evenly sized and few per month.
    """
    return table.hint("rebalance", "year", "month")


def write_partitioned(table: DataFrame, path: str, overwrite_mode: str = "static") -> None:
    """Replace a curated table (or, with ``dynamic``, only the months present
    in ``table``), partitioned by year and month."""
    (
        rebalanced_by_month(table)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy("year", "month")
        .parquet(path)
    )


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Replace the year-month table at ``path`` and return it as written."""
    write_partitioned(table, path)
    return table.sparkSession.read.parquet(path).select(*table.columns)


def stage_source(spark: SparkSession, inputs: Inputs, spec: SourceSpec) -> tuple[str, SourceRun]:
    """Scan one source into a staging table of distinct parsed tuples; returns its path and the counts.

    Fails when no file of the source is readable. Nothing is published yet.

    The raw lines are read once. Repeats are removed before anything is parsed,
    and how often each tuple was delivered gives the number of lines read.
    """
    scanned = scan_source(inputs.lines_for(spec), inputs.source_files, spec)
    tuples = scanned.groupBy(*spec.raw_columns).agg(F.count(F.lit(1)).alias("_lines"))
    parsed = with_parsed(tuples, spec, keep=("_lines",)).withColumn("_valid", is_valid(spec))
    counts = Observation()
    watched = parsed.observe(
        counts, F.sum("_lines").alias("lines"), F.count_if("_valid").alias("good"), F.count_if(~F.col("_valid")).alias("rejected")
    )
    staging = scratch_path(spark, f"staging-{spec.name}")
    watched.drop("_lines").write.partitionBy("_valid").parquet(staging)
    found = counts.get
    good, rejected = found["good"] or 0, found["rejected"] or 0
    return staging, SourceRun(spec.name, found["lines"] or 0, good + rejected, good, rejected, good > 0)


def write_source(spark: SparkSession, spec: SourceSpec, staging: str, run: SourceRun, folder: str, clock: RunClock) -> DataFrame | None:
    """Write a staged source's rejects and, if it has good rows, its curated table below ``folder``; returns that table."""
    # The staging table lacks the folder of a validity that no tuple has.
    staged = spark.read.parquet(staging).withColumn("_valid", F.col("_valid").cast("boolean")) if run.rows_distinct else None
    rejects = spark.createDataFrame([], "line string") if staged is None else reject_lines(rejected_rows(staged.where(~F.col("_valid")), spec), spec)
    write_latin1_text(rejects, f"{folder}/rejects/{spec.name}", spec.encoding)
    table = replace_table(good_rows(staged.where(F.col("_valid")), spec, clock), f"{folder}/{spec.name}") if run.rows_good else None
    delete_own(spark, staging)
    return table


def bucket_count(rows: int) -> int:
    """A power of two, so that tables with other numbers of buckets can still be joined bucket by bucket."""
    return min(MOST_BUCKETS, max(LEAST_BUCKETS, 1 << (rows // ROWS_PER_BUCKET).bit_length()))


def refresh_warehouse(
    spark: SparkSession,
    inputs: Inputs,
    warehouse_dir: str,
    clock: RunClock | None = None,
    details: dict[str, str] | None = None,
    written: Callable[[str], None] = lambda table: None,
) -> DataFrame:
    """Full refresh of both sources into a new version; returns one row of counts per source.

    Fails when a source has no readable file. A source without good rows
    keeps its previous curated table (``table_replaced`` false). The fact table,
    the views, the items' quality profile and its recommendations belong to the
    version. Readers see it only once all of it has been written; whatever
    goes wrong before leaves them the previous one. ``details`` are kept with
    the version, and ``written`` is told of each table once it is there.
    """
    clock = clock or RunClock.now()
    previous, version = latest_version(spark, warehouse_dir), next_version(spark, warehouse_dir)
    # Both sources are read before anything is written for either.
    ready = [(spec, *stage_source(spark, inputs, spec)) for spec in (ITEMS, PACKAGES)]
    tables = {}

    def add(name: str, table: DataFrame | None) -> None:
        if table is not None:
            tables[name] = table
            written(name)

    for spec, staging, run in ready:
        table = write_source(spark, spec, staging, run, version.path("").rstrip("/"), clock)
        if table is None:
            log.warning("source %s: no good rows; curated table left as it was", spec.name)
            if previous and spec.name in previous.tables:
                table = replace_table(previous.table(spark, spec.name), version.path(spec.name))
        add(spec.name, table)
    if len(tables) == len(ready):
        add("item_facts", replace_table(item_facts(tables[ITEMS.name], with_partitions=True), version.path("item_facts")))
        buckets = bucket_count(max(run.rows_good for _, _, run in ready))
        version = replace(version, buckets={name: ("declaration_id", buckets) for name in ("item_totals", "package_totals")})
        add("item_totals", write_in_buckets(item_totals(tables["item_facts"]), version, "item_totals"))
        add("package_totals", write_in_buckets(package_totals(tables[PACKAGES.name]), version, "package_totals"))
        item_quality_report(tables[ITEMS.name]).write.mode("overwrite").parquet(version.path("quality"))
        add("quality", spark.read.parquet(version.path("quality")))
        quality_recommendations(tables["quality"]).write.mode("overwrite").parquet(version.path("recommendations"))
        add("recommendations", spark.read.parquet(version.path("recommendations")))
    else:
        log.warning("a curated table has never been published; facts, views and profile skipped")
    schemas = {name: table.schema.jsonValue() for name, table in tables.items()}
    publish(spark, replace(version, tables=schemas, views=VIEWS if "item_facts" in tables else {}, details=details or {}))
    return spark.createDataFrame([astuple(run) for _, _, run in ready], RUN_RESULT_SCHEMA)
