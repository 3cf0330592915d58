"""Continuous jobs: curate and aggregate source lines as files arrive.

Each job replays the configured files into an inbox in arrival order and
consumes it with a Structured Streaming query whose ``foreachBatch`` keeps
exactly-once tables per batch id (see :mod:`tradeflow.streaming.state`).
Progress lives in the query's checkpoint: the replay stops the query half
way and starts a new one on the same checkpoint, which resumes without
losing or repeating a file. Running aggregates are kept as exact partial
sums, so a late line, however late, lands in its own day or week.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.numeric import EXACT_TYPE, exact_parts
from tradeflow.operators.curation import RunClock
from tradeflow.operators.packages import daily_ratio_from_sides, item_side, package_side
from tradeflow.operators.rankings import _week_number
from tradeflow.session import scratch_path
from tradeflow.specs import ITEMS, PACKAGES
from tradeflow.streaming.curator import StreamCurator
from tradeflow.streaming.landing import arrival_order, deliver, inbox_stream
from tradeflow.streaming.state import BatchTable, merge_sums
from tradeflow.tables import Inputs, item_facts

Handler = Callable[[DataFrame, int], None]


def replay(
    spark: SparkSession,
    inputs: Inputs,
    sources: tuple[str, ...],
    handler: Handler,
    root: str,
    restart_after: int | None = None,
) -> None:
    """Deliver the files of ``sources`` one by one and let a streaming query
    process each arrival; the query is stopped and restarted from its
    checkpoint after ``restart_after`` arrivals (default: half of them)."""
    arrivals = arrival_order(inputs.source_files, sources)
    lines = {ITEMS.name: inputs.item_lines, PACKAGES.name: inputs.package_lines}
    inbox, landing, checkpoint = f"{root}/inbox", f"{root}/landing", f"{root}/checkpoint"
    cut = len(arrivals) // 2 if restart_after is None else restart_after
    for part in (arrivals[:cut], arrivals[cut:]):
        query = (
            inbox_stream(spark, inbox)
            .writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .start()
        )
        try:
            for arrival in part:
                deliver(spark, lines[arrival.source], arrival, inbox, landing)
                query.processAllAvailable()
        finally:
            query.stop()


def _root(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return (work_dir or scratch_path(spark, name)).rstrip("/")


def stream_curate_item_lines(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Curate item lines as files arrive; the result is the curated items
    table accumulated over all batches (rejects go to a side table)."""
    inputs = Inputs.load(spark, base_dir)
    root = _root(spark, work_dir, "stream-curate")
    items = StreamCurator(spark, ITEMS, inputs.source_files, f"{root}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        items.process(batch, batch_id, RunClock.now())

    replay(spark, inputs, (ITEMS.name,), handle, root)
    return items.good.read_before()


_DAILY_STATE = "accepted_on date, items bigint, fob_sum double"


def stream_daily_fob(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily item count and mean unit FOB, kept up to date per batch."""
    inputs = Inputs.load(spark, base_dir)
    root = _root(spark, work_dir, "stream-daily")
    items = StreamCurator(spark, ITEMS, inputs.source_files, f"{root}/tables")
    state = BatchTable(spark, f"{root}/state/daily", _DAILY_STATE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = items.process(batch, batch_id, RunClock.now(), with_rejects=False)
        previous = state.latest_before(batch_id)
        if good is None:
            state.write_state(previous, batch_id)
            return
        fob = F.col("unit_fob")
        delta = good.groupBy("accepted_on").agg(
            F.count(F.lit(1)).alias("items"), F.sum(fob).alias("fob_sum")
        )
        state.write_state(merge_sums(previous, delta, ["accepted_on"], [], ["items", "fob_sum"]), batch_id)

    replay(spark, inputs, (ITEMS.name,), handle, root)
    final = state.latest_before()
    return final.select("accepted_on", "items", (F.col("fob_sum") / F.col("items")).alias("average_fob"))


_WEEKLY_STATE = f"week string, exporter_id bigint, fob_dec {EXACT_TYPE}, fob_dbl double"


def stream_weekly_exporter_fob(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Weekly unit FOB totals per exporter, kept up to date per batch."""
    inputs = Inputs.load(spark, base_dir)
    root = _root(spark, work_dir, "stream-weekly")
    items = StreamCurator(spark, ITEMS, inputs.source_files, f"{root}/tables")
    state = BatchTable(spark, f"{root}/state/weekly", _WEEKLY_STATE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = items.process(batch, batch_id, RunClock.now(), with_rejects=False)
        previous = state.latest_before(batch_id)
        if good is None:
            state.write_state(previous, batch_id)
            return
        day, fob = F.col("accepted_on"), F.col("unit_fob")
        week = F.format_string("%04d-%02d", F.year(day), _week_number(day))
        delta = good.groupBy(week.alias("week"), "exporter_id").agg(
            exact_parts(fob)[0].alias("fob_dec"), exact_parts(fob)[1].alias("fob_dbl")
        )
        state.write_state(merge_sums(previous, delta, ["week", "exporter_id"], ["fob_dec"], ["fob_dbl"]), batch_id)

    replay(spark, inputs, (ITEMS.name,), handle, root)
    final = state.latest_before()
    return final.select(
        "week", "exporter_id",
        (F.coalesce(F.col("fob_dec").cast("double"), F.lit(0.0)) + F.coalesce("fob_dbl", F.lit(0.0))).alias("total_fob"),
    )


def stream_file_validation_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Good and rejected lines per file read, counted as lines stream in."""
    inputs = Inputs.load(spark, base_dir)
    root = _root(spark, work_dir, "stream-counts")
    items = StreamCurator(spark, ITEMS, inputs.source_files, f"{root}/tables")
    packs = StreamCurator(spark, PACKAGES, inputs.source_files, f"{root}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        clock = RunClock.now()
        items.process(batch, batch_id, clock, counts_only=True)
        packs.process(batch, batch_id, clock, counts_only=True)

    replay(spark, inputs, (ITEMS.name, PACKAGES.name), handle, root)
    return items.file_counts.read_before().unionByName(packs.file_counts.read_before())


_ITEM_SIDE = "declaration_id bigint, accepted_on date, w double, i bigint"
_PACKAGE_SIDE = "declaration_id bigint, n decimal(38,0), p bigint"
_RATIO = "accepted_on date, average_weight_per_bulto double"


def stream_daily_package_weight(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The daily weight-per-package ratio while items and packages stream in
    separately.

    Both sides are kept as per-declaration reductions for as long as a
    partner can still arrive (always, as lines may be arbitrarily late), so
    a package line pairs with items that came long before or after it.
    """
    inputs = Inputs.load(spark, base_dir)
    root = _root(spark, work_dir, "stream-weight")
    items = StreamCurator(spark, ITEMS, inputs.source_files, f"{root}/tables")
    packs = StreamCurator(spark, PACKAGES, inputs.source_files, f"{root}/tables")
    item_state = BatchTable(spark, f"{root}/state/item_side", _ITEM_SIDE)
    package_state = BatchTable(spark, f"{root}/state/package_side", _PACKAGE_SIDE)
    ratios = BatchTable(spark, f"{root}/state/daily", _RATIO)

    def handle(batch: DataFrame, batch_id: int) -> None:
        clock = RunClock.now()
        new_items = items.process(batch, batch_id, clock, with_rejects=False)
        new_packs = packs.process(batch, batch_id, clock, with_rejects=False)
        prev_items = item_state.latest_before(batch_id)
        prev_packs = package_state.latest_before(batch_id)
        if new_items is not None:
            prev_items = merge_sums(
                prev_items, item_side(item_facts(new_items)), ["declaration_id", "accepted_on"], [], ["w", "i"]
            )
        if new_packs is not None:
            prev_packs = merge_sums(prev_packs, package_side(new_packs), ["declaration_id"], [], ["n", "p"])
        item_state.write_state(prev_items, batch_id)
        package_state.write_state(prev_packs, batch_id)
        now_items = spark.read.schema(item_state.schema).parquet(f"{item_state.root}/batch={batch_id}")
        now_packs = spark.read.schema(package_state.schema).parquet(f"{package_state.root}/batch={batch_id}")
        ratios.write_state(daily_ratio_from_sides(now_items, now_packs), batch_id)

    replay(spark, inputs, (ITEMS.name, PACKAGES.name), handle, root)
    return ratios.latest_before()
