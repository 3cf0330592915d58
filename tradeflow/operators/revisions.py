"""What later deliveries and plain mistakes do to the items: corrections that
replace earlier versions, figures restated since they were published, rejects
whose date their declaration gives away, and values far from the usual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.numeric import exact_sum
from tradeflow.functions.parse import sql_identifier
from tradeflow.functions.text import trim_text
from tradeflow.operators.curation import is_valid, with_parsed
from tradeflow.session import broadcast_bounded
from tradeflow.specs import ITEMS

# The item layout with the item's number within its declaration.
NUMBERED_ITEMS = ITEMS.with_positions(item_no_raw=2)
VALUES = ["accepted_on", "exporter_id", "tariff_code", "total_weight", "item_weight", "unit_fob"]
# Steps in which medians are narrowed down: this many for every doubling of the value.
STEPS = 256


def with_arrival(scan: DataFrame, source_files: DataFrame, files: list[str]) -> DataFrame:
    """Scanned lines with the time their file arrived."""
    arrivals = source_files.where(F.col("file_name").isin(files)).groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return scan.join(broadcast_bounded(arrivals, len(files)), "file_name")


def numbered_lines(scan: DataFrame) -> DataFrame:
    """Parsed lines of the :data:`NUMBERED_ITEMS` layout, with ``item_no`` and whether the line can be told apart from others."""
    place = ("arrived_at", "file_name", "line_no", "line_id")
    trimmed = scan.withColumn("_item", trim_text(F.col("item_no_raw")))
    numbered = trimmed.withColumn("item_no", F.expr(sql_identifier("_item")))
    parsed = with_parsed(numbered, ITEMS, keep=(*place, "item_no_raw", "item_no"))
    return parsed.withColumn("valid", is_valid(ITEMS) & F.col("item_no").isNotNull())


def last_versions(lines: DataFrame) -> DataFrame:
    """Each declaration item with the values of its last delivered line, and how many versions it has had.

    Equal versions are merged first, on the map side too, so an item repeated
    on very many lines never gathers in one task.
    """
    key = ["declaration_id", "item_no"]
    versions = lines.groupBy(*key, *VALUES).agg(F.max(F.struct("arrived_at", "file_name", "line_no", "line_id")).alias("delivered"))
    last = versions.groupBy(*key).agg(
        F.max_by(F.struct(*VALUES, "delivered.file_name"), "delivered").alias("last"), F.count(F.lit(1)).alias("versions")
    )
    return last.select(*key, "last.*", "versions")


def restated_daily_fob(scan: DataFrame, old_cutoff: dt.datetime) -> DataFrame:
    """Days whose items have changed since ``old_cutoff``, with old and new mean unit FOB.

    ``scan`` holds the lines known now, with ``arrived_at``. A record counts
    from its first delivery on, so both states come from one pass.
    """
    records = (
        with_parsed(scan, ITEMS, keep=("arrived_at",))
        .groupBy(*ITEMS.raw_columns)
        .agg(F.min("arrived_at").alias("first"), *[F.any_value(c).alias(c) for c in ("accepted_on", "declaration_id", "unit_fob")])
        .where(is_valid(ITEMS))
    )
    old = F.col("first") <= F.lit(old_cutoff)
    return (
        records.groupBy("accepted_on")
        .agg(
            F.count_if(old).alias("old_items"),
            F.count(F.lit(1)).alias("new_items"),
            F.avg(F.when(old, F.col("unit_fob"))).alias("old_average_fob"),
            F.avg("unit_fob").alias("new_average_fob"),
        )
        .where("old_items > 0 AND new_items <> old_items")
    )


def dated_by_declaration(records: DataFrame) -> DataFrame:
    """Rejected records with ``known_date``: the one date that all good items of their declaration carry, or null.

    ``records`` are distinct parsed records, good and rejected.
    """
    dates = records.where(is_valid(ITEMS)).groupBy("declaration_id").agg(F.min("accepted_on").alias("known_date"), F.max("accepted_on").alias("_last"))
    single = dates.where(F.col("known_date") == F.col("_last")).drop("_last")
    return records.where(~is_valid(ITEMS)).join(single, "declaration_id", "left")


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of a positive value for every key, as column ``median``.

    Counts over logarithmic steps tell in which steps the middle values lie;
    only those are sorted, so no key's values are ever gathered.
    """
    step = F.floor(F.log2(value) * STEPS)
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).withColumn("step", step)
    whole = Window.partitionBy(key)
    steps = (
        counts.groupBy(key, "step")
        .agg(F.sum("n").alias("in_step"))
        .withColumn("total", F.sum("in_step").over(whole))
        .withColumn("before", F.sum("in_step").over(whole.orderBy("step")) - F.col("in_step"))
        .withColumns({"lower": F.expr("(total + 1) div 2"), "upper": F.expr("total div 2 + 1")})
        .where("before < upper AND before + in_step >= lower")
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "step").orderBy(value))
    placed = counts.join(steps, [key, "step"]).withColumn("upto", upto)
    middle = placed.where("upto - n < upper AND upto >= lower")
    return middle.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def unusual_unit_values(facts: DataFrame, factor: float) -> DataFrame:
    """Items whose unit FOB is more than ``factor`` times above or below the median of their tariff code."""
    if factor <= 1:
        raise ValueError("factor must be above 1")
    rows = facts.where("unit_fob > 0 AND tariff_code <> 0")
    side = F.when(F.col("unit_fob") > factor * F.col("median"), "high").when(F.col("unit_fob") * factor < F.col("median"), "low")
    return (
        rows.join(exact_medians(rows, "tariff_code", "unit_fob"), "tariff_code")
        .withColumn("side", side)
        .where("side IS NOT NULL")
        .select("accepted_on", "declaration_id", "exporter_id", "tariff_code", "unit_fob", F.col("median").alias("median_fob"), "side")
    )


def reconciled_fob(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Per month and exporter, items and unit FOB of both tables, and how far the first total is from the second.

    The difference is summed as one exact total, so equal totals differ by exactly 0.
    """
    columns, fob = ["accepted_on", "exporter_id", "unit_fob"], F.col("unit_fob")
    both = published.select(*columns, F.lit(True).alias("first")).unionByName(corrected.select(*columns, F.lit(False).alias("first")))
    total = lambda value: F.coalesce(exact_sum(value), F.lit(0.0))
    return both.groupBy(F.year("accepted_on").alias("year"), F.month("accepted_on").alias("month"), "exporter_id").agg(
        F.count_if("first").alias("published_items"), F.count_if(~F.col("first")).alias("corrected_items"),
        total(F.when(F.col("first"), fob)).alias("published_fob"), total(F.when(~F.col("first"), fob)).alias("corrected_fob"),
        total(F.when(F.col("first"), fob).otherwise(-fob)).alias("difference"),
    )


def with_known_exporters(facts: DataFrame) -> DataFrame:
    """Facts whose exporter 0 is replaced by the only other exporter of their declaration, if there is exactly one.

    ``exporter_origin`` tells where the number is from: ``read``, ``declaration``, or ``unknown`` where it stays 0.
    """
    named = facts.where("exporter_id <> 0")
    single = named.groupBy("declaration_id").agg(F.min("exporter_id").alias("known"), F.max("exporter_id").alias("last")).where("known = last").drop("last")
    nameless = facts.where("exporter_id = 0").join(single, "declaration_id", "left")
    found = nameless.withColumns({
        "exporter_id": F.coalesce("known", "exporter_id"), "exporter_origin": F.when(F.col("known").isNull(), "unknown").otherwise("declaration")
    })
    return named.withColumn("exporter_origin", F.lit("read")).unionByName(found.drop("known"))


def declaration_weights(items: DataFrame) -> DataFrame:
    """Per declaration, its stated gross weight next to the sum of its items' weights."""
    stated, weight = F.col("total_weight"), F.col("item_weight")
    return items.groupBy("declaration_id").agg(
        F.count(F.lit(1)).alias("items"), F.max(stated).alias("stated_weight"), F.count_distinct(F.when(stated != 0, stated)).alias("stated_values"),
        exact_sum(weight).alias("items_weight"), F.count_if(weight == 0).alias("zero_weight_items"),
    ).withColumn("weight_ratio", F.when(F.col("stated_weight") > 0, F.col("items_weight") / F.col("stated_weight")))
