"""Daily questions over the item facts: FOB trends, activity and gaps.

Each function takes the fact table (``accepted_on``, ``declaration_id``,
``exporter_id``, ``tariff_code``, ``unit_fob``, ``item_weight``) and returns a
lazy DataFrame. Aggregation always happens before any window, so windows see
one row per day (or per exporter and day), never raw items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.calendar import as_date, day_label, days_between
from tradeflow.functions.numeric import exact_sum, nan_to_null, percent_change


def daily_mean_fob(facts: DataFrame) -> DataFrame:
    """Per day with items: row count and mean unit FOB (zero-filled values
    included, repeats counted)."""
    return facts.groupBy("accepted_on").agg(
        F.count(F.lit(1)).alias("items"),
        nan_to_null(F.avg("unit_fob")).alias("average_fob"),
    )


def daily_fob_trend(facts: DataFrame, start, end) -> DataFrame:
    """Daily mean unit FOB with the percent change from the previous day that
    has data, for the days from ``start`` to ``end`` inclusive.

    The previous day is looked up over all history, so the first day of a
    range still compares with a day before it: only the upper bound may be
    applied before the window, the lower one after it.
    """
    return trend_of(daily_mean_fob(days_between(facts, None, as_date(end))), start, end)


def trend_of(daily: DataFrame, start, end) -> DataFrame:
    """The trend from ``start`` to ``end`` over one row per day with its ``average_fob``."""
    start, end = as_date(start), as_date(end)
    # One row per calendar day reaches this window, bounded by the calendar.
    by_day = Window.orderBy("accepted_on")
    prev = F.lag("average_fob", 1).over(by_day)
    trend = daily.select(
        "accepted_on",
        "average_fob",
        percent_change(F.col("average_fob"), prev).alias("change_from_previous"),
    )
    return trend.where(F.col("accepted_on").between(F.lit(start), F.lit(end))).select(
        day_label(F.col("accepted_on")).alias("period"),
        "average_fob",
        "change_from_previous",
    )


def full_daily_fob_trend(facts: DataFrame) -> DataFrame:
    """The trend over all days, with the day kept as a date for joins."""
    daily = daily_mean_fob(facts)
    by_day = Window.orderBy("accepted_on")
    return daily.select(
        "accepted_on",
        day_label(F.col("accepted_on")).alias("period"),
        "average_fob",
        percent_change(F.col("average_fob"), F.lag("average_fob", 1).over(by_day)).alias(
            "change_from_previous"
        ),
    )


def exporter_daily_fob_trend(facts: DataFrame, key: str = "exporter_id") -> DataFrame:
    """Per exporter (or other ``key``) and day with items: mean unit FOB and
    the percent change from that key's previous day with data. All history."""
    daily = facts.groupBy(key, "accepted_on").agg(nan_to_null(F.avg("unit_fob")).alias("average_fob"))
    # Partitioned by key; each key contributes one row per day.
    by_exporter = Window.partitionBy(key).orderBy("accepted_on")
    return daily.select(
        key,
        day_label(F.col("accepted_on")).alias("period"),
        "average_fob",
        percent_change(F.col("average_fob"), F.lag("average_fob", 1).over(by_exporter)).alias(
            "change_from_previous"
        ),
    )


def daily_activity(facts: DataFrame) -> DataFrame:
    """Per day with items: rows, distinct declarations, distinct exporters
    (0 included) and summed unit FOB."""
    return facts.groupBy("accepted_on").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("declaration_id").alias("declarations"),
        F.count_distinct("exporter_id").alias("exporters"),
        F.sum("unit_fob").alias("fob_sum"),
    )


def calendar_days(spark, start, end) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``; none when reversed.

    Generated on the executors from the two bounds, so its size is the span
    of the range, not anything held by the driver.
    """
    start, end = as_date(start), as_date(end)
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def days_without_items(facts: DataFrame, start, end) -> DataFrame:
    """Calendar days from ``start`` to ``end`` on which no item was accepted."""
    start, end = as_date(start), as_date(end)
    spark = facts.sparkSession
    seen = (
        days_between(facts, start, end)
        .select(F.col("accepted_on").alias("day"))
        .distinct()
    )
    return calendar_days(spark, start, end).join(seen, "day", "left_anti")


def exporter_range_totals(facts: DataFrame, start, end) -> DataFrame:
    """Per exporter over the days from ``start`` to ``end``: rows, distinct
    declarations and exact summed unit FOB."""
    start, end = as_date(start), as_date(end)
    return (
        days_between(facts, start, end)
        .groupBy("exporter_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("declaration_id").alias("declarations"),
            exact_sum(F.col("unit_fob")).alias("total_fob"),
        )
    )


def approx_daily_fob_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact row count, approximate median and 90th percentile of
    unit FOB. ``percentile_approx`` keeps a bounded sketch per group, so a
    busy day never gathers its rows in one place; with ``accuracy`` 10,000
    the rank error stays within n/10,000."""
    q = F.percentile_approx("unit_fob", [0.5, 0.9], accuracy)
    return (
        facts.groupBy("accepted_on")
        .agg(F.count(F.lit(1)).alias("items"), q.alias("q"))
        .select(
            "accepted_on",
            "items",
            F.col("q")[0].alias("median_fob"),
            F.col("q")[1].alias("p90_fob"),
        )
    )


def exporter_monthly_totals(facts: DataFrame) -> DataFrame:
    """Per exporter and calendar month with items: rows, distinct
    declarations and exact summed unit FOB, for month-end reporting."""
    day = F.col("accepted_on")
    return facts.groupBy("exporter_id", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("declaration_id").alias("declarations"),
        exact_sum(F.col("unit_fob")).alias("total_fob"),
    )
