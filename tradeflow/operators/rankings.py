"""Weekly totals and rankings of exporters (or tariff codes) by unit FOB.

Weeks are 'YYYY-WW' labels (strftime ``%W``): the days before a year's first
Monday form week 00, so a week spanning New Year splits into two labels.
Totals are exact sums of values taken to six decimals, so ties and ranks do
not depend on partitioning. Aggregation runs on (year, week number, key)
integers with map-side partial aggregation, which also absorbs a hot key;
the label text is built only for the aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.calendar import as_date, days_between, week_label_of
from tradeflow.functions.numeric import exact_parts, exact_sum, safe_divide


def _week_number(day):
    return F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7).cast("int")


def weekly_totals(
    facts: DataFrame, key: str = "exporter_id", value: str = "unit_fob", with_days: bool = False
) -> DataFrame:
    """Per week label and key: exact total of ``value`` (``total_fob``), and
    with ``with_days`` the first and last day with items."""
    day = F.col("accepted_on")
    aggs = [exact_sum(F.col(value)).alias("total_fob")]
    if with_days:
        aggs += [F.min(day).alias("first_day"), F.max(day).alias("last_day")]
    agg = facts.groupBy(F.year(day).alias("_y"), _week_number(day).alias("_w"), key).agg(*aggs)
    return agg.select(
        F.format_string("%04d-%02d", F.col("_y"), F.col("_w")).alias("week"),
        key,
        "total_fob",
        *(["first_day", "last_day"] if with_days else []),
    )


def restrict_weeks(facts: DataFrame, start, end) -> DataFrame:
    """Keep facts in the whole weeks a date range touches.

    A plain date predicate (Monday of ``start`` to Sunday of ``end``) that can
    reach the Parquet scan; the exact label test is applied after aggregation.
    """
    start, end = as_date(start), as_date(end)
    lo = start - dt.timedelta(days=start.weekday())
    hi = end + dt.timedelta(days=6 - end.weekday())
    return days_between(facts, lo, hi)


def rank_within_week(totals: DataFrame, key: str) -> DataFrame:
    """Rank keys within each week by descending total; ties share a rank and
    leave a gap. The window holds one row per key and week. Columns after
    ``total_fob`` (such as first and last day) are carried along."""
    by_week = Window.partitionBy("week").orderBy(F.col("total_fob").desc())
    extra = [c for c in totals.columns if c not in ("week", key, "total_fob")]
    return totals.select(
        "week", F.rank().over(by_week).cast("bigint").alias("rank"), key, "total_fob", *extra
    )


def weekly_ranking(facts: DataFrame, start=None, end=None, key: str = "exporter_id") -> DataFrame:
    """Rank keys within each week by total unit FOB, for the weeks whose label
    lies between the labels of ``start`` and ``end`` (all weeks when no range
    is given). Every key is returned, not a top few."""
    if start is None or end is None:
        return rank_within_week(weekly_totals(facts, key), key)
    lo, hi = week_label_of(as_date(start)), week_label_of(as_date(end))
    totals = weekly_totals(restrict_weeks(facts, start, end), key)
    ranked = rank_within_week(totals, key)
    return ranked.where(F.col("week").between(F.lit(lo), F.lit(hi)))


def weekly_top(facts: DataFrame, n: int = 10, key: str = "exporter_id") -> DataFrame:
    """The leading ``n`` keys of every week, ties at the cut included.

    The rank filter lets Spark cut each week's candidates per partition
    before the window's shuffle completes.
    """
    return weekly_ranking(facts, key=key).where(F.col("rank") <= n)


def rank_changes(ranking: DataFrame, key: str = "exporter_id") -> DataFrame:
    """Each key's weekly rank next to its rank in its previous ranked week
    (text order of labels); null in its first week."""
    by_key = Window.partitionBy(key).orderBy("week")
    return ranking.select(
        key,
        "week",
        "rank",
        F.lag("week", 1).over(by_key).alias("previous_week"),
        F.lag("rank", 1).over(by_key).alias("previous_rank"),
    )


def weekly_share(facts: DataFrame, key: str = "exporter_id") -> DataFrame:
    """Each key's share of its week's total unit FOB, in percent; null when
    the week's total is 0.

    The week total is the exact sum of the exact key totals, taken with a
    window over one row per key and week.
    """
    day = F.col("accepted_on")
    exact, huge = exact_parts(F.col("unit_fob"))
    agg = facts.groupBy(F.year(day).alias("_y"), _week_number(day).alias("_w"), key).agg(
        exact.alias("_dec"), huge.alias("_dbl")
    )
    by_week = Window.partitionBy("_y", "_w")
    both = lambda dec, dbl: F.coalesce(dec.cast("double"), F.lit(0.0)) + F.coalesce(dbl, F.lit(0.0))
    total = both(F.col("_dec"), F.col("_dbl"))
    week_total = both(F.try_sum("_dec").over(by_week), F.sum("_dbl").over(by_week))
    out = agg.select(
        F.format_string("%04d-%02d", F.col("_y"), F.col("_w")).alias("week"),
        key,
        total.alias("total_fob"),
        week_total.alias("week_total"),
    )
    return out.withColumn(
        "share", F.when(F.col("week_total") != 0, safe_divide(F.col("total_fob"), F.col("week_total")) * 100)
    )


def approx_heavy_keys(facts: DataFrame, threshold_pct: float = 5.0, key: str = "exporter_id") -> DataFrame:
    """Keys holding at least ``threshold_pct`` percent of a positive week
    total, with their share.

    Totals come from one partial-aggregated pass, so the answer is exact and
    well inside any approximation tolerance; it stays cheap because the
    aggregate is one row per key and week.
    """
    share = weekly_share(facts, key).where(F.col("week_total") > 0)
    return share.where(F.col("share") >= threshold_pct).select(
        "week", key, F.col("share").alias("estimated_share")
    )


def approx_weekly_active(facts: DataFrame, key: str = "exporter_id", rsd: float = 0.01) -> DataFrame:
    """Per week: exact row count and a HyperLogLog++ estimate of distinct
    keys (relative standard deviation ``rsd``)."""
    day = F.col("accepted_on")
    agg = facts.groupBy(F.year(day).alias("_y"), _week_number(day).alias("_w")).agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct(key, rsd).cast("double").alias("exporters_estimate"),
    )
    return agg.select(
        F.format_string("%04d-%02d", F.col("_y"), F.col("_w")).alias("week"), "items", "exporters_estimate"
    )
