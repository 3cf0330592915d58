"""Answer the logged range questions in bulk.

The service answers one date range per request; the log of those requests
can be replayed as one distributed job. Repeated questions are answered
once and fanned back out to their requests. Range matching never compares
every request with every day: ranges are clipped to the span of days that
have data and expanded to their days, whose rows are the answer or its parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.calendar import week_end, week_label, week_start
from tradeflow.session import broadcast_bounded, checkpoint_root

FOB_DAILY = "fob-daily"
EXPORTERS_WEEKLY = "exporters-weekly"
PACKAGE_WEIGHT = "average-weight-per-bulto"

# Days between the earliest and latest representable acceptance dates: an
# upper bound for any table keyed by day.
MAX_CALENDAR_DAYS = 214_000


def invalid_range_requests(requests: DataFrame) -> DataFrame:
    """Requests whose bounds are missing or reversed, with the reason."""
    reason = (
        F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing_bound"))
        .when(F.col("start_date") > F.col("end_date"), F.lit("reversed"))
    )
    return requests.select("request_id", "endpoint", reason.alias("reason")).where(F.col("reason").isNotNull())


def distinct_range_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct (endpoint, start, end), null bounds equal: its
    request count (retries included) and first request time."""
    return requests.groupBy("endpoint", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")
    )


def _questions(requests: DataFrame, endpoint: str) -> DataFrame:
    return (
        requests.where(
            (F.col("endpoint") == endpoint) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        )
        .select("start_date", "end_date")
        .distinct()
    )


def _requests_for(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.where(
        (F.col("endpoint") == endpoint) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).select("request_id", "start_date", "end_date")


def day_span(daily: DataFrame, day_col: str = "accepted_on"):
    """First and last day of a small table keyed by day (a one-row
    aggregate; pass a checkpointed table so nothing is computed twice)."""
    row = daily.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi")).first()
    return row.lo, row.hi


def materialise(df: DataFrame) -> DataFrame:
    """Write a small derived table (one row per day, or per week and key)
    to the checkpoint folder and cut its lineage, so reading its span and
    joining it with the requests do not compute it twice. Fails when the
    session has no checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _expand_days(questions: DataFrame, lo_expr, hi_expr, span) -> DataFrame:
    """Each question with every day from ``lo_expr`` to ``hi_expr``, clipped
    to the days that have data."""
    first, last = span
    if first is None:
        return questions.withColumn("day", F.lit(None).cast("date")).where(F.lit(False))
    lo = F.greatest(lo_expr, F.lit(first))
    hi = F.least(hi_expr, F.lit(last))
    return questions.where(lo <= hi).withColumn("day", F.explode(F.sequence(lo, hi)))


def fob_trend_requests(requests: DataFrame, trend: DataFrame) -> DataFrame:
    """For every daily-trend request with both bounds: the trend rows of its
    range, tagged with the request id. ``trend`` is the full-history trend
    with its ``accepted_on`` day (the previous-day rule looks over all
    history)."""
    trend = materialise(trend)
    questions = _questions(requests, FOB_DAILY)
    days = _expand_days(questions, F.col("start_date"), F.col("end_date"), day_span(trend))
    trend_rows = broadcast_bounded(
        trend.select(F.col("accepted_on").alias("day"), "period", "average_fob", "change_from_previous"),
        MAX_CALENDAR_DAYS,
    )
    answers = days.join(trend_rows, "day", "inner").drop("day")
    return (
        _requests_for(requests, FOB_DAILY)
        .join(answers, ["start_date", "end_date"], "inner")
        .select("request_id", "period", "average_fob", "change_from_previous")
    )


def exporter_ranking_requests(requests: DataFrame, ranking: DataFrame) -> DataFrame:
    """For every weekly-ranking request with both bounds: the ranking rows of
    the weeks whose label lies between the labels of its bounds (so bounds
    widen to whole weeks, and reversed bounds within one week still return
    that week). ``ranking`` carries each row's ``first_day`` and
    ``last_day`` with items, which bound the days a request can touch."""
    ranking = materialise(ranking)
    span = tuple(ranking.agg(F.min("first_day"), F.max("last_day")).first())
    ranking = ranking.drop("first_day", "last_day")
    questions = _questions(requests, EXPORTERS_WEEKLY)
    days = _expand_days(questions, week_start(F.col("start_date")), week_end(F.col("end_date")), span)
    weeks = (
        days.withColumn("week", week_label(F.col("day")))
        .where(F.col("week").between(week_label(F.col("start_date")), week_label(F.col("end_date"))))
        .select("start_date", "end_date", "week")
        .distinct()
    )
    answers = weeks.join(ranking, "week", "inner")
    return (
        _requests_for(requests, EXPORTERS_WEEKLY)
        .join(answers, ["start_date", "end_date"], "inner")
        .select("request_id", "week", "rank", "exporter_id", "total_fob")
    )


def package_weight_requests(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per weight-per-package request with both bounds: the mean of
    the non-null daily ratios in its range, null when none qualifies.

    Every distinct range is averaged over its own days, so no request sees
    the size of ratios outside its range.
    """
    daily = materialise(daily)
    days = _expand_days(_questions(requests, PACKAGE_WEIGHT), F.col("start_date"), F.col("end_date"), day_span(daily))
    ratios = broadcast_bounded(daily.withColumnRenamed("accepted_on", "day"), MAX_CALENDAR_DAYS)
    answers = days.join(ratios, "day").groupBy("start_date", "end_date").agg(F.avg("average_weight_per_bulto").alias("average_weight_per_bulto"))
    return (
        _requests_for(requests, PACKAGE_WEIGHT)
        .join(answers, ["start_date", "end_date"], "left")
        .select("request_id", "average_weight_per_bulto")
    )
