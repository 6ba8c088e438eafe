"""Support ticket analytics: resolution times, backlog, outage detection and traffic impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringvault.functions.clock import epoch_seconds, micros_between, format_month
from ringvault.functions.measures import zero_if_null
from ringvault.operators.ordered import prefix_sum_before
from ringvault.operators.quantiles import exact_quantiles
from ringvault.operators.spans import count_open_intervals_per_day
from ringvault.sources.records import (
    TICKET_KEY,
    deduplicate_tickets,
    deduplicate_traffic,
)

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def resolution_times(issues: DataFrame) -> DataFrame:
    """Compute ticket counts and exact resolution times in hours per service and month opened."""
    group_cols = ["service", "start_month"]
    duration = F.when(
        _is_closed(), micros_between(F.col("start_time"), F.col("end_time"))
    )
    tickets = deduplicate_tickets(issues).withColumns(
        {"start_month": format_month(F.col("start_time")), "duration": duration}
    )
    stats = tickets.groupBy(*group_cols).agg(
        F.count("*").alias("ticket_cnt"),
        F.count_if(F.isnull("end_time")).alias("open_cnt"),
        F.count_if(~_is_closed()).alias("invalid_cnt"),
        F.avg("duration").alias("mean_hours"),
    )
    probabilities = {"median_hours": 0.5, "p90_hours": 0.9}
    hour_cols = {
        name: F.col(name) / _MICROS_PER_HOUR for name in ("mean_hours", *probabilities)
    }
    quantiles = exact_quantiles(tickets, group_cols, "duration", probabilities)
    return stats.join(quantiles, group_cols, "left").withColumns(hour_cols)


def daily_backlog(issues: DataFrame) -> DataFrame:
    """Count opened and closed tickets and the end-of-day and peak backlog per service and day."""
    valid = deduplicate_tickets(issues).filter(_is_closed() | F.isnull("end_time"))
    return count_open_intervals_per_day(
        valid, ["service"], "start_time", "end_time"
    ).withColumnsRenamed(
        {"day": "backlog_date", "open_at_end": "backlog", "peak": "peak_backlog"}
    )


def ticket_bursts(
    issues: DataFrame, days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Score each service's daily count of users opening tickets against its trailing mean.

    The mean covers the preceding ``days`` days. Distinct users are counted instead of tickets so
    that one user's repeated tickets are not flagged as an outage. The variance-stabilizing
    transform ``2 * sqrt(count)`` gives a Poisson count roughly unit variance regardless of its
    mean, which makes ``burst_score`` comparable between large and small services. The score is
    null on a service's first day.
    """
    day = F.unix_date("ticket_date")
    window = Window.partitionBy("service").orderBy(day)
    baseline_days = F.least(day - F.min(day).over(window), F.lit(days))
    trailing_user_sum = zero_if_null(
        F.sum("user_cnt").over(window.rangeBetween(-days, -1))
    )
    score = 2 * (F.sqrt("user_cnt") - F.sqrt("usual_user_cnt"))
    return (
        issues.groupBy("service", F.col("start_time").cast("date").alias("ticket_date"))
        .agg(F.count_distinct("user_id").alias("user_cnt"))
        .withColumn("usual_user_cnt", F.try_divide(trailing_user_sum, baseline_days))
        .withColumn("burst_score", score)
        .withColumn("is_outage", zero_if_null("burst_score") > threshold)
    )


def traffic_around_tickets(
    issues: DataFrame, traffic: DataFrame, days: int = 30
) -> DataFrame:
    """Sum the user's bytes during each closed ticket and in the ``days`` before and after it."""
    ticket_cols = (*TICKET_KEY, "end_time")
    start = epoch_seconds(F.col("start_time"))
    end = epoch_seconds(F.col("end_time"))
    boundaries = F.array(
        start - days * _SECONDS_PER_DAY, start, end, end + days * _SECONDS_PER_DAY
    )
    closed_tickets = deduplicate_tickets(issues).filter(_is_closed())
    probes = closed_tickets.select(
        *ticket_cols, F.posexplode(boundaries).alias("edge", "second")
    )
    records = deduplicate_traffic(traffic).withColumn(
        "second", epoch_seconds(F.col("time_stamp"))
    )

    def bytes_up_to(boundary_index: int) -> Column:
        return F.max(F.when(F.col("edge") == boundary_index, F.col("size")))

    intervals = enumerate(("bytes_before", "bytes_during", "bytes_after"))
    return (
        prefix_sum_before(probes, records, ["user_id"], "second", "size")
        .groupBy(*ticket_cols)
        .agg(
            *(
                (bytes_up_to(i + 1) - bytes_up_to(i)).alias(name)
                for i, name in intervals
            )
        )
    )


def _is_closed() -> Column:
    """Return true if the ticket is closed, false if it ends before it starts, and null if open."""
    return F.col("end_time") >= F.col("start_time")
