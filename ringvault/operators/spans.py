"""Concurrency counts for time intervals, for any number of intervals per key and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringvault.functions.measures import zero_if_null


def count_open_intervals_per_day(
    intervals_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return one row per key and ``day`` on which an interval starts or ends.

    ``opened`` and ``closed`` count those intervals, ``open_at_end`` counts the intervals open at
    end of day, and ``peak`` is the day's maximum concurrency. Intervals are half-open,
    [start, end), and stay open indefinitely if the end is null.

    Each time bucket is summarised by its net change and its peak relative to its starting count.
    These summaries are mergeable, so timestamps roll up into seconds and seconds into days, and
    no task has to sort all events of a high-volume day.
    """
    event_time, day = F.col("at"), F.col("day")
    event_counts_df = (
        intervals_df.unpivot(list(keys), [start_col, end_col], "edge", "at")
        .filter(event_time.isNotNull())
        .groupBy(*keys, "at")
        .agg(
            F.count_if(F.col("edge") == start_col).alias("opened"),
            F.count_if(F.col("edge") == end_col).alias("closed"),
        )
        .withColumns({"peak": _net_change(), "day": event_time.cast("date")})
        .withColumn("second", (event_time - day.cast("timestamp_ntz")).cast("bigint"))
    )
    daily_df = _roll_up_buckets(
        _roll_up_buckets(event_counts_df, [*keys, "day", "second"]), [*keys, "day"]
    )

    # The carried-over count is a candidate for the day's peak unless an event occurs at midnight.
    carryover_peak = F.when(event_time > day.cast("timestamp_ntz"), 0)
    return daily_df.withColumn("carried", _open_count_before(keys)).select(
        *keys,
        "day",
        "opened",
        "closed",
        (F.col("carried") + _net_change()).alias("open_at_end"),
        (F.col("carried") + F.greatest("peak", carryover_peak)).alias("peak"),
    )


def _roll_up_buckets(buckets_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        buckets_df.withColumn("peak", _open_count_before(group_cols) + F.col("peak"))
        .groupBy(*group_cols)
        .agg(
            F.min("at").alias("at"),
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.max("peak").alias("peak"),
        )
    )


def _open_count_before(group_cols: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zero_if_null(F.sum(_net_change()).over(preceding_window))


def _net_change() -> Column:
    return F.col("opened") - F.col("closed")
