"""Cumulative aggregations over ordered groups of any size.

A standard window processes an entire group in one task. Here the caller supplies a chunk column,
such as the month of a timestamp, that splits each group into ordered ranges. One window runs over
the per-chunk aggregates, and its result seeds each chunk so that chunks can run in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringvault.functions.clock import month_start
from ringvault.functions.measures import zero_if_null
from ringvault.operators.frames import union_all
from ringvault.operators.joins import skew_aware_join

# A chunk of 2^21 seconds is about 24 days.
_CHUNK_BITS = 21


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    chunk_col: str,
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Replace ``value_col`` with its cumulative sum per group, including the current row."""
    return _chunked_prefix_scan(
        df, keys, chunk_col, order_cols, value_col, F.sum(value_col), F.sum(value_col)
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    chunk_col: str,
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Fill nulls in ``value_col`` with the last preceding non-null value in the group."""
    last_in_chunk = F.max_by(
        value_col, F.when(F.isnotnull(value_col), F.struct(*order_cols))
    )
    last_non_null = F.last(value_col, ignorenulls=True)
    return _chunked_prefix_scan(
        df, keys, chunk_col, order_cols, value_col, last_in_chunk, last_non_null
    )


def asof_join(
    events_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest change at or before each event, or null if none.

    Uses a forward fill to avoid generating row pairs. Each input must be unique by key and time.
    """
    timeline_df = union_all(
        [
            changes_df.withColumn("_is_event", F.lit(False)),
            events_df.withColumn("_is_event", F.lit(True)),
        ]
    ).withColumn("_month", month_start(F.col(time_col)))
    filled_df = forward_fill(
        timeline_df, keys, "_month", [time_col, "_is_event"], value_col
    )
    return filled_df.filter("_is_event").select(*events_df.columns, value_col)


def prefix_sum_before(
    probes_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    second_col: str,
    value_col: str,
) -> DataFrame:
    """For each probe row, sum ``value_col`` over its key's points strictly before ``second_col``.

    The sum over an interval is the difference of two prefix sums. This avoids a range join, whose
    output would grow quadratically with the number of rows per key.
    """
    probe_times_df = probes_df.select(*keys, second_col).distinct()
    point_totals_df = points_df.groupBy(*keys, second_col).agg(
        F.sum(value_col).alias(value_col)
    )
    timeline_df = union_all(
        [
            probe_times_df.withColumn("_is_point", F.lit(False)),
            point_totals_df.withColumn("_is_point", F.lit(True)),
        ]
    ).withColumn("_chunk", F.shiftright(second_col, _CHUNK_BITS))
    prefix_sums_df = (
        running_total(timeline_df, keys, "_chunk", [second_col, "_is_point"], value_col)
        .filter(~F.col("_is_point"))
        .select(*keys, second_col, zero_if_null(value_col).alias(value_col))
    )
    return skew_aware_join(probes_df, prefix_sums_df, [*keys, second_col])


def _chunked_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    chunk_col: str,
    order_cols: Sequence[str],
    value_col: str,
    chunk_agg: Column,
    running_agg: Column,
) -> DataFrame:
    """Apply ``running_agg`` within each chunk, seeded from the ``chunk_agg`` of earlier chunks."""
    start = Window.unboundedPreceding
    prior_chunks_window = (
        Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(start, -1)
    )
    chunk_window = (
        Window.partitionBy(*keys, chunk_col)
        .orderBy("_is_row", *order_cols)
        .rowsBetween(start, 0)
    )
    seeds_df = (
        df.groupBy(*keys, chunk_col)
        .agg(chunk_agg.alias(value_col))
        .withColumns(
            {value_col: running_agg.over(prior_chunks_window), "_is_row": F.lit(False)}
        )
    )
    return (
        union_all([df.withColumn("_is_row", F.lit(True)), seeds_df])
        .withColumn(value_col, running_agg.over(chunk_window))
        .filter("_is_row")
        .drop("_is_row")
    )
