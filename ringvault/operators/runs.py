"""End-dated runs of consecutive equal values (gaps and islands) in time series of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringvault.functions.clock import month_start
from ringvault.operators.joins import skew_aware_join


def find_value_runs(
    points_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive points with the same ``value_col`` into one row per run.

    ``points_df`` must be unique by key and time and have no null values. Each run has a 1-based
    ``version``, ``valid_from``, ``valid_to`` (the start of the next run, or null) and a ``points``
    count. Runs are computed per month and then merged across month boundaries, so no window
    partition holds more than one month of a key's points.
    """
    monthly_runs_df = _find_monthly_runs(points_df, keys, time_col, value_col)
    version = F.col("first_version") + F.col("piece")
    is_run_member = ~F.col("ends_run")
    is_end_marker = F.col("ends_run")
    return (
        skew_aware_join(
            monthly_runs_df,
            _get_month_start_versions(monthly_runs_df, keys, value_col),
            [*keys, "month"],
        )
        # Emit each row twice: as a member of its own run and as an end marker for the previous run.
        .withColumn("ends_run", F.explode(F.array(F.lit(False), F.lit(True))))
        .groupBy(*keys, (version - is_end_marker.cast("int")).alias("version"))
        .agg(
            F.max(F.when(is_run_member, F.col(value_col))).alias(value_col),
            F.min(F.when(is_run_member, F.col("start"))).alias("valid_from"),
            F.min(F.when(is_end_marker, F.col("start"))).alias("valid_to"),
            F.sum(F.when(is_run_member, F.col("points"))).alias("points"),
        )
        .filter(F.col("version") > 0)
    )


def _find_monthly_runs(
    points_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return the runs within each month, with a 0-based index in ``piece``."""
    month_window = Window.partitionBy(*keys, "month").orderBy(time_col)
    running_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        points_df.withColumn("month", month_start(F.col(time_col)))
        .withColumn("changed", F.col(value_col) != F.lag(value_col).over(month_window))
        .withColumn("piece", F.count_if("changed").over(running_window))
        .groupBy(*keys, "month", "piece", value_col)
        .agg(F.min(time_col).alias("start"), F.count("*").alias("points"))
    )


def _get_month_start_versions(
    monthly_runs_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the version of the first run in each month, per key."""
    key_window = Window.partitionBy(*keys).orderBy("month")
    continues_previous_run = F.col("opening").eqNullSafe(
        F.lag("closing").over(key_window)
    )
    return (
        monthly_runs_df.groupBy(*keys, "month")
        .agg(
            F.min_by(value_col, "piece").alias("opening"),
            F.max_by(value_col, "piece").alias("closing"),
            F.max("piece").alias("changes"),
        )
        .withColumn(
            "new_runs", F.col("changes") + (~continues_previous_run).cast("int")
        )
        .withColumn(
            "first_version", F.sum("new_runs").over(key_window) - F.col("changes")
        )
        .select(*keys, "month", "first_version")
    )
