"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.operators.joins import skew_aware_join
from ringvault.operators.ordered import running_total

# A chunk spans 2^24 values, so below 2^48 neither the chunk size nor the chunk count exceeds 2^24.
_CHUNK_BITS = 24


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group quantiles of the integer ``value_col``, one column per named quantile.

    Spark's ``percentile`` buffers all of a group's values in one task. This instead ranks distinct
    values with a chunked cumulative count and interpolates between the two around each position.
    Nulls are ignored, and groups with only nulls are omitted.
    """
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("up_to"))
    )
    group_sizes_df = counts_df.groupBy(*keys).agg(F.sum("up_to").alias("group_size"))
    chunked_df = counts_df.withColumn("chunk", F.shiftright(value_col, _CHUNK_BITS))
    ranked_df = running_total(chunked_df, keys, "chunk", [value_col], "up_to")
    return (
        skew_aware_join(ranked_df, group_sizes_df, keys)
        .groupBy(*keys, "group_size")
        .agg(
            *(
                _interpolate_quantile(value_col, quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
        .drop("group_size")
    )


def _interpolate_quantile(value_col: str, quantile: float) -> Column:
    position = (F.col("group_size") - 1) * quantile
    lower = F.min(F.when(F.col("up_to") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("up_to") > F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * (position - F.floor(position))
