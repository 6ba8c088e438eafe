"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` that lets Spark split hot keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides read directly
    from a shuffle and nothing downstream relies on its partitioning. An aggregation on the same
    keys, before or after the join, silently disables this. Adding the key hash to the join
    condition forces dedicated shuffles for the join. Key comparisons are null-safe. Spark still
    broadcasts ``right_df`` when runtime statistics show it is small.
    """
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"keys of different types hash differently: {', '.join(mismatched_keys)}"
        )
    key_hash = F.xxhash64(*keys)
    right_aliases = {key: f"_other_{key}" for key in keys}
    hashed_left_df = left_df.withColumn("_hash", key_hash)
    hashed_right_df = right_df.withColumn("_other_hash", key_hash).withColumnsRenamed(
        right_aliases
    )
    conditions = [F.col("_hash") == F.col("_other_hash")]
    conditions += [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return hashed_left_df.join(hashed_right_df, conditions, how).drop(
        "_hash", "_other_hash", *right_aliases.values()
    )


def with_match_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Flag rows that match ``keys_df`` on all of its columns. ``keys_df`` must be deduplicated."""
    joined_df = skew_aware_join(
        df, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, "left"
    )
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))
