"""Pre-load profiling of source data: missing values, cardinality, skew and rejected rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.functions.measures import zero_if_null, total
from ringvault.functions.text import has_text
from ringvault.operators.frames import union_all
from ringvault.sources.source import Source
from ringvault.storage.warehouse import Warehouse
from ringvault.vault.layers import quarantine_table

MERGE_GROUPS = 32


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return each column's row, null, blank and distinct counts and its top value's frequency.

    Counts are exact and computed in a single scan. An empty table still returns one row per column.
    """
    value, frequency = F.col("value"), F.col("rows")
    frequencies_df = (
        raw_df.select([F.col(name).cast("string") for name in raw_df.columns])
        .unpivot([], raw_df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    column_names_df = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(raw_df.columns)).alias("column_name")
    )
    return (
        union_all([frequencies_df, column_names_df])
        .groupBy("column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(F.when(value.isNull(), frequency)).alias("null_count"),
            total(F.when(~F.expr(has_text("value")), frequency)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            zero_if_null(F.max(F.when(value.isNotNull(), frequency))).alias(
                "top_count"
            ),
        )
    )


def find_hot_keys(df: DataFrame, *keys: str, min_share: float = 0.01) -> DataFrame:
    """Find the values of each ``key_kind`` that account for at least ``min_share`` of the rows.

    The result is approximate, but never includes a value below half of ``min_share``.
    Each task builds a frequent-items sketch per key column, in one scan and without shuffling keys.
    Sketches are first merged in ``MERGE_GROUPS`` groups to bound the input to the final task.
    With k counters, the error is at most 4/k of the row count, here one eighth of ``min_share``.
    """
    max_items_tracked = F.lit(round(32 / min_share))
    top_k = F.lit(round(2 / min_share))

    def build_sketch_aggs(function_name: str) -> list[Column]:
        return [
            F.call_function(function_name, F.col(key), max_items_tracked).alias(key)
            for key in keys
        ]

    sketches_df = (
        df.select([F.col(key).cast("string") for key in keys])
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.count("*").alias("source_rows"),
            *build_sketch_aggs("approx_top_k_accumulate")
        )
        # Group by a constant: on empty input, a global aggregate would return an empty sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("source_rows").alias("source_rows"),
            *build_sketch_aggs("approx_top_k_combine")
        )
    )
    frequent_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        sketches_df.unpivot("source_rows", list(keys), "key_kind", "sketch")
        .select(
            "key_kind",
            "source_rows",
            F.inline(frequent_items).alias("key_value", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("source_rows"))
        .select("key_kind", "key_value", "source_rows", "estimated_rows")
    )


def count_quarantine_causes(
    warehouse: Warehouse, sources: Iterable[Source]
) -> DataFrame:
    """Count quarantined rows by source, failing column and defect type."""
    quarantined_df = union_all(
        warehouse.read(quarantine_table(source)).select(
            F.lit(source.table).alias("source_table"), "column_name", "defect"
        )
        for source in sources
    )
    return quarantined_df.groupBy(*quarantined_df.columns).agg(
        F.count("*").alias("row_count")
    )
