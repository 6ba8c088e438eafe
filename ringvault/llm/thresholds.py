"""Compute key thresholds that select enough rows to fill a budget, without a global sort.

A histogram over the leading bits of the keys identifies the bucket where the cumulative amount
exceeds the budget. Only that bucket is refined, using the next bits, until it holds a single key.
Uniform keys need three passes for ten billion rows, and the worst case is six passes.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringvault.operators.frames import union_all
from ringvault.operators.joins import skew_aware_join
from ringvault.storage.scratch import ScratchTable

KEY_BITS = 63
BUCKET_BITS = 12


def budget_thresholds(
    df: DataFrame, budgets: DataFrame, bucket_bits: int = BUCKET_BITS
) -> ScratchTable:
    """Return a ``threshold`` per ``group`` and ``tier`` so ``key <= threshold`` fills the budget.

    ``df`` is a materialized table of ``group``, ``key`` (a non-negative long) and ``amount``.
    ``budgets`` has ``group``, ``tier`` and ``budget``; a group's tiers select nested subsets. The
    selected amount is as close to the budget as any threshold allows, and rows with equal keys
    are never split. A budget that covers its whole group needs no threshold and is omitted.
    """
    pending = budgets.select(
        "group", "tier", "budget", F.lit(0).cast("long").alias("prefix")
    )
    is_single_key = F.col("low") == F.col("high")
    overshoots = (F.col("amount") >= 2 * F.col("budget")).cast("long")
    threshold = (F.col("low") - overshoots).alias("threshold")
    with ExitStack() as stack:
        resolved = []
        for remaining_bits in range(KEY_BITS, 0, -bucket_bits):
            boundaries = _boundary_buckets(df, pending, remaining_bits, bucket_bits)
            boundaries = stack.enter_context(ScratchTable(boundaries, "boundaries"))
            resolved.append(
                boundaries.filter(is_single_key).select("group", "tier", threshold)
            )
            pending = boundaries.filter(~is_single_key).select(
                "group", "tier", "budget", "prefix"
            )
            if pending.isEmpty():
                break
        return ScratchTable(union_all(resolved), "thresholds")


def _boundary_buckets(
    df: DataFrame, pending: DataFrame, remaining_bits: int, bucket_bits: int
) -> DataFrame:
    """For each pending prefix, return the sub-bucket that exceeds the budget and what remains."""
    matched = skew_aware_join(
        df.withColumn("prefix", F.shiftright("key", remaining_bits)),
        pending,
        ["group", "prefix"],
    )
    bucket = F.shiftright("key", max(remaining_bits - bucket_bits, 0)).alias("prefix")
    histogram = matched.groupBy("group", "tier", "budget", bucket).agg(
        F.sum("amount").alias("amount"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    running_total = F.sum("amount").over(
        Window.partitionBy("group", "tier").orderBy("prefix")
    )
    remaining = histogram.withColumn(
        "budget", F.col("budget") - (running_total - F.col("amount"))
    )
    return remaining.filter(
        (F.col("budget") >= 0) & (F.col("budget") < F.col("amount"))
    )
