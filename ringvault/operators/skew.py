"""Hot key detection and repartitioning to bound task size regardless of data volume or skew."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 20_000
SAMPLE_FRACTION = 0.002
MAX_HOT_KEYS = 10_000
ROWS_PER_TASK = 400_000

Transform = Callable[[DataFrame], DataFrame]


def sample_rows(rows: DataFrame) -> DataFrame:
    """Return a sample large enough to detect hot keys."""
    return rows.sample(SAMPLE_FRACTION, seed=1)


def hot_key_condition(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in a ``sample_rows`` sample, or None if it has none.

    The predicate covers the most frequent keys, up to ``MAX_HOT_KEYS``, so a key excluded by that
    limit holds at most about 1 / ``MAX_HOT_KEYS`` of the rows. Use it to choose between two
    equivalent plans, so that a misclassified key affects performance but not correctness.
    """
    return _estimate_size_and_hot_keys(sample, keys)[1]


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_key_transform: Transform | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Apply a ``transform`` that processes each key independently.

    Non-skewed keys are shuffled once into partitions of at most about ``ROWS_PER_TASK`` rows, which
    all aggregations and windows in the transform reuse. Hot keys skip this repartition and go to
    ``hot_key_transform``, which defaults to ``transform`` and must produce the same result.
    """
    estimated_rows, is_hot_key = _estimate_size_and_hot_keys(
        sample_rows(rows) if sample is None else sample, keys
    )
    if is_hot_key is None:
        return transform(repartition_by_keys(rows, keys, estimated_rows))
    non_skewed_df = transform(
        repartition_by_keys(rows.filter(~is_hot_key), keys, estimated_rows)
    )
    return non_skewed_df.unionByName(
        (hot_key_transform or transform)(rows.filter(is_hot_key))
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``size`` rows. Assumes no hot keys."""
    if size <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    # By default Spark sizes partitions by compressed bytes, which underestimates the memory used by
    # sorts and hash tables, and never creates more than spark.sql.shuffle.partitions of them.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(size / ROWS_PER_TASK), parallelism), *keys)


def _estimate_size_and_hot_keys(
    sample: DataFrame, keys: Sequence[str]
) -> tuple[float, Column | None]:
    """Return the estimated total row count and the ``hot_key_condition`` for the sample."""
    top_key_counts = (
        sample.select(F.xxhash64(*keys).alias("key_hash"))
        .rollup("key_hash")
        .count()
        .filter(
            F.isnull("key_hash") | (F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
        )
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    counts = dict(top_key_counts)
    estimated_rows = counts.pop(None, 0) / SAMPLE_FRACTION
    hashes = ", ".join(f"{key_hash}L" for key_hash in counts)
    return estimated_rows, (
        F.expr(f"xxhash64({', '.join(keys)}) IN ({hashes})") if counts else None
    )
