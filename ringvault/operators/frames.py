"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_calendar_values(df: DataFrame, period_col: Column | str) -> list:
    """Return the sorted distinct years, months or days. Low cardinality makes collecting safe."""
    return sorted(value for (value,) in df.select(period_col).distinct().collect())


def checksum(df: DataFrame) -> Row:
    """Return the row count (``rows``) and an order-independent checksum (``content``)."""
    row_hash = "CAST(xxhash64(to_json(struct(*))) AS decimal(38,0))"
    return df.selectExpr(
        "count(*) AS rows", f"coalesce(sum({row_hash}), 0) AS content"
    ).first()
