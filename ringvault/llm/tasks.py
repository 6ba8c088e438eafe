"""Wrappers for Python tasks that release unused memory on completion.

Spark reuses Python workers, and their allocators retain the memory that a task has freed. Unless
it is released, that memory is unavailable to the executor in later stages.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], schema: str
) -> Column:
    """Apply a function to each Arrow batch of a column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        release_memory()

    return F.arrow_udf(process_batches, schema)(column)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(process_batches, schema)


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
