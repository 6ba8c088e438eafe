"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it per element in every lambda that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute running totals of non-negative numbers, or the running maximum with ``F.greatest``.

    Each of the log n steps combines every element with an earlier one, doubling the offset each
    time. Appending to an accumulator instead would copy the array n times.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        max_level = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_level), array, scan_step)

    return let(values, scan)


def total(values: Column) -> Column:
    """Sum an array of integers as a long."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def value_counts(values: Column) -> Column:
    """Return each distinct ``value`` with its ``count``. The array must not contain nulls."""

    def run_length_encode(sorted_values: Column) -> Column:
        def to_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: F.struct(
                    sorted_values[end].alias("value"),
                    (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))).alias(
                        "count"
                    ),
                ),
            )

        def index_if_run_end(value: Column, i: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(sorted_values, i + 1)), i)

        return let(
            F.array_compact(F.transform(sorted_values, index_if_run_end)), to_counts
        )

    return let(F.sort_array(values), run_length_encode)
