"""Sums, ratios and aggregates that select the latest or earliest version of a record."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ringvault.functions.clock import descending_time_key

MONEY_TYPE = "decimal(18,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Sum a column and cast to ``MONEY_TYPE``, returning 0 if there are no non-null values."""
    return total(value).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def traffic_bytes() -> Column:
    """Return a traffic record's bytes sent plus bytes received, or null if either is null."""
    return F.col("bytes_sent") + F.col("bytes_received")


def latest_row(time_col: str, *value_cols: str) -> Column:
    """Aggregate to a struct of the latest timestamp and its values.

    Ties are broken by the smallest values, with nulls last.
    """
    nulls_last_keys = (
        key for column in value_cols for key in (F.isnull(column), column)
    )
    return F.min(
        F.struct(descending_time_key(F.col(time_col)), *nulls_last_keys, time_col)
    )


def latest_amount(
    time_col: str, amount_col: str, window: WindowSpec | None = None
) -> Column:
    """Return the amount at the latest timestamp, as an aggregate or over ``window``.

    Ties are broken by the lowest amount, with nulls last.
    """
    latest = F.max(F.struct(time_col, (-F.col(amount_col)).alias("negated")))
    return -(latest.over(window) if window else latest)["negated"]


def earliest_amount(time_col: str, amount_col: str) -> Column:
    """Aggregate to the amount at the earliest timestamp.

    Ties are broken by the lowest amount, with nulls last.
    """
    return F.min(F.struct(time_col, F.isnull(amount_col), amount_col))[amount_col]
