"""Date and time helpers for timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert such values through the
session time zone, where daylight saving time can shift them. These helpers avoid that conversion.
"""

from collections.abc import Collection
from datetime import MAXYEAR, date
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def years_from(start_year: int) -> range:
    """Return the range of all years from ``start_year`` onward."""
    return range(start_year, MAXYEAR + 1)


ALL_YEARS = years_from(0)


def last_consecutive_year(start_year: int, years: Collection[int]) -> int:
    """Return the last of the consecutive ``years`` directly following ``start_year``.

    Returns ``start_year`` if the next year is missing.
    """
    return next(year for year in count(start_year) if year + 1 not in years)


def to_year_range(years: int | range) -> range:
    """Normalize a single year or a range to a range of consecutive years."""
    if isinstance(years, int):
        return range(years, years + 1)
    if years.step != 1:
        raise ValueError(f"years must be consecutive, got {years}")
    return years


def in_years(year: Column, years: Collection[int]) -> Column:
    """Return a predicate that checks whether ``year`` is in ``years``."""
    if years == ALL_YEARS:
        return F.lit(True)
    if isinstance(years, range) and years.step == 1:
        return (year >= years.start) & (year < years.stop)
    return year.isin(list(years))


def new_years_day(year: int) -> date:
    """Return 1 January of ``year``, the load date of the regular yearly load."""
    return date(year, 1, 1)


def year_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its year, as a date."""
    return F.trunc(timestamp.cast("date"), "year")


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month, as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``, the billing period format."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def period_year(period: Column) -> Column:
    """Extract the year from a ``yyyy-MM`` period."""
    return F.substring(period, 1, 4).try_cast("int")


def period_to_month_index(period: Column) -> Column:
    """Convert a ``yyyy-MM`` period to a month index so that periods can be subtracted."""
    return period_year(period) * 12 + F.substring(period, 6, 2).try_cast("int")


def month_index_to_period(month_index: Column) -> Column:
    """Convert a month index to a ``yyyy-MM`` period; the inverse of ``period_to_month_index``."""
    return F.format_string(
        "%04d-%02d", F.floor((month_index - 1) / 12), F.pmod(month_index - 1, 12) + 1
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp after the Unix epoch to epoch seconds, rounding up."""
    return (timestamp - F.expr(EPOCH) + F.expr("INTERVAL '0.999999' SECOND")).cast(
        "bigint"
    )


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that orders timestamps latest first, for use inside a struct."""
    return F.expr(EPOCH) - timestamp


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")
