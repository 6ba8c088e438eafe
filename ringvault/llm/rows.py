"""Helpers for document keys, passing input columns through an operator, and lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.operators.joins import skew_aware_join

BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with replacement characters in place of invalid UTF-8 bytes."""
    return F.make_valid_utf8(text_or_empty())


def text_key() -> Column:
    """Return a 16-byte hash of the text for use as a join key."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def pack_row(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return docs.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in extra_cols.items())
    )


def unpack_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names), *result_cols
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialised lookup table with a few fixed-width columns.

    The lookup is counted and, if it has at most ``BROADCAST_ROWS`` rows, broadcast to avoid
    shuffling ``rows``. Otherwise both sides are shuffled in a skew-aware join that lets Spark
    split hot keys. Null keys never match.
    """
    lookup = lookup.dropna(subset=list(keys))
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return skew_aware_join(rows, lookup, keys, how)
