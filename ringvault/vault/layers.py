"""The quarantine, typed and hashed layers between a delivery and the vault.

Each layer is partitioned by year. A load overwrites exactly the partitions for its years,
clearing those for which it has no rows.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.functions.clock import (
    ALL_YEARS,
    to_year_range,
    in_years,
    new_years_day,
    year_start,
)
from ringvault.functions.hashing import HASH_TYPE, hash_of
from ringvault.session import run_concurrently
from ringvault.sources.source import DEFECT_COLUMNS, UNDATED_YEAR, Source
from ringvault.sources.staging import Delivery
from ringvault.storage.warehouse import Table, Warehouse
from ringvault.vault.erased import exclude_erased_users
from ringvault.vault.model import LOAD_METADATA_COLUMNS, link_of, get_satellites


def quarantine_table(source: Source, staged_table: str | None = None) -> Table:
    """Return the quarantine table for a staged table.

    Each staged table has its own, so a redelivery does not overwrite the original's rejected rows.
    """
    name = f"quarantine_{staged_table or source.table}"
    return Table(name, source.raw_columns | DEFECT_COLUMNS, "batch_year")


def typed_table(source: Source) -> Table:
    return Table(
        f"typed_{source.name}",
        source.typed_columns | {"batch_year": "int"},
        "batch_year",
    )


def hashed_table(source: Source) -> Table:
    columns = {
        **source.typed_columns,
        **link_of(source).hash_columns,
        **{satellite.hashdiff: HASH_TYPE for satellite in get_satellites(source)},
        "effective_from": source.typed_columns[source.dated_by],
    }
    return Table(f"hashed_{source.name}", columns | LOAD_METADATA_COLUMNS, "load_date")


def add_load_metadata(
    source: Source, valid_df: DataFrame, load_date: date | None = None
) -> DataFrame:
    """Add ``effective_from``, ``record_source`` and ``load_date``.

    ``load_date`` defaults to the first day of each row's event year.
    """
    event_time = F.col(source.dated_by)
    return valid_df.withColumns(
        {
            "effective_from": event_time,
            "record_source": F.lit(source.name),
            "load_date": (
                year_start(event_time) if load_date is None else F.lit(load_date)
            ),
        }
    )


def add_vault_columns(
    source: Source, valid_df: DataFrame, load_date: date | None = None
) -> DataFrame:
    """Add load metadata, hash keys and one hashdiff per satellite to valid rows."""
    return add_load_metadata(source, valid_df, load_date).withColumns(
        _hash_columns(source)
    )


def get_stored_years(warehouse: Warehouse, source: Source) -> set[int]:
    """Return the years that have a typed or quarantine partition for the source."""
    tables = (typed_table(source), quarantine_table(source))
    return {int(year) for table in tables for year in warehouse.slices(table)} - {
        UNDATED_YEAR
    }


def write_layers_from_landing(
    warehouse: Warehouse,
    delivery: Delivery,
    landed_df: DataFrame,
    years: Collection[int],
) -> None:
    """Concurrently overwrite the partitions for ``years`` in all three layers from landed rows."""
    source = delivery.source
    typed_df = source.cast(landed_df.filter(f"defect IS NULL OR {source.castable()}"))
    valid_df = source.keyed(source.cast(landed_df.filter("defect IS NULL")))
    run_concurrently(
        warehouse.spark,
        lambda: _replace_hashed(warehouse, source, valid_df, years),
        lambda: _replace_typed(warehouse, source, typed_df, years),
        lambda: _quarantine_rejects(
            warehouse, delivery, landed_df.filter("defect IS NOT NULL"), years
        ),
    )


def write_quarantine(
    warehouse: Warehouse,
    delivery: Delivery,
    years: range = ALL_YEARS,
    *,
    need_keys: bool = True,
) -> None:
    """Quarantine rejected rows for ``years``, and rows without a valid date, in raw form."""
    rejected_df = delivery.source.rejects(delivery.rows, years, need_keys=need_keys)
    _quarantine_rejects(
        warehouse, delivery, exclude_erased_users(warehouse, rejected_df), years
    )


def write_typed(
    warehouse: Warehouse, delivery: Delivery, years: range = ALL_YEARS
) -> None:
    """Overwrite the typed partitions for ``years`` with the delivery's matching castable rows."""
    typed_df = exclude_erased_users(
        warehouse, delivery.source.typed(delivery.rows, years)
    )
    _replace_typed(warehouse, delivery.source, typed_df, years)


def write_hashed(
    warehouse: Warehouse, source: Source, years: range = ALL_YEARS
) -> None:
    """Overwrite the hashed partitions for ``years`` with valid rows from the typed layer."""
    typed_df = warehouse.read(typed_table(source)).filter(
        in_years(F.col("batch_year"), years)
    )
    _replace_hashed(warehouse, source, source.keyed(typed_df), source.load_years(years))


def load_typed(
    warehouse: Warehouse, delivery: Delivery, years: int | range = ALL_YEARS
) -> None:
    """Load or reload only the typed layer for ``years``, quarantining rows that cannot be cast."""
    years = to_year_range(years)
    run_concurrently(
        warehouse.spark,
        lambda: write_typed(warehouse, delivery, years),
        lambda: write_quarantine(warehouse, delivery, years, need_keys=False),
    )


def _hash_columns(source: Source) -> dict[str, Column]:
    hashdiffs = {sat.hashdiff: hash_of(*sat.payload) for sat in get_satellites(source)}
    return link_of(source).hashes() | hashdiffs


def _replace_hashed(
    warehouse: Warehouse, source: Source, valid_df: DataFrame, years: Collection[int]
) -> None:
    # The write needs rows sorted by partition column. Sort before hashing doubles the row width.
    sorted_df = add_load_metadata(source, valid_df).sortWithinPartitions(
        "load_date", "user_id"
    )
    hashed_df = sorted_df.withColumns(_hash_columns(source))
    warehouse.replace(hashed_table(source), hashed_df, map(new_years_day, years))


def _replace_typed(
    warehouse: Warehouse, source: Source, typed_df: DataFrame, years: Collection[int]
) -> None:
    with_year_df = typed_df.withColumn("batch_year", F.year(source.dated_by))
    warehouse.replace(typed_table(source), with_year_df, years)


def _quarantine_rejects(
    warehouse: Warehouse,
    delivery: Delivery,
    rejected_df: DataFrame,
    years: Collection[int],
) -> None:
    """Overwrite the quarantine partitions for ``years``, retaining undated rows across loads.

    Each undated row is stored as many times as the most it occurred in any single delivery, so
    reruns do not add duplicates.
    """
    table = quarantine_table(delivery.source, delivery.table)
    is_undated = F.col("batch_year") == UNDATED_YEAR
    warehouse.recover(table)
    if str(UNDATED_YEAR) in warehouse.slices(table):
        new_undated_df = rejected_df.filter(is_undated).exceptAll(
            warehouse.read(table, [UNDATED_YEAR])
        )
        warehouse.append(table, new_undated_df)
        rejected_df = rejected_df.filter(~is_undated)
    # Rebalance to avoid small files, since each input task has only a few rejected rows.
    warehouse.replace(table, rejected_df.hint("rebalance", "batch_year"), years)
