"""Two implementations of the vault read interface, so the same report can run on either.

``StoredVault`` reads the tables materialized by loads. ``VirtualVault`` computes the same
satellite rows directly from the staging tables, for ad hoc queries that do not justify a load.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringvault.functions.clock import ALL_YEARS, in_years, period_year
from ringvault.operators.changes import changed_rows
from ringvault.operators.skew import Transform, apply_per_key, sample_rows
from ringvault.sources.source import Source
from ringvault.sources.staging import Staging
from ringvault.storage.warehouse import Table, Warehouse
from ringvault.vault.erased import exclude_erased_users
from ringvault.vault.layers import hashed_table, quarantine_table, add_load_metadata
from ringvault.vault.model import HUB_USER, LOAD_METADATA_COLUMNS, Hub, Link, Satellite
from ringvault.vault.progress import PROGRESS_FOLDER


class Vault(ABC):
    """Interface for reading satellites and resolving their keys to users and business keys."""

    @abstractmethod
    def satellite(
        self, satellite: Satellite, load_years: Collection[int] = ALL_YEARS
    ) -> DataFrame:
        """Return the parent's ``identity``, the payload, ``effective_from`` and ``load_date``."""

    @abstractmethod
    def for_periods(self, satellite: Satellite, years: Collection[int]) -> DataFrame:
        """Return the ``satellite`` rows with a billing period in ``years``, across all loads."""

    @abstractmethod
    def sound(self, source: Source, years: range = ALL_YEARS) -> DataFrame:
        """Return the source's valid rows loaded in ``years``, typed and with normalized keys.

        Rows are not deduplicated.
        """

    @abstractmethod
    def rejects(self, source: Source) -> DataFrame:
        """Return the source rows that failed validation, in their raw form."""

    @abstractmethod
    def identity(self, entity: Hub | Link) -> tuple[str, ...]:
        """Return the key columns of a hub or link."""

    @abstractmethod
    def with_hub(self, df: DataFrame, hub: Hub) -> DataFrame:
        """Add the business key of ``hub`` to a DataFrame that has its ``identity`` columns."""

    @abstractmethod
    def with_link(self, df: DataFrame, link: Link, *hubs: Hub) -> DataFrame:
        """Add each linked hub's ``identity`` columns, such as ``user``, to rows keyed by ``link``.

        Also add the business keys of ``hubs``.
        """

    @property
    def user(self) -> str:
        """The name of the user key column."""
        return self.identity(HUB_USER)[0]

    def history(self, satellite: Satellite) -> DataFrame:
        """Return all rows of a satellite with the business keys of its parent."""
        df = self.satellite(satellite)
        parent = satellite.parent
        if isinstance(parent, Hub):
            return self.with_hub(df, parent)
        return self.with_link(df, parent, *parent.hubs)

    def per_identity(self, satellite: Satellite, transform: Transform) -> DataFrame:
        """Apply a per-key ``transform`` to the ``satellite`` rows, keeping task sizes bounded."""
        return apply_per_key(
            self.satellite(satellite), self.identity(satellite.parent), transform
        )


@dataclass(frozen=True)
class StoredVault(Vault):
    """A vault materialized in a warehouse. Set ``as_of`` for its state after that year's loads.

    The joins have no broadcast hints: Spark broadcasts small tables based on their measured size
    and splits skewed keys in the remaining joins.
    """

    warehouse: Warehouse
    as_of: int | None = None

    def satellite(
        self, satellite: Satellite, load_years: Collection[int] = ALL_YEARS
    ) -> DataFrame:
        return self._read(satellite.table).filter(
            in_years(F.year("load_date"), load_years)
        )

    def for_periods(self, satellite: Satellite, years: Collection[int]) -> DataFrame:
        return self._read(satellite.table).filter(
            in_years(F.col("billing_year"), years)
        )

    def sound(self, source: Source, years: range = ALL_YEARS) -> DataFrame:
        df = self._read(hashed_table(source)).filter(
            in_years(F.year("load_date"), years)
        )
        return exclude_erased_users(self.warehouse, df.select(*source.typed_columns))

    def rejects(self, source: Source) -> DataFrame:
        return exclude_erased_users(
            self.warehouse, self.warehouse.read(quarantine_table(source))
        )

    def identity(self, entity: Hub | Link) -> tuple[str, ...]:
        return (entity.pk,)

    def with_hub(self, df: DataFrame, hub: Hub) -> DataFrame:
        return df.join(
            self.warehouse.read(hub.table).drop(*LOAD_METADATA_COLUMNS), hub.pk
        )

    def with_link(self, df: DataFrame, link: Link, *hubs: Hub) -> DataFrame:
        return df.join(self._resolved(link, hubs).drop(*LOAD_METADATA_COLUMNS), link.pk)

    def relations(self, link: Link) -> DataFrame:
        """Return all rows of a link with the business keys of its hubs."""
        return self._resolved(link, link.hubs)

    def _read(self, table: Table) -> DataFrame:
        df = self.warehouse.read(table)
        return (
            df if self.as_of is None else df.filter(F.year("load_date") <= self.as_of)
        )

    def _resolved(self, link: Link, hubs: Iterable[Hub]) -> DataFrame:
        """Join the hubs to the link first, so a satellite joined later is shuffled only once."""
        df = self.warehouse.read(link.table)
        for hub in hubs:
            df = self.with_hub(df, hub)
        return df


@dataclass(frozen=True)
class VirtualVault(Vault):
    """A view over staging, equivalent to loading all staged years. Nothing is hashed or written."""

    staging: Staging

    def satellite(
        self, satellite: Satellite, load_years: Collection[int] = ALL_YEARS
    ) -> DataFrame:
        raw_df = self.staging.raw(satellite.source)
        if satellite.payload_can_recur:
            df = _detect_changes(satellite, raw_df)
        else:
            df = _get_incoming_rows(
                satellite, raw_df, range(min(load_years), max(load_years) + 1)
            ).distinct()
        return df.filter(in_years(F.year("load_date"), load_years))

    def for_periods(self, satellite: Satellite, years: Collection[int]) -> DataFrame:
        # The period is part of the key, so it is safe to filter before change detection.
        predicate = in_years(period_year(F.trim("billing_period")), years)
        return _detect_changes(
            satellite, self.staging.raw(satellite.source).filter(predicate)
        )

    def per_identity(self, satellite: Satellite, transform: Transform) -> DataFrame:
        if satellite.payload_can_recur:
            return _detect_changes(
                satellite, self.staging.raw(satellite.source), transform
            )
        return super().per_identity(satellite, transform)

    def sound(self, source: Source, years: range = ALL_YEARS) -> DataFrame:
        return self.staging.sound(source, years)

    def rejects(self, source: Source) -> DataFrame:
        return source.rejects(self.staging.raw(source))

    def identity(self, entity: Hub | Link) -> tuple[str, ...]:
        return entity.keys

    def with_hub(self, df: DataFrame, hub: Hub) -> DataFrame:
        return df

    def with_link(self, df: DataFrame, link: Link, *hubs: Hub) -> DataFrame:
        return df


def open_vault(spark: SparkSession, path: str) -> Vault:
    """Return a ``StoredVault`` if ``path`` is a loaded warehouse, otherwise a ``VirtualVault``."""
    warehouse = Warehouse(spark, path)
    if warehouse.files.exists(f"{warehouse.root}/{PROGRESS_FOLDER}"):
        return StoredVault(warehouse)
    return VirtualVault(Staging(spark, path))


def _detect_changes(
    satellite: Satellite, raw_df: DataFrame, post_transform: Transform | None = None
) -> DataFrame:
    incoming_df = _get_incoming_rows(satellite, raw_df)
    sample_df = _get_incoming_rows(satellite, sample_rows(raw_df))
    return changed_rows(
        incoming_df,
        satellite.parent.keys,
        satellite.payload,
        sample=sample_df,
        then=post_transform,
    )


def _get_incoming_rows(
    satellite: Satellite, raw_df: DataFrame, years: range = ALL_YEARS
) -> DataFrame:
    df = add_load_metadata(satellite.source, satellite.source.sound(raw_df, years))
    return df.select(
        *satellite.parent.keys, *satellite.payload, "effective_from", "load_date"
    )
