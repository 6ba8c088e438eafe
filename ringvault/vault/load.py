"""Load deliveries through the landing area and layers into hubs, links and satellites."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import MAXYEAR, date
from functools import cached_property

from pyspark.sql import DataFrame

from ringvault.functions.clock import (
    ALL_YEARS,
    to_year_range,
    last_consecutive_year,
    new_years_day,
)
from ringvault.operators.frames import checksum
from ringvault.session import map_concurrently
from ringvault.sources.catalog import FIRST_ACTIVITY_YEAR, SOURCES
from ringvault.sources.source import UNDATED_YEAR, Source
from ringvault.sources.staging import Delivery
from ringvault.storage.warehouse import Warehouse
from ringvault.vault import layers
from ringvault.vault.erased import exclude_erased_users
from ringvault.vault.landing import Landing
from ringvault.vault.model import (
    SATELLITES,
    Satellite,
    get_satellites,
    get_target_tables,
)
from ringvault.vault.progress import LoadProgress, LoadState
from ringvault.vault.writers import VaultWriter

_log = logging.getLogger(__name__)


class UnfinishedLoad(RuntimeError):
    """Raised when a job depends on a year that is not fully loaded."""


def load_vault(
    warehouse: Warehouse,
    deliveries: Iterable[Delivery],
    years: int | range = ALL_YEARS,
    *,
    rerun: bool = False,
    last_year: int | None = None,
) -> None:
    """Load one year, consecutive years or all years of the delivered sources.

    Each source resumes from its first unfinished year, which also restarts an interrupted load.
    With ``rerun``, finished years are reloaded from the current deliveries, and later years that
    were compared against them are marked stale. A multi-year load takes one write per table and
    produces the same rows as loading the years sequentially.

    A full load stores every row, but only marks years up to ``last_year`` as finished. By default
    it finishes each source's consecutive years with data, so that a far-future timestamp does not
    mark all the years before it as finished.
    """
    load = VaultLoad(warehouse, deliveries, years, rerun=rerun)
    load.begin()
    load.write_layers()
    load.write_keys()
    load.write_satellites()
    load.finish(last_year)


def get_next_load_year(warehouse: Warehouse, source: Source) -> int:
    """Return the year from which the source's next load resumes."""
    return LoadProgress(warehouse, source.name).first_to_load(source.load_years())


def get_latest_loaded_year(warehouse: Warehouse) -> int:
    """Return the latest year that any source has finished loading, or 0 if there is none."""
    finished_years = (
        LoadProgress(warehouse, s.name).years(LoadState.FINISHED, LoadState.STALE)
        for s in SOURCES
    )
    return max(set().union(*finished_years), default=0)


def require_finished_loads(warehouse: Warehouse, up_to: int = MAXYEAR) -> None:
    """Raise unless all five sources are loaded to the same year, ignoring years after ``up_to``."""
    latest_year = max(get_latest_loaded_year(warehouse), FIRST_ACTIVITY_YEAR)
    for source in SOURCES:
        progress = LoadProgress(warehouse, source.name)
        unstarted_years = {
            y
            for y in source.load_years(range(latest_year + 1))
            if progress.state(y) == LoadState.DUE
        }
        pending_years = unstarted_years | progress.years(
            LoadState.STARTED, LoadState.STALE
        )
        if pending_years and min(pending_years) <= up_to:
            raise UnfinishedLoad(
                f"{source.name}: finish the load of {min(pending_years)} first"
            )


def require_stored_rows_landed(
    warehouse: Warehouse, source: Source, years: Iterable[int], *, exactly: bool = False
) -> None:
    """Raise if reloading ``years`` would lower the row count or, with ``exactly``, alter rows."""
    if not (years := layers.get_stored_years(warehouse, source).intersection(years)):
        return
    stored_df = exclude_erased_users(
        warehouse, warehouse.read(layers.typed_table(source), years)
    )
    stored_checksum = checksum(stored_df.drop("batch_year"))
    landed_checksum = checksum(source.typed(Landing(warehouse, source).rows(years)))
    if landed_checksum.rows < stored_checksum.rows or (
        exactly and landed_checksum != stored_checksum
    ):
        raise UnfinishedLoad(
            f"{source.name}: stage the rows of {sorted(years)} again as loaded, or rerun them"
        )


class VaultLoad:
    """A vault load split into idempotent steps that a scheduler can run individually."""

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries: Iterable[Delivery],
        years: int | range = ALL_YEARS,
        *,
        rerun: bool = False,
    ) -> None:
        self._warehouse = warehouse
        self._parts: list[_SourceLoad] = []
        seen_sources: set[Source] = set()
        for delivery in deliveries:
            source = delivery.source
            if source in seen_sources:
                raise ValueError(
                    f"two deliveries of {source.name}: join them with Delivery.plus"
                )
            seen_sources.add(source)
            progress = LoadProgress(warehouse, source.name)
            requested_years = source.load_years(to_year_range(years))
            first_year = (
                requested_years.start
                if rerun
                else progress.first_to_load(requested_years)
            )
            if first_year > requested_years.start:
                _log.info(
                    "%s: skipping the finished years before %d", source.name, first_year
                )
            if first_year < requested_years.stop:
                pending_years = range(first_year, requested_years.stop)
                self._parts.append(
                    _SourceLoad(warehouse, delivery, progress, pending_years, rerun)
                )

    def begin(self) -> None:
        """Check that no earlier year is skipped, then start each source's load.

        Years must load in order because satellite change detection compares against earlier loads.
        """
        latest_year = get_latest_loaded_year(self._warehouse)
        for source_load in self._parts:
            source_load.require_earlier_years(latest_year)
        map_concurrently(self._warehouse.spark, _SourceLoad.begin, self._parts)

    def write_layers(self) -> None:
        """Overwrite this load's partitions in the quarantine, typed and hashed tables."""
        map_concurrently(self._warehouse.spark, _SourceLoad.write_layers, self._parts)

    def write_keys(self) -> None:
        """Write hubs, then links, so that referential integrity holds throughout the load."""
        writer = self._writer()
        writer.write_hubs()
        writer.write_links()

    def write_satellites(self, satellites: Iterable[Satellite] = SATELLITES) -> None:
        """Write the given satellites whose source has input in this load."""
        writer = self._writer()
        load_dates = {load.source: load.load_dates for load in self._parts}

        def write_satellite(satellite: Satellite) -> None:
            writer.write_satellite(satellite, load_dates[satellite.source])

        target_satellites = [
            satellite for satellite in satellites if satellite.source in writer.feeds
        ]
        map_concurrently(self._warehouse.spark, write_satellite, target_satellites)

    def finish(self, last_year: int | None = None) -> None:
        """Record the years as loaded. See ``load_vault`` for ``last_year``."""
        for source_load in self._parts:
            source_load.finish(last_year)

    def _writer(self) -> VaultWriter:
        feeds = {
            load.source: load.hashed_rows() for load in self._parts if load.load_dates
        }
        return VaultWriter(self._warehouse, feeds)


@dataclass
class _SourceLoad:
    """The load of a single source: selects the ``years`` to process and updates their states."""

    warehouse: Warehouse
    delivery: Delivery
    progress: LoadProgress
    years: range
    rerun: bool

    @property
    def source(self) -> Source:
        return self.delivery.source

    @cached_property
    def taken(self) -> list[int]:
        """The years to write to the layers. Only a rerun or restart clears a year with no input."""
        candidate_years = self._landing.years()
        if self.rerun:
            candidate_years |= layers.get_stored_years(self.warehouse, self.source)
        else:
            candidate_years -= self.progress.years(LoadState.FINISHED, LoadState.STALE)
        return sorted(
            y
            for y in candidate_years | self.progress.years(LoadState.STARTED)
            if y in self.years
        )

    @cached_property
    def load_dates(self) -> list[date]:
        """The load dates of the ``taken`` years and of stored years that need re-comparing."""
        years = {
            *self.taken,
            *(y for y in self.progress.years(LoadState.STALE) if y in self.years),
        }
        open_years = self.progress.years(LoadState.OPEN) & self._years_with_rows()
        return [
            new_years_day(year)
            for year in sorted(years | self._depending(open_years, years))
        ]

    def require_earlier_years(self, latest_year: int) -> None:
        for year in self.source.load_years(range(self.years.start)):
            state = self.progress.state(year)
            if state != LoadState.FINISHED and not (
                state == LoadState.OPEN and year <= latest_year
            ):
                raise UnfinishedLoad(
                    f"{self.source.name}: load {year} before {self.years.start}"
                )

    def begin(self) -> None:
        self.warehouse.recover(*get_target_tables(self.source), *self._landing.tables())
        self._landing.receive(self.delivery)
        if not self.rerun:
            require_stored_rows_landed(self.warehouse, self.source, self.taken)
        stale_years = self._depending(
            self.progress.years(LoadState.FINISHED), set(self.taken)
        )
        self.progress.mark(stale_years, LoadState.STALE)
        self.progress.mark(self.taken, LoadState.STARTED)

    def write_layers(self) -> None:
        landed_df = self._landing.rows([UNDATED_YEAR, *self.taken])
        layers.write_layers_from_landing(
            self.warehouse, self.delivery, landed_df, self.taken
        )

    def hashed_rows(self) -> DataFrame:
        hashed_df = self.warehouse.read(
            layers.hashed_table(self.source), self.load_dates
        )
        return exclude_erased_users(self.warehouse, hashed_df)

    def finish(self, last_year: int | None) -> None:
        finished_years = self.progress.years(LoadState.FINISHED, LoadState.STALE)
        if MAXYEAR not in self.years:
            finished_years.update(self.years)
        elif last_year is not None:
            finished_years.update(range(last_year + 1))
        elif populated_years := self._years_with_rows():
            cutoff_year = last_consecutive_year(
                max(finished_years, default=min(populated_years)), populated_years
            )
            finished_years.update(
                year for year in populated_years if year <= cutoff_year
            )
        self.progress.mark(finished_years.intersection(self.years), LoadState.FINISHED)
        self.progress.mark(set(self.years) - finished_years, LoadState.OPEN)

    @property
    def _landing(self) -> Landing:
        return Landing(self.warehouse, self.source)

    def _years_with_rows(self) -> set[int]:
        partitions = self.warehouse.slices(layers.hashed_table(self.source))
        return {date.fromisoformat(load_date).year for load_date in partitions}

    def _depending(self, years: set[int], changed_years: set[int]) -> set[int]:
        """Return the subset of ``years`` whose satellite rows may depend on ``changed_years``."""
        if not changed_years or not any(
            sat.payload_can_recur for sat in get_satellites(self.source)
        ):
            return set()
        return {year for year in years - changed_years if year > min(changed_years)}
