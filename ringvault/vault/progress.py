"""Per-year load state for each job, persisted alongside the tables so any process can read it."""

import logging
from collections.abc import Iterable
from enum import StrEnum, auto
from itertools import groupby

from ringvault.storage.warehouse import Warehouse

PROGRESS_FOLDER = "_progress"

_log = logging.getLogger(__name__)


class LoadState(StrEnum):
    """The load state of a year, which normally moves from ``DUE`` to ``STARTED`` to ``FINISHED``.

    ``OPEN`` means any rows received so far are stored, but more are expected. ``STALE`` means the
    year was finished, but an earlier year that it was compared against has since changed.
    """

    DUE = auto()
    STARTED = auto()
    FINISHED = auto()
    OPEN = auto()
    STALE = auto()


class LoadProgress:
    """A log of numbered, empty marker files whose names encode a year range and its new state.

    The log is append-only, so an interruption cannot corrupt it. A year's state comes from the
    latest marker that covers it and defaults to ``DUE``. The log is read once, on construction.
    """

    def __init__(self, warehouse: Warehouse, job: str) -> None:
        self._files = warehouse.files
        self._job = job
        self._folder = f"{warehouse.root}/{PROGRESS_FOLDER}/{job}"
        self._markers = 0
        self._states: dict[int, LoadState] = {}
        for marker in self._files.names(self._folder):
            self._apply(marker)

    def mark(self, years: Iterable[int], state: LoadState) -> None:
        for _, year_range in groupby(
            enumerate(sorted(years)), lambda pair: pair[1] - pair[0]
        ):
            year_range = [year for _, year in year_range]
            marker = f"{self._markers + 1:08}_{state}_{year_range[0]}_{year_range[-1]}"
            self._files.write_text(f"{self._folder}/{marker}")
            self._apply(marker)
            _log.info(
                "%s: years %d to %d %s", self._job, year_range[0], year_range[-1], state
            )

    def state(self, year: int) -> LoadState:
        return self._states.get(year, LoadState.DUE)

    def years(self, *states: LoadState) -> set[int]:
        """Return the years whose latest recorded state is one of ``states``."""
        return {year for year, state in self._states.items() if state in states}

    def first_to_load(self, years: range) -> int:
        """Return the year to resume from: the first gap, or the year after the last finished."""
        last_finished = max(
            filter(years.__contains__, self.years(LoadState.FINISHED)),
            default=years.start - 1,
        )
        loaded_states = (LoadState.FINISHED, LoadState.OPEN)
        return next(
            (
                y
                for y in range(years.start, last_finished)
                if self.state(y) not in loaded_states
            ),
            last_finished + 1,
        )

    def _apply(self, marker: str) -> None:
        _, state, first_year, last_year = marker.split("_")
        self._states |= dict.fromkeys(
            range(int(first_year), int(last_year) + 1), LoadState(state)
        )
        self._markers += 1
