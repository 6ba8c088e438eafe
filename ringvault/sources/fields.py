"""Field types that define how source columns are validated, cast and normalised.

Each column is processed in two steps. The typed layer casts values that are ``castable``, then
the vault normalises values that are ``usable``. A row is valid if every column passes both checks.

Each step is a SQL expression because every load plans them several times, and Spark parses one
string much faster than it builds a tree of Python Column objects. Predicates may return null,
which is treated as false. No step raises an error on any input value.
"""

from abc import ABC, abstractmethod
from calendar import leapdays
from dataclasses import dataclass
from datetime import MAXYEAR

from ringvault.functions import text
from ringvault.functions.clock import EPOCH, years_from

MISSING = "missing"
UNREADABLE = "unreadable"
OUT_OF_RANGE = "out_of_range"


@dataclass(frozen=True)
class Field:
    """A column that passes through every layer without validation or transformation.

    ``alias`` is the column's name in the source system, which files may use instead of ``name``.
    """

    name: str
    raw_type: str = "string"
    alias: str | None = None

    @property
    def raw_names(self) -> tuple[str, ...]:
        return (self.name, self.alias) if self.alias else (self.name,)

    @property
    def typed_name(self) -> str:
        return self.name

    @property
    def typed_type(self) -> str:
        return self.raw_type

    def castable(self) -> str:
        return "true"

    def cast(self) -> str:
        return self.name

    def usable(self, typed_expr: str) -> str:
        return "true"

    def normalise(self, typed_expr: str) -> str:
        return typed_expr

    def sound(self) -> str:
        return f"({self.castable()} AND {self.usable(self.cast())})"

    def defect(self) -> str:
        """Return a SQL expression for the reason a raw value was rejected."""
        return (
            f"if({text.is_blank(f'string({self.name})')}, '{MISSING}', {self._flaw()})"
        )

    def _flaw(self) -> str:
        return f"'{UNREADABLE}'"


class NumberKey(Field):
    """A business key delivered as a number."""

    def usable(self, typed_expr: str) -> str:
        return f"({typed_expr} IS NOT NULL)"


class TextKey(Field):
    """A case-insensitive business key that ignores leading and trailing spaces."""

    def usable(self, typed_expr: str) -> str:
        return text.has_text(typed_expr)

    def normalise(self, typed_expr: str) -> str:
        return text.normalize_key(typed_expr)


class PeriodKey(Field):
    """A billing month in ``yyyy-MM`` format."""

    def usable(self, typed_expr: str) -> str:
        return text.PERIOD.readable(typed_expr)

    def normalise(self, typed_expr: str) -> str:
        return text.PERIOD.value(typed_expr)


class IdText(NumberKey):
    """A numeric business key delivered as a string."""

    typed_type = text.ID.data_type

    def castable(self) -> str:
        return f"({self.name} IS NULL OR {text.ID.readable(self.name)})"

    def cast(self) -> str:
        return text.ID.value(self.name)


class AmountText(Field):
    """A nullable monetary amount delivered as a string."""

    typed_type = text.AMOUNT.data_type

    def castable(self) -> str:
        return f"({self.name} IS NULL OR {text.AMOUNT.readable(self.name)})"

    def cast(self) -> str:
        return text.AMOUNT.value(self.name)


@dataclass(frozen=True, kw_only=True)
class EventTimeField(Field, ABC):
    """The event time column, which determines the batch year a row is loaded in."""

    first_year: int

    @abstractmethod
    def within(self, years: range) -> str:
        """Return a SQL predicate that checks whether the raw value is a time within ``years``."""

    def castable(self) -> str:
        return self.within(years_from(self.first_year))

    def _flaw(self) -> str:
        return f"'{OUT_OF_RANGE}'"


class Timestamp(EventTimeField):
    """An event time delivered as a native timestamp."""

    def within(self, years: range) -> str:
        start, stop = (
            f"TIMESTAMP_NTZ '{year:04}-01-01'" for year in (years.start, years.stop)
        )
        return f"({self.name} >= {start} AND {self.name} < {stop})"


class TimeText(EventTimeField):
    """An event time delivered as a string."""

    typed_type = text.TIME.data_type

    def cast(self) -> str:
        return f"cast({text.TIME.value(self.name)} AS {self.typed_type})"

    def within(self, years: range) -> str:
        # These strings sort chronologically, so other years are filtered out without parsing.
        trimmed = f"trim({self.name})"
        in_range = f"{trimmed} >= '{years.start:04}-01' AND {trimmed} < '{years.stop - 1:04}-13'"
        return f"({in_range} AND {text.TIME.readable(self.name)})"

    def _flaw(self) -> str:
        return f"if({text.TIME.readable(self.name)}, '{OUT_OF_RANGE}', '{UNREADABLE}')"


class DateText(TimeText):
    """An event time delivered as a string and truncated to a date."""

    typed_type = "date"


class EpochMillis(EventTimeField):
    """An event time delivered as Unix epoch milliseconds (UTC) and truncated to the second."""

    typed_name = "time_stamp"
    typed_type = "timestamp_ntz"

    def cast(self) -> str:
        # Clamp out-of-range values to avoid overflow if Spark casts before it filters.
        millis = (
            f"least(greatest({self.name}, 0), {self._millis_before(MAXYEAR + 1) - 1})"
        )
        return f"({EPOCH} + cast({millis} div 1000 AS INTERVAL SECOND))"

    def within(self, years: range) -> str:
        # Compare the raw value directly so predicate pushdown can skip Parquet row groups.
        start = self._millis_before(years.start)
        stop = self._millis_before(years.stop)
        return f"({self.name} >= {start} AND {self.name} < {stop})"

    @staticmethod
    def _millis_before(year: int) -> int:
        return (365 * (year - 1970) + leapdays(1970, year)) * 86_400_000
