"""Casting and validation of a source system's raw rows into typed, valid or rejected rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ringvault.functions.clock import ALL_YEARS, years_from
from ringvault.sources.fields import EventTimeField, Field

UNDATED_YEAR = 0
DEFECT_COLUMNS = {"column_name": "string", "defect": "string", "batch_year": "int"}


@dataclass(frozen=True)
class Source:
    """A source system. ``name`` is its vault record source; ``table`` is its staging table."""

    name: str
    table: str
    fields: tuple[Field, ...]

    @property
    def clock(self) -> EventTimeField:
        return next(field for field in self.fields if isinstance(field, EventTimeField))

    @property
    def dated_by(self) -> str:
        """The name of the event time column in the typed layer."""
        return self.clock.typed_name

    @property
    def raw_columns(self) -> dict[str, str]:
        return {field.name: field.raw_type for field in self.fields}

    @property
    def typed_columns(self) -> dict[str, str]:
        return {field.typed_name: field.typed_type for field in self.fields}

    def load_years(self, years: range = ALL_YEARS) -> range:
        """Return ``years`` without any that precede this source's first year."""
        return range(max(years.start, self.clock.first_year), years.stop)

    def castable(self, years: range = ALL_YEARS) -> str:
        """Return a SQL predicate matching castable raw rows with an event time in ``years``."""
        other_checks = (
            field.castable() for field in self.fields if field != self.clock
        )
        return " AND ".join([self._dated_in(years), *other_checks])

    def cast(self, castable_df: DataFrame) -> DataFrame:
        return castable_df.selectExpr(
            *(f"{f.cast()} AS {f.typed_name}" for f in self.fields)
        )

    def typed(self, raw_df: DataFrame, years: range = ALL_YEARS) -> DataFrame:
        """Filter to castable rows in ``years`` and cast them, without normalising keys."""
        return self.cast(raw_df.filter(self.castable(years)))

    def keyed(self, typed_df: DataFrame) -> DataFrame:
        """Filter to typed rows whose business keys are all valid, and normalise the keys."""
        has_valid_keys = " AND ".join(
            field.usable(field.typed_name) for field in self.fields
        )
        return typed_df.filter(has_valid_keys).selectExpr(
            *(
                f"{field.normalise(field.typed_name)} AS {field.typed_name}"
                for field in self.fields
            )
        )

    def sound(self, raw_df: DataFrame, years: range = ALL_YEARS) -> DataFrame:
        """Return valid rows for the vault, cast and with normalised keys. Duplicates are kept."""
        return self.keyed(self.typed(raw_df, years))

    def classified(self, raw_df: DataFrame, *, need_keys: bool = True) -> DataFrame:
        """Validate every raw row and add the ``DEFECT_COLUMNS``.

        ``column_name`` is the first column that failed validation and ``defect`` is the reason;
        both are null for valid rows. ``batch_year`` is the event year, or ``UNDATED_YEAR``. If
        ``need_keys`` is false, only the typed layer's checks apply.
        """
        when_clauses = " ".join(
            f"WHEN {check} IS NOT TRUE THEN array('{field.name}', {field.defect()})"
            for field, check in self._checks(need_keys).items()
        )
        year_expr = (
            f"if({self.clock.castable()}, year({self.clock.cast()}), {UNDATED_YEAR})"
        )
        return raw_df.selectExpr(
            *self.raw_columns, f"CASE {when_clauses} END AS fault"
        ).selectExpr(
            *self.raw_columns,
            "fault[0] AS column_name",
            "fault[1] AS defect",
            f"{year_expr} AS batch_year",
        )

    def rejects(
        self, raw_df: DataFrame, years: range = ALL_YEARS, *, need_keys: bool = True
    ) -> DataFrame:
        """Return rejected rows in ``years`` and all undated rows, with the ``DEFECT_COLUMNS``."""
        is_valid = " AND ".join(self._checks(need_keys).values())
        earlier = self._dated_in(range(years.start))
        later = self._dated_in(years_from(years.stop))
        rejected_df = raw_df.filter(f"({earlier} OR {later} OR {is_valid}) IS NOT TRUE")
        return self.classified(rejected_df, need_keys=need_keys)

    def _checks(self, need_keys: bool) -> dict[Field, str]:
        return {
            field: field.sound() if need_keys else field.castable()
            for field in self.fields
        }

    def _dated_in(self, years: range) -> str:
        load_years = self.load_years(years)
        return self.clock.within(load_years) if load_years else "false"
