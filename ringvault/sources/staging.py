"""Readers for the staging tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ringvault.functions.clock import ALL_YEARS
from ringvault.session import map_concurrently
from ringvault.sources.layout import validate_file_schemas, read_raw
from ringvault.sources.source import Source


@dataclass(frozen=True)
class Delivery:
    """Raw rows from one source, with the name of their staging table.

    ``path`` is set when the rows are the full contents of a Parquet file or directory. Loads can
    then run incrementally, reading only new files.
    """

    source: Source
    table: str
    rows: DataFrame
    path: str | None = None
    is_new: bool = True

    @classmethod
    def of_files(cls, spark: SparkSession, source: Source, path: str) -> "Delivery":
        """Create a delivery from a Parquet file or directory, validating each file's schema."""
        raw_df = read_raw(spark, source, [path])
        if len(raw_df.inputFiles()) > 1:
            validate_file_schemas(spark, source, path)
        return cls(source, source.table, raw_df, path)

    @classmethod
    def nothing(cls, spark: SparkSession, source: Source) -> "Delivery":
        """Create an empty delivery, so a load processes only data already in the warehouse."""
        nulls = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in source.raw_columns.items()
        )
        return cls(
            source, source.table, spark.range(0).selectExpr(*nulls), is_new=False
        )

    def plus(self, other: "Delivery") -> "Delivery":
        """Return a copy of this delivery with the rows of ``other`` appended."""
        return replace(
            self, rows=self.rows.unionByName(other.rows), path=None, is_new=True
        )

    def sound(self) -> DataFrame:
        return self.source.sound(self.rows)


@dataclass(frozen=True)
class Staging:
    """A staging area that stores each table as a ``<table>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def raw(self, source: Source, table: str | None = None) -> DataFrame:
        """Read a staging table with the declared schema, defaulting to ``source.table``."""
        return read_raw(self.spark, source, [self._path(source, table)])

    def sound(self, source: Source, years: range = ALL_YEARS) -> DataFrame:
        """Return valid rows from the source's staging table with an event time in ``years``."""
        return source.sound(self.raw(source), years)

    def delivery(self, source: Source, table: str | None = None) -> Delivery:
        """Read a staging table as a delivery, validating each file's schema."""
        delivery = Delivery.of_files(self.spark, source, self._path(source, table))
        return replace(delivery, table=table or source.table)

    def deliveries(self, *sources: Source) -> list[Delivery]:
        return map_concurrently(self.spark, self.delivery, sources)

    def _path(self, source: Source, table: str | None) -> str:
        return f"{self.folder}/{table or source.table}.parquet"
