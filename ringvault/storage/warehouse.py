"""A directory of Parquet tables with three write modes: append, replace and rewrite."""

import json
import logging
import secrets
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ringvault.storage.files import HadoopFileSystem
from ringvault.storage.scratch import new_scratch_path

COMPRESSION = "zstd"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A table definition: name, column types and optional partition column (``sliced_by``).

    A partition is the unit that a rerun overwrites.
    """

    name: str
    columns: dict[str, str]
    sliced_by: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


class Warehouse:
    """The tables under ``root``. Each table supports only one writing job at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in storage."""
        return self.files.exists(self.path(table))

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table reads as empty."""
        if not self.holds(table):
            nulls = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            ]
            return self.spark.range(0).selectExpr(*nulls).limit(0)
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        if partitions is not None:
            df = df.filter(F.col(table.sliced_by).isin(list(partitions)))
        return df.selectExpr(*table.columns)

    def slices(self, table: Table) -> list[str]:
        """Return the values of all partitions ever written, as lexicographically sorted strings."""
        names = self.files.names(self.path(table))
        return [name.removeprefix(f"{table.sliced_by}=") for name in names]

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows. Callers exclude existing rows, so a rerun completes a partial append."""
        self.recover(table)
        _log.info("appending to %s", self.path(table))
        # Use a unique attempt ID so the commit cannot pick up task files left by a killed job,
        # which would duplicate their rows.
        options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)}
        _writer(table, rows).options(**options).mode("append").parquet(self.path(table))

    def replace(
        self, table: Table, rows: DataFrame, partitions: Iterable | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        A listed partition that receives no rows is truncated. The rows must come from other
        tables so that a rerun can repair an interrupted write; otherwise use ``rewrite``.
        """
        self.recover(table)
        self._overwrite(table, rows, partitions)

    def rewrite(
        self, table: Table, rows: DataFrame, partitions: Iterable | None = None
    ) -> None:
        """Overwrite like ``replace``, but with rows derived from the table itself.

        The rows are written once to a temporary directory, which is then recorded in a journal.
        After that, an interruption loses no data: ``recover`` moves the remaining files into place.
        """
        temp_dir = f"_rewritten/{uuid.uuid4().hex}"
        try:
            Warehouse(self.spark, f"{self.root}/{temp_dir}").replace(table, rows)
        except Exception:
            self.files.remove(f"{self.root}/{temp_dir}")
            raise
        partitions = (
            None if partitions is None else [str(value) for value in partitions]
        )
        journal = {"columns": table.columns, "folder": temp_dir, "slices": partitions}
        self.files.write_text(self._note_path(table.name), json.dumps(journal) + "\n")
        self._finish_rewrite(table, temp_dir, partitions)
        self.files.remove(f"{self.root}/{temp_dir}")

    def defragment(self, table: Table) -> None:
        """Compact the small files left by repeated appends, without changing the data."""
        self.recover(table)
        if table.sliced_by:
            rebalanced_df = self.read(table).hint("rebalance", table.sliced_by)
            self.rewrite(table, rebalanced_df, self.slices(table))
        else:
            self.rewrite(table, self.read(table).hint("rebalance"))

    def recover(self, *tables: Table) -> None:
        """Complete any interrupted rewrites of the given tables.

        Call this before reading a table as input to a write. The interrupted job's temporary
        directory stays under ``_rewritten`` until an operator removes it.
        """
        for table in tables:
            journal_path = self._note_path(table.name)
            text = (
                self.files.read_text(journal_path)
                if self.files.exists(journal_path)
                else ""
            )
            if text.endswith("\n"):
                journal = json.loads(text)
                _log.warning("finishing an interrupted rewrite of %s", self.path(table))
                saved_table = Table(table.name, journal["columns"], table.sliced_by)
                self._finish_rewrite(saved_table, journal["folder"], journal["slices"])

    def _overwrite(
        self, table: Table, rows: DataFrame, partitions: Iterable | None
    ) -> None:
        _log.info("replacing rows of %s", self.path(table))
        writer = _writer(table, rows).mode("overwrite")
        if partitions is None:
            writer.option("partitionOverwriteMode", "static").parquet(self.path(table))
            return
        existing = {str(value) for value in partitions}.intersection(self.slices(table))
        partition_dirs = [
            f"{self.path(table)}/{table.sliced_by}={value}" for value in existing
        ]
        old_files = {path: self.files.any_file(path) for path in partition_dirs}
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(table))
        # Dynamic overwrite keeps the old files of partitions with no new rows, so truncate those.
        for path, old_file in old_files.items():
            if old_file and self.files.exists(old_file):
                empty_writer = _writer(table, rows.limit(0)).option(
                    "partitionOverwriteMode", "static"
                )
                empty_writer.mode("overwrite").parquet(path)

    def _finish_rewrite(
        self, table: Table, temp_dir: str, partitions: list[str] | None
    ) -> None:
        temp_warehouse = Warehouse(self.spark, f"{self.root}/{temp_dir}")
        new_partitions = temp_warehouse.slices(table) if table.sliced_by else []
        # Truncate only once: after a file has been moved, the table holds its only copy.
        truncate_marker = f"{temp_warehouse.root}/_emptied"
        if not self.files.exists(truncate_marker):
            if not temp_warehouse.holds(table):
                raise FileNotFoundError(
                    f"the saved rows are gone: {temp_warehouse.path(table)}"
                )
            target_partitions = (
                None if partitions is None else {*partitions, *new_partitions}
            )
            self._overwrite(
                table, temp_warehouse.read(table).limit(0), target_partitions
            )
            self.files.write_text(truncate_marker)
        subdirs = (
            [f"/{table.sliced_by}={value}" for value in new_partitions]
            if table.sliced_by
            else [""]
        )
        for subdir in subdirs:
            source = temp_warehouse.path(table) + subdir
            target = self.path(table) + subdir
            self.files.make_folder(target)
            for name in self.files.names(source):
                self.files.move(f"{source}/{name}", f"{target}/{name}")
        self.spark.catalog.refreshByPath(self.path(table))
        self.files.write_text(self._note_path(table.name))

    def _note_path(self, table_name: str) -> str:
        return f"{self.root}/_rewriting/{table_name}.json"


def _writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    casts = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    ]
    writer = rows.selectExpr(*casts).write.option("compression", COMPRESSION)
    return writer.partitionBy(table.sliced_by) if table.sliced_by else writer
