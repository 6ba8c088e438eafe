"""The landing layer: source rows, validated once and partitioned by year for downstream loads.

Rows keep their raw values and gain a ``batch_year``. Invalid rows also record the ``column_name``
that failed validation and its ``defect``.
"""

import json
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringvault.functions.clock import ALL_YEARS, in_years
from ringvault.sources.layout import read_raw
from ringvault.sources.source import DEFECT_COLUMNS, UNDATED_YEAR, Source
from ringvault.sources.staging import Delivery
from ringvault.storage.warehouse import Table, Warehouse
from ringvault.vault.erased import exclude_erased_users


def landed_table(source: Source) -> Table:
    """Return the landing table for the source's current delivery."""
    return Table(
        f"landed_{source.name}", source.raw_columns | DEFECT_COLUMNS, "batch_year"
    )


def retained_table(source: Source, name: str | None = None) -> Table:
    """Return the table for a permanently retained delivery. Omit ``name`` to read all of them."""
    columns = source.raw_columns | DEFECT_COLUMNS
    if name is None:
        return Table(
            f"kept_{source.name}", columns | {"delivery": "string"}, "delivery"
        )
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
        raise ValueError(
            f"a delivery's name takes letters, digits and _.- only: {name!r}"
        )
    return Table(f"kept_{source.name}/delivery={name}", columns, "batch_year")


@dataclass(frozen=True)
class Landing:
    """The landing area for one source: its current delivery and all retained deliveries."""

    warehouse: Warehouse
    source: Source

    def receive(self, delivery: Delivery) -> None:
        """Ingest ``delivery`` as the current delivery, incrementally if files were only added.

        The file manifest is cleared while the table is written, so an interrupted write triggers
        a full reload on the next run.
        """
        if not delivery.is_new:
            return
        fs = self.warehouse.files
        table = landed_table(self.source)
        manifest_path = f"{self.warehouse.root}/_landed/{self.source.name}.json"
        text = fs.read_text(manifest_path) if fs.exists(manifest_path) else ""
        ingested = json.loads(text) if text.endswith("\n") else {}
        incoming = self._versions(delivery.path) if delivery.path else {}
        if ingested and ingested == incoming:
            return
        fs.write_text(manifest_path)
        if ingested and ingested.items() < incoming.items():
            new_df = read_raw(
                self.warehouse.spark, self.source, sorted(incoming.keys() - ingested)
            )
            self.warehouse.append(table, self._classified(new_df))
        else:
            self.warehouse.replace(table, self._classified(delivery.rows))
        fs.write_text(manifest_path, json.dumps(incoming) + "\n")

    def keep(self, delivery: Delivery, name: str) -> None:
        """Retain a delivery alongside current and future ones, overwriting any of the same name."""
        self.warehouse.replace(
            retained_table(self.source, name), self._classified(delivery.rows)
        )

    def tables(self) -> list[Table]:
        names = self.warehouse.slices(retained_table(self.source))
        return [
            landed_table(self.source),
            *(retained_table(self.source, name) for name in names),
        ]

    def years(self) -> set[int]:
        """Return the batch years across all deliveries, excluding ``UNDATED_YEAR``."""
        return {
            int(y) for table in self.tables() for y in self.warehouse.slices(table)
        } - {UNDATED_YEAR}

    def rows(self, years: Collection[int] = ALL_YEARS) -> DataFrame:
        df = self.warehouse.read(landed_table(self.source))
        if self.warehouse.holds(retained := retained_table(self.source)):
            df = df.unionByName(self.warehouse.read(retained).drop("delivery"))
        return exclude_erased_users(
            self.warehouse, df.filter(in_years(F.col("batch_year"), years))
        )

    def _classified(self, raw_df: DataFrame) -> DataFrame:
        classified_df = self.source.classified(
            exclude_erased_users(self.warehouse, raw_df)
        )
        # Clustering rows by user improves compression here and in downstream layers and shuffles.
        return classified_df.sortWithinPartitions("batch_year", "user_id")

    def _versions(self, path: str) -> dict[str, str]:
        """Map each file under ``path`` to its size and modification time, using only a listing."""
        files_df = self.warehouse.spark.read.format("binaryFile").load(path)
        version = F.concat_ws("@", "length", F.unix_millis("modificationTime"))
        return dict(files_df.select("path", version).collect())
