"""Write hashed rows to hubs, links and satellites. All writes are idempotent."""

from bisect import bisect
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringvault.functions.hashing import hash_of
from ringvault.operators.changes import changed_rows
from ringvault.operators.frames import union_all
from ringvault.operators.joins import skew_aware_join
from ringvault.operators.skew import apply_per_key, sample_rows
from ringvault.session import map_concurrently
from ringvault.sources.source import Source
from ringvault.storage.warehouse import Warehouse
from ringvault.vault.model import HUBS, Hub, Link, Satellite, link_of


@dataclass(frozen=True)
class VaultWriter:
    """Writes ``feeds``, the hashed rows of each source, to the vault in ``warehouse``.

    Set ``trickle`` when the feeds are much smaller than the vault, as with streaming micro-batches.
    Existing rows are then prefiltered to the incoming keys, which avoids shuffling the vault.
    """

    warehouse: Warehouse
    feeds: Mapping[Source, DataFrame]
    trickle: bool = False

    def write_hubs(self, hubs: Iterable[Hub] = HUBS) -> None:
        """Append new business keys to each of ``hubs`` that has a source in ``feeds``.

        All sources of a hub share one write, so keys are deduplicated across sources. Each key
        gets its earliest load date and, within that load, the first source by name.
        """
        map_concurrently(
            self.warehouse.spark, self._write_hub, filter(self._sources_of, hubs)
        )

    def write_links(self) -> None:
        """Append new relationships to each source's link."""
        map_concurrently(
            self.warehouse.spark, self._write_link, map(link_of, self.feeds)
        )

    def write_satellite(self, satellite: Satellite, load_dates: Sequence[date]) -> None:
        """Write the satellite's new and changed rows for ``load_dates`` (sorted ascending)."""
        feed_df = self.feeds[satellite.source].withColumns(satellite.derived())
        incoming_df = feed_df.select(*satellite.table.columns)
        if satellite.payload_can_recur:
            self._replace_loads(satellite, incoming_df, load_dates)
        else:
            self._append_events(satellite, incoming_df, load_dates)

    def _sources_of(self, hub: Hub) -> list[Source]:
        sources = (source for source in self.feeds if hub in link_of(source).hubs)
        return sorted(sources, key=lambda source: source.name)

    def _write_hub(self, hub: Hub) -> None:
        # One date column per source keeps this a hash aggregation; min() over structs would sort.
        sources = self._sources_of(hub)
        incoming_df = union_all(
            self.feeds[source].selectExpr(
                hub.key, "load_date", f"load_date AS {source.name}"
            )
            for source in sources
        )
        when_clauses = " ".join(
            f"WHEN min({source.name}) THEN '{source.name}'" for source in sources
        )
        existing_df = self._narrowed(
            self.warehouse.read(hub.table), incoming_df, [hub.key]
        )
        keys_df = (
            union_all(
                [incoming_df, existing_df.selectExpr(hub.key, "true AS is_stored")]
            )
            .groupBy(hub.key)
            .agg(
                F.expr("min(load_date) AS load_date"),
                F.expr(f"CASE min(load_date) {when_clauses} END AS record_source"),
                F.expr("count(is_stored) = 0 AS is_new"),
            )
        )
        self.warehouse.append(
            hub.table, keys_df.filter("is_new").withColumns(hub.hashes())
        )

    def _write_link(self, link: Link) -> None:
        # Business keys are much cheaper to read and shuffle than their hashes, so hash them last.
        min_load_date = F.expr("min(load_date) AS load_date")
        new_df = self.feeds[link.source].groupBy(*link.keys).agg(min_load_date)
        hash_columns = link.hashes()
        if self.warehouse.holds(link.table):
            keyed_df = new_df.withColumn(link.pk, hash_columns.pop(link.pk))
            new_df = self._absent(keyed_df, self.warehouse.read(link.table), [link.pk])
        output_df = new_df.sortWithinPartitions("load_date", "user_id").withColumns(
            hash_columns
        )
        self.warehouse.append(
            link.table, output_df.withColumn("record_source", F.lit(link.name))
        )

    def _append_events(
        self, satellite: Satellite, incoming_df: DataFrame, load_dates: Sequence[date]
    ) -> None:
        """Deduplicate and append new events. Payloads with their own event time are insert-only."""
        event_columns = [satellite.pk, *satellite.payload, "load_date"]
        existing_df = self.warehouse.read(satellite.table, load_dates)
        existing_df = self._narrowed(
            existing_df, incoming_df, [satellite.pk, satellite.hashdiff]
        )
        combined_df = union_all(
            [
                incoming_df.select(*event_columns),
                existing_df.selectExpr(*event_columns, "true AS is_stored"),
            ]
        )

        def get_new_events(df: DataFrame) -> DataFrame:
            events_df = df.groupBy(*event_columns).agg(
                F.expr("count(is_stored) = 0 AS is_new")
            )
            return events_df.filter("is_new").drop("is_new")

        event_time_column = satellite.source.dated_by
        new_df = apply_per_key(combined_df, [satellite.pk], get_new_events)
        sorted_df = new_df.sortWithinPartitions(
            "load_date", satellite.pk, event_time_column
        )
        output_df = sorted_df.withColumn("effective_from", F.col(event_time_column))
        self.warehouse.append(
            satellite.table, _add_derived_columns(satellite, output_df)
        )

    def _replace_loads(
        self, satellite: Satellite, incoming_df: DataFrame, load_dates: Sequence[date]
    ) -> None:
        """Overwrite each load with the rows whose payload is not in their key's previous load.

        A load is compared only with earlier loads and overwrites its own partition, so reruns are
        idempotent. Loads are batched around any existing loads between them, such as a
        redelivery, to preserve load order.
        """
        table = satellite.table
        existing_dates = set(map(date.fromisoformat, self.warehouse.slices(table)))
        other_dates = sorted(existing_dates.difference(load_dates))
        for _, group in groupby(
            load_dates, key=lambda load_date: bisect(other_dates, load_date)
        ):
            batch_dates = list(group)
            history_df = self.warehouse.read(table).filter(
                f"load_date < DATE '{batch_dates[0]}'"
            )
            changed_df = _detect_changes(
                satellite,
                incoming_df.filter(F.col("load_date").isin(batch_dates)),
                history_df,
            )
            sort_key = "billing_year" if satellite.by_period else satellite.pk
            sorted_df = changed_df.sortWithinPartitions(
                "load_date", sort_key, *satellite.payload
            )
            self.warehouse.replace(
                table, _add_derived_columns(satellite, sorted_df), batch_dates
            )

    def _absent(
        self, incoming_df: DataFrame, existing_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return incoming_df.join(
            self._narrowed(existing_df, incoming_df, join_keys), join_keys, "left_anti"
        )

    def _narrowed(
        self, existing_df: DataFrame, incoming_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if not self.trickle:
            return existing_df
        return existing_df.join(
            incoming_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )


def _add_derived_columns(satellite: Satellite, df: DataFrame) -> DataFrame:
    """Add hashdiff and record source, which are cheaper to recompute than to shuffle and sort."""
    record_source = F.lit(satellite.source.name)
    hashdiff = hash_of(*satellite.payload)
    return df.withColumns(
        {satellite.hashdiff: hashdiff, "record_source": record_source}
    )


def _detect_changes(
    satellite: Satellite, incoming_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    keys, payload = [satellite.pk], satellite.payload
    sample_df = sample_rows(incoming_df.unionByName(history_df))
    # Prune the history, most of which is irrelevant: a hub satellite repeats each payload for every
    # occurrence, and a link satellite mostly covers periods that never appear in a later load.
    if isinstance(satellite.parent, Hub):
        history_df = history_df.select(*keys, *payload, "load_date").distinct()
    else:
        history_df = skew_aware_join(
            history_df, incoming_df.select(*keys).distinct(), keys, "left_semi"
        )
    projected_df = incoming_df.drop(satellite.hashdiff, "record_source")
    return changed_rows(projected_df, keys, payload, history_df, sample_df)
