"""Repair hubs and links from the hashed layer, without rereading the sources."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringvault.operators.frames import collect_calendar_values, union_all
from ringvault.session import map_concurrently
from ringvault.sources.catalog import SOURCES
from ringvault.sources.source import Source
from ringvault.storage.scratch import ScratchTable
from ringvault.storage.warehouse import Warehouse
from ringvault.vault.erased import exclude_erased_users
from ringvault.vault.layers import hashed_table
from ringvault.vault.model import HUBS, LINKS, Hub, Link
from ringvault.vault.views import StoredVault
from ringvault.vault.writers import VaultWriter


def repair(warehouse: Warehouse) -> DataFrame:
    """Restore missing hub and link keys and remove duplicates. If interrupted, run it again.

    Returns ``table_name``, business keys, ``rows_before`` and the stored ``load_date`` of every
    repaired key. Satellites and unaffected tables and partitions are not written.
    """
    spark, entities = warehouse.spark, (*HUBS, *LINKS)
    warehouse.recover(*(entity.table for entity in entities))
    feeds = {
        s: exclude_erased_users(warehouse, warehouse.read(hashed_table(s)))
        for s in SOURCES
    }
    violations = dict(
        zip(
            entities,
            map_concurrently(
                spark,
                partial(_find_missing_or_duplicate_keys, warehouse, feeds),
                entities,
            ),
        )
    )
    affected_entities = [
        entity for entity in entities if not violations[entity].isEmpty()
    ]
    entities_missing_keys = [
        entity
        for entity in affected_entities
        if not violations[entity].filter("rows_before = 0").isEmpty()
    ]

    VaultWriter(warehouse, feeds).write_hubs(
        hub for hub in HUBS if hub in entities_missing_keys
    )
    link_feeds = {
        link.source: feeds[link.source]
        for link in LINKS
        if link in entities_missing_keys
    }
    VaultWriter(warehouse, link_feeds).write_links()
    map_concurrently(
        spark,
        lambda entity: _deduplicate_keys(warehouse, entity, violations[entity]),
        affected_entities,
    )

    def read_repaired_rows(entity: Hub | Link) -> DataFrame:
        violations_df = violations[entity].withColumn(
            "table_name", F.lit(entity.table.name)
        )
        repaired_df = warehouse.read(entity.table).join(violations_df, entity.pk)
        # Join only the repaired link rows to their hubs.
        for hub in entity.parents:
            repaired_df = StoredVault(warehouse).with_hub(repaired_df, hub)
        return repaired_df.filter(F.lit(entity in affected_entities))

    key_cols = (hub.key for hub in HUBS)
    return union_all(map(read_repaired_rows, entities)).select(
        "table_name", *key_cols, "rows_before", "load_date"
    )


def _find_missing_or_duplicate_keys(
    warehouse: Warehouse, feeds: Mapping[Source, DataFrame], entity: Hub | Link
) -> DataFrame:
    """Return keys from the entity's table or the hashed layer that are not stored exactly once."""
    hashed_dfs = (feeds[link.source] for link in LINKS if entity in (link, *link.hubs))
    stored_df = warehouse.read(entity.table).select(entity.pk, "load_date")
    key_counts_df = (
        union_all([stored_df, *(df.select(entity.pk) for df in hashed_dfs)])
        .groupBy(entity.pk)
        .agg(F.count("load_date").alias("rows_before"))
    )
    return ScratchTable(key_counts_df.filter(F.col("rows_before") != 1), "faults").rows


def _deduplicate_keys(
    warehouse: Warehouse, entity: Hub | Link, violations_df: DataFrame
) -> None:
    """Rewrite the partitions that contain duplicate keys, keeping the earliest row per key."""
    table = entity.table
    duplicate_keys_df = violations_df.filter(F.col("rows_before") > 1)
    duplicates_df = warehouse.read(table).join(
        duplicate_keys_df, entity.pk, "left_semi"
    )
    if partitions := collect_calendar_values(duplicates_df, "load_date"):
        other_cols = (name for name in table.columns if name != "load_date")
        earliest_row = F.min(F.struct("load_date", *other_cols)).alias("earliest")
        deduplicated_df = (
            warehouse.read(table, partitions).groupBy(entity.pk).agg(earliest_row)
        )
        warehouse.rewrite(table, deduplicated_df.select("earliest.*"), partitions)
