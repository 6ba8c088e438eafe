"""Checks for duplicate rows and referential integrity violations from failed or repeated loads."""

from collections.abc import Iterable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringvault.functions.measures import total
from ringvault.operators.joins import skew_aware_join
from ringvault.storage.scratch import ScratchTable, union_concurrent_results
from ringvault.storage.warehouse import Warehouse
from ringvault.vault.model import ENTITIES, Entity


def audit(warehouse: Warehouse, entities: Iterable[Entity] = ENTITIES) -> DataFrame:
    """Return the total, duplicate and orphan row counts for each table.

    An orphan references a missing parent: a hub for a link, or a link or hub for a satellite.
    Only vault tables are read. A healthy vault has no duplicates or orphans.
    """
    return union_concurrent_results(
        warehouse.spark, partial(_audit_table, warehouse), entities
    )


def _audit_table(warehouse: Warehouse, entity: Entity) -> DataFrame:
    df = warehouse.read(entity.table)
    return df.selectExpr(
        f"'{entity.table.name}' AS table_name",
        "count(*) AS row_count",
        f"{_count_duplicates(df)}L AS duplicate_rows",
        f"{_count_orphans(warehouse, entity)}L AS orphan_rows",
    )


def _count_duplicates(df: DataFrame) -> int:
    """Count duplicates, shuffling and comparing full rows only when their hashes match."""
    hashed_df = df.withColumn("fingerprint", F.xxhash64(*df.columns))
    hash_counts_df = hashed_df.groupBy("fingerprint").count()
    with ScratchTable(
        hash_counts_df.filter(F.col("count") > 1).drop("count"), "audit"
    ) as duplicate_hashes_df:
        if duplicate_hashes_df.isEmpty():
            return 0
        row_counts_df = (
            hashed_df.join(duplicate_hashes_df, "fingerprint", "left_semi")
            .groupBy(*df.columns)
            .count()
        )
        return row_counts_df.agg(F.sum(F.col("count") - 1)).first()[0]


def _count_orphans(warehouse: Warehouse, entity: Entity) -> int:
    """Count orphans by looking up distinct keys per parent, joining rows only to missing keys."""
    df = matched_df = warehouse.read(entity.table)

    def find_missing_keys(parent: Entity) -> DataFrame:
        key_counts_df = df.groupBy(parent.pk).count()
        return key_counts_df.join(warehouse.read(parent.table), parent.pk, "left_anti")

    if len(entity.parents) == 1:
        return find_missing_keys(*entity.parents).agg(total("count")).first()[0]
    with ExitStack() as stack:
        for parent in entity.parents:
            missing_keys_df = stack.enter_context(
                ScratchTable(find_missing_keys(parent).drop("count"), "audit")
            )
            if not missing_keys_df.isEmpty():
                matched_df = skew_aware_join(
                    matched_df, missing_keys_df, [parent.pk], "left_anti"
                )
        return 0 if matched_df is df else df.count() - matched_df.count()
