"""End-to-end run plans that each load a folder of staged tables into a new warehouse."""

from datetime import MAXYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringvault.functions.measures import sum_money
from ringvault.operators.frames import union_all
from ringvault.operators.joins import with_match_flag, skew_aware_join
from ringvault.results import result
from ringvault.sources import catalog
from ringvault.sources.catalog import BILLING, MDM, PAYMENT, SOURCES
from ringvault.sources.staging import Staging
from ringvault.storage.scratch import ScratchTable
from ringvault.storage.warehouse import Warehouse
from ringvault.vault import layers
from ringvault.vault.load import VaultLoad, load_vault
from ringvault.vault.model import (
    HUB_USER,
    LINK_PAYMENT,
    SAT_BILLING,
    SAT_MDM,
    SAT_PAYMENT,
    SAT_USER,
    Satellite,
)
from ringvault.vault.views import StoredVault


def vault_resume_after_stop(
    spark: SparkSession, folder: str, stop_year: int = 2016
) -> DataFrame:
    """Simulate recovery of a failed payment load and return vault totals per user and load year.

    The ``stop_year`` load is interrupted just before writing the payment satellite. A new load
    detects where to resume automatically, and that year is then rerun.
    """
    warehouse = Warehouse.in_scratch(spark)
    payment_deliveries = Staging(spark, folder).deliveries(PAYMENT)
    load_vault(
        warehouse, payment_deliveries, range(catalog.FIRST_ACTIVITY_YEAR, stop_year)
    )

    interrupted_load = VaultLoad(warehouse, payment_deliveries, stop_year)
    interrupted_load.begin()
    interrupted_load.write_layers()
    interrupted_load.write_keys()
    interrupted_load.write_satellites([SAT_USER])

    reopened_warehouse = Warehouse(spark, warehouse.root)
    load_vault(reopened_warehouse, payment_deliveries)
    load_vault(reopened_warehouse, payment_deliveries, stop_year, rerun=True)
    return _payment_rows_per_user(reopened_warehouse)


def billing_year_reload(
    spark: SparkSession, folder: str, year: int = 2016
) -> DataFrame:
    """Overwrite one year from the corrected delivery and return the typed billing table."""
    staging = Staging(spark, folder)
    warehouse = Warehouse.in_scratch(spark)
    layers.load_typed(warehouse, staging.delivery(BILLING))
    layers.load_typed(warehouse, staging.delivery(BILLING, catalog.RESENT_BILLS), year)
    return warehouse.read(layers.typed_table(BILLING))


def mdm_refresh_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the MDM load on the refreshed extract and return satellite rows with change status."""
    staging = Staging(spark, folder)
    warehouse = Warehouse.in_scratch(spark)
    load_vault(warehouse, [staging.delivery(MDM)])
    snapshot_df = _snapshot(warehouse, SAT_MDM)
    load_vault(warehouse, [staging.delivery(MDM, catalog.MASTER_REFRESH)], rerun=True)

    refreshed_df = (
        warehouse.read(layers.hashed_table(MDM)).select(snapshot_df.columns).distinct()
    )
    history_df = with_match_flag(
        StoredVault(warehouse).history(SAT_MDM), snapshot_df, "was_stored"
    )
    status = (
        F.when(~F.col("was_stored"), "added")
        .when(F.col("is_delivered"), "kept")
        .otherwise("gone_from_source")
    )
    history_df = with_match_flag(history_df, refreshed_df, "is_delivered").withColumn(
        "status", status
    )
    return result(history_df, *_content_columns(SAT_MDM), "load_date", "status")


def _content_columns(satellite: Satellite) -> tuple[str, ...]:
    return (*satellite.parent.keys, *satellite.payload)


def _snapshot(warehouse: Warehouse, satellite: Satellite) -> DataFrame:
    """Materialise the satellite's identifying columns as a snapshot unaffected by later loads."""
    key_cols = (satellite.pk, *satellite.payload, "effective_from")
    return ScratchTable(
        warehouse.read(satellite.table).select(*key_cols), "snapshot"
    ).rows


def _payment_rows_per_user(warehouse: Warehouse) -> DataFrame:
    vault = StoredVault(warehouse)
    tables = {
        "link_rows": warehouse.read(LINK_PAYMENT.table),
        "phone_rows": vault.satellite(SAT_USER),
        "payment_rows": vault.with_link(vault.satellite(SAT_PAYMENT), LINK_PAYMENT),
    }
    counts_df = (
        union_all(df.withColumn(name, F.lit(True)) for name, df in tables.items())
        .groupBy(vault.user, F.year("load_date").alias("load_year"))
        .agg(
            *(F.count(name).alias(name) for name in tables),
            sum_money("payment_sum").alias("payment_sum"),
        )
    )
    user_counts_df = vault.with_hub(counts_df, HUB_USER)
    return user_counts_df.select("user_id", "load_year", *tables, "payment_sum")
