"""Vault jobs that run against a folder of staged tables.

Jobs that persist tables write them to a new warehouse in the shared scratch directory and read
their results back from there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringvault.functions.clock import new_years_day
from ringvault.operators.frames import union_all
from ringvault.results import result
from ringvault.session import map_concurrently
from ringvault.sources.catalog import (
    BILLING,
    ISSUE,
    MASTER_REFRESH,
    MDM,
    PAYMENT,
    SOURCES,
    TRAFFIC,
)
from ringvault.sources.source import Source
from ringvault.sources.staging import Staging
from ringvault.storage.warehouse import Warehouse
from ringvault.vault import layers, model
from ringvault.vault.load import load_vault
from ringvault.vault.model import Hub, Satellite
from ringvault.vault.views import StoredVault, VirtualVault
from ringvault.vault.writers import VaultWriter


def ods_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Load bills into the typed layer, casting amounts and timestamps and leaving keys as is."""
    return _load_typed_layer(Staging(spark, folder), BILLING)


def ods_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Load support tickets into the typed layer, with numeric user IDs."""
    return _load_typed_layer(Staging(spark, folder), ISSUE)


def ods_mdm(spark: SparkSession, folder: str) -> DataFrame:
    """Load master records into the typed layer, partitioned by registration year."""
    return _load_typed_layer(Staging(spark, folder), MDM)


def ods_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Load payments into the typed layer, casting ``pay_date`` to a date."""
    return _load_typed_layer(Staging(spark, folder), PAYMENT)


def ods_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Load traffic records into the typed layer, with UTC timestamps at second precision."""
    return _load_typed_layer(Staging(spark, folder), TRAFFIC)


def hashed_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid bills with hash keys for four hubs and the link, plus a hashdiff."""
    return _load_hashed_layer(
        Staging(spark, folder), BILLING, "billing_sum", "effective_from"
    )


def hashed_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid tickets with hash keys for two hubs and the link, plus a hashdiff."""
    return _load_hashed_layer(Staging(spark, folder), ISSUE, *model.SAT_ISSUE.payload)


def hashed_mdm(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid master records with hash keys for four hubs and the link, plus a hashdiff."""
    return _load_hashed_layer(Staging(spark, folder), MDM, *model.SAT_MDM.payload)


def hashed_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid payments with hash keys for four hubs and the link, plus two hashdiffs."""
    attribute_cols = ("pay_doc_num", "payment_sum", "phone", "effective_from")
    return _load_hashed_layer(Staging(spark, folder), PAYMENT, *attribute_cols)


def hashed_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid traffic records with hash keys for two hubs and the link, plus two hashdiffs."""
    attribute_cols = ("device_ip_addr", "bytes_sent", "bytes_received", "time_stamp")
    return _load_hashed_layer(Staging(spark, folder), TRAFFIC, *attribute_cols)


def hub_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct users across the five sources, with their first load date and source."""
    warehouse = Warehouse.in_scratch(spark)
    deliveries = Staging(spark, folder).deliveries(*SOURCES)
    feeds = {
        delivery.source: layers.add_vault_columns(delivery.source, delivery.sound())
        for delivery in deliveries
    }
    VaultWriter(warehouse, feeds).write_hubs([model.HUB_USER])
    hub_df = warehouse.read(model.HUB_USER.table)
    return result(hub_df, "user_id", "load_date", "record_source", "user_pk")


def hub_text_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the nine string-keyed hubs: one row per key, with its first load date."""
    warehouse = Warehouse.in_scratch(spark)
    hubs = [hub for hub in model.HUBS if hub.key_type == "string"]
    _writer(warehouse, Staging(spark, folder), SOURCES).write_hubs(hubs)

    def read_labelled_hub(hub: Hub) -> DataFrame:
        hub_df = warehouse.read(hub.table).withColumn("hub", F.lit(hub.name))
        return hub_df.withColumnsRenamed({hub.key: "business_key", hub.pk: "hub_pk"})

    all_hubs_df = union_all(map(read_labelled_hub, hubs))
    return result(
        all_hubs_df, "hub", "business_key", "load_date", "record_source", "hub_pk"
    )


def vault_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the five links: one row per relationship, with its business keys."""
    warehouse = Warehouse.in_scratch(spark)
    writer = _writer(warehouse, Staging(spark, folder), SOURCES)
    writer.write_hubs()
    writer.write_links()
    vault = StoredVault(warehouse)
    all_links_df = union_all(
        vault.relations(link).withColumns(
            {"link": F.lit(link.name), "link_pk": F.col(link.pk)}
        )
        for link in model.LINKS
    )
    key_cols = (hub.key for hub in model.HUBS)
    return result(all_links_df, "link", *key_cols, "load_date", "link_pk", "user_pk")


def billing_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all years of bills and return the billing satellite with business keys."""
    return _load_full_history(Staging(spark, folder), model.SAT_BILLING)


def issue_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all years of support tickets and return the issue satellite with business keys."""
    return _load_full_history(Staging(spark, folder), model.SAT_ISSUE)


def mdm_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all years of master records and return the MDM satellite with business keys."""
    return _load_full_history(Staging(spark, folder), model.SAT_MDM)


def payment_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all payments and phone numbers and return the payment satellite with business keys."""
    return _load_full_history(Staging(spark, folder), model.SAT_PAYMENT)


def traffic_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all traffic and IP addresses and return the traffic satellite with business keys."""
    return _load_full_history(Staging(spark, folder), model.SAT_TRAFFIC)


def sat_user_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change history of the phone numbers that each user pays from."""
    warehouse = _build_hub_satellite_warehouse(Staging(spark, folder), model.SAT_USER)
    return _read_history(warehouse, model.SAT_USER)


def sat_device_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change history of each device's IP addresses."""
    warehouse = _build_hub_satellite_warehouse(Staging(spark, folder), model.SAT_DEVICE)
    return _read_history(warehouse, model.SAT_DEVICE)


def _load_typed_layer(staging: Staging, source: Source) -> DataFrame:
    warehouse = Warehouse.in_scratch(staging.spark)
    layers.load_typed(warehouse, staging.delivery(source))
    return warehouse.read(layers.typed_table(source))


def _load_hashed_layer(
    staging: Staging, source: Source, *attribute_cols: str
) -> DataFrame:
    warehouse = Warehouse.in_scratch(staging.spark)
    layers.write_typed(warehouse, staging.delivery(source))
    layers.write_hashed(warehouse, source)
    link = model.link_of(source)
    hash_cols = [hub.pk for hub in link.hubs] + [link.pk]
    hash_cols += [satellite.hashdiff for satellite in model.get_satellites(source)]
    hashed_df = warehouse.read(layers.hashed_table(source))
    return result(hashed_df, *link.keys, *attribute_cols, "load_date", *hash_cols)


def _writer(
    warehouse: Warehouse, staging: Staging, sources: Sequence[Source]
) -> VaultWriter:
    """Build a writer backed by the typed layer, so raw text is parsed once for all its writes."""

    def build_feed(source: Source) -> tuple[Source, DataFrame]:
        layers.write_typed(warehouse, staging.delivery(source))
        typed_df = warehouse.read(layers.typed_table(source))
        return source, layers.add_vault_columns(source, source.keyed(typed_df))

    return VaultWriter(
        warehouse, dict(map_concurrently(warehouse.spark, build_feed, sources))
    )


def _load_full_history(staging: Staging, satellite: Satellite) -> DataFrame:
    warehouse = Warehouse.in_scratch(staging.spark)
    load_vault(warehouse, staging.deliveries(satellite.source))
    return _read_history(warehouse, satellite)


def _build_hub_satellite_warehouse(staging: Staging, satellite: Satellite) -> Warehouse:
    """Create a warehouse containing one hub satellite and its hub, loaded for all years."""
    warehouse = Warehouse.in_scratch(staging.spark)
    source = satellite.source
    writer = _writer(warehouse, staging, [source])
    writer.write_hubs([satellite.parent])
    years = sorted(layers.get_stored_years(warehouse, source))
    writer.write_satellite(satellite, [new_years_day(year) for year in years])
    return warehouse


def _read_history(warehouse: Warehouse, satellite: Satellite) -> DataFrame:
    history_df = StoredVault(warehouse).history(satellite)
    metadata_cols = ("effective_from", "load_date", satellite.pk, satellite.hashdiff)
    return result(
        history_df, *satellite.parent.keys, *satellite.payload, *metadata_cols
    )
