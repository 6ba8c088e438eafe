"""Data quality checks that run against a folder of staged tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringvault.operators.frames import union_all
from ringvault.quality import profile
from ringvault.session import map_concurrently
from ringvault.sources.catalog import ISSUE, PAYMENT, SOURCES, TRAFFIC
from ringvault.sources.source import Source
from ringvault.sources.staging import Staging
from ringvault.storage.warehouse import Warehouse
from ringvault.vault.layers import write_quarantine
from ringvault.vault.load import load_vault
from ringvault.vault.model import HUB_ACCOUNT, HUB_DEVICE, HUB_USER

_SKEW_PRONE_KEYS = {
    TRAFFIC: (HUB_USER, HUB_DEVICE),
    ISSUE: (HUB_USER,),
    PAYMENT: (HUB_ACCOUNT,),
}


def source_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows from all five sources and return counts by column and defect type."""
    staging = Staging(spark, folder)
    warehouse = Warehouse.in_scratch(spark)
    map_concurrently(
        spark,
        lambda source: write_quarantine(warehouse, staging.delivery(source)),
        SOURCES,
    )
    return profile.count_quarantine_causes(warehouse, SOURCES)


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and skew for every raw column of the five sources."""
    staging = Staging(spark, folder)
    return union_all(
        _add_label(
            profile.profile_columns(staging.raw(source)), "source_table", source.table
        )
        for source in SOURCES
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which users, devices and accounts make up at least 1% of a source's valid rows."""
    staging = Staging(spark, folder)

    def find_source_hot_keys(source: Source) -> DataFrame:
        key_cols = {
            f"{source.name}_{hub.name}": F.col(hub.key)
            for hub in _SKEW_PRONE_KEYS[source]
        }
        return profile.find_hot_keys(
            staging.sound(source).withColumns(key_cols), *key_cols
        )

    return union_all(map(find_source_hot_keys, _SKEW_PRONE_KEYS))


def _add_label(rows: DataFrame, label_col: str, label: str) -> DataFrame:
    return rows.select(F.lit(label).alias(label_col), "*")
