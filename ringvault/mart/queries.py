"""Report queries over a folder of staged tables.

All except ``report_mart_load`` also accept the folder of a loaded warehouse. Results then reflect
the stored data, including corrections and erasures.
"""

from pyspark.sql import DataFrame, SparkSession

from ringvault.mart import legs, rollups
from ringvault.mart.development import development
from ringvault.sources.catalog import SOURCES
from ringvault.sources.staging import Staging
from ringvault.storage.scratch import ScratchTable
from ringvault.storage.warehouse import Warehouse
from ringvault.vault.load import load_vault
from ringvault.vault.views import open_vault


def report_billing_leg(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount billed per user and year, using the latest stored version of each bill."""
    return legs.billing_leg(open_vault(spark, folder))


def report_payment_leg(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount paid per user and billing year, regardless of payment date."""
    return legs.payment_leg(open_vault(spark, folder))


def report_traffic_leg(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total bytes sent and received per user and year."""
    return legs.traffic_leg(open_vault(spark, folder))


def report_issue_leg(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of stored ticket rows per user and year."""
    return legs.issue_leg(open_vault(spark, folder))


def report_development(spark: SparkSession, folder: str) -> DataFrame:
    """Return each billing year's totals as of each load year, to show when to restate them."""
    return development(open_vault(spark, folder))
