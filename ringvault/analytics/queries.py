"""Analytics queries that run on a folder of staged tables or a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ringvault.analytics import billing, support, users
from ringvault.functions.clock import years_from
from ringvault.sources.catalog import BILLING, ISSUE, MDM, PAYMENT, TRAFFIC
from ringvault.sources.source import Source
from ringvault.storage.warehouse import Warehouse
from ringvault.vault.model import SAT_BILLING
from ringvault.vault.views import open_vault


def bill_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return bills whose amount changed after they were first issued, with the net change."""
    return billing.corrected_bills(*_read_valid_sources(spark, folder, BILLING))


def bill_reverts_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Return bills that are misreported because the satellite skipped their latest amount."""
    vault = open_vault(spark, folder)
    return billing.find_missed_reverts(vault.sound(BILLING), vault.history(SAT_BILLING))


def tariff_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, user count and revenue per user for each service and tariff."""
    return billing.tariff_revenue(*_read_valid_sources(spark, folder, BILLING))


def tariff_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Count migrations between tariffs per service and year."""
    return billing.tariff_changes(*_read_valid_sources(spark, folder, BILLING))


def revenue_bridge_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's revenue change by new, reactivated, retained and churned users."""
    return billing.revenue_bridge(*_read_valid_sources(spark, folder, BILLING))


def service_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start, end and revenue of each continuous subscription per user and service."""
    return billing.subscriptions(*_read_valid_sources(spark, folder, BILLING))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each registration-year cohort billed in each period."""
    return billing.cohort_retention(*_read_valid_sources(spark, folder, BILLING, MDM))


def issue_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean, median and p90 ticket resolution time in hours, per service and month."""
    return support.resolution_times(*_read_valid_sources(spark, folder, ISSUE))


def issue_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return end-of-day and peak open ticket counts per service and day."""
    return support.daily_backlog(*_read_valid_sources(spark, folder, ISSUE))


def issue_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect service outages by scoring daily spikes in the number of users opening tickets."""
    return support.ticket_bursts(*_read_valid_sources(spark, folder, ISSUE))


def traffic_around_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return user traffic in the 30 days before each closed ticket, during it and 30 days after."""
    return support.traffic_around_tickets(
        *_read_valid_sources(spark, folder, ISSUE, TRAFFIC)
    )


def user_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per user in any source: current profile, latest phone and lifetime totals."""
    return users.overview(open_vault(spark, folder))


def users_without_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return active users excluded from the report because they have no valid master record."""
    vault = open_vault(spark, folder)
    activity = {
        source: vault.sound(source) for source in (BILLING, PAYMENT, ISSUE, TRAFFIC)
    }
    return users.without_master(activity, vault.sound(MDM), vault.rejects(MDM))


def user_same_as_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group user ids that are connected by shared phones, accounts or devices."""
    return users.same_as_groups(*_read_valid_sources(spark, folder, PAYMENT, TRAFFIC))


def _read_valid_sources(
    spark: SparkSession, folder: str, *sources: Source
) -> list[DataFrame]:
    return list(map(open_vault(spark, folder).sound, sources))
