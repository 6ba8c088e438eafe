"""The report's four inputs ("legs"), each aggregating one source by user and ``billing_year``.

Each satellite is pre-aggregated to one row per link key before it is joined to its link, so hot
keys do not skew the join.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ringvault.functions.clock import ALL_YEARS, in_years, period_year
from ringvault.functions.measures import MONEY_TYPE, latest_amount, traffic_bytes
from ringvault.vault import model
from ringvault.vault.model import Link
from ringvault.vault.views import Vault


def billing_leg(vault: Vault, years: Collection[int] = ALL_YEARS) -> DataFrame:
    """Aggregate ``billing_sum`` and ``bill_cnt``. A correction supersedes the original bill."""
    bills = (
        vault.for_periods(model.SAT_BILLING, years)
        .groupBy(*vault.identity(model.LINK_BILLING))
        .agg(latest_amount("effective_from", "billing_sum").alias("amount"))
    )
    return _group_by_user_and_period_year(vault, bills, model.LINK_BILLING, years).agg(
        F.sum("amount").cast(MONEY_TYPE).alias("billing_sum"),
        F.count("*").alias("bill_cnt"),
    )


def payment_leg(vault: Vault, years: Collection[int] = ALL_YEARS) -> DataFrame:
    """Aggregate ``payment_sum`` and ``payment_cnt`` by billing year, over all stored payments."""
    payments = (
        vault.for_periods(model.SAT_PAYMENT, years)
        .groupBy(*vault.identity(model.LINK_PAYMENT))
        .agg(F.sum("payment_sum").alias("amount"), F.count("*").alias("postings"))
    )
    return _group_by_user_and_period_year(
        vault, payments, model.LINK_PAYMENT, years
    ).agg(
        F.sum("amount").cast(MONEY_TYPE).alias("payment_sum"),
        F.sum("postings").alias("payment_cnt"),
    )


def traffic_leg(vault: Vault, years: Collection[int] = ALL_YEARS) -> DataFrame:
    """Aggregate ``traffic_amount`` and ``record_cnt``, reading only partitions for ``years``."""
    device_totals = (
        vault.satellite(model.SAT_TRAFFIC, years)
        .groupBy(*vault.identity(model.LINK_TRAFFIC), "load_date")
        .agg(F.sum(traffic_bytes()).alias("amount"), F.count("*").alias("records"))
    )
    return _group_by_user_and_load_year(vault, device_totals, model.LINK_TRAFFIC).agg(
        F.sum("amount").alias("traffic_amount"), F.sum("records").alias("record_cnt")
    )


def issue_leg(vault: Vault, years: Collection[int] = ALL_YEARS) -> DataFrame:
    """Count stored ticket rows as ``issue_cnt``, reading only partitions for ``years``."""
    issue_counts = (
        vault.satellite(model.SAT_ISSUE, years)
        .groupBy(*vault.identity(model.LINK_ISSUE), "load_date")
        .agg(F.count("*").alias("issues"))
    )
    return _group_by_user_and_load_year(vault, issue_counts, model.LINK_ISSUE).agg(
        F.sum("issues").alias("issue_cnt")
    )


def _group_by_user_and_period_year(
    vault: Vault, df: DataFrame, link: Link, years: Collection[int]
) -> GroupedData:
    """Group by user and billing period year, since bills and payments can arrive in any load."""
    return (
        vault.with_link(df, link, model.HUB_BILLING_PERIOD)
        .withColumn("billing_year", period_year(F.col("billing_period")))
        .filter(in_years(F.col("billing_year"), years))
        .groupBy(vault.user, "billing_year")
    )


def _group_by_user_and_load_year(
    vault: Vault, df: DataFrame, link: Link
) -> GroupedData:
    """Group by user and load year, which always equals the event year for traffic and tickets."""
    year = F.year("load_date").alias("billing_year")
    return vault.with_link(df, link).groupBy(vault.user, year)
