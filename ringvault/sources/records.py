"""Deduplicate valid rows into business records, since sources send duplicates and updates.

Each function is a single aggregation, so partial aggregation combines duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringvault.functions.measures import latest_amount, latest_row, traffic_bytes

BILL_KEY = ("user_id", "billing_period", "service", "tariff")
TICKET_KEY = ("user_id", "service", "start_time")
TRAFFIC_RECORD_KEY = (
    "user_id",
    "device_id",
    "time_stamp",
    "bytes_sent",
    "bytes_received",
)
PROFILE_ATTRIBUTES = ("legal_type", "district", "billing_mode", "is_vip")
PROFILE_COLUMNS = (*PROFILE_ATTRIBUTES, "registered_at")


def get_current_bills(bills_df: DataFrame) -> DataFrame:
    """Return the key, ``billing_sum`` and ``created_at`` of each bill's latest version."""
    return bills_df.groupBy(*BILL_KEY).agg(
        latest_amount("created_at", "billing_sum").alias("billing_sum"),
        F.max("created_at").alias("created_at"),
    )


def deduplicate_payments(payments_df: DataFrame) -> DataFrame:
    """Deduplicate payments, dropping ``phone`` because it describes the payer, not the payment."""
    return payments_df.drop("phone").distinct()


def deduplicate_tickets(issues_df: DataFrame) -> DataFrame:
    """Return one row per ticket with its latest ``end_time``, which is null for open tickets."""
    return issues_df.groupBy(*TICKET_KEY).agg(F.max("end_time").alias("end_time"))


def deduplicate_traffic(traffic_df: DataFrame) -> DataFrame:
    """Deduplicate usage records regardless of IP address and add their ``size`` in bytes."""
    return (
        traffic_df.select(*TRAFFIC_RECORD_KEY)
        .distinct()
        .withColumn("size", traffic_bytes())
    )


def get_current_profiles(
    master_df: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the latest master record per key, breaking ties by smallest values, null flag last."""
    latest_df = master_df.groupBy(*keys).agg(
        latest_row("registered_at", *PROFILE_ATTRIBUTES).alias("profile")
    )
    return latest_df.select(*keys, *(f"profile.{name}" for name in PROFILE_COLUMNS))
