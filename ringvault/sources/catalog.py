"""Declared schemas for the five sources, with columns in source file order."""

from ringvault.sources.fields import (
    AmountText,
    DateText,
    EpochMillis,
    Field,
    IdText,
    NumberKey,
    PeriodKey,
    TextKey,
    Timestamp,
    TimeText,
)
from ringvault.sources.source import Source

FIRST_MASTER_YEAR = 2010
FIRST_ACTIVITY_YEAR = 2013

BILLING = Source(
    "billing",
    "stg_billing",
    (
        NumberKey("user_id", "bigint"),
        PeriodKey("billing_period"),
        TextKey("service"),
        TextKey("tariff"),
        AmountText("billing_sum", alias="sum"),
        TimeText("created_at", first_year=FIRST_ACTIVITY_YEAR),
    ),
)

ISSUE = Source(
    "issue",
    "stg_issue",
    (
        IdText("user_id"),
        Timestamp("start_time", "timestamp_ntz", first_year=FIRST_ACTIVITY_YEAR),
        Field("end_time", "timestamp_ntz"),
        Field("title"),
        Field("description"),
        TextKey("service"),
    ),
)

MDM = Source(
    "mdm",
    "mdm_user",
    (
        NumberKey("user_id", "bigint"),
        TextKey("legal_type"),
        TextKey("district"),
        TextKey("billing_mode"),
        Field("is_vip", "boolean"),
        Timestamp("registered_at", "timestamp_ntz", first_year=FIRST_MASTER_YEAR),
    ),
)

PAYMENT = Source(
    "payment",
    "stg_payment",
    (
        NumberKey("user_id", "bigint"),
        TextKey("pay_doc_type"),
        Field("pay_doc_num", "bigint"),
        TextKey("account"),
        Field("phone"),
        PeriodKey("billing_period"),
        DateText("pay_date", first_year=FIRST_ACTIVITY_YEAR),
        Field("payment_sum", "decimal(10,2)", alias="sum"),
    ),
)

TRAFFIC = Source(
    "traffic",
    "stg_traffic",
    (
        NumberKey("user_id", "bigint"),
        EpochMillis(
            "timestamp_ms", "bigint", alias="timestamp", first_year=FIRST_ACTIVITY_YEAR
        ),
        TextKey("device_id"),
        Field("device_ip_addr"),
        Field("bytes_sent", "bigint"),
        Field("bytes_received", "bigint"),
    ),
)

SOURCES = (BILLING, ISSUE, MDM, PAYMENT, TRAFFIC)

# Staging tables that hold a later delivery of one of the sources above.
RESENT_BILLS = "stg_billing_resent"
LATE_PAYMENTS = "stg_payment_late"
MASTER_REFRESH = "mdm_user_refresh"
LATER_DELIVERIES = {RESENT_BILLS: BILLING, LATE_PAYMENTS: PAYMENT, MASTER_REFRESH: MDM}
