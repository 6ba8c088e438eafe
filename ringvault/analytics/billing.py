"""Billing analytics: corrections, tariff revenue, tariff migrations, retention and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringvault.functions.clock import (
    period_to_month_index,
    month_index_to_period,
    period_year,
)
from ringvault.functions.measures import (
    MONEY_TYPE,
    sum_money,
    latest_amount,
    earliest_amount,
    zero_if_null,
    safe_divide,
)
from ringvault.sources.records import BILL_KEY, get_current_bills


def corrected_bills(bills: DataFrame) -> DataFrame:
    """Return bills issued with multiple distinct amounts, including null, and the net change."""
    amounts_differ = F.min("billing_sum") != F.max("billing_sum")
    partly_null = F.count("billing_sum").between(1, F.count("*") - 1)
    return (
        bills.select(*BILL_KEY, "created_at", "billing_sum")
        .distinct()
        .groupBy(*BILL_KEY)
        .agg(
            F.count("*").alias("version_cnt"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            earliest_amount("created_at", "billing_sum").alias("first_sum"),
            latest_amount("created_at", "billing_sum").alias("newest_sum"),
            (amounts_differ | partly_null).alias("corrected"),
        )
        .filter("corrected")
        .drop("corrected")
        .withColumn(
            "change", (F.col("newest_sum") - F.col("first_sum")).cast(MONEY_TYPE)
        )
    )


def find_missed_reverts(bills: DataFrame, history: DataFrame) -> DataFrame:
    """Return bills whose latest amount differs between the source and the satellite ``history``.

    For example, a bill is issued as A, corrected to B in the same year, and reverted to A in the
    next. The change-only load skips A because it is already stored, so the report keeps using B.
    """
    source_latest = get_current_bills(bills).withColumnsRenamed(
        {"billing_sum": "source_sum", "created_at": "source_created_at"}
    )
    vault_latest = history.groupBy(*BILL_KEY).agg(
        latest_amount("effective_from", "billing_sum").alias("vault_sum"),
        F.max("effective_from").alias("vault_effective_from"),
    )
    return (
        source_latest.join(vault_latest, list(BILL_KEY))
        .filter(~F.col("source_sum").eqNullSafe(F.col("vault_sum")))
        .select(
            *BILL_KEY,
            "source_sum",
            "vault_sum",
            "source_created_at",
            "vault_effective_from"
        )
    )


def tariff_revenue(bills: DataFrame) -> DataFrame:
    """Compute user count, revenue and share of service revenue per tariff and period."""
    revenue = F.col("revenue")
    service_revenue = F.sum(revenue).over(
        Window.partitionBy("billing_period", "service")
    )
    return (
        get_current_bills(bills)
        .groupBy("billing_period", "service", "tariff")
        .agg(F.count("*").alias("user_cnt"), sum_money("billing_sum").alias("revenue"))
        .withColumn("revenue_per_user", safe_divide(revenue, F.col("user_cnt")))
        .withColumn("service_share", safe_divide(revenue, service_revenue))
    )


def tariff_changes(bills: DataFrame) -> DataFrame:
    """Count tariff migrations and distinct users per service, tariff pair and year.

    Both tariffs are billed in the month of a migration, so each period is attributed to the
    tariff with the highest billed amount.
    """
    top_tariff = F.min(
        F.struct(F.isnull("billing_sum"), -F.col("billing_sum"), "tariff")
    )["tariff"]
    window = Window.partitionBy("user_id", "service").orderBy("billing_period")
    year = period_year(F.col("billing_period")).alias("billing_year")
    return (
        get_current_bills(bills)
        .groupBy("user_id", "service", "billing_period")
        .agg(top_tariff.alias("to_tariff"))
        .withColumn("from_tariff", F.lag("to_tariff").over(window))
        .filter(F.col("from_tariff") != F.col("to_tariff"))
        .groupBy("service", "from_tariff", "to_tariff", year)
        .agg(
            F.count("*").alias("move_cnt"),
            F.count_distinct("user_id").alias("user_cnt"),
        )
    )


def revenue_bridge(bills: DataFrame) -> DataFrame:
    """Reconcile each period's ``opening`` (previous month's) revenue with its ``closing`` revenue.

    The difference is broken down into new users, reactivated users, increases, decreases and
    churned users.
    """
    current = F.col("now")
    previous = F.col("before")
    month = F.col("month")
    billed_month = period_to_month_index(F.col("billing_period"))
    is_first_month = month == F.min(month).over(Window.partitionBy("user_id"))
    components = {
        "opening": previous,
        "new_users": F.when(F.col("is_first"), current),
        "returning_users": F.when(~F.col("is_first") & previous.isNull(), current),
        "increases": F.when(current > previous, current - previous),
        "decreases": F.when(current < previous, current - previous),
        "lost_users": F.when(current.isNull(), -previous),
        "closing": current,
    }
    return (
        get_current_bills(bills)
        .withColumn("month", F.explode(F.array(billed_month, billed_month + 1)))
        .groupBy("user_id", "month")
        .agg(
            F.sum(F.when(month == billed_month, zero_if_null("billing_sum"))).alias(
                "now"
            ),
            F.sum(F.when(month > billed_month, zero_if_null("billing_sum"))).alias(
                "before"
            ),
        )
        .withColumn("is_first", is_first_month)
        .filter(month <= bills.agg(F.max(billed_month)).scalar())
        .groupBy("month")
        .agg(*(sum_money(amount).alias(name) for name, amount in components.items()))
        .select(month_index_to_period(month).alias("billing_period"), *components)
    )


def subscriptions(bills: DataFrame) -> DataFrame:
    """Return one row per run of consecutive months in which a user was billed for a service."""
    window = Window.partitionBy("user_id", "service").orderBy("billing_period")
    # Gaps and islands: month index minus row number is constant across consecutive months.
    island_id = period_to_month_index(F.col("billing_period")) - F.row_number().over(
        window
    )
    return (
        get_current_bills(bills)
        .groupBy("user_id", "service", "billing_period")
        .agg(F.sum("billing_sum").alias("billed"))
        .withColumn("stretch", island_id)
        .groupBy("user_id", "service", "stretch")
        .agg(
            F.min("billing_period").alias("first_period"),
            F.max("billing_period").alias("last_period"),
            F.count("*").alias("month_cnt"),
            sum_money("billed").alias("revenue"),
        )
        .drop("stretch")
    )


def cohort_retention(bills: DataFrame, master: DataFrame) -> DataFrame:
    """Count billed users per period and cohort, with cohorts defined by first registration year."""
    cohorts = master.groupBy("user_id").agg(
        F.year(F.min("registered_at")).alias("registration_year")
    )
    cohort_sizes = cohorts.groupBy("registration_year").agg(
        F.count("*").alias("cohort_users")
    )
    billed_counts = (
        bills.groupBy("user_id")
        .agg(F.collect_set("billing_period").alias("periods"))
        .withColumn("last", F.array_max("periods"))
        .join(cohorts, "user_id")
        .select(
            "registration_year", "last", F.explode("periods").alias("billing_period")
        )
        .groupBy("registration_year", "billing_period")
        .agg(
            F.count("*").alias("billed_users"),
            F.count_if(F.col("billing_period") == F.col("last")).alias(
                "last_billed_users"
            ),
        )
    )
    return billed_counts.join(cohort_sizes, "registration_year").select(
        "registration_year",
        "billing_period",
        "cohort_users",
        "billed_users",
        safe_divide(F.col("billed_users"), F.col("cohort_users")).alias("billed_share"),
        "last_billed_users",
    )
