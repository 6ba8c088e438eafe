"""Track changes to each billing year's totals as corrections and late payments are loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringvault.functions.clock import period_year
from ringvault.functions.measures import (
    MONEY_TYPE,
    sum_money,
    latest_amount,
    zero_if_null,
)
from ringvault.operators.frames import union_all
from ringvault.vault import model
from ringvault.vault.views import Vault


def development(vault: Vault) -> DataFrame:
    """Return billing and payment deltas and running totals per billing year and load year.

    Totals published at year end differ from current totals by the deltas of all later load years.
    """
    changes = union_all(
        vault.with_link(df, link, model.HUB_BILLING_PERIOD)
        for link, df in (
            (model.LINK_BILLING, _bill_changes(vault)),
            (model.LINK_PAYMENT, vault.satellite(model.SAT_PAYMENT)),
        )
    )
    running_window = Window.partitionBy("billing_year").orderBy("load_year")
    return (
        changes.withColumn("billing_year", period_year(F.col("billing_period")))
        .groupBy("billing_year", F.year("load_date").alias("load_year"))
        .agg(
            sum_money("billing_change").alias("billing_change"),
            sum_money("payment_sum").alias("payment_change"),
        )
        .withColumn(
            "billing_sum", F.sum("billing_change").over(running_window).cast(MONEY_TYPE)
        )
        .withColumn(
            "payment_sum", F.sum("payment_change").over(running_window).cast(MONEY_TYPE)
        )
    )


def _bill_changes(vault: Vault) -> DataFrame:
    """Return the change in each bill's latest amount per load date."""
    bill_keys = vault.identity(model.LINK_BILLING)
    window = Window.partitionBy(*bill_keys).orderBy("load_date")
    delta = F.col("in_force") - zero_if_null(F.lag("in_force").over(window))

    def compute_deltas(versions: DataFrame) -> DataFrame:
        return (
            versions.groupBy(*bill_keys, "load_date")
            .agg(
                latest_amount("effective_from", "billing_sum").alias("amount"),
                F.max("effective_from").alias("issued_at"),
            )
            .withColumn(
                "in_force", zero_if_null(latest_amount("issued_at", "amount", window))
            )
            .withColumn("billing_change", delta)
        )

    return vault.per_identity(model.SAT_BILLING, compute_deltas)
