"""Rollups of the segment report, whose size depends on years and dimension values, not users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringvault.functions.measures import sum_money, safe_divide
from ringvault.mart.report import measure_sums


def subtotals(fact: DataFrame) -> DataFrame:
    """Aggregate over the cube of year, legal type, district and billing mode; null means all."""
    return fact.cube("billing_year", "legal_type", "district", "billing_mode").agg(
        F.count("*").alias("fact_rows"),
        *measure_sums(),
        sum_money(F.when(F.col("is_vip"), F.col("billing_sum"))).alias(
            "vip_billing_sum"
        ),
    )


def district_trends(fact: DataFrame) -> DataFrame:
    """Return year-over-year growth, collection rate and revenue rank per district and year."""
    billed = F.col("billing_sum")
    prev_billed = F.col("previous_billing_sum")
    prev_year_window = (
        Window.partitionBy("district").orderBy("billing_year").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("billing_year").orderBy(billed.desc())
    return (
        fact.groupBy("district", "billing_year")
        .agg(*(sum_money(name).alias(name) for name in ("billing_sum", "payment_sum")))
        .withColumn("previous_billing_sum", F.max(billed).over(prev_year_window))
        .withColumns(
            {
                "growth": safe_divide(billed - prev_billed, prev_billed),
                "collected": safe_divide(F.col("payment_sum"), billed),
                "district_rank": F.rank().over(rank_window),
            }
        )
    )
