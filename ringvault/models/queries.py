"""Queries that train and apply models on a folder of staged tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringvault.functions.text import is_blank
from ringvault.models import anomalies, churn, routing, segments
from ringvault.sources.catalog import ISSUE, MDM, TRAFFIC
from ringvault.sources.staging import Staging
from ringvault.storage.scratch import ScratchTable, new_scratch_path
from ringvault.vault.views import VirtualVault


def churn_scores(spark: SparkSession, folder: str, year: int = 2017) -> DataFrame:
    """Predict one-year churn probability for each user billed in the last quarter of ``year``."""
    return churn.churn_scores(Staging(spark, folder), year)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster billed users into five segments by spending, traffic and support ticket volume."""
    return segments.segment_users(VirtualVault(Staging(spark, folder)))


def issue_service_prediction(
    spark: SparkSession, folder: str, year: int = 2018
) -> DataFrame:
    """Predict a service per distinct text of tickets that lack one or start in ``year`` or later.

    The model is trained on valid tickets from earlier years.
    """
    staging = Staging(spark, folder)
    model_path = new_scratch_path(spark, "router")
    texts = (
        staging.raw(ISSUE)
        .filter((F.year("start_time") >= year) | F.expr(is_blank("service")))
        .groupBy(*routing.TEXT_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )
    if routing.train_router(staging.sound(ISSUE, range(year)), model_path):
        return routing.route_tickets(texts, model_path)
    return texts.withColumn("predicted_service", F.lit(None).cast("string"))


def traffic_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each user's daily traffic by its deviation from their baseline."""
    staging = Staging(spark, folder)
    usage = ScratchTable(
        anomalies.aggregate_daily_usage(staging.sound(TRAFFIC)), "traffic-days"
    ).rows
    return anomalies.score_days(
        usage, anomalies.fit_baselines(usage, staging.sound(MDM))
    )
