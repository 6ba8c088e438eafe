"""Detect anomalies in each user's daily traffic that may indicate misuse or a faulty meter.

A user's baseline is the median and spread of their log daily bytes. Both are estimated from
quartiles, so they are robust to outliers. Baselines of users with little history are shrunk
towards their peer group, the users of the same legal type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.functions.measures import zero_if_null, total
from ringvault.operators.joins import skew_aware_join
from ringvault.sources.records import get_current_profiles, deduplicate_traffic

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Days of history at which a user's own estimate and the peer estimate get equal weight. Users
# differ far more in usage level than in variability.
_PEER_DAYS = {"level": 1, "spread": 10}
# Lower bound on the spread, so constant usage still tolerates a few percent of variation.
_MIN_SPREAD = 0.05


def aggregate_daily_usage(traffic: DataFrame) -> DataFrame:
    """Return the record count, faulty record count and total valid bytes per user and day.

    A record is faulty if either of its byte counts is null or negative.
    """
    is_valid = (F.col("bytes_sent") >= 0) & (F.col("bytes_received") >= 0)
    return (
        deduplicate_traffic(traffic)
        .groupBy("user_id", F.col("time_stamp").cast("date").alias("traffic_date"))
        .agg(
            F.count("*").alias("record_cnt"),
            (F.count("*") - F.count_if(is_valid)).alias("faulty_cnt"),
            total(F.when(is_valid, F.col("size"))).alias("traffic_amount"),
        )
    )


def fit_baselines(daily_usage: DataFrame, master: DataFrame) -> DataFrame:
    """Estimate each user's ``level`` and ``spread`` from their days without faulty records."""
    log_bytes = F.when(F.col("faulty_cnt") == 0, F.log1p("traffic_amount"))
    quartiles = F.percentile(log_bytes, [0.25, 0.5, 0.75])
    user_stats = (
        daily_usage.groupBy("user_id")
        .agg(
            F.count(log_bytes).alias("days"),
            quartiles[1].alias("level"),
            ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("spread"),
        )
        .join(
            get_current_profiles(master).select("user_id", "legal_type"),
            "user_id",
            "left",
        )
    )
    peer_stats = user_stats.groupBy("legal_type").agg(
        F.avg("level").alias("peer_level"),
        F.try_divide(F.sum(F.col("spread") * F.col("days")), F.sum("days")).alias(
            "peer_spread"
        ),
    )
    return skew_aware_join(user_stats, peer_stats, ["legal_type"]).select(
        "user_id",
        _blend_with_peers("level").alias("level"),
        F.greatest(_blend_with_peers("spread"), F.lit(_MIN_SPREAD)).alias("spread"),
    )


def score_days(
    daily_usage: DataFrame, baselines: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Add ``usual_amount``, ``anomaly_score`` (the absolute robust z-score) and ``finding``.

    The finding is ``meter_fault`` if a record was faulty, else ``surge`` or ``drop`` if the
    score exceeds ``threshold``, else null. A user without a baseline scores 0.
    """
    z_score = (F.log1p("traffic_amount") - F.col("level")) / F.col("spread")
    finding = (
        F.when(F.col("faulty_cnt") > 0, "meter_fault")
        .when(z_score > threshold, "surge")
        .when(z_score < -threshold, "drop")
    )
    return daily_usage.join(baselines, "user_id", "left").select(
        *daily_usage.columns,
        F.expm1("level").alias("usual_amount"),
        zero_if_null(F.abs(z_score)).alias("anomaly_score"),
        finding.alias("finding"),
    )


def _blend_with_peers(stat: str) -> Column:
    user_weight = F.col("days") / (F.col("days") + _PEER_DAYS[stat])
    return user_weight * zero_if_null(stat) + (1 - user_weight) * F.col(f"peer_{stat}")
