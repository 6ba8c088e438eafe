"""Segment billed users by spending, traffic and support ticket volume."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringvault.mart.legs import billing_leg, issue_leg, traffic_leg
from ringvault.operators.frames import union_all
from ringvault.session import map_concurrently
from ringvault.storage.scratch import ScratchTable
from ringvault.vault.model import HUB_USER
from ringvault.vault.views import Vault

FEATURES = {
    "log_billing": "billing_sum",
    "log_traffic": "traffic_amount",
    "log_issues": "issue_cnt",
}


def segment_users(vault: Vault, num_segments: int = 5) -> DataFrame:
    """Return each billed user's log-transformed lifetime totals and ``segment``."""
    log_features = (
        F.log1p(F.greatest(F.sum(measure), F.lit(0))).alias(feature)
        for feature, measure in FEATURES.items()
    )
    totals = (
        union_all(leg(vault) for leg in (billing_leg, traffic_leg, issue_leg))
        .groupBy(vault.user)
        .agg(F.count("bill_cnt").alias("billed_years"), *log_features)
        .filter(F.col("billed_years") > 0)
    )
    users = vault.with_hub(totals, HUB_USER).select("user_id", *FEATURES)
    return assign_clusters(
        ScratchTable(users, "user-totals").rows, list(FEATURES), num_segments
    )


def assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int, num_runs: int = 4
) -> DataFrame:
    """Add ``segment`` by running k-means on the standardised features.

    A single run can converge to a poor local optimum, so several run concurrently with different
    seeds and the model with the lowest training cost is used.
    """
    if df.isEmpty():
        return df.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="unscaled"
    ).transform(df)
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    scaled_df = scaler.fit(vectors).transform(vectors)

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters, seed=seed, tol=0.01, solver="row", predictionCol="segment"
        )
        return kmeans.fit(scaled_df)

    models = map_concurrently(df.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*df.columns, "segment")
