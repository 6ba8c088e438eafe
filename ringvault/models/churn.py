"""Churn prediction: which users billed at the end of a year will not be billed a year later.

A user counts as a customer in a year if they have a bill created in its last quarter. Each past
year provides training examples, with features from that year alone and labels from the next.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringvault.functions.measures import zero_if_null, safe_divide
from ringvault.operators.frames import union_all
from ringvault.sources.catalog import BILLING, ISSUE, MDM, PAYMENT, TRAFFIC
from ringvault.sources.records import get_current_profiles
from ringvault.sources.source import Source
from ringvault.sources.staging import Staging
from ringvault.storage.scratch import ScratchTable

# Activity sources mapped to their monetary amount column, if any.
_ACTIVITY = {BILLING: "billing_sum", PAYMENT: "payment_sum", ISSUE: None, TRAFFIC: None}
_CATEGORIES = ("legal_type", "billing_mode", "is_vip")
_CATEGORY_HASH_BUCKETS = 256
_OCTOBER = 10


def churn_scores(staging: Staging, year: int) -> DataFrame:
    """Return a ``churn_score`` probability for each customer in ``year``, reading no later data."""
    customers = ScratchTable(customer_years(staging, year), "customers").rows
    scoring_df = customers.filter(F.col("year") == year)
    train_df = customers.filter(F.col("year") < year)
    if train_df.select("churned").distinct().count() < 2:
        return scoring_df.select("user_id", F.lit(0.5).alias("churn_score"))

    lr = LogisticRegression(labelCol="churned", regParam=0.01, tol=1e-5)
    scored_df = lr.fit(_with_feature_vector(train_df)).transform(
        _with_feature_vector(scoring_df)
    )
    # Round to keep scores deterministic: floating-point sums vary slightly with task order.
    score = F.round(vector_to_array("probability")[1], 6)
    return scored_df.select("user_id", score.alias("churn_score"))


def customer_years(staging: Staging, last_year: int) -> DataFrame:
    """Return one row per customer and year up to ``last_year``, with features and ``churned``."""
    years = range(last_year + 1)
    master = staging.sound(MDM, years).withColumn("year", F.year("registered_at"))
    profiles = get_current_profiles(master, ["user_id", "year"]).select(
        "user_id", "year", F.struct("year", *_CATEGORIES).alias("profile")
    )
    inputs = union_all(
        [*(_aggregate_activity(src, staging, years) for src in _ACTIVITY), profiles]
    )

    user_window = Window.partitionBy("user_id").orderBy("year")
    is_customer = F.shiftright("billing_months", _OCTOBER) > 0
    retained = F.count_if(is_customer).over(user_window.rangeBetween(1, 1))
    return (
        inputs.groupBy("user_id", "year")
        .agg(
            *(
                F.max(name).alias(name)
                for name in inputs.drop("user_id", "year").columns
            )
        )
        .withColumns(
            {"churned": 1 - retained, "profile": F.max("profile").over(user_window)}
        )
        .filter(is_customer)
        .select(
            "user_id",
            "year",
            "churned",
            *(f"profile.{name}" for name in _CATEGORIES),
            *(
                zero_if_null(expr).cast("double").alias(name)
                for name, expr in _build_features().items()
            ),
        )
    )


def _aggregate_activity(source: Source, staging: Staging, years: range) -> DataFrame:
    """Return the row count, total amount and a bitmask of active months per user and year."""
    time_col = source.dated_by
    amount_col = _ACTIVITY[source]
    aggregations = {
        "months": F.bit_or(F.call_function("shiftleft", F.lit(1), F.month(time_col))),
        "rows": F.count("*"),
    }
    if amount_col:
        aggregations["amount"] = F.sum(amount_col)
    return (
        staging.sound(source, years)
        .groupBy("user_id", F.year(time_col).alias("year"))
        .agg(
            *(
                expr.alias(f"{source.name}_{name}")
                for name, expr in aggregations.items()
            )
        )
    )


def _build_features() -> dict[str, Column]:
    """Build features for payment ratio, tenure, and the frequency and recency of each activity."""
    paid_share = safe_divide(F.col("payment_amount"), F.col("billing_amount"))
    features = {
        "paid_share": F.least(F.greatest(paid_share, F.lit(0)), F.lit(1)),
        "years_registered": F.log1p(F.col("year") - F.col("profile.year")),
    }
    for source in _ACTIVITY:
        month_mask = F.col(f"{source.name}_months")
        features |= {
            f"{source.name}_volume": F.log1p(f"{source.name}_rows"),
            f"{source.name}_active_months": F.bit_count(month_mask),
            f"{source.name}_recent_months": F.bit_count(
                F.shiftright(month_mask, _OCTOBER)
            ),
            f"{source.name}_last_month": F.floor(F.log2(month_mask + 1)),
        }
    return features


def _with_feature_vector(customers: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_CATEGORIES),
        outputCol="categories",
        numFeatures=_CATEGORY_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*_build_features(), "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(customers))
