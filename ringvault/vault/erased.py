"""Suppression list of erased users, which prevents jobs from storing their rows again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringvault.operators.joins import skew_aware_join
from ringvault.storage.warehouse import Table, Warehouse

ERASED_USERS = Table("erased_users", {"erased_id": "bigint"})


def record_erased_users(warehouse: Warehouse, user_ids_df: DataFrame) -> None:
    new_ids_df = user_ids_df.toDF("erased_id").subtract(warehouse.read(ERASED_USERS))
    warehouse.append(ERASED_USERS, new_ids_df)


def exclude_erased_users(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out rows that belong to erased users. ``user_id`` may be numeric or a raw string."""
    if not warehouse.holds(ERASED_USERS):
        return df
    keyed_df = df.withColumn("erased_id", F.col("user_id").try_cast("bigint"))
    result_df = skew_aware_join(
        keyed_df, warehouse.read(ERASED_USERS), ["erased_id"], "left_anti"
    )
    return result_df.drop("erased_id")
