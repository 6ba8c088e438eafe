"""Cross-source user analytics: profiles, missing master records and identity resolution."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringvault.functions.measures import zero_if_null, traffic_bytes, total
from ringvault.functions.text import has_text
from ringvault.mart import legs
from ringvault.mart.report import MEASURES
from ringvault.operators.components import component_roots
from ringvault.operators.frames import union_all
from ringvault.operators.joins import skew_aware_join
from ringvault.sources.catalog import MDM, PAYMENT
from ringvault.sources.records import PROFILE_ATTRIBUTES, get_current_profiles
from ringvault.sources.source import Source
from ringvault.storage.scratch import ScratchTable
from ringvault.vault.model import HUB_USER, LINK_TRAFFIC, SAT_TRAFFIC
from ringvault.vault.views import Vault


def overview(vault: Vault) -> DataFrame:
    """Return one row per user in any source: current profile, latest phone and lifetime totals."""
    devices = (
        vault.satellite(SAT_TRAFFIC)
        .groupBy(*vault.identity(LINK_TRAFFIC))
        .agg(
            F.sum(traffic_bytes()).alias("traffic_amount"), F.lit(1).alias("device_cnt")
        )
    )
    latest_phones = (
        vault.sound(PAYMENT)
        .filter(F.col("phone") != "")
        .groupBy("user_id")
        .agg(F.max(F.struct("pay_date", "phone"))["phone"].alias("phone"))
    )
    yearly = [
        build(vault) for build in (legs.billing_leg, legs.payment_leg, legs.issue_leg)
    ]
    totals = vault.with_hub(
        union_all([vault.with_link(devices, LINK_TRAFFIC), *yearly]), HUB_USER
    )
    return (
        union_all([get_current_profiles(vault.sound(MDM)), latest_phones, totals])
        .groupBy("user_id")
        .agg(
            *(F.max(name).alias(name) for name in (*PROFILE_ATTRIBUTES, "phone")),
            *(
                total(name).cast(data_type).alias(name)
                for name, data_type in MEASURES.items()
            ),
            total("device_cnt").alias("device_cnt"),
        )
    )


def without_master(
    activity: Mapping[Source, DataFrame], master: DataFrame, rejected_master: DataFrame
) -> DataFrame:
    """Return users with valid ``activity`` rows but no valid master record.

    ``reason`` is ``absent`` if the master record is missing and ``unsound`` if it was rejected.
    """
    activity_rows = union_all(
        valid_df.select(
            "user_id",
            F.lit(source.name).alias("source"),
            F.year(source.dated_by).alias("year"),
        )
        for source, valid_df in activity.items()
    )
    source_filters = {
        f"{source.name}_rows": F.col("source") == source.name for source in activity
    }
    active_users = activity_rows.groupBy("user_id").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in source_filters.items()
        ),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    records = union_all(
        [master.select("user_id"), rejected_master.select("user_id", "defect")]
    )
    master_users = records.groupBy("user_id").agg(
        F.bool_or(F.isnull("defect")).alias("registered")
    )
    reason = F.when(F.isnull("registered"), "absent").when(
        ~F.col("registered"), "unsound"
    )
    return (
        active_users.join(master_users, "user_id", "left")
        .select(
            "user_id",
            reason.alias("reason"),
            *source_filters,
            "first_year",
            "last_year",
        )
        .filter(F.isnotnull("reason"))
    )


def same_as_groups(payments: DataFrame, traffic: DataFrame) -> DataFrame:
    """Group users into connected components by shared account, phone or device.

    Each user is linked only to the smallest user id with the same identifier. This avoids
    all-pairs edges, so the edge count stays linear even when millions of users share a value.
    """
    identifiers = union_all(
        [
            payments.unpivot("user_id", ["account", "phone"], "kind", "value"),
            traffic.unpivot("user_id", ["device_id"], "kind", "value"),
        ]
    ).filter(has_text("value"))
    user_identifiers = ScratchTable(identifiers.distinct(), "holdings").rows
    shared_identifiers = (
        user_identifiers.groupBy("kind", "value")
        .agg(F.min("user_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = skew_aware_join(user_identifiers, shared_identifiers, ["kind", "value"])
    roots = component_roots(edges, "user_id", "first_holder").withColumnRenamed(
        "node", "user_id"
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    members = (
        union_all([user_identifiers.select("user_id"), roots])
        .groupBy("user_id")
        .agg(F.coalesce(F.max("root"), "user_id").alias("group_id"))
    )
    return skew_aware_join(members, non_root_counts, ["group_id"], "left").select(
        "user_id", "group_id", (zero_if_null("others") + 1).alias("group_size")
    )
