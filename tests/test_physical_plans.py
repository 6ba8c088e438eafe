"""Check physical plan properties that matter at scale but are not visible in small-data results."""

import re

import pytest
from pyspark.sql import functions as F
from ringvault.mart import legs
from ringvault.mart import queries as mart
from ringvault.operators.joins import skew_aware_join
from ringvault.operators.skew import hot_key_condition, sample_rows
from ringvault.quality import queries as quality
from ringvault.quality.profile import MERGE_GROUPS
from ringvault.sources.catalog import BILLING, PAYMENT, TRAFFIC
from ringvault.sources.staging import Staging
from ringvault.vault.layers import add_vault_columns
from ringvault.vault.load import load_vault
from ringvault.vault.model import LINK_TRAFFIC, SAT_TRAFFIC
from ringvault.vault.views import StoredVault
from tests.compare import collect_rows
from tests.samples import make_bill, make_payment


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf[name] = spark.conf.get(name)
            spark.conf.set(name, value)

    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def a_third_on_one_key(spark):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).otherwise(id_col)
    return spark.range(0, 300_000, 1, 8).withColumn("key", key)


@pytest.mark.usefixtures("settings")
def test_scan_pushes_down_year_bounds_and_prunes_columns(spark, sample):
    df = Staging(spark, sample).sound(TRAFFIC, range(2014, 2015)).select("user_id")
    scan = get_physical_plan(df).split("FileScan")[1]
    assert "GreaterThanOrEqual(timestamp_ms,1388534400000)" in scan
    assert "LessThan(timestamp_ms,1420070400000)" in scan
    assert "bytes_sent" not in scan


@pytest.mark.usefixtures("settings")
def test_yearly_report_prunes_traffic_partitions(spark, sample, warehouse):
    traffic_df = add_vault_columns(TRAFFIC, Staging(spark, sample).sound(TRAFFIC))
    for entity in (LINK_TRAFFIC, SAT_TRAFFIC):
        warehouse.append(entity.table, traffic_df)
    plan = get_physical_plan(legs.traffic_leg(StoredVault(warehouse), [2015]))
    assert re.search(
        r"sat_traffic\], PartitionFilters: \[.*year\(load_date#\d+\) = 2015", plan
    )


@pytest.mark.usefixtures("settings")
def test_yearly_load_prunes_landed_partitions_in_every_layer(
    stage, warehouse, monkeypatch
):
    plans, original_replace = {}, warehouse.replace

    def record_plan_and_replace(table, rows, *partitions):
        plans[table.name] = get_physical_plan(rows)
        original_replace(table, rows, *partitions)

    monkeypatch.setattr(warehouse, "replace", record_plan_and_replace)
    load_vault(
        warehouse,
        stage(stg_billing=[make_bill(), make_bill("2014-01-01")]).deliveries(BILLING),
        2013,
    )
    for layer in ("typed_billing", "hashed_billing", "quarantine_stg_billing"):
        [_, scan] = plans[layer].split("FileScan")
        assert re.search(
            r"landed_billing\], PartitionFilters: \[batch_year#\d+ IN \(0,2013", scan
        )


@pytest.mark.usefixtures("settings")
def test_report_year_is_pushed_down_to_billing_and_payment_scans(stage, warehouse):
    payments = [
        make_payment(),
        make_payment("2018-03-01", "7", billing_period="2016-05"),
    ]
    staging = stage(stg_billing=[make_bill()], stg_payment=payments)
    load_vault(warehouse, staging.deliveries(BILLING, PAYMENT))
    vault = StoredVault(warehouse)
    for leg in (legs.billing_leg, legs.payment_leg):
        plan = get_physical_plan(leg(vault, [2016]))
        assert re.search(r"sat_\w+\], .*PushedFilters: .*\(billing_year,2016", plan)
    assert collect_rows(
        legs.payment_leg(vault, [2016]), "billing_year", "payment_sum"
    ) == [(2016, 7)]


def test_hot_keys_scan_each_source_once_and_merge_sketches_in_bounded_groups(
    spark, sample
):
    plan = get_physical_plan(quality.approx_hot_keys(spark, sample))
    assert plan.count("FileScan") == 3
    assert len(re.findall(rf"Project .* % {MERGE_GROUPS}\) AS", plan)) == 3


def test_unskewed_bills_are_shuffled_once_before_yearly_aggregation(spark, sample):
    plan = get_physical_plan(mart.report_billing_leg(spark, sample))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_sampling_detects_only_the_hot_key(a_third_on_one_key):
    is_hot_key = hot_key_condition(sample_rows(a_third_on_one_key), ["key"])
    assert a_third_on_one_key.filter(is_hot_key).count() == 100_000
    assert hot_key_condition(sample_rows(a_third_on_one_key), ["id"]) is None


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    settings, a_third_on_one_key
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    key_counts_df = a_third_on_one_key.groupBy("key").count()
    joined_df = skew_aware_join(a_third_on_one_key, key_counts_df, ["key"])
    totals_df = joined_df.groupBy("key").agg(
        F.sum(F.col("id") * F.col("count")).alias("total")
    )
    large_totals_df = totals_df.filter("total > 300000")
    assert len(large_totals_df.collect()) == 1
    assert "skew=true" in get_physical_plan(large_totals_df)
