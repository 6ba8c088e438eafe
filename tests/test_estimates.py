"""Validate sketch estimates against exact counts."""

import pytest
from pyspark.sql import functions as F
from ringvault.quality.profile import find_hot_keys
from ringvault.quality.queries import approx_hot_keys
from ringvault.sources.sql import VALID_ROWS, VALID_TRAFFIC, TRAFFIC_RECORDS
from tests.compare import collect_rows, run_sql

EXACT_ACTIVITY = f"""
    SELECT span, count(*), count(DISTINCT user_id), count(DISTINCT device_id),
        count(DISTINCT nullif(device_ip_addr, ''))
    FROM (
        SELECT *, unnest([strftime(time_stamp, '%Y-%m'), year(time_stamp)::VARCHAR, 'all']) AS span
        FROM ({VALID_TRAFFIC}))
    GROUP BY span
    ORDER BY span"""

SORTED_SIZES = f"""
    SELECT strftime(time_stamp, '%Y-%m') AS month, list(size ORDER BY size)
    FROM ({TRAFFIC_RECORDS})
    WHERE size IS NOT NULL
    GROUP BY month
    ORDER BY month"""

KEY_COUNTS = f"""
    SELECT source || '_' || hub AS kind, key, count(*), sum(count(*)) OVER (PARTITION BY kind)
    FROM (
        SELECT source, user_id::VARCHAR AS "user", device_id AS device, account FROM ({VALID_ROWS})
    ) UNPIVOT (key FOR hub IN ("user", device, account))
    WHERE kind IN ('traffic_user', 'traffic_device', 'issue_user', 'payment_account')
    GROUP BY kind, key"""


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_dir, awkward, empty):
    return {"large": str(data_dir / "sf0.1"), "awkward": awkward, "empty": empty}[
        request.param
    ]


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, folder):
    estimates = {
        (kind, key): counts
        for kind, key, *counts in collect_rows(approx_hot_keys(spark, folder))
    }
    for kind, key, key_count, total_count in run_sql(KEY_COUNTS, folder).fetchall():
        if estimate := estimates.pop((kind, key), None):
            assert key_count >= 0.005 * total_count
            assert estimate == [
                total_count,
                pytest.approx(key_count, abs=0.005 * total_count),
            ]
        else:
            assert key_count < 0.01 * total_count
    assert not estimates


def test_detects_hot_key_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    key = F.when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    df = spark.range(0, 500_000, 1, 70).select(key.alias("key"))
    assert collect_rows(find_hot_keys(df, "key")) == [
        ("key", "-1", 500_000, pytest.approx(5_000, abs=625))
    ]
