import math
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringvault.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.compare import collect_rows
from tests.llm.corpus import documents, get_physical_plan, with_clashing_columns


def expected_shard_positions(num_rows, num_shards):
    return sorted((n % num_shards, n // num_shards) for n in range(num_rows))


@pytest.mark.parametrize(
    ("rows", "shards"), [(5003, 3), (100, 24), (5, 24), (40, 1), (0, 4)]
)
def test_shards_have_exact_sizes_and_contiguous_slots(spark, rows, shards):
    sharded_df = shuffle_into_shards(spark.range(0, rows, 1, 7), shards)
    assert collect_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        rows, shards
    )
    assert collect_rows(sharded_df, "id") == [(n,) for n in range(rows)]


def test_shuffle_is_uncorrelated_with_input_order_and_deterministic_per_seed(spark):
    docs = spark.range(0, 6000, 1, 8)
    first_run = collect_rows(shuffle_into_shards(docs, 2))
    assert np.abs(np.corrcoef(np.array(first_run).T)[0, 1:]).max() < 0.05
    assert collect_rows(shuffle_into_shards(docs, 2)) == first_run
    assert collect_rows(shuffle_into_shards(docs, 2, seed=1)) != first_run


def test_shard_positions_are_stable_when_recomputed_with_different_splits(spark):
    nondeterministic_df = spark.range(0, 3000, 1, 5).withColumn(
        "noise", F.udf(np.random.random, "double")()
    )
    sharded_df = shuffle_into_shards(nondeterministic_df.repartition(6, "noise"), 4)
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first_run = collect_rows(sharded_df)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert collect_rows(sharded_df.select("*")) == first_run
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", original_max_bytes)


def test_physical_plan_has_single_exchange(spark):
    assert (
        get_physical_plan(shuffle_into_shards(spark.range(50), 4)).count("Exchange")
        == 1
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, "long " * 400_000), *[(3, "repeated")] * 47]
    docs = with_clashing_columns(documents(spark, rows))
    sharded_df = shuffle_into_shards(docs, 4)
    assert collect_rows(sharded_df, "shard", "slot") == expected_shard_positions(50, 4)
    assert collect_rows(sharded_df.drop("shard", "slot")) == collect_rows(
        docs.drop("shard", "slot")
    )


def test_write_shards_preserves_rows_and_sorts_each_file_by_slot(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(0, 500, 1, 7), 2)
    write_shards(sharded_df, str(tmp_path / "out"))
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out")), *sharded_df.columns
    ) == collect_rows(sharded_df)
    for file in Path(tmp_path, "out").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_matrix_distribution_matches_uniform_shuffle():
    sent = np.array([2, 0, 1, 2])
    received = np.array([3, 2])
    trials = 4000
    matrices = (CommunicationMatrix(sent, received, seed) for seed in range(trials))
    observed_counts = Counter(
        tuple(matrix.row(sender)[0] for sender in range(4)) for matrix in matrices
    )
    possible_columns = [
        column for column in product(*(range(n + 1) for n in sent)) if sum(column) == 3
    ]
    assert set(observed_counts) == set(possible_columns)
    for column in possible_columns:
        probability = math.prod(map(math.comb, sent, column)) / math.comb(5, 3)
        assert observed_counts[column] / trials == pytest.approx(probability, abs=0.025)


def test_matrix_marginals_are_exact_for_a_trillion_rows():
    sent = np.array([7, 0, 1, 2]) * 10**11
    received = np.full(1000, 10**9)
    matrix = np.array(
        [CommunicationMatrix(sent, received, 3).row(sender) for sender in range(4)]
    )
    assert (matrix.sum(axis=1) == sent).all() and (matrix.sum(axis=0) == received).all()
    sampled_counts = sample_hypergeometric(
        np.random.default_rng(0), received, 5 * 10**11
    )
    assert sampled_counts.std() == pytest.approx(math.sqrt(10**9 / 4), rel=0.1)
