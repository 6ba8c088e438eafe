import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringvault.llm import rows as row_helpers
from ringvault.llm.chosen_path import ChosenPathForest
from ringvault.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from ringvault.llm.queries import near_duplicates
from ringvault.llm.shingle_sets import intersection_sizes
from tests.compare import collect_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            set_a
            and clusters[a] is not clusters[b]
            and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingle_sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n in shingle_sets
    )


def make_near_duplicates(num_copies, max_edits):
    """Generate edited copies of one text, many just above or below the similarity threshold."""
    rng = random.Random(num_copies)
    base_text = random_text("crowd", 150)
    edits = (
        rng.sample(range(150), rng.randint(0, max_edits)) for _ in range(num_copies)
    )
    return [
        replace_words(base_text, *positions, mark=f"c{n}-")
        for n, positions in enumerate(edits)
    ]


def test_near_duplicates_query_matches_brute_force(spark, sample):
    rows = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    expected = brute_force_clusters([row.values() for row in rows], 4)
    assert collect_rows(near_duplicates(spark, sample)) == expected


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for seed in range(150):
        words = random_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    clusters_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert collect_rows(clusters_df, "doc_id", "component_id") == [
        (n, n - (n % 3 == 1)) for n in range(450)
    ]


@pytest.mark.parametrize(
    "forest",
    [
        ChosenPathForest(),
        ChosenPathForest(leaf_size=12),
        ChosenPathForest(leaf_size=30, passes=1),
    ],
    ids=["small leaves", "deep branching", "tiles"],
)
def test_dense_clusters_chains_and_boilerplate_match_brute_force(spark, forest):
    words = random_text("chain", 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    boilerplate = [
        f"{random_text('shared', 64)} {random_text(n, 8 + n % 24)}" for n in range(60)
    ]
    texts = [*make_near_duplicates(140, 8), *chain, *boilerplate]
    random.Random(1).shuffle(texts)
    clusters_df = near_duplicate_groups(documents(spark, enumerate(texts)), 4, forest)
    assert collect_rows(clusters_df) == brute_force_clusters(enumerate(texts), 4)


def test_many_near_duplicates_form_one_cluster_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(row_helpers, "BROADCAST_ROWS", 0)
    docs = documents(spark, enumerate(make_near_duplicates(2000, 2)))
    clusters_df = near_duplicate_groups(docs, 5, ChosenPathForest(leaf_size=64))
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, 2000)]


def test_tiles_have_bounded_size_and_cover_all_outsider_member_pairs(spark):
    assignments_df = spark.range(1000).select(
        F.col("id").alias("member"),
        F.lit(7).alias("node"),
        (F.col("id") < 120).alias("outsider"),
        F.lit(120).alias("outsider_load"),
        F.lit(1000).alias("node_load"),
    )
    tiles = (
        ChosenPathForest(leaf_size=50)
        .tiled(assignments_df)
        .groupBy("tile")
        .agg(F.collect_set("member"))
    )
    tiles = [set(members) for _, members in tiles.collect()]
    assert max(map(len, tiles)) < 150
    for outsider in range(120):
        assert len(set().union(*(tile for tile in tiles if outsider in tile))) == 1000


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two WORDS"),
        (5, " two\twords "),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, replace_words(long_text, 5, 119_000)),
        (11, random_text(1)),
        (11, random_text(1)),
        (None, random_text(1)),
        (None, random_text(2)),
        (12, random_text(3)),
        (12, random_text(4)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_rows(near_duplicate_groups(docs)) == [
        (None, 56, None, True),
        (None, 56, 11, False),
        *((n, 0, n, True) for n in (1, 2, 3)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((n, 1, n, True) for n in (6, 7, 8)),
        (9, 119_996, 9, True),
        (10, 119_996, 9, False),
        *((n, 56, n, True) for n in (11, 11, 12, 12)),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert set(collect_rows(deduplicated_df)) <= set(collect_rows(docs))
    assert [n for (n,) in collect_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        11,
        12,
        12,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_intersection_sizes_match_python_sets():
    rng = np.random.default_rng(0)
    sets = [
        rng.choice(5000, size, replace=False) for size in (0, 1, 40, 3000, 4000, 5000)
    ]
    overlap_counts = intersection_sizes(sets)
    for a, b in combinations(range(len(sets)), 2):
        assert (
            overlap_counts[a, b]
            == overlap_counts[b, a]
            == len(set(sets[a]) & set(sets[b]))
        )


def test_higher_recall_or_depth_requires_more_trees():
    assert (
        ChosenPathForest(recall=0.9).trees
        < ChosenPathForest().trees
        < ChosenPathForest(passes=5).trees
    )
    assert ChosenPathForest(similarity=1).trees == 1
    with pytest.raises(ValueError, match="similarity"):
        ChosenPathForest(similarity=0.2)
