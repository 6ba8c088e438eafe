"""Trees for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples a few MinHash signature positions and assigns every member to one child per
position, keyed by its token at that position. With 1 / similarity positions on average, a pair at
the threshold shares one child in expectation, so it keeps colliding for many levels while
dissimilar sets separate quickly. Nodes stop splitting once small enough for all-pairs comparison.

A *placement* is a row of ``node``, ``member`` and ``load``, the member's weight in a tile.
"""

import math
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.llm.shingle_sets import TOKEN_BYTES, TOKENS
from ringvault.operators.frames import union_all
from ringvault.operators.joins import skew_aware_join
from ringvault.storage.scratch import ScratchTable

LEVELS_PER_PASS = 4
_SHINGLES_PER_LOAD = 1000


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find a pair at ``similarity`` with probability ``recall`` at full depth.

    Most pairs are more similar or collide in a shallower leaf, so their false negative rate is far
    lower. Nodes that are still oversized after ``passes`` passes are also compared exhaustively.
    """

    similarity: float = 0.8
    recall: float = 0.999
    leaf_size: int = 512
    passes: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "similarity must be from 0.5 to 1, and recall between 0 and 1"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. Uses 0.1% of the false negative budget."""
        return int(
            np.searchsorted(self._agreement_odds().cumsum(), (1 - self.recall) / 1000)
        )

    @property
    def trees(self) -> int:
        match_rate = np.arange(TOKENS + 1) / TOKENS
        second_child_prob = 1 / self.similarity - 1
        collision_prob = (np.arange(TOKENS + 1) >= self.least_agreement).astype(float)
        for _ in range(self.passes * LEVELS_PER_PASS):
            branch_prob = match_rate * collision_prob
            collision_prob = branch_prob + second_child_prob * branch_prob * (
                1 - branch_prob
            )
        match_pmf = self._agreement_odds()
        return next(
            n
            for n in count(1)
            if match_pmf @ (1 - collision_prob) ** n <= 1 - self.recall
        )

    def first_nodes(self, sets_df: DataFrame) -> DataFrame:
        """Return each ``member``'s shared ``nodes`` and ``crowds`` after the first pass.

        Members that share no node are omitted. ``crowds`` lists the nodes that exceed
        ``leaf_size``. Both arrays are bounded by the size of the forest.
        """
        roots = F.array(
            *(F.xxhash64(F.lit(self.seed), F.lit(tree)) for tree in range(self.trees))
        )
        placements_df = self._branch(
            sets_df.select("member", "signature", F.explode(roots).alias("node"))
        )
        shared_nodes_df = (
            placements_df.groupBy("node")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        oversized_node = F.when(F.col("size") > self.leaf_size, F.col("node"))
        return (
            skew_aware_join(placements_df, shared_nodes_df, ["node"])
            .groupBy("member")
            .agg(
                F.collect_list("node").alias("nodes"),
                F.collect_list(oversized_node).alias("crowds"),
            )
        )

    def load(self, n_shingles: Column) -> Column:
        """Weight a member by its shingle count so that tiles are also bounded in bytes."""
        return F.least(F.ceil(n_shingles / _SHINGLES_PER_LOAD), F.lit(self.leaf_size))

    def leaves(
        self, placements_df: DataFrame, sets_df: DataFrame, stack: ExitStack
    ) -> DataFrame:
        """Propagate placements to their leaves and add the columns that ``tiled`` requires.

        Members with the same ``label`` are already connected, so only *outsiders* (members without
        the node's most frequent label) need comparing. A node with no outsiders is pruned, and one
        with few becomes a leaf regardless of its size.
        """
        leaf_dfs = []
        for passes_left in reversed(range(self.passes)):
            nodes_df = stack.enter_context(
                ScratchTable(_find_unresolved_nodes(placements_df), "nodes")
            )
            is_leaf = (F.col("outsiders") <= self.leaf_size) | F.lit(not passes_left)
            distinct_leaves_df = (
                nodes_df.filter(is_leaf)
                .groupBy("roster", "main_label", "node_load", "outsider_load")
                .agg(F.min("node").alias("node"))
            )
            leaf_dfs.append(
                skew_aware_join(
                    placements_df, distinct_leaves_df.drop("roster"), ["node"]
                )
            )
            internal_nodes_df = nodes_df.filter(~is_leaf).select("node")
            if internal_nodes_df.isEmpty():
                break
            to_split_df = skew_aware_join(
                placements_df, internal_nodes_df, ["node"], "left_semi"
            )
            children_df = self._branch(
                to_split_df.join(sets_df.select("member", "signature"), "member")
            )
            placements_df = stack.enter_context(ScratchTable(children_df, "placements"))
        is_outsider = F.col("label") != F.col("main_label")
        leaves_table = ScratchTable(
            union_all(leaf_dfs).withColumn("outsider", is_outsider), "leaves"
        )
        return self._merged(stack.enter_context(leaves_table)).drop("main_label")

    def tiled(self, placements_df: DataFrame) -> DataFrame:
        """Add ``tile``, partitioning nodes into a grid that pairs each outsider with every member.

        A tile holds one block of outsiders and one block of all members, each with a total load of
        about ``leaf_size``. Requires the ``outsider``, ``outsider_load`` and ``node_load`` columns.
        """
        n_rows, n_cols = (
            F.ceil(F.col(c) / self.leaf_size) for c in ("outsider_load", "node_load")
        )
        member_hash = F.xxhash64("node", "member")

        def make_indices(length: Column) -> Column:
            return F.sequence(F.lit(0).cast("long"), length - 1)

        col_tiles = F.transform(
            make_indices(n_rows),
            lambda i: F.xxhash64("node", i, F.pmod(member_hash, n_cols)),
        )
        row_tiles = F.transform(
            make_indices(n_cols),
            lambda i: F.xxhash64("node", F.pmod(member_hash, n_rows), i),
        )
        tiles = F.when(
            F.col("outsider"), F.array_union(col_tiles, row_tiles)
        ).otherwise(col_tiles)
        return placements_df.withColumn("tile", F.explode(tiles))

    def _merged(self, leaves_df: DataFrame) -> DataFrame:
        """Merge leaves dominated by the same large label so its members are shuffled only once."""
        has_large_label = F.col("node_load") - F.col("outsider_load") > self.leaf_size
        members_df = leaves_df.filter(has_large_label).withColumn(
            "node", F.xxhash64("main_label")
        )
        members_df = members_df.drop("node_load", "outsider_load").distinct()
        loads_df = members_df.groupBy("node").agg(
            F.sum("load").alias("node_load"),
            F.sum(F.when(F.col("outsider"), F.col("load"))).alias("outsider_load"),
        )
        return leaves_df.filter(~has_large_label).unionByName(
            skew_aware_join(members_df, loads_df, ["node"])
        )

    def _branch(self, placements_df: DataFrame) -> DataFrame:
        """Advance every placement by one pass. Sampled positions depend only on the node ID."""

        def hash_child(child_index: int) -> Column:
            position = (
                F.pmod(F.hash("node", F.lit(child_index)), TOKENS) * TOKEN_BYTES + 1
            )
            token = F.substring("signature", position, TOKEN_BYTES)
            return F.xxhash64("node", F.lit(child_index), token)

        has_second_child = F.pmod(F.hash("node"), 1 << 20) < (
            1 / self.similarity - 1
        ) * (1 << 20)
        children = F.when(
            has_second_child, F.array(hash_child(0), hash_child(1))
        ).otherwise(F.array(hash_child(0)))
        for _ in range(LEVELS_PER_PASS):
            placements_df = placements_df.withColumn("node", F.explode(children))
        return placements_df.drop("signature")

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        p = self.similarity
        pmf = [
            math.comb(TOKENS, n) * p**n * (1 - p) ** (TOKENS - n)
            for n in range(TOKENS + 1)
        ]
        return np.array(pmf, float)


def _find_unresolved_nodes(placements_df: DataFrame) -> DataFrame:
    """Return nodes with multiple labels. Nodes with the same members share a ``roster`` hash."""
    label_stats_df = placements_df.groupBy("node", "label").agg(
        F.count("*").alias("size"),
        F.sum("load").alias("load"),
        F.bit_xor(F.xxhash64("member")).alias("roster"),
    )
    top_label = F.max(F.struct("size", "label", "load"))
    nodes_df = label_stats_df.groupBy("node").agg(
        F.bit_xor("roster").alias("roster"),
        top_label["label"].alias("main_label"),
        F.sum("load").alias("node_load"),
        (F.sum("load") - top_label["load"]).alias("outsider_load"),
        (F.sum("size") - top_label["size"]).alias("outsiders"),
    )
    return nodes_df.filter(F.col("outsiders") > 0)
