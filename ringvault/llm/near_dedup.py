"""Near-duplicate detection with a Chosen Path set similarity join over MinHash signatures.

Identical shingle sets are first deduplicated into one *member*. Member ids are routed through the
``chosen_path`` trees, and signatures are compared pairwise within each leaf. Text is shuffled only
for members with a candidate match, which is then verified on the full shingle sets. Tasks emit
spanning edges rather than all pairs, and their connected components form the duplicate groups.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.llm.chosen_path import ChosenPathForest
from ringvault.llm.rows import (
    lookup_join,
    pack_row,
    text_key,
    unpack_row,
    text_or_empty,
)
from ringvault.llm.shingle_sets import find_candidate_members, find_exact_links, sketch
from ringvault.operators.components import component_roots
from ringvault.operators.joins import skew_aware_join
from ringvault.storage.scratch import ScratchTable

SHINGLE_WORDS = 5


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    forest: ChosenPathForest | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shingle set holds a text's
    distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two texts
    are linked if the Jaccard similarity of their sets is at least ``forest.similarity``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null texts and texts with no words are never linked. Null ids sort last, and ties between
    different texts with the same id are broken deterministically. Duplicate rows get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, forest or ChosenPathForest()).drop(
        "text_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    forest: ChosenPathForest | None = None,
) -> DataFrame:
    """Return one unchanged copy of each row that ``near_duplicate_groups`` marks as ``kept``."""
    canonical_docs = _assign_components(
        docs, shingle_words, forest or ChosenPathForest()
    ).filter("kept")
    packed_docs = pack_row(docs, key=_row_key(text_key())).dropDuplicates(["key"])
    canonical_keys = canonical_docs.select(
        _row_key(F.col("text_key")).alias("key")
    ).distinct()
    return unpack_row(packed_docs.join(canonical_keys, "key", "left_semi"))


def _row_key(text_key: Column) -> Column:
    return F.concat(
        text_key, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, forest: ChosenPathForest
) -> DataFrame:
    docs = docs.select(
        "doc_id", text_key().alias("text_key"), text_or_empty().alias("text")
    )
    sketched = docs.withColumn(
        "sketch", sketch(F.col("text"), shingle_words, forest.seed)
    )
    doc_sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    with (
        ScratchTable(
            sketched.select("doc_id", "text_key", "sketch.*"), "sketches"
        ) as sketches,
        ScratchTable(_distinct_sets(sketches, doc_sort_key), "sets") as shingle_sets,
        _find_verified_links(docs, shingle_sets, shingle_words, forest) as links,
    ):
        with_leaders = skew_aware_join(
            sketches, _get_component_leaders(shingle_sets, links), ["set_key"], "left"
        )
        leader = F.coalesce("leader", doc_sort_key)
        assignments = with_leaders.select(
            "doc_id",
            "n_shingles",
            leader["doc_id"].alias("component_id"),
            (leader == doc_sort_key).alias("kept"),
            "text_key",
        )
        return ScratchTable(assignments, "near-groups").rows


def _distinct_sets(sketches: DataFrame, doc_sort_key: Column) -> DataFrame:
    """Return each distinct shingle set with a ``member`` id and its ``first`` document."""
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles", "signature")
        .agg(F.min(doc_sort_key).alias("first"))
        .withColumn("member", F.monotonically_increasing_id())
    )


def _find_verified_links(
    docs: DataFrame,
    shingle_sets: DataFrame,
    shingle_words: int,
    forest: ChosenPathForest,
) -> ScratchTable:
    """Return verified (``member``, ``root``) edges spanning the similarity graph's components."""
    with ExitStack() as stack:

        def materialize(df: DataFrame, name: str) -> DataFrame:
            return stack.enter_context(ScratchTable(df, name))

        def verify_links(tiles: DataFrame) -> DataFrame:
            with_texts = skew_aware_join(
                tiles.select("tile", "rank", "member"), texts, ["member"]
            )
            return find_exact_links(with_texts, shingle_words, forest.similarity)

        member_metadata = shingle_sets.select(
            "member",
            "signature",
            "first.text_key",
            forest.load(F.col("n_shingles")).alias("load"),
        )
        candidates = materialize(
            forest.first_nodes(shingle_sets).join(member_metadata, "member"), "suspects"
        )
        texts = lookup_join(docs, candidates.select("member", "text_key"), ["text_key"])
        texts = materialize(
            texts.select("member", "text").dropDuplicates(["member"]), "texts"
        )

        star_links = materialize(
            _find_star_links(candidates, forest, verify_links), "stars"
        )
        node_assignments = candidates.join(star_links, "member", "left").select(
            "member",
            "load",
            F.coalesce("root", "member").alias("label"),
            F.explode("nodes").alias("node"),
        )
        leaves = forest.leaves(
            materialize(node_assignments, "placements"), candidates, stack
        )
        tiles = _tiles_with_signatures(leaves, candidates, forest)
        members_to_verify = find_candidate_members(
            tiles, forest.least_agreement
        ).withColumn("rank", F.lit(0))
        return ScratchTable(
            star_links.unionByName(verify_links(members_to_verify)), "links"
        )


def _find_star_links(
    candidates: DataFrame,
    forest: ChosenPathForest,
    verify_links: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Link each member of a large bucket (``crowds``) to at most one pivot before further splits.

    Near duplicates would stay together on every path, no matter how many there are. Each member is
    therefore first compared with a pivot: the member of its large buckets that appears in the most
    such buckets, and so is the most representative. Members linked to the same pivot share a label
    and do not need to be compared with each other.
    """
    pivot_priority = F.struct(F.size("crowds"), "member").alias("standing")
    bucket_members = candidates.select(
        "member", "load", pivot_priority, F.explode("crowds").alias("node")
    )
    if bucket_members.isEmpty():
        return bucket_members.select("member", F.col("member").alias("root"))
    pivots = bucket_members.groupBy("node").agg(F.max("standing").alias("best"))
    pivot_assignments = (
        skew_aware_join(bucket_members, pivots, ["node"])
        .groupBy("member", "load")
        .agg(F.max("best")["member"].alias("node"))
        .filter(F.col("member") != F.col("node"))
    )
    pivot_loads = pivot_assignments.groupBy("node").agg(
        F.sum("load").alias("node_load")
    )
    pivot_groups = skew_aware_join(
        pivot_assignments.drop("load"), pivot_loads, ["node"]
    ).unionByName(pivot_loads.withColumn("member", F.col("node")))
    is_pivot = F.col("member") == F.col("node")
    tiling_cols = {
        "outsider": is_pivot,
        "outsider_load": F.lit(1),
        "rank": (~is_pivot).cast("int"),
    }
    return verify_links(forest.tiled(pivot_groups.withColumns(tiling_cols)))


def _tiles_with_signatures(
    leaves: DataFrame, shingle_sets: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Split all leaves into tiles, adding each member's signature and list of ``leaves``.

    The length of that list is bounded by the size of the forest.
    """
    leaf = F.struct("node", "outsider", "outsider_load", "node_load")
    members = leaves.groupBy("member").agg(
        F.min("label").alias("label"), F.collect_list(leaf).alias("places")
    )
    with_signatures = members.join(shingle_sets, "member").select(
        "member",
        "label",
        "signature",
        F.col("places.node").alias("leaves"),
        F.inline("places"),
    )
    return forest.tiled(with_signatures)


def _get_component_leaders(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ``set_key`` to its ``leader``, the first document in its connected component."""
    roots = component_roots(links, "member", "root").withColumnRenamed("node", "member")
    with_roots = shingle_sets.join(roots, "member", "left").select(
        "set_key", "first", F.coalesce("root", "member").alias("root")
    )
    leaders = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    return skew_aware_join(with_roots, leaders, ["root"]).select("set_key", "leader")
