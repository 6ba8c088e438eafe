"""Exact deduplication with salted aggregation, using only Spark built-in functions.

Duplicates are aggregated in three stages: per input partition, per (digest, salt) pair, and across
the salts of each digest. Every stage groups by the full text as well as its digest, so a hash
collision never merges different texts. Skew is bounded: even a text that makes up a third of the
corpus is shuffled once per partition and reaches its final task at most once per salt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringvault.llm.rows import pack_row, unpack_row, text_or_empty
from ringvault.operators.joins import skew_aware_join
from ringvault.storage.scratch import ScratchTable

Digest = Callable[[Column], Column]

NUM_SALTS = 256
# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicate_groups(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are compared after collapsing whitespace runs to a single space, with null treated as
    empty. ``keep_id`` is the smallest id in the group, and is null only if all its ids are null.
    Duplicate rows each count towards ``group_size`` and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    hashed_docs = _with_digest(docs.select("doc_id", "text"), digest)
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    canonical_rows = _select_canonical_rows(hashed_docs, salts).select(
        "digest",
        "keep_id",
        "group_size",
        F.when(has_collision, F.col("content")).alias("witness"),
    )
    canonical_rows = ScratchTable(canonical_rows, "exact-groups").rows

    # The aggregation has already identified any digest collisions. Full texts only need to be
    # shuffled again if there are collisions to resolve.
    members = skew_aware_join(hashed_docs, canonical_rows, ["digest"])
    if not canonical_rows.filter(F.isnotnull("witness")).isEmpty():
        members = members.filter(
            F.isnull("witness") | (F.col("witness") == F.col("content"))
        )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
    )


def drop_exact_copies(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return one original row per ``exact_duplicate_groups`` group, matching its ``keep_id``."""
    return unpack_row(_select_canonical_rows(_with_digest(docs, digest), salts))


def _with_digest(docs: DataFrame, digest: Digest) -> DataFrame:
    content = F.regexp_replace(text_or_empty(), _WHITE_SPACE, " ")
    packed_docs = pack_row(docs, doc_id=F.col("doc_id"), content=content)
    return packed_docs.withColumn("digest", digest(F.col("content")))


def _select_canonical_rows(hashed_docs: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct text. Spark prunes the ``row`` aggregate when it is unused."""
    agg_exprs = (
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min_by("row", F.struct(F.isnull("keep_id"), "keep_id")).alias("row"),
    )
    # Each partition has one salt, so the first map-side combine acts as the per-partition stage.
    salted = hashed_docs.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1),
            "salt": F.spark_partition_id() % salts,
        }
    )
    partial_aggs = salted.groupBy("digest", "salt", "content").agg(*agg_exprs)
    return (
        partial_aggs.repartition("digest").groupBy("digest", "content").agg(*agg_exprs)
    )
