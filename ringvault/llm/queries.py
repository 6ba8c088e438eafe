"""Queries that run each operator on a corpus folder with production settings.

The folder contains ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``conversations``, each stored as ``<table>.parquet``. Text and span
outputs are reported as digests so that two runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringvault.llm.arrays import let
from ringvault.llm.chat import (
    SEGMENT_TURNS,
    format_conversations,
    parse_turns,
    text_parts,
    extract_trained_texts,
)
from ringvault.llm.decontamination import find_leaks
from ringvault.llm.exact_dedup import exact_duplicate_groups
from ringvault.llm.importance import importance_resample
from ringvault.llm.mixing import Mix, mix_sources, repeating_weights
from ringvault.llm.near_dedup import near_duplicate_groups
from ringvault.llm.noisy_or import NoisyOr
from ringvault.llm.pii import find_personal_data
from ringvault.llm.pii_kinds import KINDS
from ringvault.llm.rows import lookup_join, text_or_empty
from ringvault.llm.secret_scan import PATTERNS, scan_secrets
from ringvault.llm.sharding import shuffle_into_shards
from ringvault.llm.spans import format_spans, filter_by_kind
from ringvault.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 24
QUALITY_SHARE = 0.8


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate the toxicity model."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, folder: str) -> NoisyOr:
    train_labels = read_table(spark, folder, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction, offending sentences and holdout flag."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "offending"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the ``certain`` matches."""
    findings = find_personal_data(read_table(spark, folder, "documents"))
    return _span_report(findings, [kind.name for kind in KINDS if kind.certain])


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""
    return _span_report(
        scan_secrets(read_table(spark, folder, "documents")), list(PATTERNS)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the canonical id of its exact-duplicate group."""
    groups = exact_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format the conversations as training text with loss masks."""
    return _format_plain_turns(read_table(spark, folder, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format plain ``text`` turns, parse them back, and report digests for each conversation.

    A digest cannot be combined from partial results, so this report collects all segments of a
    multi-segment conversation into one row. The formatting step itself does not need to.
    """
    outside_first_segment = (
        ~F.col("turn").between(0, SEGMENT_TURNS - 1).eqNullSafe(True)
    )
    multi_segment_ids = (
        turns.filter(outside_first_segment)
        .select("conv_id", F.lit(True).alias("long"))
        .distinct()
    )
    segments = lookup_join(
        _format_plain_turns(turns), multi_segment_ids, ["conv_id"], "left"
    )
    formatted = F.col("formatted")
    is_single_segment = F.isnull("long") & F.isnotnull("conv_id")
    parsed = F.struct(
        F.isnull("segment"),
        "segment",
        parse_turns(formatted).alias("turns"),
        extract_trained_texts(formatted, F.col("loss_spans")).alias("trained"),
    )
    single_segment_digests = F.max(
        F.when(is_single_segment, let(F.array(parsed), _chat_digests))
    )
    sorted_segments = F.sort_array(F.collect_list(F.when(~is_single_segment, parsed)))
    conversations = segments.groupBy("conv_id").agg(
        F.coalesce(single_segment_digests, let(sorted_segments, _chat_digests)).alias(
            "digests"
        ),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("expanded_tokens").alias("expanded_tokens"),
    )
    return conversations.select(
        "conv_id", "digests.*", "formatted_chars", "expanded_tokens"
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality and flag the sampled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    high_quality_ids = (
        read_table(spark, folder, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    target = lookup_join(docs, high_quality_ids, ["doc_id"], "left_semi")
    return importance_resample(docs, target, QUALITY_SHARE).withColumnRenamed(
        "selected", "kept"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (80% Jaccard similarity on 4-word shingles)."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    docs, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its size and text checksum after the shuffle.

    Record size is the text length in bytes plus 8 bytes for the id. Shards are balanced by row
    count, so no assignment is reserved for a larger shard count and ``grown_shard`` is null.
    """
    sharded = shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS)
    return sharded.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix with a budget of 1.5x the corpus word count and at most two epochs per source."""
    return mix_sources(docs, repeating_weights(5, 2, 1), budgets=[1.5], max_epochs=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the mix, along with its source's target."""
    allocations = training_mix(read_table(spark, folder, "documents")).ledger()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _format_plain_turns(turns: DataFrame) -> DataFrame:
    return format_conversations(turns.withColumn("parts", text_parts(F.col("text"))))


def _chat_digests(segments: Column) -> Column:
    turns = F.flatten(segments["turns"])
    loss_text = F.array_join(F.flatten(segments["trained"]), "")
    lines = F.transform(
        turns, lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    return F.struct(
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
    )


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
