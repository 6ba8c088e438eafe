"""Data selection by importance resampling towards a target corpus (DSIR; Xie et al., 2023).

A generative bag-of-n-grams model of hashed unigrams and bigrams is fitted on all documents of each
corpus, target and raw. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log ratios and taking the top k samples k documents without replacement,
in proportion to their importance weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.llm.hashed_text import ngram_hashes
from ringvault.llm.rows import valid_utf8_text
from ringvault.llm.tasks import Batches, map_batches, map_column
from ringvault.llm.thresholds import KEY_BITS, budget_thresholds
from ringvault.storage.scratch import ScratchTable

BUCKETS = 10_000


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    buckets: int = BUCKETS,
    temperature: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_grams``, ``log_weight`` and ``selected`` for each input row.

    Selects ``fraction`` of the rows, rounded to a whole number. A ``temperature`` above 1 flattens
    the weights. The noise is derived from the id, text and seed, so results are deterministic.

    Null texts and texts with no words have log weight 0 and are selected last. Rows with the same
    id and text are selected together, keeping the sample size as close as possible to the one
    requested. An empty target gives a uniform sample. Other columns are ignored, and empty input
    returns no rows.
    """
    bucket_log_ratios = log_ratios(
        count_ngrams(target, buckets), count_ngrams(docs, buckets)
    )
    scored = docs.select(
        "doc_id",
        _compute_log_weight(valid_utf8_text(), bucket_log_ratios).alias("weighed"),
        _gumbel_noise(seed).alias("noise"),
    ).select("doc_id", "weighed.*", "noise")
    sort_key = _descending_key(
        F.col("log_weight") / temperature + F.col("noise"), F.col("n_grams") == 0
    )
    ranked = ScratchTable(
        scored.withColumn("key", sort_key).drop("noise"), "importance"
    ).rows

    one = F.lit(1)
    threshold_input = ranked.select(one.alias("group"), "key", one.alias("amount"))
    sample_budget = threshold_input.groupBy("group").agg(
        one.alias("tier"), F.round(F.count("*") * fraction).alias("budget")
    )
    with budget_thresholds(threshold_input, sample_budget) as thresholds:
        cutoff = thresholds.first()
    is_selected = F.col("key") <= cutoff.threshold if cutoff else F.lit(True)
    return ranked.withColumn("selected", is_selected).drop("key")


def count_ngrams(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count n-gram occurrences per hash bucket. Each task emits at most one row per bucket."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for bucket_ids in _ngram_buckets(batch["text"], buckets):
                np.add.at(counts, bucket_ids, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = map_batches(
        docs.select(valid_utf8_text().alias("text")),
        count_partition,
        "bucket long, n long",
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target distribution is smoothed towards the raw one, so the ratio is 1 without evidence.
    """
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + len(raw_counts))
    target_probs = (target_counts + len(raw_counts) * raw_probs) / (
        target_counts.sum() + len(raw_counts)
    )
    return np.log(target_probs / raw_probs)


def _ngram_buckets(texts: pa.Array, buckets: int) -> Iterator[np.ndarray]:
    return (
        (hashes % buckets).astype(np.intp)
        for hashes in ngram_hashes(texts, pc.utf8_lower, 1, 2)
    )


def _compute_log_weight(text: Column, bucket_log_ratios: np.ndarray) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        rows = [
            (len(bucket_ids), bucket_log_ratios[bucket_ids].sum())
            for bucket_ids in _ngram_buckets(texts, len(bucket_log_ratios))
        ]
        return pa.array(
            rows, pa.struct({"n_grams": pa.int64(), "log_weight": pa.float64()})
        )

    return map_column(text, score_batch, "n_grams long, log_weight double")


def _gumbel_noise(seed: int) -> Column:
    row_hash = F.xxhash64(F.lit("gumbel"), F.lit(seed), "doc_id", valid_utf8_text())
    return -F.log(-F.log((F.shiftrightunsigned(row_hash, 12) + 0.5) / float(1 << 52)))


def _descending_key(score: Column, sort_last: Column) -> Column:
    """Build a sort key that decreases as the score increases. Assumes ``|asinh(score)| <= 64``."""
    scaled = (F.lit(64.0) - F.asinh(score)) * float(1 << (KEY_BITS - 8))
    return scaled.cast("long") + F.shiftleft(sort_last.cast("long"), KEY_BITS - 1)
