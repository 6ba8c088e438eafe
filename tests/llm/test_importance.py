import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ringvault.llm.importance import importance_resample
from ringvault.llm.queries import quality_sample, read_table
from tests.compare import collect_rows
from tests.llm.corpus import documents, random_text, with_clashing_columns


def ngrams(text):
    words = text.lower().split()
    return [*words, *pairwise(words)]


def test_log_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    raw, target, num_buckets = (
        ["a b a", "É b c", "c c c c", "é b"],
        ["A b é b"],
        1 << 20,
    )
    raw_counts = Counter(ngram for text in raw for ngram in ngrams(text))
    target_counts = Counter(ngrams(*target))

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        target_prob = (target_counts[ngram] + num_buckets * raw_prob) / (
            target_counts.total() + num_buckets
        )
        return math.log(target_prob / raw_prob)

    docs_df, target = (documents(spark, enumerate(texts)) for texts in (raw, target))
    result_df = importance_resample(docs_df.repartition(3), target, 0.5, num_buckets)
    assert collect_rows(result_df, "doc_id", "n_grams", "log_weight") == [
        (doc_id, len(ngrams(text)), pytest.approx(sum(map(log_ratio, ngrams(text)))))
        for doc_id, text in enumerate(raw)
    ]


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    text = (
        F.when(F.col("id") % 2 == 0, "good text").otherwise("poor stuff").alias("text")
    )
    docs_df = spark.range(0, 100_000, 1, 4).select(F.col("id").alias("doc_id"), text)
    target_df = docs_df.filter("doc_id % 2 = 0 OR doc_id % 3 > 0")
    sample_df = importance_resample(docs_df, target_df, 0.02).filter("selected")
    (poor_log_weight, n_poor), (good_log_weight, n_good) = sorted(
        sample_df.groupBy("log_weight").count().collect()
    )
    assert n_poor + n_good == 2000
    assert n_good / n_poor == pytest.approx(
        math.exp(good_log_weight - poor_log_weight), rel=0.15
    )
    rerun_df = importance_resample(docs_df.repartition(3), target_df, 0.02).filter(
        "selected"
    )
    assert collect_rows(rerun_df) == collect_rows(sample_df)


def test_excludes_held_out_low_quality_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 4 > 0"), "doc_id"
    )
    holdout_df = importance_resample(docs_df, target_df, 0.8).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    selection_rates = dict(
        holdout_df.groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )
    assert selection_rates[0] < 0.05 and selection_rates[1] > 0.85


def test_report_keeps_expected_fraction_of_all_documents(spark, sample):
    counts_df = quality_sample(spark, sample).groupBy("kept").count()
    assert collect_rows(counts_df) == [(False, 40), (True, 160)]


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, " "), (None, "one"), (4, random_text(4, 300_000))]
    rows += [(5, random_text(5))] * 3
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = importance_resample(docs_df, docs_df.filter("doc_id = 5"), 5 / 8)
    assert collect_rows(result_df, "doc_id", "n_grams", "selected") == [
        (None, 2, True),
        *((n, 0, False) for n in (1, 2, 3)),
        (4, 599_999, True),
        *[(5, 119, True)] * 3,
    ]


@pytest.mark.parametrize(("share", "selected"), [(0, 0), (0.25, 5), (1, 20)])
def test_empty_target_produces_uniform_sample(spark, share, selected):
    docs_df = documents(spark, [(n, random_text(n)) for n in range(20)])
    rows = importance_resample(docs_df, documents(spark, []), share).collect()
    assert [row.log_weight for row in rows] == pytest.approx([0] * 20, abs=1e-9)
    assert sum(row.selected for row in rows) == selected


def test_handles_empty_input(spark):
    assert importance_resample(
        documents(spark, []), documents(spark, []), 0.5
    ).isEmpty()
