import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringvault.llm import rows as row_helpers
from ringvault.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from ringvault.llm.simhash import HammingIndex, WindowHasher
from tests.compare import collect_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    table,
    with_clashing_columns,
)

PREAMBLE = "which of the following is true of"
ITEMS = [
    (n, f"{PREAMBLE if n % 2 else ''} {random_text(f'item{n}', 12 + 5 * n)}")
    for n in range(8)
]


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def simhash(hashes):
    majority = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return sum(is_set << bit for bit, is_set in enumerate(majority))


def brute_force_matches(spark, rows, rule):
    """Compare every sliding window of every document with every benchmark item."""
    vocabulary = sorted(
        {word for _, text in [*rows, *ITEMS] for word in tokenize(text)}
    )
    vocabulary_df = spark.createDataFrame(zip(vocabulary), "word string")
    word_hashes = dict(vocabulary_df.select("word", F.xxhash64("word")).collect())

    def count_shingles(words):
        return Counter(zip(*(words[n:] for n in range(rule.shingle_words))))

    def sum_weights(shingle_counts):
        idf = {
            s: math.log1p(len(ITEMS) / (item_frequency[s] or 1)) for s in shingle_counts
        }
        return sum(n * idf[s] for s, n in shingle_counts.items())

    item_frequency = Counter(
        s for _, text in ITEMS for s in count_shingles(tokenize(text))
    )
    best_scores = {}
    for doc_id, text in rows:
        words = tokenize(text)
        for item_id, item in ((item_id, tokenize(text)) for item_id, text in ITEMS):
            for window in (
                words[start : start + len(item)] for start in range(len(words))
            ):
                window_shingles = count_shingles(
                    window + [""] * (len(item) - len(window))
                )
                item_shingles = count_shingles(item)
                similarity = round(
                    sum_weights(window_shingles & item_shingles)
                    / sum_weights(window_shingles | item_shingles),
                    9,
                )
                if similarity >= max(
                    rule.similarity, best_scores.get((doc_id, item_id), 0)
                ):
                    window_hash, item_hash = (
                        simhash([word_hashes[w] for w in tokens])
                        for tokens in (window, item)
                    )
                    if (window_hash ^ item_hash).bit_count() <= rule.index.radius:
                        best_scores[doc_id, item_id] = similarity
    return best_scores


@pytest.mark.parametrize(
    ("skip_hopeless", "broadcast_rows"), [(True, 10**6), (False, 10**6), (True, 0)]
)
def test_find_leaks_matches_brute_force(
    spark, monkeypatch, skip_hopeless, broadcast_rows
):
    monkeypatch.setattr(row_helpers, "BROADCAST_ROWS", broadcast_rows)
    rng, rows = random.Random(0), []
    for n in range(64):
        item = replace_words(ITEMS[n % 8][1], *rng.sample(range(40), n // 16)).split()
        excerpt = " ".join(item[: len(item) - rng.choice([0, 0, 2, 6, 11])])
        rows.append(
            (
                n,
                f"{random_text(n, rng.choice([0, 9, 245]))} {excerpt} {random_text(-n, n % 3 * 4)}",
            )
        )
    rule = LeakRule(skip_hopeless=skip_hopeless)
    result_df = find_leaks(
        documents(spark, rows), table(spark, "benchmark", ITEMS), rule
    )
    leaks = result_df.select("doc_id", F.inline("leaks")).collect()
    similarities = {(leak.doc_id, leak.item_id): leak.similarity for leak in leaks}
    expected = brute_force_matches(spark, rows, rule)
    assert similarities == pytest.approx(expected)
    assert 30 < len(expected) < 64


def test_handles_edge_case_rows(spark):
    item = ITEMS[4][1]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{PREAMBLE} {random_text(3)}"),
        (4, item.replace(" ", ",\n").title()),
        (5, f"{random_text(5, 100_000)} {item}"),
        (6, item),
        (6, item),
        (6, random_text(6)),
        (None, f"{item} " * 50),
        (7, "yes it is"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    edge_case_items = [
        (20, None),
        (21, ""),
        (22, "yes it is"),
        (23, item),
        (None, random_text("unnamed")),
    ]
    benchmark_df = with_clashing_columns(
        table(spark, "benchmark", ITEMS + edge_case_items)
    )
    result_df = find_leaks(docs_df, benchmark_df)
    assert collect_rows(
        result_df, "doc_id", "contaminated", "leaks.item_id", "leaks.start"
    ) == [
        (None, True, [4], [0]),
        *((n, False, [], []) for n in (1, 2, 3)),
        (4, True, [4], [0]),
        (5, True, [4], [100_000]),
        (6, False, [], []),
        (6, True, [4], [0]),
        (6, True, [4], [0]),
        (7, False, [], []),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert set(collect_rows(clean_df)) <= set(collect_rows(docs_df))
    assert [doc_id for (doc_id,) in collect_rows(clean_df, "doc_id")] == [1, 2, 3, 6, 7]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_leaks(documents(spark, []), table(spark, "benchmark", ITEMS)).isEmpty()
    result_df = find_leaks(documents(spark, ITEMS[:1]), table(spark, "benchmark", []))
    assert collect_rows(result_df) == [(0, False, [])]


@pytest.mark.parametrize("longest", [50, 20_000])
def test_window_fingerprints_match_reference_simhash(spark, longest):
    rng = random.Random(longest)
    hasher = WindowHasher(longest)
    hashes = [rng.getrandbits(64) - (1 << 63) for _ in range(40)] + [-1] * (
        longest - 40
    )
    windows = [(0, 1), (0, 40), (7, 19), (30, 45), (0, longest)]
    totals_df = spark.createDataFrame([(hashes,)], "words array<long>").select(
        hasher.totals(F.col("words")).alias("totals")
    )
    fingerprints = [
        hasher.fingerprint(F.col("totals"), F.lit(start), F.lit(end))
        for start, end in windows
    ]
    actual = [
        value % (1 << 64)
        for value in totals_df.select(F.array(*fingerprints)).first()[0]
    ]
    assert actual == [simhash(hashes[start:end]) for start, end in windows]


@pytest.mark.parametrize("index", [HammingIndex(), HammingIndex(radius=3, blocks=4)])
def test_fingerprints_within_hamming_radius_share_an_index_key(spark, index):
    rng = random.Random(0)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), index.radius)) for _ in range(300)
    ]
    pairs = [
        (rng.getrandbits(63), int.from_bytes(mask.to_bytes(8), signed=True))
        for mask in flip_masks
    ]
    original = F.col("one")
    flipped = F.col("one").bitwiseXOR(F.col("flip"))
    scope = F.lit(9)
    shares_key = F.arrays_overlap(
        index.entries(scope, original), index.probes(scope, flipped)
    )
    assert (
        spark.createDataFrame(pairs, "one long, flip long")
        .filter(~shares_key)
        .isEmpty()
    )
