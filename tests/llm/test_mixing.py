import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from ringvault.llm.mixing import mix_sources, named_weights, repeating_weights
from ringvault.llm.queries import source_mix
from ringvault.llm.thresholds import budget_thresholds
from tests.compare import collect_rows
from tests.llm.corpus import documents, with_clashing_columns, write_corpus

SOURCES = ["B", "a", "hot", "hot", "hot", "z", "é", "￿", "𝄞", None]
ROWS = [(n, "w " * (n * 7 % 41), SOURCES[n % 10]) for n in range(1500)]


def compute_capped_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets, iteratively capping at max_epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        remaining_budget = budget - sum(capped.values())
        targets = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            n: max_epochs * sizes[n]
            for n in targets
            if targets[n] > max_epochs * sizes[n]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_source_mix_meets_capped_targets_within_half_a_document(spark, tmp_path):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(text.split())
    weights = dict(zip([*sorted(set(sizes) - {None}), None], cycle([5, 2, 1])))
    targets = compute_capped_targets(sizes, weights, 1.5 * sizes.total(), 2)

    report = source_mix(spark, write_corpus(tmp_path, documents=ROWS)).collect()
    sampled_sizes = Counter()
    assert sorted(row.doc_id for row in report) == list(range(1500))
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, abs=20)


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(spark):
    docs = documents(spark, ROWS)
    weight = named_weights({"hot": 3, "z": 0}, others=1)
    mix = mix_sources(docs, weight, budgets=[0.1, 0.5, 1.2, 9], max_epochs=2.5)
    copies = [
        dict(collect_rows(mix.ledger(tier), "doc_id", "copies")) for tier in range(4)
    ]
    assert all(
        copies[0][n] <= copies[1][n] <= copies[2][n] <= copies[3][n]
        for n in range(1500)
    )
    assert {copies[3][n] for n, _, source in ROWS if source == "z"} == {0}
    assert {copies[3][n] for n, _, source in ROWS if source != "z"} == {2, 3}

    single_budget_df = mix_sources(
        docs.repartition(7), weight, budgets=[1.2], max_epochs=2.5
    ).documents()
    assert Counter(n for (n,) in collect_rows(single_budget_df, "doc_id")) == Counter(
        copies[2]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " ", "empty"),
        (None, "a\tb c", None),
        (3, "w " * 500_000, "long"),
        (4, "", "long"),
        *[(5, "same row", "repeats")] * 3,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    mix = mix_sources(docs, repeating_weights(1), budgets=[2], max_epochs=2)
    assert collect_rows(mix.ledger(), "doc_id", "size", "copies") == [
        (None, 2, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 500_000, 2),
        (4, 0, 2),
        *[(5, 2, 2)] * 3,
    ]
    selected_df = docs.filter("source IS DISTINCT FROM 'empty'")
    assert collect_rows(mix.documents()) == collect_rows(selected_df.union(selected_df))


def test_handles_empty_input(spark):
    mix = mix_sources(documents(spark, []), repeating_weights(1))
    assert mix.ledger().isEmpty() and mix.documents().isEmpty()


def test_thresholds_select_total_closest_to_each_budget(spark):
    rng = random.Random(0)
    keys = [rng.getrandbits(63) for _ in range(200)]
    keys += [0, 2**63 - 1, *range(10**9, 10**9 + 50)] * 2
    rows = [("g", key, rng.randint(0, 20)) for key in keys]
    key_totals = (sum(a for _, k, a in rows if k == key) for key in sorted(set(keys)))
    cumulative_totals = list(accumulate(key_totals, initial=0))
    budgets = [
        ("g", tier, float(b))
        for tier, b in enumerate(range(0, cumulative_totals[-1] + 200, 97))
    ]
    with budget_thresholds(
        spark.createDataFrame(rows, "group string, key long, amount long"),
        spark.createDataFrame(budgets, "group string, tier int, budget double"),
    ) as thresholds_df:
        thresholds = dict(collect_rows(thresholds_df, "tier", "threshold"))
    for _, tier, budget in budgets:
        selected_total = sum(
            amount for _, key, amount in rows if key <= thresholds.get(tier, 2**63)
        )
        assert abs(selected_total - budget) == min(
            abs(amount - budget) for amount in cumulative_totals
        )
