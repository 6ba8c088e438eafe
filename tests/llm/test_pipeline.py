from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from ringvault.llm.queries import SHARDS, read_table
from ringvault.storage.scratch import ScratchTable
from tests.compare import collect_rows
from tests.llm.corpus import (
    INSULTS,
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
    write_corpus,
)

pytestmark = pytest.mark.slow

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = [(n, random_text(n, 80), f"s{n % 3}") for n in range(150)]
TOXIC_DOCS = [
    (n, f"{random_text(n, 40)} You {INSULTS[n % 3]}. {random_text(-n, 8)}", "s0")
    for n in range(200, 260)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "s1"),
    (301, replace_words(CLEAN_DOCS[1][1], 40), "s2"),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [
    (400, f"{random_text(400, 50)} {BENCHMARK_ITEM} {random_text(401, 9)}", "s1")
]
EDGE_CASE_DOCS = [
    (500, None, None),
    (501, "", "s0"),
    (None, random_text(-1), None),
    (502, "la " * 99_999, "s0"),
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_DOCS,
        labels=[(n, 1, int(n >= 200)) for n, *_ in CLEAN_DOCS + TOXIC_DOCS],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


@pytest.fixture(scope="module")
def after(spark, corpus):
    """Run the stages on documents with extra columns and return the outputs by stage name."""
    docs = with_clashing_columns(read_table(spark, corpus, "documents"))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = ScratchTable(stage(spark, docs, corpus), name).rows
        assert name == "sharding" or outputs[name].dtypes == docs.dtypes
        docs = outputs[name]
    return outputs


def collect_doc_counts(docs):
    return Counter(collect_rows(docs, "doc_id", "text", "source"))


def test_each_filter_stage_drops_only_targeted_documents(after):
    assert collect_doc_counts(after["toxicity"]) == Counter(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    assert collect_doc_counts(after["near_dedup"]) == Counter(
        CLEAN_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    assert collect_doc_counts(after["decontamination"]) == Counter(
        CLEAN_DOCS + EDGE_CASE_DOCS
    )


def test_mixing_upsamples_rows_and_sharding_assigns_each_copy_a_slot(after):
    mixed_counts = collect_doc_counts(after["mixing"])
    assert (
        set(mixed_counts) <= set(CLEAN_DOCS + EDGE_CASE_DOCS)
        and max(mixed_counts.values()) == 2
    )
    assert collect_doc_counts(after["sharding"]) == mixed_counts
    expected_positions = sorted(
        (n % SHARDS, n // SHARDS) for n in range(mixed_counts.total())
    )
    assert collect_rows(after["sharding"], "shard", "slot") == expected_positions


def test_run_applies_all_stages_and_cleans_up_intermediate_tables(spark, corpus, after):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    sharded_df = corpus_pipeline.run(spark, corpus)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert sharded_df.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert collect_doc_counts(sharded_df) == collect_doc_counts(after["sharding"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, name, stage):
    assert stage(spark, documents(spark, []), corpus).collect() == []
