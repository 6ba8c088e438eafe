"""Tests for toxicity classification. All insults are made-up words."""

import math
import zlib

import pytest
from pyspark.sql import functions as F

from ringvault.llm.queries import read_table, toxicity_scores
from ringvault.llm.toxicity import (
    SampleBounds,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    INSULTS,
    documents,
    random_text,
    table,
    with_clashing_columns,
    write_corpus,
)


def make_toxic_text(seed):
    return f"{random_text(-seed, 3)[:-1]} {INSULTS[seed % 3]} {random_text(-seed - 1000, 2)}"


ROWS = [
    (
        n,
        f"{random_text(n, 24)} {'' if n % 4 else make_toxic_text(n)} {random_text(n + 999, 16)}",
    )
    for n in range(400)
]
LABELS = [(n, 1, int(n % 4 == 0)) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1, 1),
        (1, 1, None),
        (0, 1, 0),
        (4, 1, 1),
        (10_000, 1, 1),
    ]
    docs = with_clashing_columns(
        documents(spark, [*ROWS, ROWS[0], (None, "x"), (3, None)])
    )
    return fit_toxicity(docs, table(spark, "labels", LABELS + edge_case_labels))


def test_model_trained_on_document_labels_identifies_toxic_sentences(spark, model):
    text = f"𝄞 {random_text('a', 16)}\n{make_toxic_text(1001)} {random_text('b', 16)} You {INSULTS[0].upper()}!"
    scored_df = score_toxicity(
        documents(spark, [(1, random_text("c")), (2, text)]), model
    )
    clean, toxic = scored_df.orderBy("doc_id").collect()
    assert (clean.predicted, clean.offending) == (0, [])
    assert [text[span.start : span.end] for span in toxic.offending] == [
        make_toxic_text(1001),
        "You BLARG!",
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = [random_text(n, 8) for n in range(3)] + [
        f"{INSULTS[1][:5]} is half an insult."
    ]
    docs = documents(spark, enumerate([*sentences, " ".join(sentences)]))
    *sentence_scores, doc_score = (
        score
        for _, score in collect_rows(score_toxicity(docs, model), "doc_id", "score")
    )
    assert doc_score == pytest.approx(
        1 - math.prod(1 - score for score in sentence_scores)
    )


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(random_text("long", 300_000).split(".")) + make_toxic_text(7)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (None, make_toxic_text(8)),
        *[(5, random_text(5))] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    scored_df = score_toxicity(docs, model)
    expected = [(None, 1), (1, 0), (2, 0), (3, 0), (4, 1), (5, 0), (5, 0)]
    assert collect_rows(scored_df, "doc_id", "predicted") == expected
    assert collect_rows(scored_df.filter("doc_id < 4"), "score") == [(0.0,)] * 3
    assert collect_rows(drop_toxic(docs, model)) == collect_rows(
        docs.filter("doc_id != 4")
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(n, 1, 0) for n in range(50)]], ids=["none", "all clean"]
)
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, [*ROWS[:50], (50, random_text("long", 50_000))])
    assert (
        drop_toxic(docs, fit_toxicity(docs, table(spark, "labels", labels))).count()
        == 51
    )


def test_training_on_bounded_sample_is_accurate_and_independent_of_partitioning(spark):
    docs = documents(spark, ROWS)
    labels = table(spark, "labels", LABELS)
    bounds = SampleBounds(documents=160, characters=40_000)
    baseline_model, repartitioned_model = (
        fit_toxicity(df, labels, bounds) for df in (docs, docs.repartition(5))
    )
    assert baseline_model.weights.tolist() == repartitioned_model.weights.tolist()
    assert collect_rows(drop_toxic(docs, baseline_model), "doc_id") == [
        (n,) for n in range(400) if n % 4
    ]


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    held_out_ids = {n for n in range(400) if zlib.crc32(str(n).encode()) % 4 == 2}
    flipped_labels = [
        (n, quality, 1 - toxic if n in held_out_ids else toxic)
        for n, quality, toxic in LABELS
    ]
    folders = [
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=ROWS, labels=labels)
        for labels in (LABELS, flipped_labels)
    ]
    baseline_df, flipped_df = (toxicity_scores(spark, folder) for folder in folders)
    assert collect_rows(baseline_df, "doc_id", "score") == collect_rows(
        flipped_df, "doc_id", "score"
    )
    assert {
        n for (n,) in collect_rows(baseline_df.filter("held_out"), "doc_id")
    } == held_out_ids


def test_held_out_f1_score_on_sample_corpus(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    evaluation_df = toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    toxic = F.col("toxic")
    predicted = F.col("predicted")
    f1_df = evaluation_df.filter("held_out").agg(
        2 * F.sum(toxic * predicted) / F.sum(toxic + predicted)
    )
    assert f1_df.first()[0] > 0.8
