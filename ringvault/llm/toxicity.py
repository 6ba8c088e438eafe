"""Toxicity detection with multiple-instance learning: train on document labels, score sentences.

Sentence toxicity is a logistic model over the hashed character n-grams of the sentence's words.
A document is toxic if any of its sentences is, so its probability is their noisy-OR. Fitting
this to document labels trains the sentence model, which can then locate the toxic sentences.
Weights are non-negative, so adding benign text cannot mask toxic content.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringvault.llm.hashed_text import slices, split_sentences
from ringvault.llm.noisy_or import DocumentBags, NoisyOr
from ringvault.llm.rows import valid_utf8_text
from ringvault.llm.tasks import map_column, release_memory
from ringvault.storage.scratch import ScratchTable

THRESHOLD = 0.3


@dataclass(frozen=True)
class SampleBounds:
    """Size limits for the training sample, split evenly between the two classes."""

    documents: int = 20_000
    characters: int = 20_000_000


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds | None = None
) -> NoisyOr:
    """Fit on a sample of whole documents, given ``labels`` of ``doc_id`` and ``toxic`` (0 or 1).

    Documents are sampled by id hash and reweighted to the true class proportions. Null labels and
    ids are ignored, conflicting labels resolve to toxic, and duplicate rows count once. Without
    any toxic examples, the model predicts nothing as toxic.
    """
    bounds = bounds or SampleBounds()
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    labels = labels.agg((F.max("toxic").cast("int") > 0).alias("toxic"))
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    with ScratchTable(labels, "labels") as labels:
        label_counts = dict(labels.groupBy("toxic").count().collect())
        sampled = F.broadcast(_limit_per_label(labels, F.xxhash64("doc_id"), bounds))
        texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
            sampled, "doc_id"
        )
        sampling_cols = {
            "order": F.xxhash64("doc_id", "text"),
            "length": F.length("text"),
        }
        with ScratchTable(texts.withColumns(sampling_cols), "labelled-texts") as texts:
            return _fit_on_sample(_limit_to_bounds(bounds, texts), label_counts)


def score_toxicity(
    docs: DataFrame, model: NoisyOr, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``, else 0) and ``offending``.

    ``offending`` lists the sentences that reach the threshold, as ``start``, ``end`` (zero-based
    code point offsets, end exclusive) and ``score``. If only the combined document score reaches
    it, the highest-scoring sentence is listed. Scores depend only on the text, which is never
    truncated. Null texts and texts without words score 0, duplicate rows get the same score, and
    empty input gives empty output.
    """
    prediction = _predict_toxicity(model, threshold)
    return docs.withColumns(
        {
            "score": prediction["score"],
            "predicted": (prediction["score"] >= threshold).cast("int"),
            "offending": prediction["offending"],
        }
    )


def drop_toxic(
    docs: DataFrame, model: NoisyOr, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(_predict_toxicity(model, threshold)["score"] < threshold)


def _limit_per_label(
    df: DataFrame, sort_key: Column, bounds: SampleBounds
) -> DataFrame:
    """Limit each class to half of ``bounds.documents``, so the result is safe to broadcast."""
    toxic, clean = (df.filter(F.col("toxic") == label) for label in (True, False))
    max_rows = bounds.documents // 2
    return (
        toxic.orderBy(sort_key)
        .limit(max_rows)
        .union(clean.orderBy(sort_key).limit(max_rows))
    )


def _limit_to_bounds(bounds: SampleBounds, texts: DataFrame) -> DataFrame:
    """Return the first distinct texts by ``order`` within the document and character limits."""
    max_chars = bounds.characters // 2
    sizes = (
        texts.select("order", "toxic", "length")
        .filter(F.col("length") <= max_chars)
        .distinct()
    )
    cum_length = F.sum("length").over(Window.partitionBy("toxic").orderBy("order"))
    selected = _limit_per_label(sizes, F.col("order"), bounds).withColumn(
        "so_far", cum_length
    )
    selected = F.broadcast(
        selected.filter(F.col("so_far") <= max_chars).select("order")
    )
    return (
        texts.join(selected, "order", "left_semi")
        .select("order", "toxic", "text")
        .distinct()
    )


def _fit_on_sample(sample: DataFrame, label_counts: Mapping[bool, int]) -> NoisyOr:
    """Fit on the bounded sample in a single task, collecting only the model to the driver."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        toxic = table["toxic"].to_numpy()
        sample_weights = np.zeros(len(table))
        for label in set(toxic.tolist()):
            class_prior = label_counts[label] / sum(label_counts.values())
            sample_weights[toxic == label] = class_prior / (toxic == label).mean()
        bags = DocumentBags.of(split_sentences(table["text"].combine_chunks()))
        release_memory()
        model = NoisyOr.fit(bags, toxic, sample_weights)
        release_memory()
        return pa.Table.from_pylist([vars(model)])

    schema = "features array<long>, weights array<double>, bias double"
    fitted = sample.groupBy().applyInArrow(fit, schema).collect()
    features, weights, bias = fitted[0] if fitted else ([], [], -np.inf)
    return NoisyOr(np.array(features, np.int64), np.array(weights, float), bias)


def _predict_toxicity(model: NoisyOr, threshold: float) -> Column:
    def predict_chunk(texts: pa.Array) -> pa.Array:
        documents = split_sentences(texts)
        bags = DocumentBags.of(documents)
        sentence_scores, doc_scores = model.scores(bags)
        doc_indices = bags.sentence_document
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_indices, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = sentence_scores >= cutoffs[doc_indices]

        spans = pa.StructArray.from_arrays(
            [
                *_trimmed_spans(documents.flatten(), doc_indices, flagged),
                sentence_scores[flagged],
            ],
            ["start", "end", "score"],
        )
        offsets = np.searchsorted(doc_indices[flagged], np.arange(len(texts) + 1))
        offending = pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
        return pa.StructArray.from_arrays(
            [doc_scores, offending], ["score", "offending"]
        )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([predict_chunk(chunk) for chunk in slices(texts)])

    schema = "score double, offending array<struct<start:int,end:int,score:double>>"
    return map_column(valid_utf8_text(), predict_batch, schema)


def _trimmed_spans(
    sentences: pa.Array, doc_indices: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected sentences' offsets in their documents, excluding outer whitespace."""

    def get_lengths(strings: pa.Array) -> np.ndarray:
        return pc.utf8_length(strings).to_numpy()

    starts = np.cumsum(np.r_[0, get_lengths(sentences)])[:-1]
    starts = (starts - starts[np.searchsorted(doc_indices, doc_indices)])[mask]
    right_trimmed = pc.ascii_rtrim_whitespace(sentences.filter(mask))
    ends = starts + get_lengths(right_trimmed)
    starts = ends - get_lengths(pc.ascii_ltrim_whitespace(right_trimmed))
    return starts.astype(np.int32), ends.astype(np.int32)
