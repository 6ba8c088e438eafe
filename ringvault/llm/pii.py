"""PII detection with weak supervision, using only built-in Spark functions.

Broad patterns generate candidate spans, and regex, gazetteer and context labellers vote on each.
Spark counts each combination of votes and features across the corpus. Expectation-maximisation
estimates each labeller's accuracy from that table, whose size is bounded regardless of corpus size.
The resulting posteriors train a logistic span classifier, which is applied as a column expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.llm.arrays import let
from ringvault.llm.pii_kinds import NEGATIVE_CUES, KINDS, PiiKind, any_of
from ringvault.llm.rows import valid_utf8_text
from ringvault.llm.spans import find_matches, sort_spans, redact, span, with_coverage
from ringvault.llm.weak_labels import (
    posterior_probabilities,
    fit_logistic,
    estimate_accuracies,
)
from ringvault.storage.scratch import ScratchTable

LABELLERS = ("format", "validity", "gazetteer", "cue", "boundary")
_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier with per-labeller ``accuracy`` and log-odds feature ``weights``."""

    accuracy: dict[str, float]
    weights: dict[str, float]

    def spans(self, candidates: Column) -> Column:
        """Return all certain candidates, plus likely ones that are not nested in another span.

        A likely candidate whose kind has a ``certain`` pattern is labelled ``<kind>_like``.
        """
        weights = F.create_map(*map(F.lit, chain(("", 0.0), *self.weights.items())))

        def is_accepted(candidate: Column) -> Column:
            log_odds = F.transform(
                candidate["features"],
                lambda name: F.coalesce(weights[name], F.lit(0.0)),
            )
            return candidate["certain"] | (
                F.aggregate(log_odds, F.lit(0.0), lambda acc, x: acc + x) > 0
            )

        accepted = with_coverage(F.filter(candidates, is_accepted))
        retained = F.filter(
            accepted, lambda s: s["certain"] | (s["end"] > s["covered"])
        )
        return F.transform(retained, lambda s: span(s["kind"], s))


def find_personal_data(docs: DataFrame, kinds: Sequence[PiiKind] = KINDS) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every row.

    Spans are sorted by their kind's position in ``kinds``, then by start, with ``_like`` spans
    last. Spans of different kinds may overlap.

    The classifier is trained on the input documents, whose texts are read once. Null and empty
    texts have no spans, duplicate rows get identical spans, other columns are ignored, and empty
    input produces empty output.
    """
    candidates_df = docs.select(
        "doc_id", candidate_spans(valid_utf8_text(), kinds).alias("candidates")
    )
    candidates_df = ScratchTable(candidates_df, "candidates").rows
    spans = fit_span_classifier(candidates_df).spans(F.col("candidates"))
    kind_order = F.lit(
        [f"{kind.name}{suffix}" for suffix in ("", "_like") for kind in kinds]
    )
    sorted_spans = sort_spans(
        spans, lambda s: (F.array_position(kind_order, s["kind"]), s["start"])
    )
    return candidates_df.select("doc_id", sorted_spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, kinds: Sequence[PiiKind] = KINDS
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with ``[KIND]``, preserving nulls."""
    candidates = candidate_spans(valid_utf8_text(), kinds)
    spans = fit_span_classifier(docs.select(candidates.alias("candidates"))).spans(
        candidates
    )
    return docs.withColumn(
        "text", let(spans, lambda pii_spans: redact(F.col("text"), pii_spans))
    )


def candidate_spans(text: Column, kinds: Sequence[PiiKind] = KINDS) -> Column:
    """Return candidate PII spans, each with ``certain``, ``votes`` and ``features`` fields."""

    def find_candidates(kind: PiiKind) -> Column:
        return F.transform(
            find_matches(text, kind.pattern, _CONTEXT_CHARS),
            lambda m: _build_candidate(kind, m),
        )

    return F.concat(
        *(
            F.when(
                text.rlike(prefilter), F.concat(*map(find_candidates, group))
            ).otherwise(F.array())
            for prefilter, group in groupby(kinds, lambda kind: kind.clue)
        )
    )


def fit_span_classifier(candidates_df: DataFrame) -> SpanClassifier:
    """Fit a span classifier on the ``candidates`` column.

    Votes and features have low cardinality, so at most a few thousand rows per kind are collected
    to the driver.
    """
    patterns = (
        candidates_df.select(F.inline("candidates"))
        .groupBy("votes", "features")
        .count()
    )
    patterns = sorted(patterns.collect())
    votes = np.array([row.votes for row in patterns], int).reshape(-1, len(LABELLERS))
    counts = np.array([row["count"] for row in patterns], float)
    accuracy = estimate_accuracies(votes, counts)

    names = sorted({name for row in patterns for name in row.features})
    features = np.array(
        [[name in row.features for name in names] for row in patterns], float
    )
    features = features.reshape(len(patterns), len(names))
    weights = fit_logistic(features, posterior_probabilities(votes, accuracy), counts)
    return SpanClassifier(
        dict(zip(LABELLERS, accuracy.tolist(), strict=True)),
        dict(zip(names, weights.tolist(), strict=True)),
    )


def _build_candidate(kind: PiiKind, match: Column) -> Column:
    def build_struct(votes: Column) -> Column:
        passes_validation = votes[LABELLERS.index("validity")] >= 0
        is_certain = (
            match["value"].rlike(kind.certain) & passes_validation
            if kind.certain
            else F.lit(False)
        )
        uncertain_label = f"{kind.name}_like" if kind.certain else kind.name
        return (
            span(F.when(is_certain, kind.name).otherwise(uncertain_label), match)
            .withField("certain", is_certain)
            .withField("votes", votes)
            .withField("features", _span_features(kind, match, votes))
        )

    return let(_labeller_votes(kind, match), build_struct)


def _labeller_votes(kind: PiiKind, match: Column) -> Column:
    """Return one vote per labeller in ``LABELLERS``: +1, -1, or 0 to abstain."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def to_vote(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(-1)

    def is_preceded_by(words: str) -> Column:
        return before.rlike(rf"(?iU)\b{any_of(words)}\b(?:\W++\w++){{0,2}}\W*+$")

    abstain = F.lit(0)
    is_inside_token = before.rlike(r"(?U)\w[-./]?\z") | after.rlike(
        r"(?U)^(?:\w|[-./]\d)"
    )
    return F.array(
        value.rlike(kind.canonical).cast("int") if kind.canonical else abstain,
        to_vote(kind.valid(value)) if kind.valid else abstain,
        to_vote(value.rlike(kind.gazetteer)) if kind.gazetteer else abstain,
        is_preceded_by(kind.cues).cast("int")
        - is_preceded_by(NEGATIVE_CUES).cast("int"),
        -is_inside_token.cast("int"),
    )


def _span_features(kind: PiiKind, match: Column, votes: Column) -> Column:
    """Encode the votes as features, with extra ones for when labellers disagree or abstain."""
    features = {
        "length": F.least(F.floor(F.length(match["value"]) / 4), F.lit(5)),
        "grouped": match["value"].rlike("[ .-]"),
        "field": match["before"].rlike(r"[:=]\s*+\z"),
    }
    return F.array(
        *(F.format_string(f"{name}=%s", votes[i]) for i, name in enumerate(LABELLERS)),
        *(
            F.format_string(f"{kind.name} {name}=%s", value)
            for name, value in features.items()
        ),
    )
