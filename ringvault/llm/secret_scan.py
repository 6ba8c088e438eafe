"""Secret detection using regex patterns and an assignment-aware lexer.

Patterns detect secrets with a recognisable format. The lexer detects those identifiable only by
usage: it parses name-literal pairs, propagates constants through variables, concatenation and
interpolation, and scores each literal by the most sensitive name it flows into. Only texts that
contain a sensitive word are sent from the JVM to Python, since literals in other texts cannot
score. No shuffle is required.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.llm.arrays import let
from ringvault.llm.assignments import SENSITIVE_WORDS, find_secret_literals
from ringvault.llm.rows import pack_row, unpack_row, valid_utf8_text
from ringvault.llm.spans import find_matches, sort_spans, redact, span
from ringvault.llm.tasks import map_column

# Patterns for credential assignments, cloud access key ids and long hexadecimal keys.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
MIN_ASSIGNED_LENGTH = 8
KINDS = (*PATTERNS, "literal")
THRESHOLD = 0.5


def scan_secrets(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``spans``, sorted by start and then ``KINDS`` order, and the lexer's ``literals``.

    A pattern span covers the full match. Each literal has ``start``, ``end``, the ``target`` that
    makes it sensitive and a ``score`` of at least ``threshold``, which must be positive. Null and
    empty texts have no spans or literals, duplicate rows get identical results, and empty input
    produces empty output.
    """
    rows = pack_row(
        docs,
        text=valid_utf8_text(),
        literals=_literal_spans(valid_utf8_text(), threshold),
    )
    all_spans = F.concat(
        *(_pattern_spans(F.col("text"), kind) for kind in PATTERNS),
        F.transform("literals", lambda literal: span("literal", literal)),
    )
    kind_order = F.lit(list(KINDS))
    spans = sort_spans(
        all_spans, lambda s: (s["start"], F.array_position(kind_order, s["kind"]))
    )
    return unpack_row(rows.withColumn("spans", spans), "spans", "literals")


def redact_secrets(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace each ``scan_secrets`` span in ``text`` with ``[KIND]``, preserving nulls."""
    scanned = scan_secrets(pack_row(docs, text=F.col("text")), threshold)
    redacted = let(F.col("spans"), lambda spans: redact(F.col("text"), spans))
    return unpack_row(
        scanned.select(F.col("row").withField("text", redacted).alias("row"))
    )


def _pattern_spans(text: Column, kind: str) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], PATTERNS[kind], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    matches = find_matches(text, PATTERNS[kind])
    if kind == "assign":
        matches = F.filter(matches, meets_min_length)
    return F.transform(matches, lambda match: span(kind, match))


def _literal_spans(text: Column, threshold: float) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "start": "int32",
            "end": "int32",
            "target": "string",
            "score": "double",
        }
        literals = [find_secret_literals(value.as_py(), threshold) for value in texts]
        return pa.array(literals, pa.list_(pa.struct(fields)))

    has_sensitive_word = text.rlike(f"(?i){'|'.join(SENSITIVE_WORDS)}")
    schema = "array<struct<start:int,end:int,target:string,score:double>>"
    return map_column(
        F.when(has_sensitive_word, text).otherwise(""), scan_batch, schema
    )
