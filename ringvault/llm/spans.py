"""Column helpers for arrays of spans with ``kind``, ``start`` and ``end`` fields.

Offsets are zero-based and measured in code points, and ``end`` is exclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringvault.llm.arrays import let, prefix_scan


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match has ``start``, ``end``, ``value`` and up to ``context_chars`` characters ``before``
    and ``after`` it, truncated at adjacent matches. Spark does not report match offsets, so they
    are computed as a cumulative sum of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps_expr = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps_expr, lambda gaps: build_matches(values, gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(kind: Column | str, match: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        *(match[field].alias(field) for field in ("start", "end"))
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def sort_spans(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    keyed = F.transform(spans, lambda s: F.struct(F.struct(*key(s)), s.alias("span")))
    return F.sort_array(keyed)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def with_coverage(spans: Column) -> Column:
    """Sort spans by start, longest first, and add ``covered``, the maximum end of earlier spans."""

    def add_coverage(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        prev_max_ends = F.slice(max_ends, 1, F.size(sorted_spans))
        return F.zip_with(
            sorted_spans,
            prev_max_ends,
            lambda s, covered: s.withField("covered", covered),
        )

    return let(sort_spans(spans, lambda s: (s["start"], -s["end"])), add_coverage)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""

    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(s: Column) -> Column:
            segment = F.format_string(
                "%s[%s]", slice_text(s["covered"], s["start"]), F.upper(s["kind"])
            )
            return F.when(s["start"] >= s["covered"], segment)

        prefix = F.array_join(F.transform(with_coverage(spans), render_segment), "")
        return F.concat(
            prefix, slice_text(F.array_max(spans["end"]), F.size(characters))
        )

    # Slice a character array, because substring scans from the start of the text on every call.
    characters = F.split(F.make_valid_utf8(text), "")
    return F.when(F.size(spans) > 0, let(characters, rebuild_text)).otherwise(text)
