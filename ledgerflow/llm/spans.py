"""Spark column expressions for finding, formatting and masking text spans.

Offsets are zero-based code point positions with exclusive ends. All operations are linear in the text length, up to a
logarithmic factor in the number of spans, so they scale to very long texts with many matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48

_MATCHES_TYPE = (
    "array<struct<start:int,end:int,value:string,before:string,after:string>>"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark re-evaluates expressions captured by a lambda per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int")),
            items,
            scan_step,
        )

    return let(values.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end`` and ``value`` fields, plus up to CONTEXT_CHARS of ``before`` and ``after`` context,
    which may include adjacent matches. ``prefilter`` is a cheap condition that must be true for the text to be searched.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_context_segment(gap: Column, i: Column) -> Column:
            tail = F.right(
                F.concat_ws("", F.get(values, i - 1), gap), F.lit(CONTEXT_CHARS)
            )
            head = F.left(F.concat_ws("", gap, F.get(values, i)), F.lit(CONTEXT_CHARS))
            return F.struct(tail.alias("tail"), head.alias("head"))

        def build_match(segments: Column, end: Column, i: Column) -> Column:
            # Matches are non-empty, so CONTEXT_CHARS segments are always enough to fill the context window.
            before_indices = F.sequence(F.greatest(i - CONTEXT_CHARS + 1, F.lit(0)), i)
            after_indices = F.sequence(
                i + 1, F.least(i + CONTEXT_CHARS, F.size(values))
            )
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                _extract_context(
                    lambda j: segments[j]["tail"], i, before_indices, F.right
                ).alias("before"),
                _extract_context(
                    lambda j: segments[j]["head"], i + 1, after_indices, F.left
                ).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda left, right: left + right)
        return let(
            F.transform(gaps, build_context_segment),
            lambda segments: F.transform(
                ends, lambda end, i: build_match(segments, end, i)
            ),
        )

    def locate_matches(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        )

    matches = let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
    return F.coalesce(
        matches if prefilter is None else F.when(prefilter, matches),
        F.array().cast(_MATCHES_TYPE),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a mask for its kind, such as ``[EMAIL]``. Overlapping spans share the first span's mask."""

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def extract_substring(start: Column, end: Column) -> Column:
            # Slicing would copy the whole array for each span.
            selected_chars = F.transform(
                F.sequence(start, end - 1), lambda position: characters[position]
            )
            return F.when(start < end, F.array_join(selected_chars, "")).otherwise("")

        def render_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= previous_end,
                F.concat(extract_substring(previous_end, span.start), mask),
            )

        suffix = extract_substring(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def apply_masks(sorted_spans: Column) -> Column:
        characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            max_ends,
            lambda ends: let(
                characters, lambda chars: build_masked_text(sorted_spans, ends, chars)
            ),
        )

    def build_sort_key(span: Column) -> Column:
        longest_first = (-span.end).alias("rank")
        return F.struct(
            span.start.alias("start"),
            longest_first,
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    sorted_expr = F.sort_array(F.transform(spans, build_sort_key))
    return let(
        sorted_expr,
        lambda sorted_spans: F.when(
            F.size(sorted_spans) > 0, apply_masks(sorted_spans)
        ).otherwise(text),
    )


def _extract_context(
    get_segment: Callable[[Column], Column],
    nearest_index: Column,
    indices: Column,
    truncate: Callable[..., Column],
) -> Column:
    """Return the nearest segment if it fills the context window; otherwise join and truncate those at ``indices``."""
    joined = truncate(
        F.concat_ws("", F.transform(indices, get_segment)), F.lit(CONTEXT_CHARS)
    )
    return F.when(
        F.length(get_segment(nearest_index)) == CONTEXT_CHARS,
        get_segment(nearest_index),
    ).otherwise(joined)
