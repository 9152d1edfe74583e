"""Spark SQL expressions for finding, merging and replacing text spans.

Offsets are in code points, and end offsets are exclusive. All operations are row-local and run in
near-linear time in the text length and the number of spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in O(log n) passes, doubling the stride in each."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan_array(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan_array)


def matches(text: Column, pattern: str, build_span: Callable[..., Column]) -> Column:
    """Return ``build_span(value, start, end, before)`` for every match, or null if there are none.

    ``before`` is the lower-cased context preceding the match. The pattern must not match the empty
    string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, add),
            lambda end, i: build_span(
                values[i],
                end - F.length(values[i]),
                end,
                F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        ),
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, then by descending length. The sort is stable."""
    keyed_spans = F.transform(
        spans,
        lambda span, i: F.struct(
            span.start.alias("start"),
            (-span.end).alias("end"),
            i.alias("i"),
            span.alias("span"),
        ),
    )
    return F.sort_array(keyed_spans).span


def with_covered_offsets(
    sorted_spans: Column, body: Callable[[Column, Callable], Column]
) -> Column:
    """Return ``body(spans, covered_end)`` for the sorted spans.

    ``covered_end(i)`` is the maximum end offset of the spans before index i, or 0 if there are none.
    """
    return let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans.end, F.greatest),
            lambda max_ends: body(
                spans, lambda i: F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            ),
        ),
    )


def replace_spans(
    text: Column, sorted_spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans in the text. Overlapping spans are merged and use the first's replacement."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 has four bytes per code point, so a substring can be located without scanning.
        span_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    def rebuild_text(utf32: Column, spans: Column, covered_end: Callable) -> Column:
        segments = F.transform(
            spans,
            lambda span, i: F.when(
                span.start >= covered_end(i),
                F.concat(
                    slice_utf32(utf32, covered_end(i), span.start), replacement(span)
                ),
            ),
        )
        tail = slice_utf32(utf32, covered_end(F.size(spans)), F.length(text))
        return F.concat(F.array_join(segments, ""), tail)

    return with_covered_offsets(
        sorted_spans,
        lambda spans, covered_end: F.when(
            F.size(spans) > 0,
            let(
                F.encode(text, "UTF-32"),
                lambda utf32: rebuild_text(utf32, spans, covered_end),
            ),
        ).otherwise(text),
    )
