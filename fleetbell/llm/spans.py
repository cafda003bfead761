"""Column expressions for text spans: ``(start, end, kind, value)``, with code point offsets and an exclusive end.

Spark resolves a string offset by scanning from the start of the string. These functions avoid one scan per span,
so the cost stays close to linear in the text length even with many spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetbell.functions.columns import bind_once

SPAN_ARRAY_SCHEMA = "array<struct<start int, end int, kind string, value string>>"


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return spans for the leftmost non-overlapping matches of ``pattern``, which must not match the empty string."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        spans = F.zip_with(
            ends,
            matches,
            lambda end, value: span(end - F.length(value), end, F.lit(kind), value),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(SPAN_ARRAY_SCHEMA)
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def span(start: Column, end: Column, kind: Column, value: Column) -> Column:
    """Build a span struct."""
    return F.struct(
        start.alias("start"), end.alias("end"), kind.alias("kind"), value.alias("value")
    )


def shift_spans(spans: Column, offset: Column) -> Column:
    """Shift spans by ``offset`` to convert positions in a substring to positions in the full text."""

    def apply_offset(delta: Column) -> Column:
        return F.transform(
            spans,
            lambda s: span(s["start"] + delta, s["end"] + delta, s["kind"], s["value"]),
        )

    return bind_once(offset, apply_offset)


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, preserving the order of ties."""
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])


def between(text: Column, spans: Column) -> Column:
    """Return the substrings before each of the sorted ``spans`` and after the last, excluding text in any span."""
    starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"], F.length(text))

    def extract_gaps(characters: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        return F.zip_with(starts, ends, slice_gap)

    return bind_once(F.split(text, ""), extract_gaps)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``. The spans must be sorted and may overlap."""
    segments = F.zip_with(
        between(text, spans),
        F.transform(spans, replacement),
        lambda a, b: F.concat_ws("", a, b),
    )
    return F.array_join(segments, "")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def update(value: Column, index: Column) -> Column:
            return F.when(
                index >= stride, combine(F.get(acc, index - stride), value)
            ).otherwise(value)

        return F.when(stride < F.size(acc), F.transform(acc, update)).otherwise(acc)

    return F.aggregate(
        F.expr(f"array({', '.join(str(1 << power) for power in range(31))})"),
        values,
        scan_step,
    )
