"""Column expressions for text spans, implemented with built-in Spark functions only.

A span is a struct with a `start` and an exclusive `end`, as zero-based code point offsets. Span arrays
are sorted by start and may overlap. None of these expressions rescan the text for each span.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 256
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregate of the integer array `values` under `combine`.

    Each append copies the accumulated array, so the totals are built in blocks.
    """

    def append_total(totals: Column, value: Column) -> Column:
        return F.concat(totals, F.array(combine(F.element_at(totals, -1), value)))

    def scan_in_blocks(bound_values: Column) -> Column:
        def append_block(blocks: Column, offset: Column) -> Column:
            carry = F.slice(F.element_at(blocks, -1), -1, 1)
            totals = F.aggregate(
                F.slice(bound_values, offset + 1, SCAN_BLOCK_SIZE), carry, append_total
            )
            return F.concat(blocks, F.array(F.slice(totals, 2, SCAN_BLOCK_SIZE)))

        offsets = F.sequence(F.lit(0), F.size(bound_values), F.lit(SCAN_BLOCK_SIZE))
        return F.aggregate(
            offsets,
            F.array(F.array(F.lit(0))).cast("array<array<int>>"),
            append_block,
            F.flatten,
        )

    return bind_once(values, scan_in_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with a `value`. `pattern` must never match an empty string."""

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda acc, x: acc + x,
        )
        return F.zip_with(matches, F.slice(ends, 2, F.size(matches)), build_span)

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), matches_to_spans)


def find_span_gaps(text: Column, spans: Column) -> Column:
    """Return the uncovered text before each span and after the last one, as structs of `start` and `value`.

    If a span overlaps an earlier one, its preceding gap is empty and has a greater `start` than the span itself.
    """

    def extract_gaps(utf32_bytes: Column) -> Column:
        def build_gap(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            value = F.decode(
                F.concat(F.lit(UTF32_BYTE_ORDER_MARK), gap_bytes), "UTF-32"
            )
            return F.struct(start.alias("start"), value.alias("value"))

        return F.zip_with(
            prefix_scan(spans["end"], F.greatest),
            F.concat(spans["start"], F.array(F.length(text))),
            build_gap,
        )

    return bind_once(F.encode(F.make_valid_utf8(text), "UTF-32"), extract_gaps)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span)`. Overlapping spans merge and use the first one's replacement."""

    def concat_gap_and_replacement(gap: Column, span: Column) -> Column:
        return F.concat(
            gap["value"],
            F.when(span["start"] >= gap["start"], replacement(span)).otherwise(""),
        )

    replaced_text = F.array_join(
        F.zip_with(find_span_gaps(text, spans), spans, concat_gap_and_replacement), ""
    )
    return F.when(F.size(spans) > 0, replaced_text).otherwise(text)
