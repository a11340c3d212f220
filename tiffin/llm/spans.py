"""Built-in Spark expressions for finding, merging, formatting and redacting text spans.

A span is a struct with ``start`` (inclusive) and ``end`` (exclusive) offsets in code points. Spark has no function
that returns the positions of all matches, and each ``substring`` call scans the text from the beginning. Offsets are
therefore computed by splitting the text at its matches and taking a prefix sum of the lengths, which stays efficient
for long texts with many matches.
"""

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tiffin.functions.columns import ColumnOrName, column, coalesce_array, make_struct


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often the lambdas in ``body`` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of an array of non-negative integers, using ``combine`` and starting from 0.

    Appending to an array copies it, so the scan runs in blocks of about the square root of the array length.
    """

    def scan(items: Column, initial: Column) -> Column:
        initial_acc = array(initial).cast("array<int>")
        prefixes = aggregate(
            items,
            initial_acc,
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return F.slice(prefixes, 1, size(items))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        return flatten(
            zip_with(blocks, let(totals, lambda totals: scan(totals, lit(0))), scan)
        )

    return let(let(values, _split_into_blocks), scan_blocks)


def find_regex_matches(
    text: Column, patterns: Sequence[str], conditions: Sequence[Column]
) -> Column:
    """Return the leftmost non-overlapping matches of each Java regex whose entry in ``conditions`` is true.

    Each match has its ``pattern`` index, ``start``, ``end``, ``value``, and the text ``before`` and ``after`` it up
    to the adjacent matches of the same pattern. A null text has no matches. Patterns must not match the empty string.
    """

    def split_on_pattern(pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            return when(
                size(values) > 0, make_struct(values=values, gaps=split(text, pattern))
            )

        return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)

    def locate_matches(parts: Column, pattern_index: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_match(offset: Column, i: Column) -> Column:
            start = offset + length(gaps[i])
            end = start + length(values[i])
            return make_struct(
                pattern=pattern_index,
                start=start,
                end=end,
                value=values[i],
                before=gaps[i],
                after=gaps[i + 1],
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return when(
            parts.isNotNull(),
            transform(exclusive_scan(segment_lengths, operator.add), build_match),
        )

    splits = array(
        *(
            when(condition, split_on_pattern(pattern))
            for pattern, condition in zip(patterns, conditions, strict=True)
        )
    )
    return flatten(array_compact(transform(splits, locate_matches)))


def select_by_pattern(match: Column, cases: Iterable) -> Column:
    """Return the entry of ``cases`` (columns or literals) at the pattern index of a ``find_regex_matches`` match."""
    return coalesce(
        *(when(match["pattern"] == index, case) for index, case in enumerate(cases))
    )


def span(location: Column, kind: Column) -> Column:
    """Build a span of ``kind`` from the ``start`` and ``end`` fields of ``location``."""
    return make_struct(start=location["start"], end=location["end"], kind=kind)


def sort_spans(spans: ColumnOrName, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their kind in ``kinds``, then by end."""
    kind_order = lit(list(kinds))
    keyed = transform(
        spans,
        lambda s: make_struct(
            start=s["start"], rank=array_position(kind_order, s["kind"]), span=s
        ),
    )
    return sort_array(keyed)["span"]


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span, and sort the rest by start.

    Each remaining span gets a ``covered`` field: the maximum end offset of the spans before it. Among spans with
    identical offsets, the first in ``spans`` is kept.
    """

    def drop_covered(sorted_spans: Column) -> Column:
        running_max_end = exclusive_scan(sorted_spans["end"], greatest)
        annotated = zip_with(
            sorted_spans,
            running_max_end,
            lambda s, covered: s.withField("covered", covered),
        )
        return F.filter(annotated, lambda s: s["end"] > s["covered"])

    keyed = transform(
        spans,
        lambda s, i: make_struct(start=s["start"], reach=-s["end"], place=i, span=s),
    )
    return let(sort_array(keyed)["span"], drop_covered)


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redact_spans(
    text: ColumnOrName, spans_col: str, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span of ``text`` in ``spans_col`` with ``placeholder(kind)``; overlapping spans share one."""
    text = column(text)

    def redact_block(block: Column) -> Column:
        offset = block[0]["covered"]

        def redact_span(block_text: Column, s: Column) -> Column:
            prefix = substring(
                block_text, s["covered"] - offset + 1, s["start"] - s["covered"]
            )
            return when(
                s["start"] >= s["covered"], concat(prefix, placeholder(s["kind"]))
            )

        block_text = substring(text, offset + 1, element_at(block, -1)["end"] - offset)
        return let(
            block_text,
            lambda block_text: array_join(
                transform(block, lambda s: redact_span(block_text, s)), ""
            ),
        )

    def redact_text(outer_spans: Column) -> Column:
        suffix = substr(text, element_at(outer_spans, -1)["end"] + 1)
        return concat(
            array_join(transform(_split_into_blocks(outer_spans), redact_block), ""),
            suffix,
        )

    return when(
        size(spans_col) > 0, let(drop_nested_spans(col(spans_col)), redact_text)
    ).otherwise(text)


def _split_into_blocks(values: Column) -> Column:
    block_size = sqrt(size(values)).cast("int") + 8
    starts = when(size(values) > 0, sequence(lit(1), size(values), block_size))
    return transform(
        coalesce_array(starts), lambda start: F.slice(values, start, block_size)
    )
