"""Spans of a text as arrays inside its row, from built-in functions alone.

A span is a struct with ``start`` and ``end`` in code points from 0, the end excluded. Nothing here
is quadratic in the length of a text or in its number of spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of an array of counts, in logarithmically many sweeps."""

    def sweep(totals: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            totals,
            lambda own, at: combine(own, coalesce(get(totals, at - stride), lit(0))),
        )

    def scan(counts: Column) -> Column:
        last = log2(greatest(size(counts), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last), counts, sweep)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """``start, end, value`` of the leftmost, non-overlapping matches of ``pattern``."""

    def span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = zip_with(values, prefix_scan(steps, add), span)
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def preceding_max_ends(spans: Column) -> Column:
    """For spans sorted by start, how far the earlier ones reach; one more entry covers all."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def to_fixed_width(text: Column) -> Column:
    """The text at four bytes a code point, which lets :func:`excerpt` jump to any place."""
    return encode(make_valid_utf8(text), "UTF-32")


def slice_fixed_width(wide: Column, start: Column, end: Column) -> Column:
    """The part of a :func:`fixed_width` text that lies between two places, if any."""
    start = greatest(start, lit(0))
    part = substring(wide, 4 * start + 1, 4 * greatest(end - start, lit(0)))
    return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")


def replace_spans(text: Column, spans: Column) -> Column:
    """Swap each of the sorted spans for its ``replacement``; one inside another just goes."""

    def rewrite(wide: Column, reach: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            lead = slice_fixed_width(wide, reach[at], span["start"])
            return when(span["end"] > reach[at], concat(lead, span["replacement"]))

        rest = slice_fixed_width(wide, element_at(reach, -1), length(text))
        return concat(array_join(transform(spans, piece), ""), rest)

    return let(
        to_fixed_width(text),
        lambda wide: let(preceding_max_ends(spans), lambda reach: rewrite(wide, reach)),
    )
