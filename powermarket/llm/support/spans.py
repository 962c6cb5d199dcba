"""Spans of a text, found and cut out within its row by built-in functions.

Positions count code points from 0, and a span's end is exclusive. Nothing here rescans the text
for each span, so a long text with very many spans stays affordable.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    substring,
    transform,
    when,
    zip_with,
)

from powermarket.functions.columns import struct_of

_BYTES_PER_CODE_POINT = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, even where ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each integer of an array, all earlier ones merged, starting from 0.

    SQL has no running aggregate over arrays. Totals of blocks stand in, for n * sqrt(n) steps.
    """

    def fold(items: Column) -> Column:
        return aggregate(items, lit(0), lambda total, item: merge(total, item))

    def scan(items: Column) -> Column:
        width = sqrt(size(items)).cast("int") + 1

        def total_of(block: Column) -> Column:
            return fold(F.slice(items, block * width + 1, width))

        def before(totals: Column, index: Column) -> Column:
            whole_blocks = F.slice(totals, 1, (index / width).cast("int"))
            return merge(
                fold(whole_blocks),
                fold(F.slice(items, index - index % width + 1, index % width)),
            )

        blocks = transform(sequence(lit(0), width - 1), total_of)
        return let(
            blocks,
            lambda totals: transform(items, lambda _, index: before(totals, index)),
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty string.

    Returns an array of ``(start, end, value)``, which is empty for a null text.
    """
    return let(split_on_matches(text, pattern), placed)


def split_on_matches(text: Column, pattern: str) -> Column:
    """The matches of a pattern and the gaps around them, for :func:`placed`; null without a match."""

    def with_gaps(values: Column) -> Column:
        return when(
            size(values) > 0, struct_of(matches=values, gaps=split(text, pattern))
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def placed(cut: Column) -> Column:
    """The matches of :func:`cut_at` as spans ``(start, end, value)``."""

    def span(value: Column, end: Column) -> Column:
        return struct_of(start=end - length(value), end=end, value=value)

    strides = transform(
        cut["matches"], lambda value, index: length(cut["gaps"][index]) + length(value)
    )
    ends = let(
        strides,
        lambda steps: zip_with(exclusive_scan(steps, add), steps, lambda a, b: a + b),
    )
    return when(cut.isNotNull(), zip_with(cut["matches"], ends, span)).otherwise(
        array()
    )


def to_fixed_width(text: Column) -> Column:
    """A text in a fixed-width encoding, from which :func:`between` cuts without scanning."""
    return encode(text, "UTF-32")


def between(indexed_text: Column, start: Column, end: Column | None = None) -> Column:
    """The characters from ``start`` up to ``end``, or to the end of the text. Both may lie outside it."""
    first = greatest(start, lit(0)) * _BYTES_PER_CODE_POINT
    last = length(indexed_text) if end is None else end * _BYTES_PER_CODE_POINT
    # The decoder drops one leading byte-order mark, which must not be one of the text's own.
    return decode(
        concat(lit(_BYTE_ORDER_MARK), substring(indexed_text, first + 1, last - first)),
        "UTF-32",
    )
