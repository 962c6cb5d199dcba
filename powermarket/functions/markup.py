"""Parse market documents into nested columns with Spark's built-in XML parser.

A document contains time series, each series contains periods and each period contains points::

    document  (error, series)                    error is null for a valid document
    series    (psr_type, skipped_as, periods)    skipped_as is null unless the series is skipped
    period    (start, step_minutes, points)      step_minutes is null for an unknown resolution
    point     (position, value)                  value is null if its element is missing

The parser reads elements at fixed paths. If it finds fewer than the text contains, the document is
reparsed with non-data tags removed, so wrapper elements at any depth do not affect the result.

Spark does not eliminate common subexpressions inside a lambda. Each expensive step therefore runs in
a separate ``transform``, whose result is passed to the next step as its argument.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    coalesce,
    concat,
    exists,
    forall,
    format_string,
    from_xml,
    get,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from powermarket import codes
from powermarket.functions import fields
from powermarket.functions.columns import struct_of

# XML element names for each feed's values and for the consumption marker.
PRICE_ELEMENT = "price.amount"
QUANTITY_ELEMENT = "quantity"
CONSUMPTION_ELEMENT = "outBiddingZone_Domain.mRID"

# Read leaf elements as strings to distinguish missing elements (null) from empty or malformed ones.
_XML_SCHEMA = f"""
    TimeSeries ARRAY<STRUCT<
        `{CONSUMPTION_ELEMENT}`: STRING,
        MktPSRType: STRUCT<psrType: STRING>,
        psrType: STRING,
        Period: ARRAY<STRUCT<
            timeInterval: STRUCT<start: STRING>,
            start: STRING,
            resolution: STRING,
            Point: ARRAY<STRUCT<position: STRING, `{PRICE_ELEMENT}`: STRING, {QUANTITY_ELEMENT}: STRING>>>>>>,
    _ill_formed STRING
"""
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_ill_formed"}

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Sections that are not scanned for tags: comments, processing instructions and CDATA.
_COMMENT = r"<!--(?:[^-]++|-(?!-))*+-->"
_CDATA = r"<!\[CDATA\[.*?\]\]>"
_UNPARSED_SECTION = rf"(?:{_COMMENT}|<\?.*?\?>|{_CDATA})"
_DOCTYPE = r"<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>"
_OUTSIDE_ROOT = rf"(?:\s+|{_UNPARSED_SECTION}|{_DOCTYPE})*+"
_REST_OF_TAG = r"""(?:[^>"']+|"[^"]*"|'[^']*')*+>"""

# Matches a namespace prefix. XML names may contain non-ASCII letters, which \w does not match.
NAMESPACE_PREFIX = r"[\w.\x{B7}-\x{EFFFF}-]++:"
_PREFIXED_ROOT = rf"(?s)\A{_OUTSIDE_ROOT}<{NAMESPACE_PREFIX}"
_TAG_PREFIX = rf"<(/?){NAMESPACE_PREFIX}"

# Data elements. <start> is not counted because it can appear at the document level as well as in periods.
_POINT_FIELDS = ("position", PRICE_ELEMENT, QUANTITY_ELEMENT)
_SERIES_FIELDS = ("psrType", CONSUMPTION_ELEMENT)
_COUNTED_NAMES = "|".join(
    ("Point", *_POINT_FIELDS, "Period", "resolution", "TimeSeries", *_SERIES_FIELDS)
)
_COUNTED_TAG = rf"<(?=(?i:{_COUNTED_NAMES})[\s/>])"
_OTHER_TAG = rf"<(?!/?(?i:start|{_COUNTED_NAMES})[\s/>]){_REST_OF_TAG}"
_WRAPPER_MARKUP = rf"(?s)({_CDATA})|{_UNPARSED_SECTION}|{_DOCTYPE}|{_OTHER_TAG}"

# The parser stops at the end of the root element, so it would silently ignore a second, concatenated document.
# These patterns match the root's start tag, skip to its end tag and detect any trailing content.
_ROOT_START = rf"<([^\s/>]++){_REST_OF_TAG}"
_REST_OF_ROOT = rf"(?:[^<]*<(?![!?]|/?\1[\s>])|[^<]*{_UNPARSED_SECTION})*+[^<]*</\1\s*>"
_CONTENT_AFTER_ROOT = (
    rf"(?s)\A{_OUTSIDE_ROOT}{_ROOT_START}(?:(?<=/>)|{_REST_OF_ROOT}){_OUTSIDE_ROOT}."
)


def parse_documents(members: Column, kind: Column) -> Column:
    """Parse and validate an array of ``(body, fault)`` structs from :mod:`powermarket.functions.archives`."""
    decoded = transform(
        members, lambda member: struct_of(fault=member.fault, text=_decode(member.body))
    )
    parsed = transform(
        transform(transform(decoded, _strip_namespace_prefixes), _parse_xml),
        _reparse_without_wrappers,
    )
    typed = transform(
        parsed, lambda document: _cast_document(document, kind == codes.GENERATION)
    )
    return transform(typed, _validate_fields)


def skipped_as(
    is_generation: Column, is_consumption: Column, psr_type: Column
) -> Column:
    """Return the reason a generation series is skipped, or null if it is kept. Price series are never skipped."""
    return when(
        is_generation,
        when(is_consumption, "consumption").when(psr_type.isNull(), "untyped"),
    )


def _decode(body: Column) -> Column:
    """The text without its byte-order mark, null unless it is valid UTF-8. No body is the empty text."""
    body = coalesce(body, lit(b""))
    bom_length = len(_BYTE_ORDER_MARK)
    has_bom = substring(body, 1, bom_length) == lit(_BYTE_ORDER_MARK)
    stripped_body = when(has_bom, substr(body, lit(bom_length + 1))).otherwise(body)
    return try_validate_utf8(stripped_body.cast("string"))


def _strip_namespace_prefixes(document: Column) -> Column:
    """Strip namespace prefixes from a decoded document's tags, since the parser matches on the full tag name."""
    text = document.text
    may_have_prefixes = text.contains("xmlns:") | text.rlike(_PREFIXED_ROOT)
    stripped_text = when(
        may_have_prefixes, regexp_replace(text, _TAG_PREFIX, "<$1")
    ).otherwise(text)
    return struct_of(fault=document.fault, text=stripped_text)


def _parse_xml(document: Column) -> Column:
    """Parse a document's text into an untyped ``tree``."""
    text = document.text
    return struct_of(
        error=when(document.fault.isNotNull(), _build_error("archive", document.fault))
        .when(
            text.isNull(), _build_error("encoding", "the document is not valid UTF-8")
        )
        .when(
            text.rlike(_CONTENT_AFTER_ROOT),
            _build_error("xml", "content follows the root element"),
        ),
        text=text,
        tree=when(text != "", from_xml(text, _XML_SCHEMA, _XML_OPTIONS)),
    )


def _reparse_without_wrappers(document: Column) -> Column:
    """Reparse a document with wrapper tags removed if the first pass missed any data elements."""
    text, tree = document.text, document.tree
    needs_reparse = tree["_ill_formed"].isNull() & (
        regexp_count(text, lit(_COUNTED_TAG)) > _count_parsed_elements(tree)
    )
    unwrapped_xml = concat(
        lit("<root>"), regexp_replace(text, _WRAPPER_MARKUP, "$1"), lit("</root>")
    )
    reparsed_tree = from_xml(unwrapped_xml, _XML_SCHEMA, _XML_OPTIONS)
    return struct_of(
        error=document.error, tree=when(needs_reparse, reparsed_tree).otherwise(tree)
    )


def _count_parsed_elements(tree: Column) -> Column:
    """Count the ``_COUNTED_NAMES`` elements in a tree, subtracting one for each period with no parsed start."""

    def count_non_null(*leaves: Column) -> Column:
        return sum(leaf.isNotNull().cast("int") for leaf in leaves)

    def count_nodes(
        elements: Column, count_descendants: Callable[[Column], Column]
    ) -> Column:
        return coalesce(
            aggregate(
                elements,
                lit(0),
                lambda acc, element: acc + 1 + count_descendants(element),
            ),
            lit(0),
        )

    def count_in_period(period: Column) -> Column:
        n_point_elements = count_nodes(
            period.Point,
            lambda point: count_non_null(*(point[name] for name in _POINT_FIELDS)),
        )
        return (
            n_point_elements
            + count_non_null(
                period.resolution, coalesce(period.timeInterval.start, period.start)
            )
            - 1
        )

    def count_in_series(series: Column) -> Column:
        leaves = series[CONSUMPTION_ELEMENT], series.MktPSRType.psrType, series.psrType
        return count_nodes(series.Period, count_in_period) + count_non_null(*leaves)

    return count_nodes(tree.TimeSeries, count_in_series)


def _build_error(reason: str, message: Column | str) -> Column:
    return struct_of(reason=lit(reason), message=lit(message))


def _cast_document(document: Column, is_generation: Column) -> Column:
    """Cast an untyped tree to typed series. Unparseable values become null or NaN for validation to report."""

    def cast_point(point: Column) -> Column:
        text = when(is_generation, point[QUANTITY_ELEMENT]).otherwise(
            point[PRICE_ELEMENT]
        )
        return struct_of(
            position=fields.parse_position(point.position),
            value=fields.parse_value(text),
        )

    def cast_period(period: Column) -> Column:
        start = coalesce(period.timeInterval.start, period.start)
        return struct_of(
            start_text=start,
            resolution=period.resolution,
            start=fields.parse_timestamp(start),
            step_minutes=fields.parse_resolution_minutes(period.resolution),
            points=transform(period.Point, cast_point),
        )

    def cast_series(series: Column) -> Column:
        psr_type = when(
            is_generation, coalesce(series.MktPSRType.psrType, series.psrType)
        )
        return struct_of(
            psr_type=psr_type,
            skipped_as=skipped_as(
                is_generation, series[CONSUMPTION_ELEMENT].isNotNull(), psr_type
            ),
            periods=transform(series.Period, cast_period),
        )

    is_malformed = document.tree["_ill_formed"].isNotNull()
    return struct_of(
        error=coalesce(
            document.error,
            when(is_malformed, _build_error("xml", "the XML is not well-formed")),
        ),
        series=transform(document.tree.TimeSeries, cast_series),
    )


def _validate_fields(document: Column) -> Column:
    """Set the document's error to the first field error in a non-skipped series, unless it already has one."""

    def validate_series(series: Column, index: Column) -> Column:
        message = when(
            series.skipped_as.isNull(),
            _first_non_null(transform(series.periods, _validate_period)),
        )
        return concat(format_string("series %d: ", index), message)

    error_messages = array_compact(transform(document.series, validate_series))
    field_error = get(
        transform(error_messages, lambda message: _build_error("field", message)), 0
    )
    return struct_of(
        error=coalesce(document.error, field_error), series=document.series
    )


def _validate_period(period: Column) -> Column:
    """What is wrong with a period, null if nothing. Points under an unknown resolution go unchecked."""
    start = period.start
    step = period.step_minutes
    points = period.points
    # Only points with a value need a valid timestamp.
    positions_with_values = F.filter(
        points, lambda point: point.value.isNotNull()
    ).position
    min_pos = array_min(positions_with_values)
    max_pos = array_max(positions_with_values)
    is_in_range = fields.is_point_time_in_range(
        start, step, min_pos
    ) & fields.is_point_time_in_range(start, step, max_pos)
    return (
        when(period.start_text.isNull(), "a period has no start")
        .when(period.resolution.isNull(), "a period has no resolution")
        .when(
            start.isNull() & (period.start_text != ""),
            format_string("the start '%s' is no ISO 8601 time", period.start_text),
        )
        .when(step.isNull(), None)
        .when(exists(points.position, isnull), "a position is missing or no integer")
        .when(
            ~forall(points.value, fields.is_finite),
            "a value is empty or no finite number",
        )
        .when(~is_in_range, "a position lies beyond the calendar")
    )


def _first_non_null(values: Column) -> Column:
    return get(array_compact(values), 0)
