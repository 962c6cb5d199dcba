"""Recovery of the points that strict parsing drops because of a malformed document.

Strict parsing drops a file's first bad document and all later ones. This module splits those documents
on opening tags instead of parsing them, so it tolerates unclosed or incorrectly nested tags.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from powermarket import codes
from powermarket.functions import archives, fields, markup
from powermarket.operators import parsing

_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
_OPTIONAL_PREFIX_PATTERN = f"(?:{markup.NAMESPACE_PREFIX})?"


def recover_points(files: DataFrame) -> DataFrame:
    """Extract every complete point from the documents in ``files`` that strict parsing rejects.

    A point is complete if it has a parseable start, a known resolution, an integer position and a
    finite value followed by a tag, since a number at the end of a file may be truncated. The usual
    rules for skipping series apply. ``reason`` is why strict parsing stopped in that file.
    """
    start = col("start")
    step = col("step_minutes")
    position = col("position")
    is_generation = col("kind") == codes.GENERATION
    is_consumption = col("text").rlike(_opening_tag_pattern(markup.CONSUMPTION_ELEMENT))
    value = when(is_generation, _extract_leaf_text(markup.QUANTITY_ELEMENT)).otherwise(
        _extract_leaf_text(markup.PRICE_ELEMENT)
    )

    series = (
        _explode_elements(_get_rejected_documents(files), "TimeSeries", "series_index")
        .withColumn("psr_type", when(is_generation, _extract_leaf_text("psrType")))
        .filter(
            markup.skipped_as(is_generation, is_consumption, col("psr_type")).isNull()
        )
    )
    periods = _explode_elements(series, "Period", "period_index").withColumns(
        {
            "start": fields.parse_timestamp(_extract_leaf_text("start")),
            "step_minutes": fields.parse_resolution_minutes(
                _extract_leaf_text("resolution")
            ),
        }
    )
    points = _explode_elements(periods, "Point", "point_index").withColumns(
        {
            "position": fields.parse_position(_extract_leaf_text("position")),
            "point_value": fields.parse_value(value),
        }
    )
    is_complete = fields.is_point_time_in_range(
        start, step, position
    ) & fields.is_finite(col("point_value"))
    return points.filter(is_complete).select(
        "path",
        *parsing.POINT_INDEX_COLUMNS,
        "kind",
        "country",
        "psr_type",
        fields.point_time(start, step, position).alias("datetime_utc"),
        "point_value",
        "reason",
    )


def _get_rejected_documents(files: DataFrame) -> DataFrame:
    """Return the ``text`` of each file's first bad document and all later ones."""
    rejected = parsing.validate_documents(files, (), archives.salvaged_members).filter(
        isnotnull("first_bad")
    )
    text = regexp_replace(
        make_valid_utf8(col("body").cast("string")), _COMMENT_PATTERN, ""
    )
    return rejected.select(
        "path", "kind", "country", "first_bad.reason", "doc_index", text.alias("text")
    )


def _explode_elements(parents: DataFrame, tag: str, index_column: str) -> DataFrame:
    """Explode ``text`` into one row per ``tag`` element. An unclosed element ends where the next one opens."""
    fragments = posexplode(split("text", _opening_tag_pattern(tag))).alias(
        index_column, "piece"
    )
    content = split("piece", rf"(?i)</{_OPTIONAL_PREFIX_PATTERN}{tag}\s*>", 2)[0]
    elements = parents.select("*", fragments).filter(col(index_column) > 0)
    return elements.withColumns(
        {index_column: col(index_column) - 1, "text": content}
    ).drop("piece")


def _extract_leaf_text(tag: str) -> Column:
    """Extract the trimmed content of the first ``tag`` element in ``text``, or null if missing or truncated."""
    matches = regexp_extract_all(
        "text", lit(rf"{_opening_tag_pattern(tag)}\s*+([^<]*?)\s*+<")
    )
    return get(matches, 0)


def _opening_tag_pattern(tag: str) -> str:
    return rf"(?i)<{_OPTIONAL_PREFIX_PATTERN}{re.escape(tag)}(?:[\s/][^<>]*+)?>"
