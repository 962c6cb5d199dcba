"""Small general-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    least,
    lit,
    struct,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is missing."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, as_column(key))


def struct_of(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to the range ``[lower, upper]``. ``value`` must not be null."""
    return least(greatest(value, lit(lower)), lit(upper))
