"""Joins and numbering that hold at any size and beside any extra columns. Built-in functions only."""

from collections.abc import Callable, Mapping
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    xxhash64,
)

from powermarket.sources.scratch import Scratch

# monotonically_increasing_id() counts a partition's rows in its low 33 bits, below the partition's number.
_ROW_BITS = 33

Derivation = Callable[[Column], Mapping[str, Column]]


def get_unused_column_name(frame: DataFrame) -> str:
    """A column name that ``frame`` does not use."""
    taken = {name.lower() for name in frame.columns}
    return next(name for number in count() if (name := f"_spare_{number}") not in taken)


def with_struct_fields(rows: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """``rows`` with the named fields of ``struct`` as columns. The struct is evaluated once."""
    spare = get_unused_column_name(rows)
    return (
        rows.withColumn(spare, struct)
        .withColumns({name: col(spare)[name] for name in names})
        .drop(spare)
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, derive: Derivation
) -> DataFrame:
    """``rows`` with the columns that ``derive`` makes of their row of ``lookup``, null if there is none.

    Both sides have the column ``key``, in which nulls equal each other.
    """
    name = get_unused_column_name(rows)
    entries = lookup.select(F.struct("*").alias(name))
    joined = rows.join(entries, col(key).eqNullSafe(col(name)[key]), "left")
    return joined.withColumns(dict(derive(col(name)))).drop(name)


def decode_row_id(row_id: str) -> tuple[Column, Column]:
    """The partition in which ``monotonically_increasing_id`` gave a row its id, and the row's place in it."""
    return shiftright(row_id, _ROW_BITS).cast("int"), col(row_id).bitwiseAND(
        (1 << _ROW_BITS) - 1
    )


def with_global_position(
    rows: DataFrame, order: list[str], scratch: Scratch
) -> DataFrame:
    """``rows`` with their gapless ``position`` from 0 in the given order, without a single-task window.

    The rows are range-sorted and stored. Only the number of rows in each range is collected.
    """
    stored = scratch.keep(
        rows.orderBy(order).withColumn("position", monotonically_increasing_id())
    )
    partition, place = decode_row_id("position")
    sizes = dict(stored.groupBy(partition).count().collect())
    firsts = accumulate(
        (sizes.get(number, 0) for number in range(max(sizes, default=0))), initial=0
    )
    first = from_json(lit(str(list(firsts))), "array<long>")[partition]
    return stored.withColumn("position", first + place)


def shuffle_key(seed: int, purpose: str) -> Column:
    """A seeded 64-bit hash of a document's id, or of its text if it has no id.

    Keys for different purposes are independent, so that no sample is biased by an earlier one.
    """
    return id_key(seed, purpose, when(isnull("doc_id"), col("text")))


def id_key(seed: int, purpose: str, *more: Column) -> Column:
    """A seeded hash of a document's id and of those of ``more`` that are not null."""
    return xxhash64(lit(f"{purpose}:{seed}"), col("doc_id").cast("long"), *more)
