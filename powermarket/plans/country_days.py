"""Country-days: the (country, date) keys by which time series tables are incrementally updated."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    shiftright,
    unix_date,
)
from pyspark.sql.types import DateType

from powermarket.functions import utc
from powermarket.functions.frames import union_by_name
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import Scratch
from powermarket.sources.table import Transform, Partitions, Table

# Sentinel for null dates, greater than any valid epoch day.
_NULL_DAY_NUMBER = 1 << 31


@dataclass(frozen=True)
class CountryDays:
    """A set of country-days and the time series partitions that contain them.

    ``days`` holds distinct ``country`` and ``date`` pairs. It should be read from storage: it is joined
    several times, and Spark only plans a broadcast join up front if it has size statistics.
    """

    days: DataFrame
    partitions: Partitions

    @classmethod
    def in_lake(cls, lake: Lake, days: DataFrame) -> Self:
        """Resolve the partitions for ``days``. All time series in a lake share the same partition period."""
        day_starts = days.select(
            "country", utc.start_of_day("date").alias("datetime_utc")
        )
        return cls(days, lake.hourly_market.partitions_of(day_starts))

    @classmethod
    def touched_by(cls, lake: Lake, scratch: Scratch, *point_dfs: DataFrame) -> Self:
        """Materialize the points' distinct UTC country-days in ``scratch``. A null timestamp maps to a null date."""
        days = union_by_name(
            df.select("country", utc.date("datetime_utc").alias("date"))
            for df in point_dfs
        )
        return cls.in_lake(lake, scratch.keep(days.distinct()))

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that marks the rows in these country-days."""
        return _join_on_day_bitmaps(df, self.days, "left").select(
            *df.columns, isnotnull("listed_country").alias(flag_col)
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these country-days."""
        return _join_on_day_bitmaps(df, self.days, "left_semi")

    def read(self, table: Table) -> DataFrame:
        """Read the rows for these country-days, pruning the partitions of other periods."""
        return self.select(table.read(self.partitions))

    def dated_for(self, table: Table) -> DataFrame:
        """Return these country-days with the name and type of ``table``'s time column, for partition lookup."""
        day = (
            col("date")
            if isinstance(table.schema[table.time_column].dataType, DateType)
            else utc.start_of_day("date")
        )
        return self.days.select("country", day.alias(table.time_column))

    def swap(self, stored: DataFrame, replacement: DataFrame) -> DataFrame:
        """Return ``stored`` with its rows for these country-days replaced by ``replacement``."""
        return _join_on_day_bitmaps(stored, self.days, "left_anti").unionByName(
            replacement
        )

    def write(self, table: Table, replacement: DataFrame) -> None:
        """Overwrite these country-days in ``table`` with ``replacement``."""
        self.rewrite(table, lambda _stored: replacement)

    def rewrite(self, table: Table, transform: Transform) -> None:
        """Rewrite the stored rows for these country-days with ``transform``, preserving all other rows."""

        def apply_transform(stored: DataFrame) -> DataFrame:
            return self.swap(stored, transform(self.select(stored)))

        table.rewrite(self.partitions, apply_transform)


def _join_on_day_bitmaps(df: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Join ``df`` to ``days`` encoded as bitmaps, which stay small even if every day of every country is listed."""
    word_index, bit_index = _bitmap_position(col("date"))
    bitmaps = days.groupBy(
        col("country").alias("listed_country"), word_index.alias("listed_word")
    ).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
            "listed_bits"
        )
    )
    day = next(
        (col(name) for name in ("date", "date_day") if name in df.columns),
        utc.date("datetime_utc"),
    )
    word_index, bit_index = _bitmap_position(day)
    keys_match = (col("country") == col("listed_country")) & (
        word_index == col("listed_word")
    )
    return df.join(bitmaps, keys_match & (bit_get("listed_bits", bit_index) == 1), how)


def _bitmap_position(day: Column) -> tuple[Column, Column]:
    """Return the index of the 64-bit word that holds a date, and the date's bit index within it."""
    epoch_day = coalesce(unix_date(day).cast("long"), lit(_NULL_DAY_NUMBER))
    return shiftright(epoch_day, 6), epoch_day.bitwiseAND(63).cast("int")
