"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module
counts values in narrow buckets first, then sorts only the few buckets that contain a target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    log1p,
    signum,
    when,
)

from powermarket.functions import exact
from powermarket.functions.frames import drop_null_rows

# Bucket width is about 1/64 of the value, which gives a few hundred buckets over any price range.
_BUCKETS_PER_LOG_UNIT = 64


def describe(
    df: DataFrame, group_by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and named quantiles of the non-null values in each group.

    The quantile at p is the value at zero-based position p * (n - 1) in the sorted values, with
    linear interpolation. Rows with a null in a grouping column are excluded.
    """
    value, frequency = col("value"), col("copies")
    positions = {name: (col("n") - 1) * p for name, p in quantiles.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    value_counts = _bucket_values(df, group_by, column)
    # The window needs the values shuffled by bucket anyway, so a broadcast would save nothing.
    buckets = _find_rank_buckets(ranks, value_counts, group_by).hint("merge")
    bucket_window = Window.partitionBy(*group_by, "bucket").orderBy("value")
    ranked = value_counts.join(buckets, [*group_by, "bucket"]).withColumn(
        "n_below", col("n_below") + F.sum(frequency).over(bucket_window) - frequency
    )

    def value_at(rank: Column) -> Column:
        return F.max(when(_contains_rank(rank, frequency), value))

    def interpolate(position: Column) -> Column:
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * (position - floor(position))

    return ranked.groupBy(*group_by, "n").agg(
        exact.mean_of_ticks(F.max("ticks"), "n").alias("mean"),
        *(interpolate(position).alias(name) for name, position in positions.items()),
    )


def _bucket_values(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Count each distinct ``value`` per group as ``copies`` and assign an order-preserving ``bucket``."""
    value = col("value")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = df.groupBy(*group_by, col(column).alias("value")).agg(
        count("*").alias("copies")
    )
    # Drop null keys explicitly: the join would infer different filters per side, preventing shuffle reuse.
    return drop_null_rows(
        value_counts.withColumn("bucket", bucket), [*group_by, "bucket"]
    )


def _find_rank_buckets(
    ranks: list[Column], value_counts: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return the buckets containing any of ``ranks``, with their rank offset and their group's count and sum."""
    size = col("size")
    group_window = Window.partitionBy(*group_by)
    return (
        value_counts.groupBy(*group_by, "bucket")
        .agg(
            F.sum("copies").alias("size"),
            F.sum(exact.ticks("value") * col("copies")).alias("ticks"),
        )
        .withColumns(
            {
                "n": F.sum(size).over(group_window),
                "ticks": F.sum("ticks").over(group_window),
                "n_below": F.sum(size).over(group_window.orderBy("bucket")) - size,
            }
        )
        .filter(exists(array(*ranks), lambda rank: _contains_rank(rank, size)))
    )


def _contains_rank(rank: Column, size: Column) -> Column:
    """Check whether ``rank`` is in the range ``[n_below, n_below + size)``."""
    return (rank >= col("n_below")) & (rank < col("n_below") + size)
