"""Time series window calculations that avoid processing a whole series in one task.

Partitioning a window by country limits parallelism to the number of countries, and the longest
series dominates the run time. These helpers partition each series into time blocks instead.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, row_number, sequence, when

# Block size as a multiple of the window span, which bounds the fraction of replicated rows.
_BLOCK_TO_WINDOW_RATIO = 16


def apply_blocked_window(
    df: DataFrame,
    series_key: Sequence[str],
    position: Column,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Run window functions that look at most ``before`` back and ``after`` ahead along ``position``.

    Rows near a block boundary are replicated into the adjacent block so that every window frame is
    complete, and the copies are dropped afterwards. ``window_fn`` receives the DataFrame, with an
    integer ``position`` column, and a window ordered by that column.
    """
    block_size = _BLOCK_TO_WINDOW_RATIO * max(before + after, 1)
    position_col = col("position")
    block_ids = sequence(
        floor((position_col - after) / block_size),
        floor((position_col + before) / block_size),
    )
    blocks = df.withColumn("position", position).withColumn("block", explode(block_ids))
    windowed = window_fn(
        blocks, Window.partitionBy(*series_key, "block").orderBy("position")
    )
    return windowed.filter(col("block") == floor(position_col / block_size)).drop(
        "position", "block"
    )


def find_consecutive_runs(
    df: DataFrame,
    series_key: Sequence[str],
    position: Column,
    measures: Mapping[str, Callable[[str], Column]],
    block_size: int = 1024,
) -> DataFrame:
    """Return one row per maximal run of consecutive positions, from ``first`` to ``last`` (gaps and islands).

    Positions must be integers, unique within a series. ``measures`` maps columns to aggregates that
    can be reapplied to partial results, such as ``sum`` or ``min``. Runs are found within blocks
    first; only those touching a block boundary, at most two per block, are merged across the series.
    """
    aggregates = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    first, last = col("first"), col("last")

    # Position minus row number is constant within a run, so it serves as the run ID.
    block_window = Window.partitionBy(*series_key, "block").orderBy("position")
    partial_runs = (
        df.withColumns({"position": position, "block": floor(position / block_size)})
        .withColumn("piece", col("position") - row_number().over(block_window))
        .groupBy(*series_key, "block", "piece")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            *aggregates
        )
    )

    # Partial runs at a block boundary share a null scope per series; the others stay scoped to their block.
    # Last position minus cumulative length is constant across adjacent partial runs, so it serves as the run ID.
    is_interior = (first % block_size != 0) & ((last + 1) % block_size != 0)
    scope_window = Window.partitionBy(*series_key, "scope").orderBy("first")
    return (
        partial_runs.withColumn("scope", when(is_interior, col("block")))
        .withColumn("run", last - F.sum(last - first + 1).over(scope_window))
        .groupBy(*series_key, "scope", "run")
        .agg(F.min(first).alias("first"), F.max(last).alias("last"), *aggregates)
        .drop("scope", "run")
    )
