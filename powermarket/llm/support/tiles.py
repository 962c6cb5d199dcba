"""Pairwise comparison of rows within a bucket, with oversized buckets split into tiles of bounded size.

Pairs exist only as index arrays inside a task. Only the output of the caller's comparison function is emitted.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from powermarket.functions.frames import broadcast_if_small
from powermarket.llm.support.batches import (
    expand_ranges,
    lengths_to_offsets,
    slices_by_weight,
)
from powermarket.sources.scratch import Scratch

ROWS_PER_TILE_SIDE = 1024
PAIRS_PER_STEP = 1 << 17

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]
Comparison = Callable[[pa.Table, PairBatches], Iterator[pa.RecordBatch]]


def compare_in_buckets(
    members: DataFrame,
    bucket: list[str],
    compare: Comparison,
    schema: str,
    scratch: Scratch,
    pairs_per_step: int = PAIRS_PER_STEP,
) -> DataFrame:
    """Apply ``compare`` to every (probe, member) pair within each bucket exactly once.

    ``members`` must have the integer columns ``bucket`` and ``node``, an ``is_probe`` flag, and any other
    columns ``compare`` needs. ``compare`` receives a table of those rows and batches of (probe, member)
    indices into it, and yields record batches matching ``schema``. Each probe is also paired with itself.
    """
    keys = [*bucket, "tile"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches, keys):
            yield from compare(table, _iter_pair_batches(table, keys, pairs_per_step))

    return (
        _assign_tiles(members, bucket, scratch)
        .repartition(*keys)
        .sortWithinPartitions(keys)
        .mapInArrow(run, schema)
    )


def _assign_tiles(members: DataFrame, bucket: list[str], scratch: Scratch) -> DataFrame:
    """Split each bucket into a tile grid, replicating each probe across one row and each member down one column."""

    def count_slices(n_rows: Column) -> Column:
        return greatest(ceil(n_rows / ROWS_PER_TILE_SIDE), lit(1))

    grids = members.groupBy(bucket).agg(
        count_slices(count_if("is_probe")).alias("height"),
        count_slices(count("*")).alias("width"),
    )
    oversized_buckets = broadcast_if_small(scratch.keep(grids.filter("width > 1")))

    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    grid_row = pmod(xxhash64("node"), height)
    grid_column = pmod(xxhash64("node"), width)
    column_tiles = sequence(grid_column, height * width - 1, width)
    row_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    tile_ids = when(
        col("is_probe") & (width > 1), array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    return (
        members.join(oversized_buckets, bucket, "left")
        .withColumn("tile", explode(tile_ids))
        .withColumn(
            "is_probe", col("is_probe") & (floor(col("tile") / width) == grid_row)
        )
        .withColumn("is_target", col("tile") % width == grid_column)
        .drop("height", "width")
    )


def _find_tile_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    is_start = np.arange(len(table)) == 0
    for key in keys:
        values = table[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Realign sorted batches on tile boundaries so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        last_start = int(np.flatnonzero(_find_tile_starts(table, keys))[-1])
        pending = table.slice(last_start).to_batches()
        if last_start:
            yield table.slice(0, last_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_pair_batches(
    table: pa.Table, keys: list[str], pairs_per_step: int
) -> PairBatches:
    tile_ids = np.cumsum(_find_tile_starts(table, keys)) - 1
    probes, targets = (
        np.flatnonzero(table[flag].to_numpy()) for flag in ("is_probe", "is_target")
    )
    n_targets = np.bincount(tile_ids[targets], minlength=tile_ids[-1] + 1)
    starts = lengths_to_offsets(n_targets)[tile_ids[probes]]
    lengths = n_targets[tile_ids[probes]]
    for chunk in slices_by_weight(lengths, pairs_per_step):
        probe_idx, target_idx = expand_ranges(starts[chunk], lengths[chunk])
        yield probes[chunk][probe_idx], targets[target_idx]
