"""Stratified sharding that preserves the corpus's source distribution in every shard.

Rows are ranked within their source in a seeded random order. Sorting by fractional rank (rank divided
by source size) interleaves the sources evenly, and the result is split into equal-sized shards. Both
sorts shuffle only keys and range-partition large sources; the full rows are shuffled once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftrightunsigned, struct, xxhash64

from powermarket.functions.frames import broadcast_if_small
from powermarket.llm.support.draws import with_random_keys
from powermarket.llm.support.tables import (
    with_global_position,
    get_unused_column_name,
    join_lookup,
)
from powermarket.llm.support.workspace import Workspace, keep_result, workspace

_RANDOM_KEY_FIELDS = ("key", "repeat")


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive position within the shard. Both are zero-based.

    Shard sizes differ by at most one row, and every range of slots preserves the source proportions.
    With fewer rows than shards, some shards are empty. A null source is treated as its own source. The
    text is used only as a fallback key for null ids. Duplicate rows each get their own slot and are
    distributed like any other rows, regardless of how many there are.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key_col = get_unused_column_name(docs)
    keyed_docs = with_random_keys(docs, key_col, seed, "shard")
    with workspace(docs.sparkSession) as ws:
        interleaved = _interleave_by_rank(
            keyed_docs.select("source", f"{key_col}.*"), seed, ws
        )
        assignments = keep_result(_split_into_shards(interleaved, n_shards))
    shard_lookup = assignments.select(
        struct(*_RANDOM_KEY_FIELDS).alias(key_col), "shard", "slot"
    ).hint("merge")
    return join_lookup(
        keyed_docs,
        shard_lookup,
        key_col,
        lambda entry: {"shard": entry["shard"], "slot": entry["slot"]},
    ).drop(key_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    A shard may be written by multiple tasks. Reading its files in name order yields its rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _interleave_by_rank(random_keys: DataFrame, seed: int, ws: Workspace) -> DataFrame:
    """Assign each random key a global ``position``, ordered by its fractional rank within its source."""
    by_source = with_global_position(random_keys, ["source", *_RANDOM_KEY_FIELDS], ws)
    source_ranges = (
        by_source.groupBy("source")
        .agg(F.min("position"), count("*"))
        .toDF("name", "first", "n_rows")
    )
    ranked = by_source.join(
        broadcast_if_small(ws.keep(source_ranges)),
        col("source").eqNullSafe(col("name")),
    )
    # Give each source its own random offset. With a fixed one, all single-row sources would cluster together.
    offset = shiftrightunsigned(xxhash64(lit(seed), "source"), 44) / 2**20
    fractional_rank = (col("position") - col("first") + offset) / col("n_rows")
    return with_global_position(
        ranked.select(fractional_rank.alias("fraction"), *_RANDOM_KEY_FIELDS),
        ["fraction", *_RANDOM_KEY_FIELDS],
        ws,
    )


def _split_into_shards(interleaved: DataFrame, n_shards: int) -> DataFrame:
    n_rows = max(interleaved.count(), 1)
    shard_expr = f"position * {n_shards} DIV {n_rows}"
    shard_start_expr = f"(({shard_expr}) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    return interleaved.selectExpr(
        *_RANDOM_KEY_FIELDS,
        f"CAST({shard_expr} AS INT) AS shard",
        f"position - {shard_start_expr} AS slot",
    )
