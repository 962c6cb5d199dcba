"""Seeded random keys that are unique per row, even for duplicate rows. Uses only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from powermarket.functions.columns import struct_of
from powermarket.functions.frames import broadcast_if_small
from powermarket.llm.support.tables import id_key, with_global_position, shuffle_key
from powermarket.llm.support.workspace import (
    keep_result,
    create_application_workspace,
    workspace,
)

_NO_REPEAT = -1


def with_random_keys(
    docs: DataFrame, key_col: str, seed: int, purpose: str
) -> DataFrame:
    """Add ``key_col`` to ``docs``: a unique struct of a random 64-bit ``key`` and a ``repeat`` tie-breaker.

    A row's key is its :func:`shuffle_key`. Only rows with duplicate keys are redistributed: they are numbered
    by a sort, which spreads a group of any size across tasks, and rehashed with their row number. The result
    is deterministic regardless of input order and partitioning.
    """
    # Handle rows with an id separately so that computing their keys does not read the text column.
    with_id = docs.filter(isnotnull("doc_id")).withColumn(
        key_col, id_key(seed, purpose)
    )
    keyed = with_id.union(
        docs.filter(isnull("doc_id")).withColumn(key_col, shuffle_key(seed, purpose))
    )
    initial_key = _build_random_key(col(key_col), lit(_NO_REPEAT))

    duplicate_keys = keep_result(
        keyed.groupBy(key_col).count().filter("count > 1").select(key_col)
    )
    if duplicate_keys.isEmpty():
        return keyed.withColumn(key_col, initial_key)
    duplicate_keys = broadcast_if_small(duplicate_keys).toDF("key")
    rows = keyed.select(col(key_col).alias("key"), struct("*").alias("row"))
    unique_rows = (
        rows.join(duplicate_keys, "key", "anti")
        .select("row.*")
        .withColumn(key_col, initial_key)
    )
    return unique_rows.union(
        _rekey_duplicates(rows.join(duplicate_keys, "key", "semi"), key_col)
    )


def _build_random_key(key: Column, repeat: Column) -> Column:
    return struct_of(key=key, repeat=repeat.cast("long"))


def _rekey_duplicates(duplicates: DataFrame, key_col: str) -> DataFrame:
    spark = duplicates.sparkSession
    tie_breakers = {
        "content": xxhash64(to_json("row")),
        "turn": monotonically_increasing_id(),
    }
    with workspace(spark) as scratch:
        # Materialize before sorting so that a retried task sends each row to the same partition.
        materialized = scratch.keep(duplicates.withColumns(tie_breakers))
        numbered = with_global_position(
            materialized, ["key", *tie_breakers], create_application_workspace(spark)
        )
    new_key = _build_random_key(xxhash64("key", "position"), col("position"))
    return numbered.select(col("row").withField(key_col, new_key).alias("row")).select(
        "row.*"
    )
