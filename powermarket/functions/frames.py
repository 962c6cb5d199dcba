"""Small general-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, isnotnull, lit, octet_length

from powermarket.session import scale_shuffle_partitions

MAX_BROADCAST_BYTES = 16 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(reduce(and_, map(isnotnull, columns)))


def unseen(df: DataFrame, existing_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return distinct values of ``columns`` in ``df`` that are not in ``existing_df``, using a null-safe anti join.

    Unlike ``subtract``, this deduplicates before the join, so duplicate keys cannot skew a single task.
    Both sides are counted in one action to set the number of shuffle partitions for the join.
    """
    scale_shuffle_partitions(
        df.sparkSession, df.select(columns).union(existing_df.select(columns)).count()
    )
    distinct_df = df.select(columns).distinct()
    join_conditions = [
        distinct_df[name].eqNullSafe(existing_df[name]) for name in columns
    ]
    # Force a sort-merge join: millions of stored points can compress to below the auto-broadcast threshold.
    return distinct_df.join(existing_df.hint("merge"), join_conditions, "left_anti")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size is small, else a sort-merge join. Expects a stored, flat table.

    Spark's own estimate uses the compressed size on disk, which can be 100 times smaller than the actual size.
    Never broadcasts if automatic broadcast joins are disabled for the session.
    """
    variable_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    byte_lengths = [
        coalesce(octet_length(name), lit(0)) for name in variable_length_cols
    ]
    n_bytes = (
        df.agg(F.sum(sum(byte_lengths, lit(8 + 8 * len(df.columns))))).first()[0] or 0
    )
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        broadcast(df)
        if broadcast_enabled and n_bytes <= MAX_BROADCAST_BYTES
        else df.hint("merge")
    )
