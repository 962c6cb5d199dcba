"""Materialized intermediate results that truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from powermarket.sources.scratch import (
    Scratch,
    create_application_scratch,
    temporary_scratch,
)

_WRITE_CONF = {
    # Once a result is materialized, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace(Scratch):
    """Scratch storage for multi-step jobs that retains shuffle files for only one step at a time."""

    def keep(self, df: DataFrame) -> DataFrame:
        with _override_conf(self.spark, _WRITE_CONF):
            return super().keep(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace in the cluster's shared directory and delete it on exit."""
    with temporary_scratch(spark) as scratch:
        yield Workspace(spark, scratch.folder)


def create_application_workspace(spark: SparkSession) -> Workspace:
    """Create a workspace in the cluster's shared directory. The workspace is deleted when the application ends."""
    return Workspace(spark, create_application_scratch(spark).folder)


def keep_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the application's lifetime so that it outlives the workspace it was computed in."""
    return create_application_workspace(df.sparkSession).keep(df)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
