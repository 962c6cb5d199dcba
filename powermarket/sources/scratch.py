"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results that are read more than once are written there as Parquet. Unlike cached
blocks they survive the loss of executors, and their true size guides Spark's choice of joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from powermarket.session import apply_default_settings
from powermarket.sources.filesystem import ManagedFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Scratch:
    """A scratch directory accessible to all executors."""

    spark: SparkSession
    folder: str

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space for a job's intermediate results and remove it when the context exits."""
    scratch_dir = _create_scratch_folder(spark)
    try:
        yield Scratch(spark, scratch_dir.path)
    finally:
        scratch_dir.remove()


def create_application_scratch(spark: SparkSession) -> Scratch:
    """Create scratch space for results that are read later. It is removed when the application ends."""
    scratch_dir = _create_scratch_folder(spark)
    scratch_dir.remove_at_exit()
    return Scratch(spark, scratch_dir.path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        apply_default_settings(spark), get_shared_folder(spark), "powermarket"
    )
