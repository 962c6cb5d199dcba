"""Path and directory utilities for Hadoop-compatible file systems. Data is read and written through Spark."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def uri_to_path(uri: str) -> str:
    """Decode a percent-encoded URI, as reported by a file scan, into a path."""
    return unquote(uri)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, matching how Spark reports file paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths in ``directory`` that match a glob pattern. A missing directory gives an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    if not (
        matches := spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.globStatus(hadoop_path)
        )
    ):
        return []
    # Join the paths in the JVM, since a Py4J call for each of thousands of directories would take seconds.
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\0").split("\0")
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


class ManagedFolder:
    """A new, uniquely named directory. Only directories created by this class are ever removed."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Remove the directory immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the directory when the Spark application ends."""
        self._system.deleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
